"""Reference SQL (DuckDB dialect) stating what each panel job returns.

Tables are visible under their stored names. Used by the tests to check the
Spark jobs row for row; the jobs themselves never run this SQL.
"""


def _whole(x: str) -> str:
    """Text read as a 64-bit whole number after trimming spaces, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({x}, ' '), '-?[0-9]+') "
            f"THEN TRY_CAST(trim({x}, ' ') AS BIGINT) END)")


def _fold(x: str) -> str:
    """Comparison key ignoring case and trailing spaces."""
    return f"lower(rtrim({x}, ' '))"


def _pct(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0) * 100)"


COUNTRY_ROWS_SQL = "SELECT * FROM deaths WHERE continent IS NOT NULL ORDER BY location, date"

CORE_SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM deaths ORDER BY location, date"""

DAILY_DEATH_RATE_SQL = f"""
SELECT location, date, total_cases, total_deaths,
       {_pct(_whole('total_deaths'), 'total_cases')} AS death_rate
FROM deaths
WHERE continent IS NOT NULL AND {_fold('location')} = 'canada'
ORDER BY location, date"""

DAILY_CASE_RATE_SQL = f"""
SELECT location, date, total_cases, population,
       {_pct('total_cases', 'population')} AS case_rate
FROM deaths WHERE continent IS NOT NULL ORDER BY location, date"""

PEAK_INFECTION_SQL = f"""
SELECT min(location) AS location, population,
       max(total_cases) AS total_infection_count,
       max({_pct('total_cases', 'population')}) AS percent_population_infected
FROM deaths WHERE continent IS NOT NULL
GROUP BY {_fold('location')}, population
ORDER BY percent_population_infected DESC"""

PEAK_DEATHS_SQL = f"""
SELECT min(location) AS location, population,
       max({_whole('total_deaths')}) AS total_death_count,
       max({_pct(_whole('total_deaths'), 'population')}) AS percent_population_dead
FROM deaths WHERE continent IS NOT NULL
GROUP BY {_fold('location')}, population
ORDER BY total_death_count DESC"""

REGIONAL_PEAK_DEATHS_SQL = f"""
SELECT min(location) AS location,
       max({_whole('total_deaths')}) AS total_death_count,
       max({_pct(_whole('total_deaths'), 'population')}) AS percent_population_dead
FROM deaths
WHERE continent IS NULL AND location IS NOT NULL
  AND {_fold('location')} NOT LIKE '%income%'
  AND {_fold('location')} NOT IN ('european union', 'world')
GROUP BY {_fold('location')}
ORDER BY total_death_count DESC"""

_TOTALS = f"""sum(new_cases) AS total_cases,
       CAST(sum({_whole('new_deaths')}) AS BIGINT) AS total_deaths,
       {_pct(f"sum({_whole('new_deaths')})", 'sum(new_cases)')} AS death_rate"""

GLOBAL_TOTALS_SQL = f"SELECT {_TOTALS} FROM deaths WHERE continent IS NOT NULL"

GLOBAL_TOTALS_BY_DATE_SQL = f"""
SELECT date, {_TOTALS} FROM deaths WHERE continent IS NOT NULL GROUP BY date ORDER BY date"""

_JOINED = f"""
  SELECT d.continent, d.location, d.date, d.population, d.total_deaths, d.total_cases,
         v.new_vaccinations, v.people_vaccinated, v.gdp_per_capita, v.median_age,
         v.diabetes_prevalence, v.male_smokers, v.female_smokers,
         {_fold('d.location')} AS loc_key
  FROM deaths d JOIN vaccinations v
    ON {_fold('d.location')} = {_fold('v.location')} AND d.date = v.date"""

ROLLING_VACCINATION_RATE_SQL = f"""
WITH j AS ({_JOINED} WHERE d.continent IS NOT NULL),
r AS (SELECT *, CAST(sum({_whole('new_vaccinations')}) OVER (PARTITION BY loc_key ORDER BY date)
                     AS BIGINT) AS total_vaccinations FROM j)
SELECT continent, location, date, population, new_vaccinations, total_vaccinations,
       {_pct('total_vaccinations', 'population')} AS vaccination_rate
FROM r"""

ROLLING_VACCINATION_TABLE_SQL = f"""
WITH j AS ({_JOINED} WHERE d.continent IS NOT NULL),
r AS (SELECT *, CAST({_whole('new_vaccinations')} AS DOUBLE) AS doses FROM j),
t AS (SELECT continent, location, date, population, doses AS new_vaccinations,
             sum(doses) OVER (PARTITION BY loc_key ORDER BY date) AS total_vaccinations FROM r)
SELECT *, {_pct('total_vaccinations', 'population')} AS percent_pop_vaccinated
FROM t ORDER BY location, date"""

ROLLING_VACCINATION_VIEW_SQL = f"""
WITH j AS ({_JOINED} WHERE d.continent IS NOT NULL)
SELECT continent, location, date, population, new_vaccinations,
       CAST(sum({_whole('new_vaccinations')}) OVER (PARTITION BY loc_key ORDER BY date)
            AS BIGINT) AS total_vaccinations
FROM j"""

DASHBOARD_GLOBAL_NUMBERS_SQL = GLOBAL_TOTALS_SQL

REGIONAL_DEATHS_SQL = f"""
SELECT min(location) AS location,
       CAST(sum({_whole('new_deaths')}) AS BIGINT) AS total_deaths,
       {_pct(f"sum({_whole('new_deaths')})", 'sum(new_cases)')} AS death_rate
FROM deaths
WHERE continent IS NULL AND location IS NOT NULL
  AND {_fold('location')} NOT LIKE '%income%'
  AND {_fold('location')} NOT IN ('european union', 'world', 'international')
GROUP BY {_fold('location')}
ORDER BY total_deaths DESC"""

DASHBOARD_INFECTION_RATE_SQL = f"""
SELECT min(location) AS location, population, max(total_cases) AS total_cases,
       max({_pct('total_cases', 'population')}) AS infection_rate
FROM deaths WHERE continent IS NOT NULL
GROUP BY {_fold('location')}, population
ORDER BY infection_rate DESC"""

DAILY_INFECTION_RATE_SQL = f"""
SELECT min(location) AS location, population, date, max(total_cases) AS total_cases,
       max({_pct('total_cases', 'population')}) AS infection_rate
FROM deaths WHERE continent IS NOT NULL
GROUP BY {_fold('location')}, population, date
ORDER BY infection_rate DESC"""

VACCINATION_VS_DEATH_SQL = f"""
WITH j AS ({_JOINED})
SELECT location, date, total_deaths, total_cases,
       {_pct(_whole('total_deaths'), 'total_cases')} AS death_rate,
       people_vaccinated,
       {_pct(_whole('people_vaccinated'), 'population')} AS vaccination_rate
FROM j WHERE continent IS NOT NULL OR loc_key = 'world'
ORDER BY location, {_whole('total_deaths')} NULLS FIRST"""

INCOME_DEATH_RATE_SQL = f"""
WITH b AS (
  SELECT * FROM deaths d
  WHERE {_fold('d.location')} LIKE '%income%'
    AND EXISTS (SELECT 1 FROM vaccinations v
                WHERE {_fold('v.location')} = {_fold('d.location')} AND v.date = d.date))
SELECT min(location) AS location, population,
       max({_whole('total_deaths')}) AS total_deaths, max(total_cases) AS total_cases,
       {_pct(f"max({_whole('total_deaths')})", 'max(total_cases)')} AS death_rate
FROM b GROUP BY {_fold('location')}, population
ORDER BY death_rate DESC"""

RISK_FACTOR_DEATH_RATE_SQL = f"""
WITH j AS ({_JOINED} WHERE d.continent IS NOT NULL)
SELECT min(location) AS location, population, gdp_per_capita, median_age,
       diabetes_prevalence, male_smokers, female_smokers,
       max({_whole('total_deaths')}) AS total_deaths, max(total_cases) AS total_cases,
       {_pct(f"max({_whole('total_deaths')})", 'max(total_cases)')} AS death_rate
FROM j
GROUP BY loc_key, population, gdp_per_capita, median_age, diabetes_prevalence,
         male_smokers, female_smokers
ORDER BY death_rate DESC"""


def _bad(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, location, date, "
            f"{col} AS value FROM {table} WHERE {col} IS NOT NULL AND {_whole(col)} IS NULL")


TEXT_MEASURE_ERRORS_SQL = "\nUNION ALL\n".join([
    _bad("deaths", "total_deaths"), _bad("deaths", "new_deaths"),
    _bad("vaccinations", "total_vaccinations"), _bad("vaccinations", "people_vaccinated"),
    _bad("vaccinations", "new_vaccinations")])
