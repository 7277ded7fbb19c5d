"""Daily epidemic panel: rates, peaks, totals and running vaccination counts.

Two tables keyed by (location, day): ``deaths`` and ``vaccinations``. Countries
carry a continent; continents, World, European Union, International and income
bands are pre-aggregated rows with a NULL continent, so totals over "countries"
filter on ``continent IS NOT NULL`` to avoid counting people twice. Death and dose
counts are stored as text and are read as whole numbers (malformed text is NULL).
Location comparisons ignore letter case and trailing spaces; a group shows the
smallest stored spelling of its location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import fold_key, is_bad_whole_number, percent, whole_number
from strata.session import scratch_path
from strata.sources.tables import Tables, table_path

LOC = "_loc_key"


def _countries(deaths: DataFrame) -> DataFrame:
    return deaths.where(F.col("continent").isNotNull())


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn(LOC, fold_key("location"))


def _by_day(rows: DataFrame, others: DataFrame, how: str = "inner") -> DataFrame:
    """Join on folded location and day. Either side can have a row for every place and day. Their files
    are far smaller than their rows, so Spark would take them for small and send all rows to every task."""
    return rows.join(others.hint("merge"), [LOC, "date"], how)


def _joined(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """deaths d inner-joined to vaccinations v on folded location and day (repeats multiply)."""
    d = _keyed(deaths).select(LOC, "date", "continent", "location", "population",
                              "total_deaths", "total_cases")
    v = _keyed(vaccinations).select(LOC, "date", "new_vaccinations", "people_vaccinated",
                                    "gdp_per_capita", "median_age", "diabetes_prevalence",
                                    "male_smokers", "female_smokers")
    return _by_day(d, v)


def country_rows(deaths: DataFrame) -> DataFrame:
    """All deaths columns for country rows, ordered by location then date."""
    return _countries(deaths).orderBy("location", "date")


def core_series(deaths: DataFrame) -> DataFrame:
    """location, date, totals and population for every row, aggregates included."""
    return (deaths.select("location", "date", "total_cases", "new_cases", "total_deaths",
                          "population")
            .orderBy("location", "date"))


def daily_death_rate(deaths: DataFrame, location: str = "Canada") -> DataFrame:
    """Per day for one country: death_rate = total_deaths / total_cases * 100."""
    wanted = location.rstrip(" ").lower()
    return (_countries(deaths).where(fold_key("location") == F.lit(wanted))
            .select("location", "date", "total_cases", "total_deaths",
                    percent(whole_number("total_deaths"), "total_cases").alias("death_rate"))
            .orderBy("location", "date"))


def daily_case_rate(deaths: DataFrame) -> DataFrame:
    """Per country and day: case_rate = total_cases / population * 100 (not capped)."""
    return (_countries(deaths)
            .select("location", "date", "total_cases", "population",
                    percent("total_cases", "population").alias("case_rate"))
            .orderBy("location", "date"))


def peak_infection(deaths: DataFrame, count_name: str = "total_infection_count",
                   rate_name: str = "percent_population_infected") -> DataFrame:
    """Per (country, population): maximum total_cases and maximum of the daily
    infected share (a maximum of ratios). A changed population is a new group."""
    return (_keyed(_countries(deaths))
            .groupBy(LOC, "population")
            .agg(F.min("location").alias("location"),
                 F.max("total_cases").alias(count_name),
                 F.max(percent("total_cases", "population")).alias(rate_name))
            .select("location", "population", count_name, rate_name)
            .orderBy(F.desc(rate_name)))


def peak_deaths(deaths: DataFrame) -> DataFrame:
    """Per (country, population): numeric maximum of total_deaths and of the dead share."""
    n = whole_number("total_deaths")
    return (_keyed(_countries(deaths))
            .groupBy(LOC, "population")
            .agg(F.min("location").alias("location"),
                 F.max(n).alias("total_death_count"),
                 F.max(percent(n, "population")).alias("percent_population_dead"))
            .select("location", "population", "total_death_count", "percent_population_dead")
            .orderBy(F.desc("total_death_count")))


def _regions(deaths: DataFrame, excluded: tuple[str, ...]) -> DataFrame:
    k = fold_key("location")
    return deaths.where(F.col("continent").isNull() & F.col("location").isNotNull()
                        & ~k.contains("income") & ~k.isin(*excluded))


def regional_peak_deaths(deaths: DataFrame) -> DataFrame:
    """Peak deaths per aggregate region; income bands, European Union and World left
    out, International kept."""
    n = whole_number("total_deaths")
    return (_keyed(_regions(deaths, ("european union", "world")))
            .groupBy(LOC)
            .agg(F.min("location").alias("location"),
                 F.max(n).alias("total_death_count"),
                 F.max(percent(n, "population")).alias("percent_population_dead"))
            .select("location", "total_death_count", "percent_population_dead")
            .orderBy(F.desc("total_death_count")))


def _totals(df: DataFrame) -> list:
    deaths = F.sum(whole_number("new_deaths"))
    cases = F.sum("new_cases")
    return [cases.alias("total_cases"), deaths.alias("total_deaths"),
            percent(deaths, cases).alias("death_rate")]


def global_totals(deaths: DataFrame) -> DataFrame:
    """One row over country rows: summed new cases and deaths and the death rate."""
    return _countries(deaths).agg(*_totals(deaths))


def global_totals_by_date(deaths: DataFrame) -> DataFrame:
    """The world totals per calendar day over country rows."""
    return _countries(deaths).groupBy("date").agg(*_totals(deaths)).orderBy("date")


def _rolling(deaths: DataFrame, vaccinations: DataFrame, doses_type: str) -> DataFrame:
    """Country rows of deaths joined to vaccinations, with the running dose total.

    The joined rows of one location and day number (country rows) x (vaccination
    rows), so that day's share of the total is (country rows) x (summed doses).
    Both factors are aggregated on their own side before any shuffle, the running
    sum is a window over one row per location and day, and the result is joined
    back to the joined rows on (location, day).
    """
    d = _keyed(_countries(deaths)).select(LOC, "date", "continent", "location", "population")
    doses = whole_number("new_vaccinations").cast(doses_type)
    v = _keyed(vaccinations).select(LOC, "date", "new_vaccinations", doses.alias("_doses"))
    day_rows = d.groupBy(LOC, "date").agg(F.count(F.lit(1)).alias("_rows"))
    day_doses = v.groupBy(LOC, "date").agg(F.sum("_doses").alias("_sum"))
    steps = (_by_day(day_rows, day_doses)
             .select(LOC, "date", (F.col("_sum") * F.col("_rows").cast(doses_type)).alias("_step")))
    w = (Window.partitionBy(LOC).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = steps.select(LOC, "date", F.sum("_step").over(w).alias("total_vaccinations"))
    return _by_day(_by_day(d, v), running)


def rolling_vaccination_rate(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country and day: population, new doses, running dose total (rows sharing
    a day share a total) and its share of population. Doses, not people."""
    return _rolling(deaths, vaccinations, "bigint").select(
        "continent", "location", "date", "population", "new_vaccinations",
        "total_vaccinations",
        percent("total_vaccinations", "population").alias("vaccination_rate"))


def rolling_vaccination_frame(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """The six typed columns of the stored running-dose table (measures as double)."""
    return _rolling(deaths, vaccinations, "double").select(
        "continent", "location", "date", "population",
        whole_number("new_vaccinations").cast("double").alias("new_vaccinations"),
        "total_vaccinations")


def rolling_vaccination_table(spark: SparkSession, deaths: DataFrame,
                              vaccinations: DataFrame, path: str) -> DataFrame:
    """Store the running-dose table at ``path`` (replacing any earlier one), then
    read it back and add percent_pop_vaccinated."""
    rolling_vaccination_frame(deaths, vaccinations).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return (stored.withColumn("percent_pop_vaccinated",
                              percent("total_vaccinations", "population"))
            .orderBy("location", "date"))


_ROLLING_VIEW_QUERY = r"""
WITH d AS (SELECT lower(rtrim(location)) AS place, date, continent, location, population
           FROM parquet.`{deaths}` WHERE continent IS NOT NULL),
v AS (SELECT lower(rtrim(location)) AS place, date, new_vaccinations,
             CASE WHEN trim(new_vaccinations) RLIKE r'^-?[0-9]+\z' THEN try_cast(trim(new_vaccinations) AS BIGINT) END AS doses
      FROM parquet.`{vaccinations}`),
steps AS (SELECT /*+ MERGE(day_doses) */ place, date, doses * n AS step
          FROM (SELECT place, date, count(*) AS n FROM d GROUP BY place, date)
          JOIN (SELECT place, date, sum(doses) AS doses FROM v GROUP BY place, date) AS day_doses USING (place, date)),
running AS (SELECT place, date, sum(step) OVER (PARTITION BY place ORDER BY date) AS total_vaccinations FROM steps)
SELECT /*+ MERGE(v, running) */ continent, location, date, population, new_vaccinations, total_vaccinations
FROM d JOIN v USING (place, date) JOIN running USING (place, date)
"""


def rolling_vaccination_view(spark: SparkSession, deaths_path: str, vaccinations_path: str,
                             view_name: str = "rolling_vaccination_view") -> DataFrame:
    """Publish the running dose totals (without a rate) as a temporary view over two stored tables.

    The view stores its query, not rows or a list of files, so each use reads what the tables hold then."""
    query = _ROLLING_VIEW_QUERY.format(deaths=deaths_path, vaccinations=vaccinations_path)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {query}")
    return spark.table(view_name)


def regional_deaths(deaths: DataFrame) -> DataFrame:
    """Summed deaths and death rate per aggregate region, without income bands,
    World, European Union and International."""
    n = F.sum(whole_number("new_deaths"))
    return (_keyed(_regions(deaths, ("european union", "world", "international")))
            .groupBy(LOC)
            .agg(F.min("location").alias("location"), n.alias("total_deaths"),
                 percent(n, F.sum("new_cases")).alias("death_rate"))
            .select("location", "total_deaths", "death_rate")
            .orderBy(F.desc("total_deaths")))


def daily_infection_rate(deaths: DataFrame) -> DataFrame:
    """Per country, population and day: total cases and infection rate."""
    return (_keyed(_countries(deaths))
            .groupBy(LOC, "population", "date")
            .agg(F.min("location").alias("location"),
                 F.max("total_cases").alias("total_cases"),
                 F.max(percent("total_cases", "population")).alias("infection_rate"))
            .select("location", "population", "date", "total_cases", "infection_rate")
            .orderBy(F.desc("infection_rate")))


def vaccination_vs_death(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country (or World) and day: death rate and vaccination rate side by side."""
    j = _joined(deaths, vaccinations)
    keep = F.col("continent").isNotNull() | (F.col(LOC) == F.lit("world"))
    return (j.where(keep)
            .select("location", "date", "total_deaths", "total_cases",
                    percent(whole_number("total_deaths"), "total_cases").alias("death_rate"),
                    "people_vaccinated",
                    percent(whole_number("people_vaccinated"), "population")
                    .alias("vaccination_rate"))
            .orderBy(F.col("location"), whole_number("total_deaths").asc_nulls_first()))


def _peak_ratio(df: DataFrame, group_cols: list[str], out_cols: list[str]) -> DataFrame:
    n = F.max(whole_number("total_deaths"))
    c = F.max("total_cases")
    return (df.groupBy(LOC, *group_cols)
            .agg(F.min("location").alias("location"), n.alias("total_deaths"),
                 c.alias("total_cases"), percent(n, c).alias("death_rate"))
            .select("location", *out_cols, "total_deaths", "total_cases", "death_rate")
            .orderBy(F.desc("death_rate")))


def income_death_rate(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per income band and population, on days present in both tables: peak deaths,
    peak cases and their ratio (a ratio of maxima)."""
    bands = _keyed(deaths).where(F.col(LOC).contains("income"))
    days = _keyed(vaccinations).select(LOC, "date")
    present = _by_day(bands, days, "left_semi")
    return _peak_ratio(present, ["population"], ["population"])


RISK_FACTORS = ["gdp_per_capita", "median_age", "diabetes_prevalence", "male_smokers",
                "female_smokers"]


def risk_factor_death_rate(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country, population and five risk factors (a revised factor splits the
    country): peak deaths, peak cases and their ratio. NULL factors group together."""
    j = _joined(_countries(deaths), vaccinations)
    cols = ["population", *RISK_FACTORS]
    return _peak_ratio(j, cols, cols)


def risk_factor_correlations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per risk factor: countries with both it and a death rate (n), and their Pearson correlation r.

    r is NULL for fewer than two points or when either measure is constant."""
    present = lambda c: F.when(~F.isnan(c), F.col(c))
    points = risk_factor_death_rate(deaths, vaccinations)
    pairs = points.select(present("death_rate").alias("y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("factor"), present(c).alias("x")) for c in RISK_FACTORS])).alias("p"))
    both = F.col("p.x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("p.x")), F.when(both, F.col("y"))
    names = deaths.sparkSession.createDataFrame([(c,) for c in RISK_FACTORS], "factor string")
    found = pairs.groupBy("p.factor").agg(
        F.count(x).alias("n"),
        F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(x, y)))).alias("r"))
    return names.join(found, "factor", "left").select("factor", F.coalesce("n", F.lit(0)).alias("n"), "r")


TEXT_MEASURES = {
    "deaths": ["total_deaths", "new_deaths"],
    "vaccinations": ["total_vaccinations", "people_vaccinated", "new_vaccinations"],
}


def text_measure_errors(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Every stored text count that is present but not a whole number, one row per
    (input row, column)."""
    parts = []
    for table_name, df in (("deaths", deaths), ("vaccinations", vaccinations)):
        cols = TEXT_MEASURES[table_name]
        checks = F.array(*[
            F.when(is_bad_whole_number(c), F.struct(F.lit(c).alias("column_name"),
                                                      F.col(c).alias("value")))
            for c in cols])
        parts.append(
            df.where(F.exists(checks, lambda x: x.isNotNull()))
            .select(F.lit(table_name).alias("table_name"), "location", "date",
                    F.explode(F.array_compact(checks)).alias("bad"))
            .select("table_name", "bad.column_name", "location", "date", "bad.value"))
    return parts[0].unionByName(parts[1])


# Jobs: each takes (spark, folder of the stored tables) and returns the result.

def country_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_rows(Tables(spark, base_dir).deaths)


def core_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_series(Tables(spark, base_dir).deaths)


def daily_death_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_death_rate(Tables(spark, base_dir).deaths)


def daily_case_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_case_rate(Tables(spark, base_dir).deaths)


def peak_infection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_infection(Tables(spark, base_dir).deaths)


def peak_deaths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_deaths(Tables(spark, base_dir).deaths)


def regional_peak_deaths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return regional_peak_deaths(Tables(spark, base_dir).deaths)


def global_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_totals(Tables(spark, base_dir).deaths)


def global_totals_by_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_totals_by_date(Tables(spark, base_dir).deaths)


def rolling_vaccination_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rolling_vaccination_rate(t.deaths, t.vaccinations)


def rolling_vaccination_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rolling_vaccination_table(spark, t.deaths, t.vaccinations, scratch_path(spark, "rolling-vaccinations"))


def rolling_vaccination_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_vaccination_view(spark, table_path(base_dir, "deaths"), table_path(base_dir, "vaccinations"))


def dashboard_global_numbers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_totals(Tables(spark, base_dir).deaths)


def regional_deaths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return regional_deaths(Tables(spark, base_dir).deaths)


def dashboard_infection_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_infection(Tables(spark, base_dir).deaths, "total_cases", "infection_rate")


def daily_infection_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_infection_rate(Tables(spark, base_dir).deaths)


def vaccination_vs_death_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return vaccination_vs_death(t.deaths, t.vaccinations)


def income_death_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return income_death_rate(t.deaths, t.vaccinations)


def risk_factor_death_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return risk_factor_death_rate(t.deaths, t.vaccinations)


def risk_factor_correlations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return risk_factor_correlations(t.deaths, t.vaccinations)


def text_measure_errors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return text_measure_errors(t.deaths, t.vaccinations)
