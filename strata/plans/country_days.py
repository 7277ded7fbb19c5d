"""A daily series without gaps for every country, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import fold_key, whole_number
from strata.sources.tables import Tables

AVERAGED_DAYS = 7


def country_days(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country and calendar day from its first to its last day in either table.

    Totals carry the last known value on, new cases are averaged over the days present in a week, and ``reported``
    says whether deaths has a row for the day. Of several rows for a day the largest value counts.
    """
    key, place, day = ["place", "day"], fold_key("location").alias("place"), F.to_date("date").alias("day")

    def number(name: str):
        return F.max(F.when(~F.isnan(name), F.col(name))).alias(name)

    countries = deaths.where("continent is not null").select("*", place, day)
    cases = countries.groupBy(*key).agg(
        number("total_cases"), number("new_cases"), F.max(whole_number("total_deaths")).alias("total_deaths"),
        F.min("location").alias("location"), F.lit(True).alias("reported"))
    doses = vaccinations.select("*", place, day).groupBy(*key).agg(F.max(whole_number("total_vaccinations")).alias("total_vaccinations"))
    known = cases.unionByName(doses, allowMissingColumns=True)
    # Places without a location have no row in deaths.
    ends = known.groupBy("place").agg(F.min("location").alias("location"), F.sequence(F.min("day"), F.max("day")).alias("days"))
    days = ends.where("location is not null").select("place", "location", F.explode("days").alias("day"))
    rows = days.join(cases.drop("location"), key, "left").join(doses, key, "left")
    so_far = Window.partitionBy("place").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    week = Window.partitionBy("place").orderBy("day").rowsBetween(1 - AVERAGED_DAYS, 0)
    carried = [F.last(name, ignorenulls=True).over(so_far).alias(name) for name in ("total_cases", "total_deaths", "total_vaccinations")]
    return rows.select("location", "day", *carried, F.avg("new_cases").over(week).alias("new_cases_avg"),
                       F.coalesce("reported", F.lit(False)).alias("reported"))


def country_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return country_days(t.deaths, t.vaccinations)


# Each day looks its values up on its own.
COUNTRY_DAYS_SQL = r"""
WITH d AS (
    SELECT lower(rtrim(location, ' ')) AS place, location, date::DATE AS day,
           CASE WHEN total_cases::VARCHAR <> 'nan' THEN total_cases END AS total_cases,
           CASE WHEN new_cases::VARCHAR <> 'nan' THEN new_cases END AS new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths, ' '), '-?[0-9]+') THEN try_cast(trim(total_deaths, ' ') AS BIGINT) END AS total_deaths
    FROM deaths WHERE continent IS NOT NULL),
v AS (
    SELECT lower(rtrim(location, ' ')) AS place, date::DATE AS day,
           CASE WHEN regexp_full_match(trim(total_vaccinations, ' '), '-?[0-9]+')
                THEN try_cast(trim(total_vaccinations, ' ') AS BIGINT) END AS total_vaccinations
    FROM vaccinations),
names AS (SELECT place, min(location) AS location FROM d GROUP BY place),
ends AS (SELECT place, min(day) AS a, max(day) AS b FROM (SELECT place, day FROM d UNION ALL SELECT place, day FROM v) GROUP BY place),
grid AS (SELECT place, location, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM names JOIN ends USING (place)),
daily AS (SELECT place, day, max(total_cases) AS total_cases, max(new_cases) AS new_cases, max(total_deaths) AS total_deaths
          FROM d GROUP BY place, day),
doses AS (SELECT place, day, max(total_vaccinations) AS total_vaccinations FROM v GROUP BY place, day)
SELECT g.location, g.day,
       (SELECT arg_max(x.total_cases, x.day) FROM daily x WHERE x.place = g.place AND x.day <= g.day AND x.total_cases IS NOT NULL),
       (SELECT arg_max(x.total_deaths, x.day) FROM daily x WHERE x.place = g.place AND x.day <= g.day AND x.total_deaths IS NOT NULL),
       (SELECT arg_max(x.total_vaccinations, x.day) FROM doses x
        WHERE x.place = g.place AND x.day <= g.day AND x.total_vaccinations IS NOT NULL),
       (SELECT avg(x.new_cases) FROM daily x WHERE x.place = g.place AND x.day BETWEEN g.day - 6 AND g.day),
       EXISTS (SELECT 1 FROM daily x WHERE x.place = g.place AND x.day = g.day)
FROM grid g
"""
