"""Stored running dose totals, brought up to date by deliveries of vaccination rows.

The table consists of slices, one for each delivery. A slice holds every country that its delivery touches, from the
first late or new day on, and hides older rows of the same country and day; earlier days are not written again. A
row in the ledger makes a slice valid, so readers see the table before or after a delivery, never a mixture.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import fold_key, whole_number
from strata.sources.ledger import append, latest

# The slice of each delivery, by the delivery's name, and their order.
LEDGER_SCHEMA = "version int, slices map<string, string>"
SLICE_SCHEMA = ("place string, date timestamp_ntz, step bigint, total_vaccinations bigint, "
                "old_total bigint, is_new boolean, version int")
KEY = ["place", "date"]


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """(place, date, step, total_vaccinations): the stored table, with the doses that each day adds."""
    ledger = latest(spark, f"{path}/ledger", LEDGER_SCHEMA, "version")
    if ledger is None:
        return spark.createDataFrame([], SLICE_SCHEMA).select(*KEY, "step", "total_vaccinations")
    rows = spark.read.schema(SLICE_SCHEMA).parquet(*ledger.slices.values())
    newest = F.max_by(F.struct("step", "total_vaccinations"), "version").alias("row")
    return rows.groupBy(*KEY).agg(newest).select(*KEY, "row.*")


def _slice(table: DataFrame, deaths: DataFrame, delivery: DataFrame) -> DataFrame:
    """Days of the countries in ``delivery`` from its first day on, with their totals before and after it."""
    # Doses count once for each row that deaths has on that day.
    rows = deaths.where("continent is not null").groupBy(fold_key("location").alias("place"), "date").agg(F.count("*").alias("n"))
    doses = delivery.groupBy(fold_key("location").alias("place"), "date").agg(F.sum(whole_number("new_vaccinations")).alias("doses"))
    added = doses.join(rows, KEY).select(*KEY, (F.col("doses") * F.col("n")).alias("step"))
    before = table.join(added.groupBy("place").agg(F.min("date").alias("first")), "place")
    start = before.where("date < first").groupBy("place").agg(F.max_by("total_vaccinations", "date").alias("start"))
    days = (before.where("date >= first").select(*KEY, "step", F.col("total_vaccinations").alias("old_total"), F.lit(True).alias("known"))
            .unionByName(added, allowMissingColumns=True).groupBy(*KEY)
            .agg(F.sum("step").alias("step"), F.max("old_total").alias("old_total"), F.max("known").isNull().alias("is_new")))
    running = F.sum("step").over(Window.partitionBy("place").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("running", running).join(start, "place", "left").select(
        *KEY, "step", F.coalesce(F.col("start") + F.col("running"), "start", "running").alias("total_vaccinations"), "old_total", "is_new")


def deliver(spark: SparkSession, path: str, name: str, delivery: DataFrame, deaths: DataFrame) -> DataFrame:
    """Add the vaccination rows of ``delivery`` to the table at ``path`` and return the totals that it added or changed.

    A delivery is known by its name: bringing it again changes nothing and returns the same changes. Returns
    (location, date, old_total, new_total, is_new); ``deaths`` gives the countries, their days and their spelling.
    """
    ledger = latest(spark, f"{path}/ledger", LEDGER_SCHEMA, "version")
    version, slices = (ledger.version, ledger.slices) if ledger else (0, {})
    if name not in slices:
        slices = slices | {name: f"{path}/slice-{uuid.uuid4().hex}"}
        changed = _slice(read_totals(spark, path), deaths, delivery).withColumn("version", F.lit(version + 1))
        changed.write.parquet(slices[name])
        append(spark, f"{path}/ledger", LEDGER_SCHEMA, version + 1, slices)
    names = deaths.where("continent is not null").groupBy(fold_key("location").alias("place")).agg(F.min("location").alias("location"))
    return (spark.read.schema(SLICE_SCHEMA).parquet(slices[name])
            .where(F.col("is_new") | ~F.col("old_total").eqNullSafe(F.col("total_vaccinations"))).join(names, "place")
            .select("location", "date", "old_total", F.col("total_vaccinations").alias("new_total"), "is_new"))
