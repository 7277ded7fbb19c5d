"""A fresh flight store filled from exported tables, in which every declared rule holds.

Exports carry no constraints, so each row is judged before it is loaded. Tables load in the order
of their references, and a reference counts only if the row it names was loaded itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.flight_audits import FLIGHT_STORE, TEXT_LIMITS, declared_checks, row_key
from strata.session import scratch_path
from strata.sources.files import create_empty_tables
from strata.sources.tables import Tables, read_table, table_path

QUARANTINE_SCHEMA = "table_name string, row_key string, reason string"


def _bad_value(table: str, columns: list[str]) -> Column:
    """A missing value, a failed check or a text that is too long."""
    tests = [F.col(c).isNull() for c in columns]
    tests += [~F.coalesce(test, F.lit(True)) for test in declared_checks().get(table, {}).values()]
    tests += [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in TEXT_LIMITS[table].items()]
    return reduce(lambda a, b: a | b, tests)


def judged_flights(flights: DataFrame, airports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """The flights with ``reason``, which is NULL for those that may be loaded."""
    def airport(side: str) -> DataFrame:
        return airports.groupBy(F.col("airport_code").alias(f"{side}_airport")).agg(
            F.min(F.struct("airport_country", "international")).alias(side))

    owners = aircraft.groupBy("aircraft_id").agg(F.min("airline_name").alias("owner"))
    known = F.col("source").isNotNull() & F.col("dest").isNotNull() & F.col("owner").isNotNull()
    abroad = F.col("source.airport_country") != F.col("dest.airport_country")
    broken = (F.col("airline_name") != F.col("owner")) | (
        abroad & ~(F.col("source.international") & F.col("dest.international")))
    return (flights.join(airport("source"), "source_airport", "left").join(airport("dest"), "dest_airport", "left")
            .join(owners, "aircraft_id", "left")
            .select(*flights.columns, F.when(_bad_value("flights", flights.columns), "value")
                    .when(~known, "reference").when(broken, "rule").alias("reason")))


def judged_reservations(reservations: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """The reservations with ``reason``; repeated bookings are not told apart yet."""
    flown = flights.select("flight_id").distinct().withColumn("has_flight", F.lit(True))
    named = passengers.select("passenger_id").distinct().withColumn("has_passenger", F.lit(True))
    return (reservations.join(flown, "flight_id", "left").join(named, "passenger_id", "left")
            .select(*reservations.columns, F.when(_bad_value("reservations", reservations.columns), "value")
                    .when(F.col("has_flight").isNull() | F.col("has_passenger").isNull(), "reference")
                    .alias("reason")))


def build_store(exports: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Fill new tables below ``store_dir`` and return the rows left out, which are stored there too.

    One row (table_name, row_key, reason) for each row left out. The reason is the first that applies:
    ``value``, ``reference``, ``rule`` (the airline is not the aircraft's, or a flight abroad uses an
    airport that is not international) or ``repeated`` (of equal bookings the one with the smallest
    passenger name stays). Capacities and connecting legs are not checked.
    """
    spark = exports["flights"].sparkSession
    create_empty_tables(spark, store_dir, FLIGHT_STORE)
    quarantine = f"{store_dir}/quarantine"
    spark.createDataFrame([], QUARANTINE_SCHEMA).write.parquet(quarantine)

    def set_aside(table: str, rows: DataFrame, reason: str | Column) -> None:
        rows.select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"),
                    (F.lit(reason) if isinstance(reason, str) else reason).alias("reason")
                    ).write.mode("append").parquet(quarantine)

    def load(table: str, judged: DataFrame) -> DataFrame:
        # Stored, so that its joins run once for the rows that pass and those that do not.
        judged.write.parquet(f"{store_dir}/judged/{table}")
        judged = spark.read.parquet(f"{store_dir}/judged/{table}")
        set_aside(table, judged.where("reason is not null"), F.col("reason"))
        passed = judged.where("reason is null").drop("reason")
        if table == "reservations":
            booking = ["flight_id", "passenger_id"]
            single = passed.groupBy(*booking).agg(F.min("passenger_name").alias("passenger_name"))
            set_aside(table, passed.select(booking).exceptAll(single.select(booking)), "repeated")
            passed = single
        passed.write.mode("append").parquet(table_path(store_dir, table))
        return read_table(spark, store_dir, table)

    loaded = {}
    for table in ("airports", "aircraft", "passengers"):
        rows = exports[table]
        loaded[table] = load(table, rows.withColumn("reason", F.when(_bad_value(table, rows.columns), "value")))
    loaded["flights"] = load("flights", judged_flights(exports["flights"], loaded["airports"], loaded["aircraft"]))
    load("reservations", judged_reservations(exports["reservations"], loaded["flights"], loaded["passengers"]))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)


def build_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill a new store below the shared folder from the exported tables; returns the rows left out."""
    tables = Tables(spark, base_dir)
    return build_store({name: getattr(tables, name) for name in FLIGHT_STORE}, scratch_path(spark, "flight-store"))
