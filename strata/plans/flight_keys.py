"""Key changes that cascade: a renamed airport code, aircraft id, flight id or
passenger id reaches every row that references it (as ``ON UPDATE CASCADE`` does).

A mapping is a DataFrame (old, new). Mappings are small (one row per renamed key),
and applied with a left join and ``coalesce``: rows that do not reference a renamed key pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.windows import bucketed_row_number, day_bucket
from strata.plans.flight_changes import publish
from strata.session import scratch_path
from strata.sources.tables import Tables

# Parent key -> referencing (table, column) pairs.
REFERENCES = {
    ("airports", "airport_code"): [("flights", "source_airport"), ("flights", "dest_airport")],
    ("aircraft", "aircraft_id"): [("flights", "aircraft_id")],
    ("flights", "flight_id"): [("reservations", "flight_id")],
    ("passengers", "passenger_id"): [("reservations", "passenger_id")],
}


def _rename(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    m = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    out = (df.join(m, df[column] == m["_old"], "left")
           .withColumn(column, F.coalesce(F.col("_new"), F.col(column))))
    return out.drop("_old", "_new")


def cascade_key_update(db: dict[str, DataFrame],
                       mappings: dict[tuple[str, str], DataFrame]) -> dict[str, DataFrame]:
    """Apply each (table, key column) -> mapping to the parent table and to every
    referencing column. Returns the five tables after the change."""
    out = dict(db)
    for (table, key), mapping in mappings.items():
        out[table] = _rename(out[table], key, mapping)
        for child, column in REFERENCES[(table, key)]:
            out[child] = _rename(out[child], column, mapping)
    return out


def normalising_mappings(db: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """Key fixes derived from the stored tables: airport codes that are not upper
    case become their upper-case form, aircraft ids with surrounding spaces become
    trimmed. A fix is left out if its new key exists already or another fix leads to it too."""
    def unambiguous(fixes: DataFrame) -> DataFrame:
        return fixes.groupBy("new").agg(F.min("old").alias("old"), F.count(F.lit(1)).alias("n")).where("n = 1").select("old", "new")

    codes = db["airports"].select("airport_code")
    airport_map = (codes.where(F.col("airport_code") != F.upper("airport_code"))
                   .select(F.col("airport_code").alias("old"),
                           F.upper("airport_code").alias("new"))
                   .join(codes.withColumnRenamed("airport_code", "new"), "new", "left_anti"))
    ids = db["aircraft"].select("aircraft_id")
    aircraft_map = (ids.where(F.col("aircraft_id") != F.trim("aircraft_id"))
                    .select(F.col("aircraft_id").alias("old"), F.trim("aircraft_id").alias("new"))
                    .join(ids.withColumnRenamed("aircraft_id", "new"), "new", "left_anti"))
    return {("airports", "airport_code"): unambiguous(airport_map),
            ("aircraft", "aircraft_id"): unambiguous(aircraft_map)}


def change_summary(db: dict[str, DataFrame],
                   mappings: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows each mapping changes: (table_name, column_name, old_value, new_value, n_rows)."""
    parts = []
    for (table, key), mapping in mappings.items():
        m = mapping.select(F.col("old").cast("string").alias("old_value"),
                           F.col("new").cast("string").alias("new_value"))
        for t, c in [(table, key), *REFERENCES[(table, key)]]:
            refs = db[t].groupBy(F.col(c).cast("string").alias("old_value")).agg(
                F.count(F.lit(1)).alias("n_rows"))
            parts.append(refs.join(m, "old_value").select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "old_value",
                "new_value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_code_fixes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derive the key fixes from the stored tables, publish the changed tables of this run in a folder of its
    own, and return what changed in every table."""
    t = Tables(spark, base_dir)
    db = {n: getattr(t, n) for n in ["airports", "aircraft", "flights", "passengers",
                                     "reservations"]}
    mappings = normalising_mappings(db)
    changed = cascade_key_update(db, mappings)
    publish(spark, {n: changed[n] for n in ("airports", "aircraft", "flights")}, scratch_path(spark, "key-changes"))
    return change_summary(db, mappings)


def renumbered(flights: DataFrame, reservations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flights under new ids 1, 2, 3 ... by departure and old id (kept as old_flight_id), and all
    reservations with old_flight_id and the new flight_id, which is NULL for unknown flights."""
    placed = flights.withColumn("_at", F.struct("departure_time", "flight_id"))
    numbered = (bucketed_row_number(placed, [], "_at", day_bucket("departure_time"), "_new").drop("_at")
                .withColumnsRenamed({"flight_id": "old_flight_id", "_new": "flight_id"}))
    booked = reservations.withColumnRenamed("flight_id", "old_flight_id").join(
        numbered.select("old_flight_id", "flight_id"), "old_flight_id", "left")
    return numbered, booked.select("old_flight_id", "flight_id", "passenger_id", "passenger_name")


def renumber_flights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish renumbered flights with their reservations, and those of unknown flights apart; return all reservations."""
    t = Tables(spark, base_dir)
    flights, booked = renumbered(t.flights, t.reservations)
    path = scratch_path(spark, "renumbered-flights")
    known = F.col("flight_id").isNotNull()
    tables = publish(spark, {"flights": flights, "reservations": booked.where(known),
                             "unknown_flight_reservations": booked.where(~known)}, path)
    return tables["reservations"].unionByName(tables["unknown_flight_reservations"])
