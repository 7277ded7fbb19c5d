"""Dry run of loader lines: what they would make of the flight store, and which rules the rows they write would break.

Every readable line takes effect, in file and line order, and no file is rejected. The state that the lines end
with is worked out per key, from the last deletion and what comes after it, without replaying them one by one.
Nothing is written to the stored tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import whole_number
from strata.plans.change_fields import FLIGHT_COLUMNS, KEYED_KINDS, field, flight_fields
from strata.plans.flight_audits import changed_row_violations, store
from strata.plans.flight_changes import all_lines, checked_lines
from strata.session import stored
from strata.sources.tables import Tables

PAIR = ["flight_id", "passenger_id"]
TRIPLE = [*PAIR, "passenger_name"]


def _place() -> Column:
    """Place of a line; ``seq`` holds the name of its file."""
    return F.struct("seq", "line_no")


def _with_new_keys(kind: str, lines: DataFrame, table: DataFrame) -> DataFrame:
    """The table and the first line of every key that it lacks."""
    spec = KEYED_KINDS[kind]
    rows = spec.rows(spec.lines(lines), "seq", "line_no").join(table, spec.key, "left_anti")
    first = rows.groupBy(spec.key).agg(F.min_by(F.struct(*table.columns), _place()).alias("row"))
    return table.unionByName(first.select("row.*"))


def _flights(lines: DataFrame, flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flights after the lines, and the ids of those that lines wrote."""
    lines = flight_fields(lines)
    creates, updates = F.col("action") == "CREATE", F.col("action") == "UPDATE"
    removed = lines.where("action = 'DELETE'").groupBy("flight_id").agg(F.max(_place()).alias("removed"))
    known = flights.join(lines, "flight_id", "left_semi").select("flight_id", F.lit(True).alias("known")).distinct()
    row = F.struct(*FLIGHT_COLUMNS)
    after = (lines.where(creates | updates).join(removed, "flight_id", "left").join(known, "flight_id", "left")
             .where(F.col("removed").isNull() | (_place() > F.col("removed"))))
    ends = after.groupBy("flight_id").agg(
        F.max(F.col("known") & F.col("removed").isNull()).alias("live"),
        F.min(F.when(creates, F.struct(_place().alias("place"), row.alias("row")))).alias("made"),
        F.max(F.when(updates, F.struct(_place().alias("place"), row.alias("row")))).alias("updated"))
    # An update needs a flight: a stored one, or one made before it.
    last = F.when(F.col("live"), F.col("updated.row")).when(
        F.col("updated.place") > F.col("made.place"), F.col("updated.row")).otherwise(F.col("made.row"))
    written = stored(ends.select(last.alias("row")).where("row is not null").select("row.*"), "written-flights")
    gone = removed.select("flight_id").union(written.select("flight_id"))
    return flights.join(gone, "flight_id", "left_anti").unionByName(written), written.select("flight_id")


def _last_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The name that each booking ends with, from its lines in order; it starts without one.

    Only the booking at hand is kept, so one with any number of lines fits."""
    pair, name = None, None
    for batch in batches:
        ended = []
        for flight, passenger, person, action in batch.itertuples(index=False):
            if (flight, passenger) != pair:
                if name is not None:
                    ended.append((*pair, name))
                pair, name = (flight, passenger), None
            if action == "CREATE":
                name = person if name is None else name
            elif person == name:
                name = None
        yield pd.DataFrame(ended, columns=TRIPLE)
    if name is not None:
        yield pd.DataFrame([(*pair, name)], columns=TRIPLE)


def _reservations(lines: DataFrame, reservations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reservations after the lines, and the (flight_id, passenger_id) that gained one at any time."""
    lines = lines.select("seq", "line_no", "action", whole_number(field(1)).alias("flight_id"),
                         field(2).alias("passenger_id"), field(3).alias("passenger_name"))
    cancelled = lines.where("action = 'DELETE'").groupBy(*TRIPLE).agg(F.min(_place()).alias("at"))
    # A stored booking can be made anew once the last name it is stored under is cancelled.
    free = (reservations.join(lines, PAIR, "left_semi").distinct().join(cancelled, TRIPLE, "left").groupBy(*PAIR)
            .agg(F.when(F.count_if(F.col("at").isNull()) == 0, F.max("at")).alias("free"), F.lit(True).alias("known")))
    after = stored(lines.join(free, PAIR, "left").where(F.col("known").isNull() | (_place() > F.col("free")))
                   .select(*TRIPLE, "action", "seq", "line_no"), "open-bookings")
    gained = after.where("action = 'CREATE'").select(*PAIR).distinct()
    made = (after.repartition(*PAIR).sortWithinPartitions(*PAIR, "seq", "line_no").select(*TRIPLE, "action")
            .mapInPandas(_last_names, reservations.select(*TRIPLE).schema))
    return reservations.join(cancelled, TRIPLE, "left_anti").unionByName(made), gained


def preview(db: dict[str, DataFrame], lines: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The store after all lines, the flights written (flight_id), and the bookings gained (flight_id, passenger_id).

    Airport and aircraft lines and CREATE add their row unless its key is there; UPDATE replaces a flight that is
    there; DELETE removes a flight, booked or not, or all reservations equal in all three values. New passengers
    are not registered.
    """
    lines = stored(checked_lines(lines).where("reason is null").withColumnRenamed("file_name", "seq"), "readable-lines")
    of = {kind: lines.where(F.col("kind") == kind) for kind in (*KEYED_KINDS, "flights", "reservations")}
    after = db | {kind: _with_new_keys(kind, of[kind], db[kind]) for kind in KEYED_KINDS}
    after["flights"], written = _flights(of["flights"], db["flights"])
    after["reservations"], gained = _reservations(of["reservations"], db["reservations"])
    return after, written, gained


def preview_violations(db: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """(rule, row_key) of the flights and bookings written by the lines that would break a rule of the store."""
    after, written, gained = preview(db, lines)
    return changed_row_violations(after, written, gained.select("flight_id").distinct(), gained.select("passenger_id").distinct())


def changed_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules that the rows written by all loader files would break, were every line taken."""
    return preview_violations(store(spark, base_dir), all_lines(Tables(spark, base_dir)))
