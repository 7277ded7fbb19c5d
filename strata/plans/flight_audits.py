"""Audits of the flight store: airports, aircraft, flights, passengers, reservations.

The tables were exported without their constraints, so every declared rule is
checked here as a set-based query returning violation rows (empty means valid).
Matching of codes, ids and names is exact. Airports is small, so Spark
broadcasts it by its size; the larger joins (flights to reservations,
reservations to passengers) are shuffle joins that adaptive execution can split
when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import minutes_between, whole_number
from strata.operators.integrity import (duplicate_keys, key_text, length_checks,
                                        missing_references, null_counts, row_checks)
from strata.operators.windows import day_bucket, neighbours
from strata.sources import change_lines
from strata.sources.tables import Tables

FLIGHT_STORE = ["airports", "aircraft", "flights", "passengers", "reservations"]

PRIMARY_KEYS = {
    "airports": ["airport_code"],
    "aircraft": ["aircraft_id"],
    "flights": ["flight_id"],
    "passengers": ["passenger_id"],
    "reservations": ["flight_id", "passenger_id"],
}

ROW_KEYS = {
    "airports": ["airport_code"],
    "aircraft": ["aircraft_id"],
    "flights": ["flight_id"],
    "passengers": ["passenger_id"],
    "reservations": ["flight_id", "passenger_id"],
}

# Declared maximum text lengths, in characters.
TEXT_LIMITS = {
    "airports": {"airport_code": 3, "airport_name": 255, "airport_country": 255},
    "aircraft": {"aircraft_id": 64, "airline_name": 255, "model_name": 255},
    "flights": {"airline_name": 255, "source_airport": 3, "dest_airport": 3, "aircraft_id": 64},
    "passengers": {"passenger_id": 1000, "passenger_name": 255},
    "reservations": {"passenger_id": 1000, "passenger_name": 255},
}

MIN_TURNAROUND_MINUTES = 60.0


def row_key(table: str):
    return key_text(*ROW_KEYS[table])


def declared_checks() -> dict[str, dict]:
    """The eleven declared row checks, per table: rule name to the test that must hold."""
    c = F.col
    return {
        "airports": {
            "code_length": F.length(c("airport_code")) == 3,
            "code_upper": c("airport_code") == F.upper(c("airport_code")),
            "name_nonempty": F.length(c("airport_name")) > 0,
            "country_nonempty": F.length(c("airport_country")) > 0,
        },
        "aircraft": {
            "id_nonempty": F.length(c("aircraft_id")) > 0,
            "airline_nonempty": F.length(c("airline_name")) > 0,
            "model_nonempty": F.length(c("model_name")) > 0,
            "capacity_nonnegative": c("seating_capacity") >= 0,
        },
        "flights": {
            "distinct_airports": c("source_airport") != c("dest_airport"),
            "departure_before_arrival": c("departure_time") < c("arrival_time"),
        },
        "passengers": {
            "name_nonempty": F.length(c("passenger_name")) > 0,
        },
    }


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null(db: dict[str, DataFrame]) -> DataFrame:
    return _union([null_counts(db[t], t) for t in FLIGHT_STORE])


def unique_keys(db: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(db[t], t, PRIMARY_KEYS[t]) for t in FLIGHT_STORE])


def checks(db: dict[str, DataFrame]) -> DataFrame:
    rules = declared_checks()
    return _union([row_checks(db[t], t, row_key(t), rules[t]) for t in rules])


def text_lengths(db: dict[str, DataFrame]) -> DataFrame:
    return _union([length_checks(db[t], t, row_key(t), TEXT_LIMITS[t]) for t in FLIGHT_STORE])


def foreign_keys(db: dict[str, DataFrame]) -> DataFrame:
    f, r = db["flights"], db["reservations"]
    return _union([
        missing_references(f, "flights", row_key("flights"), "source_airport",
                           db["airports"], "airport_code", "source_airport"),
        missing_references(f, "flights", row_key("flights"), "dest_airport",
                           db["airports"], "airport_code", "dest_airport"),
        missing_references(f, "flights", row_key("flights"), "aircraft_id",
                           db["aircraft"], "aircraft_id", "aircraft"),
        missing_references(r, "reservations", row_key("reservations"), "flight_id",
                           f, "flight_id", "flight"),
        missing_references(r, "reservations", row_key("reservations"), "passenger_id",
                           db["passengers"], "passenger_id", "passenger"),
    ])


def international(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights between two countries where either airport is not international."""
    a = airports.select("airport_code", "airport_country", "international")
    src = a.select(F.col("airport_code").alias("source_airport"),
                   F.col("airport_country").alias("source_country"),
                   F.col("international").alias("_src_intl"))
    dst = a.select(F.col("airport_code").alias("dest_airport"),
                   F.col("airport_country").alias("dest_country"),
                   F.col("international").alias("_dst_intl"))
    j = (flights.select("flight_id", "source_airport", "dest_airport")
         .join(src, "source_airport").join(dst, "dest_airport"))
    bad = (F.col("source_country") != F.col("dest_country")) & \
          ~(F.col("_src_intl") & F.col("_dst_intl"))
    return j.where(bad).select("flight_id", "source_airport", "dest_airport",
                               "source_country", "dest_country")


def airline_match(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights whose airline differs (exactly) from their aircraft's airline."""
    a = aircraft.select("aircraft_id", F.col("airline_name").alias("aircraft_airline"))
    return (flights.select("flight_id", "aircraft_id", F.col("airline_name").alias("flight_airline"))
            .join(a, "aircraft_id")
            .where(F.col("flight_airline") != F.col("aircraft_airline"))
            .select("flight_id", "aircraft_id", "flight_airline", "aircraft_airline"))


def bookings(reservations: DataFrame) -> DataFrame:
    """(flight_id, n_bookings): reservation rows per flight id, repeats counted."""
    return reservations.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n_bookings"))


def _capacity(flights: DataFrame, aircraft: DataFrame, reservations: DataFrame,
              booked_only: bool) -> DataFrame:
    fa = (flights.select("flight_id", "aircraft_id")
          .join(aircraft.select("aircraft_id", "seating_capacity"), "aircraft_id"))
    j = fa.join(bookings(reservations), "flight_id", "inner" if booked_only else "left")
    return (j.select("flight_id", "aircraft_id",
                     F.coalesce(F.col("n_bookings"), F.lit(0)).cast("bigint").alias("booked"),
                     "seating_capacity")
            .where(F.col("booked") > F.col("seating_capacity")))


def flight_capacity(flights: DataFrame, aircraft: DataFrame, reservations: DataFrame) -> DataFrame:
    """Flights (with a known aircraft) booked beyond its seating capacity; a negative
    capacity fails even without bookings."""
    return _capacity(flights, aircraft, reservations, booked_only=False)


def reservation_capacity(flights: DataFrame, aircraft: DataFrame,
                         reservations: DataFrame) -> DataFrame:
    """Booked flights (known flight and aircraft) whose reservations exceed capacity."""
    return _capacity(flights, aircraft, reservations, booked_only=True)


def _only(rows: DataFrame, changed: DataFrame | None, key: str = "flight_id") -> DataFrame:
    """The rows whose key ``changed`` holds; all of them without ``changed``."""
    return rows if changed is None else rows.join(changed.select(key), key, "left_semi")


def leg_neighbours(flights: DataFrame, changed: DataFrame | None = None) -> DataFrame:
    """Each flight with the previous and next leg of its aircraft, legs ordered by
    arrival time then flight id. Keys are split by arrival day so a busy aircraft
    does not put all its legs in one task.

    With ``changed`` (flight_id) only those flights are returned, and only the days they arrive on are sorted."""
    carry = ["flight_id", "source_airport", "dest_airport", "departure_time", "arrival_time"]
    legs = flights.select("aircraft_id", *carry)
    focus = None if changed is None else _only(legs, changed)
    return _only(neighbours(legs, ["aircraft_id"], ["arrival_time", "flight_id"], day_bucket("arrival_time"), carry, focus=focus),
                 changed)


def leg_neighbours_report(flights: DataFrame) -> DataFrame:
    n = leg_neighbours(flights)
    return n.select(
        "flight_id", "aircraft_id", "prev_flight_id", "prev_dest_airport", "prev_arrival_time",
        "next_flight_id", "next_source_airport", "next_departure_time", "next_arrival_time",
        minutes_between("prev_arrival_time", "departure_time").alias("gap_before_minutes"),
        minutes_between("arrival_time", "next_departure_time").alias("gap_after_minutes"))


def _previous_leg_rules(min_gap: float) -> tuple[Column, Column, Column]:
    """Minutes since the previous arrival, whether they are too few, and whether the airports differ."""
    gap = minutes_between("prev_arrival_time", "departure_time")
    return gap, gap < min_gap, F.col("source_airport") != F.col("prev_dest_airport")


def _next_leg_rules(min_gap: float, next_time: str) -> tuple[Column, Column, Column]:
    """The same for the next leg, up to its ``next_time``."""
    gap = minutes_between("arrival_time", f"next_{next_time}")
    return gap, gap < min_gap, F.col("next_source_airport") != F.col("dest_airport")


def previous_leg(flights: DataFrame, min_gap: float = MIN_TURNAROUND_MINUTES, changed: DataFrame | None = None) -> DataFrame:
    """Flights (of ``changed``, if given) leaving under ``min_gap`` minutes after, or from elsewhere than, the
    aircraft's previous arrival. The first leg is exempt."""
    gap, short, wrong = _previous_leg_rules(min_gap)
    return (leg_neighbours(flights, changed).where(F.col("prev_flight_id").isNotNull())
            .select("flight_id", "aircraft_id", "prev_flight_id", gap.alias("gap_minutes"),
                    short.alias("short_gap"), wrong.alias("wrong_airport"))
            .where(F.col("short_gap") | F.col("wrong_airport")))


def next_leg(flights: DataFrame, min_gap: float = MIN_TURNAROUND_MINUTES,
             next_time: str = "arrival_time", changed: DataFrame | None = None) -> DataFrame:
    """Flights (of ``changed``, if given) whose aircraft's next leg starts elsewhere, or whose next leg's
    ``next_time`` (arrival by default, as the rule is stated) is under ``min_gap``
    minutes after this arrival. The last leg is exempt."""
    gap, short, wrong = _next_leg_rules(min_gap, next_time)
    return (leg_neighbours(flights, changed).where(F.col("next_flight_id").isNotNull())
            .select("flight_id", "aircraft_id", "next_flight_id", gap.alias("gap_minutes"),
                    short.alias("short_gap"), wrong.alias("wrong_airport"))
            .where(F.col("short_gap") | F.col("wrong_airport")))


def passenger_name_counts(reservations: DataFrame) -> DataFrame:
    """Distinct names (exact) and reservation rows per passenger id."""
    return reservations.groupBy("passenger_id").agg(
        F.count_distinct("passenger_name").alias("n_names"),
        F.count(F.lit(1)).alias("n_reservations"))


def passenger_name(reservations: DataFrame) -> DataFrame:
    """Passenger ids booked under more than one distinct name."""
    return (reservations.groupBy("passenger_id")
            .agg(F.count_distinct("passenger_name").alias("n_names"))
            .where(F.col("n_names") > 1))


def changed_row_violations(db: dict[str, DataFrame], flights: DataFrame, booked: DataFrame,
                           passengers: DataFrame) -> DataFrame:
    """(rule, row_key) of the seven rules between rows, for changed rows only.

    ``flights`` (flight_id) were added or updated; ``booked`` (flight_id) and ``passengers`` (passenger_id)
    gained a reservation. The result is that of the whole audits for these rows, but reservations are
    counted and legs sorted only where a change can matter.
    """
    written, seats = _only(db["flights"], flights), db["reservations"]
    # Both leg rules read the same neighbours, so flights are summed up by aircraft and day once.
    _, *before = _previous_leg_rules(MIN_TURNAROUND_MINUTES)
    _, *after = _next_leg_rules(MIN_TURNAROUND_MINUTES, "arrival_time")
    legs = leg_neighbours(db["flights"], flights).select(F.explode(F.array_compact(F.array(*[
        F.when(F.col(f"{side}_flight_id").isNotNull() & (short | wrong), F.lit(rule))
        for side, (short, wrong), rule in (("prev", before, "audit_previous_leg"), ("next", after, "audit_next_leg"))]))).alias("rule"),
        F.col("flight_id").cast("string").alias("row_key"))
    found = {
        "audit_international": international(written, db["airports"]),
        "audit_airline_match": airline_match(written, db["aircraft"]),
        "audit_flight_capacity": flight_capacity(written, db["aircraft"], _only(seats, flights)),
        "audit_reservation_capacity": reservation_capacity(_only(db["flights"], booked), db["aircraft"], _only(seats, booked)),
        "audit_passenger_name": passenger_name(_only(seats, passengers, "passenger_id")),
    }
    return _union([legs, *(rows.select(F.lit(rule).alias("rule"), F.col(rows.columns[0]).cast("string").alias("row_key"))
                           for rule, rows in found.items())]).distinct()


def flight_deletions(lines: DataFrame) -> DataFrame:
    """DELETE lines of flight files: (file_name, line_no, flight_id)."""
    p = change_lines.parse(lines)
    fid = whole_number(F.get(F.col("fields"), 1))
    return (p.where((F.col("kind") == "flights") & F.col("file_name").endswith("_flights.csv")
                    & (F.col("n_fields") == 2) & (F.col("action") == "DELETE") & fid.isNotNull())
            .select("file_name", "line_no", fid.alias("flight_id")))


def delete_restrict(lines: DataFrame, reservations: DataFrame) -> DataFrame:
    """Flight deletions in change files that would remove a flight still referenced
    by stored reservations, with the number of those reservations."""
    return (flight_deletions(lines)
            .join(bookings(reservations).withColumnRenamed("n_bookings", "n_reservations"),
                  "flight_id")
            .select("file_name", "line_no", "flight_id", "n_reservations"))


def _rule_counts(df: DataFrame, counts: dict[tuple[str, str], Column]) -> DataFrame:
    """(rule, table_name, n_violations) of several rules, counted in one pass over ``df``."""
    wide = df.agg(*[F.coalesce(n, F.lit(0)).cast("bigint").alias(f"n{i}") for i, n in enumerate(counts.values())])
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col(f"n{i}").alias("n_violations"))
            for i, (rule, table) in enumerate(counts)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _row_rules(df: DataFrame, table: str) -> DataFrame:
    """Violations of the rules that need one row alone."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    return _rule_counts(df, {("not_null", table): nulls}
                        | {(rule, table): F.count_if(~test) for rule, test in declared_checks().get(table, {}).items()}
                        | {(f"max_length_{c}", table): F.count_if(F.length(c) > n) for c, n in TEXT_LIMITS[table].items()})


def _flight_references(flights: DataFrame, airports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights whose airports or aircraft are not stored, by reference."""
    parents = {"source_airport": (airports, "airport_code", "source_airport"),
               "dest_airport": (airports, "airport_code", "dest_airport"),
               "aircraft_id": (aircraft, "aircraft_id", "aircraft")}
    joined, counts = flights.select(*parents), {}
    for column, (parent, key, name) in parents.items():
        known = parent.select(F.col(key).alias(column)).distinct().withColumn(f"_{name}", F.lit(True))
        joined = joined.join(known, column, "left")
        counts[f"foreign_key_{name}", "flights"] = F.count_if(F.col(column).isNotNull() & F.col(f"_{name}").isNull())
    return _rule_counts(joined, counts)


def store_summary(db: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared constraint and rule, counted per rule and table (0 included).

    ``unique_key`` counts key values held by several rows, ``passenger_name`` passenger ids, all other
    rules rows. Rules that read the same rows share a pass, and reservations are first
    summed up by flight and by passenger.
    """
    f, a, r = db["flights"], db["aircraft"], db["reservations"]
    n_rows, booked = F.count(F.lit(1)), F.col("n_bookings")
    per_flight, per_passenger = bookings(r), passenger_name_counts(r)
    seats = (f.select("flight_id", "aircraft_id").join(a.select("aircraft_id", "seating_capacity"), "aircraft_id")
             .join(per_flight, "flight_id", "left"))
    known = db["passengers"].select("passenger_id").distinct().withColumn("_known", F.lit(True))
    legs = leg_neighbours(f)
    before, after = _previous_leg_rules(MIN_TURNAROUND_MINUTES), _next_leg_rules(MIN_TURNAROUND_MINUTES, "arrival_time")
    return _union([
        *[_row_rules(db[t], t) for t in FLIGHT_STORE],
        *[_rule_counts(duplicate_keys(db[t], t, PRIMARY_KEYS[t]), {("unique_key", t): n_rows}) for t in FLIGHT_STORE],
        _flight_references(f, db["airports"], a),
        _rule_counts(per_flight.where("flight_id is not null").join(f, "flight_id", "left_anti"),
                     {("foreign_key_flight", "reservations"): F.sum("n_bookings")}),
        _rule_counts(per_passenger.join(known, "passenger_id", "left"), {
            ("foreign_key_passenger", "reservations"): F.sum(F.when(
                F.col("passenger_id").isNotNull() & F.col("_known").isNull(), F.col("n_reservations"))),
            ("passenger_name", "reservations"): F.count_if(F.col("n_names") > 1)}),
        _rule_counts(international(f, db["airports"]), {("international", "flights"): n_rows}),
        _rule_counts(airline_match(f, a), {("airline_match", "flights"): n_rows}),
        _rule_counts(seats, {
            ("flight_capacity", "flights"): F.count_if(F.coalesce(booked, F.lit(0)) > F.col("seating_capacity")),
            ("reservation_capacity", "reservations"): F.count_if(booked > F.col("seating_capacity"))}),
        _rule_counts(legs, {("previous_leg", "flights"): F.count_if(before[1] | before[2]),
                            ("next_leg", "flights"): F.count_if(after[1] | after[2])}),
    ])


def store(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {name: getattr(t, name) for name in FLIGHT_STORE}


# Jobs: each takes (spark, folder of the stored tables) and returns the result.

def not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return not_null(store(spark, base_dir))


def unique_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_keys(store(spark, base_dir))


def checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks(store(spark, base_dir))


def text_lengths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_lengths(store(spark, base_dir))


def foreign_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return foreign_keys(store(spark, base_dir))


def international_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return international(t.flights, t.airports)


def airline_match_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return airline_match(t.flights, t.aircraft)


def flight_capacity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return flight_capacity(t.flights, t.aircraft, t.reservations)


def reservation_capacity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reservation_capacity(t.flights, t.aircraft, t.reservations)


def previous_leg_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return previous_leg(Tables(spark, base_dir).flights)


def next_leg_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_leg(Tables(spark, base_dir).flights)


def passenger_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return passenger_name(Tables(spark, base_dir).reservations)


def passenger_name_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return passenger_name_counts(Tables(spark, base_dir).reservations)


def delete_restrict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delete_restrict(t.change_lines, t.reservations)


def leg_neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_neighbours_report(Tables(spark, base_dir).flights)


def bookings_per_flight_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bookings(Tables(spark, base_dir).reservations)


def store_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_summary(store(spark, base_dir))
