"""Passengers booked on two flights that are in the air at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import minutes_between
from strata.sources.tables import Tables

# Days in a span of time by which flights are matched. A flight uses the first width that it does not exceed, so
# it lies in at most two spans; the last one takes flights with a wrong year.
SPAN_DAYS = (1, 30, 4_000_000)


def time_conflicts(reservations: DataFrame, flights: DataFrame) -> DataFrame:
    """(passenger_id, first_flight_id, second_flight_id, overlap_minutes) for each pair of flights of a passenger.

    The first flight leaves earlier, or has the smaller id. Flights that do not leave before they arrive are left
    out, and a flight leaving as the other arrives is no conflict. A passenger's flights are matched by spans of time, so
    one with very many bookings is spread over tasks.
    """
    booked = reservations.select("passenger_id", "flight_id").distinct().join(
        flights.where("departure_time < arrival_time").select("flight_id", "departure_time", "arrival_time"), "flight_id")
    flight = F.struct("departure_time", "flight_id", "arrival_time")
    first_day, last_day = F.unix_date(F.to_date("departure_time")), F.unix_date(F.to_date("arrival_time"))

    width = F.lit(SPAN_DAYS[-1])
    for days in reversed(SPAN_DAYS[:-1]):
        width = F.when(last_day - first_day <= days, days).otherwise(width)
    under_way = booked.select("passenger_id", flight.alias("a"), width.alias("width"), F.explode(F.sequence(
        F.floor(first_day / width), F.floor(last_day / width))).alias("span"))
    leaving = booked.select("passenger_id", flight.alias("b"), first_day.alias("day"), F.explode(F.array(
        *map(F.lit, SPAN_DAYS))).alias("width")).withColumn("span", F.floor(F.col("day") / F.col("width"))).drop("day")
    # The second flight leaves in one span of each width, so each pair is found once.
    pairs = under_way.join(leaving, ["passenger_id", "width", "span"]).where("a < b and b.departure_time < a.arrival_time")
    return pairs.select("passenger_id", F.col("a.flight_id").alias("first_flight_id"), F.col("b.flight_id").alias("second_flight_id"),
                        minutes_between("b.departure_time", F.least("a.arrival_time", "b.arrival_time")).alias("overlap_minutes"))


def time_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return time_conflicts(t.reservations, t.flights)


# The same conflicts as a plain self-join.
TIME_CONFLICTS_SQL = """
WITH booked AS (
    SELECT DISTINCT r.passenger_id, f.flight_id, f.departure_time, f.arrival_time
    FROM reservations r JOIN flights f ON f.flight_id = r.flight_id AND f.departure_time < f.arrival_time)
SELECT a.passenger_id, a.flight_id, b.flight_id,
       date_diff('microsecond', b.departure_time, least(a.arrival_time, b.arrival_time)) / 60000000.0::DOUBLE
FROM booked a JOIN booked b ON a.passenger_id = b.passenger_id
     AND (a.departure_time, a.flight_id) < (b.departure_time, b.flight_id) AND b.departure_time < a.arrival_time
"""
