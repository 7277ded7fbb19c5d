"""Reports over the flight store: per flight, per aircraft and per passenger.

Flights join aircraft on both ``aircraft_id`` and ``airline_name`` (exact), so a
flight whose airline does not match its aircraft's is left out of reports.
Bookings are counted per flight by an aggregation first and joined afterwards,
never by a per-row subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import minutes_between
from strata.plans.flight_audits import bookings
from strata.sources import change_lines
from strata.sources.tables import Tables


def _flown(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    return flights.join(aircraft, ["aircraft_id", "airline_name"], "inner")


def flight_report(flights: DataFrame, aircraft: DataFrame, reservations: DataFrame) -> DataFrame:
    """Every flight with matching aircraft: times, duration, model, capacity and seats
    booked (0 when none), by departure time."""
    j = _flown(flights, aircraft).join(bookings(reservations), "flight_id", "left")
    return (j.select("flight_id", "airline_name", "source_airport", "dest_airport",
                     "departure_time", "arrival_time",
                     minutes_between("departure_time", "arrival_time").alias("duration_minutes"),
                     "aircraft_id", "model_name", "seating_capacity",
                     F.coalesce(F.col("n_bookings"), F.lit(0)).cast("bigint").alias("seats_full"))
            .orderBy("departure_time"))


def aircraft_report(flights: DataFrame, aircraft: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per aircraft that flew: flights, flight hours (summed exactly in microseconds,
    divided once) and average seats booked per flight, unbooked flights included."""
    j = _flown(flights, aircraft).join(bookings(reservations), "flight_id", "left")
    micros = F.timestamp_diff("MICROSECOND", F.col("departure_time"), F.col("arrival_time"))
    return (j.groupBy("aircraft_id", "airline_name", "model_name", "seating_capacity")
            .agg(F.count(F.lit(1)).alias("num_flights"),
                 (F.sum(micros).cast("double") / F.lit(3_600_000_000.0)).alias("flight_hours"),
                 F.sum(F.coalesce(F.col("n_bookings"), F.lit(0))).alias("_booked"))
            .select("aircraft_id", "airline_name", "model_name", "num_flights", "flight_hours",
                    (F.col("_booked").cast("double") / F.col("num_flights")).alias("avg_seats_full"),
                    "seating_capacity")
            .orderBy("aircraft_id"))


def itinerary(reservations: DataFrame, flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Each reservation row with its flight and aircraft (repeats kept, no order)."""
    j = reservations.select("passenger_id", "flight_id").join(
        _flown(flights, aircraft), "flight_id", "inner")
    return j.select("passenger_id", "flight_id", "airline_name", "source_airport", "dest_airport",
                    "departure_time", "arrival_time",
                    minutes_between("departure_time", "arrival_time").alias("duration_minutes"),
                    "aircraft_id", "model_name")


def passenger_status(passengers: DataFrame, reservations: DataFrame, flights: DataFrame,
                     aircraft: DataFrame) -> DataFrame:
    """Every passenger id known anywhere: stored name, itinerary size and a status of
    'unknown' (not in passengers), 'no reservations' or 'booked'."""
    ids = (passengers.select("passenger_id")
           .unionByName(reservations.select("passenger_id")).distinct())
    named = passengers.groupBy("passenger_id").agg(F.min("passenger_name").alias("passenger_name"),
                                                   F.lit(True).alias("_known"))
    legs = (reservations.select("passenger_id", "flight_id")
            .join(_flown(flights, aircraft).select("flight_id"), "flight_id")
            .groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n_flights")))
    j = ids.join(named, "passenger_id", "left").join(legs, "passenger_id", "left")
    n = F.coalesce(F.col("n_flights"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_known").isNull(), F.lit("unknown"))
              .when(n == 0, F.lit("no reservations")).otherwise(F.lit("booked")))
    return j.select("passenger_id", "passenger_name", n.alias("n_flights"), status.alias("status"))


def itinerary_of(requested: DataFrame, passengers: DataFrame, reservations: DataFrame, flights: DataFrame,
                 aircraft: DataFrame) -> DataFrame:
    """Itineraries of the passengers whose ids ``requested`` holds in its first column.

    A passenger with flights has a row for each booking, any other one row without a flight. The status is that
    of ``passenger_status``. Only the rows of these passengers and their flights are joined.
    """
    ids = requested.select(F.col(requested.columns[0]).alias("passenger_id")).distinct()
    named = (passengers.join(ids, "passenger_id", "left_semi").groupBy("passenger_id")
             .agg(F.min("passenger_name").alias("passenger_name"), F.lit("no reservations").alias("_status")))
    legs = itinerary(reservations.join(named, "passenger_id", "left_semi"), flights, aircraft)
    found = ids.join(named, "passenger_id", "left").join(legs, "passenger_id", "left")
    status = F.when(F.col("flight_id").isNotNull(), "booked").otherwise(F.coalesce("_status", F.lit("unknown")))
    return found.select("passenger_id", "passenger_name", status.alias("status"), *legs.columns[1:])


# Jobs: each takes (spark, folder of the stored tables) and returns the result.

def flight_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return flight_report(t.flights, t.aircraft, t.reservations)


def aircraft_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return aircraft_report(t.flights, t.aircraft, t.reservations)


def itinerary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return itinerary(t.reservations, t.flights, t.aircraft)


def itinerary_of_daily_passengers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Itineraries of all passengers that the reservation files of daily operation name."""
    t = Tables(spark, base_dir)
    lines = t.daily_change_lines.where(F.col("file_name").endswith("_reservations.csv"))
    named = change_lines.parse(lines).where("n_fields = 4").select(F.get(F.col("fields"), 2).alias("passenger_id"))
    return itinerary_of(named, t.passengers, t.reservations, t.flights, t.aircraft)


def passenger_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return passenger_status(t.passengers, t.reservations, t.flights, t.aircraft)
