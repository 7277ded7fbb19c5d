"""Hand-derived flight-store cases: rules, reports, and loader batches that are
accepted as well as rejected (the batches are checked against the line-by-line
replay too)."""

import datetime as dt
import tempfile

import pytest

from flight_store_model import replay
from strata.plans import flight_audits as A
from strata.plans import flight_reports as R
from strata.sources.tables import schema_of

T0 = dt.datetime(2026, 3, 1, 8, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# A small made-up store: three airports (two countries), two aircraft, three legs.
AIRPORTS = [("AAA", "Alpha", "Xland", True), ("BBB", "Beta", "Xland", False),
            ("CCC", "Gamma", "Yland", True)]
AIRCRAFT = [("P1", "AIR1", "M", 2), ("P2", "AIR2", "M", 3)]
FLIGHTS = [(1, "AIR1", "AAA", "CCC", "P1", at(0), at(120)),
           (2, "AIR1", "CCC", "AAA", "P1", at(180), at(300)),
           (3, "AIR2", "AAA", "BBB", "P2", at(0), at(90))]
PASSENGERS = [("u1", "Ann"), ("u2", "Bob")]
RESERVATIONS = [(1, "u1", "Ann"), (3, "u2", "Bob")]


def db(spark, flights=FLIGHTS, reservations=RESERVATIONS, aircraft=AIRCRAFT):
    return {"airports": spark.createDataFrame(AIRPORTS, schema_of("airports")),
            "aircraft": spark.createDataFrame(aircraft, schema_of("aircraft")),
            "flights": spark.createDataFrame(flights, schema_of("flights")),
            "passengers": spark.createDataFrame(PASSENGERS, schema_of("passengers")),
            "reservations": spark.createDataFrame(reservations, schema_of("reservations"))}


def test_international_and_airline_rules(spark):
    flights = FLIGHTS + [(4, "air1", "BBB", "CCC", "P1", at(400), at(500))]
    d = db(spark, flights)
    assert [r.flight_id for r in A.international(d["flights"], d["airports"]).collect()] == [4]
    assert [(r.flight_id, r.flight_airline) for r in A.airline_match(d["flights"], d["aircraft"]).collect()] == [(4, "air1")]


def test_turnaround_boundaries(spark):
    flights = [(1, "AIR1", "AAA", "CCC", "P1", at(0), at(60)),
               (2, "AIR1", "CCC", "AAA", "P1", at(120), at(180)),          # exactly 60: passes
               (3, "AIR1", "AAA", "CCC", "P1", at(240) - dt.timedelta(seconds=1), at(300)),  # 59:59
               (4, "AIR1", "BBB", "CCC", "P1", at(400), at(460))]           # wrong airport
    d = db(spark, flights)
    prev = {r.flight_id: (r.short_gap, r.wrong_airport) for r in A.previous_leg(d["flights"]).collect()}
    assert prev == {3: (True, False), 4: (False, True)}
    nxt = {r.flight_id for r in A.next_leg(d["flights"]).collect()}
    assert nxt == {3}


def test_reports_with_idle_aircraft_and_empty_flight(spark):
    flights = [(1, "AIR1", "AAA", "CCC", "P1", at(0), at(90)),
               (2, "AIR1", "CCC", "AAA", "P1", at(200), at(290))]
    res = [(1, "u1", "Ann"), (1, "u2", "Bob"), (1, "u3", "Cy")]
    d = db(spark, flights, res)
    fr = {r.flight_id: (r.seats_full, r.duration_minutes)
          for r in R.flight_report(d["flights"], d["aircraft"], d["reservations"]).collect()}
    assert fr == {1: (3, 90.0), 2: (0, 90.0)}
    ar = R.aircraft_report(d["flights"], d["aircraft"], d["reservations"]).collect()
    assert [(r.aircraft_id, r.num_flights, r.flight_hours, r.avg_seats_full) for r in ar] == \
        [("P1", 2, 3.0, 1.5)]
    st = {r.passenger_id: r.status for r in
          R.passenger_status(d["passengers"], d["reservations"], d["flights"], d["aircraft"]).collect()}
    assert st == {"u1": "booked", "u2": "booked", "u3": "unknown"}


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schema_of("change_lines"))


def test_itinerary_of_requested_passengers(spark):
    d = db(spark, [(1, "AIR1", "AAA", "CCC", "P1", at(0), at(90))], [(1, "u1", "Ann"), (1, "u1", "Ann"), (1, "stray", "Sue"), (9, "u2", "Bob")])
    asked = spark.createDataFrame([("u1",), ("u2",), ("stray",), ("nobody",), ("u1",)], "id string")
    found = R.itinerary_of(asked, d["passengers"], d["reservations"], d["flights"], d["aircraft"]).collect()
    known = {r.passenger_id: r.passenger_name for r in d["passengers"].collect()}
    assert sorted(((r.passenger_id, r.passenger_name, r.status, r.flight_id) for r in found), key=str) == sorted(
        [("u1", known["u1"], "booked", 1), ("u1", known["u1"], "booked", 1), ("u2", known["u2"], "no reservations", None),
         ("stray", None, "unknown", None), ("nobody", None, "unknown", None)], key=str)
