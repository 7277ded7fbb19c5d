"""The dry run of loader lines against a replay line by line. All rows are made up for the test."""

import datetime as dt
import random

import pytest

from strata.plans import change_preview, flight_audits
from strata.sources.tables import SCHEMAS

FILES = ["01_flights.csv", "02_reservations.csv", "03_flights.csv", "03_reservations.csv", "04_aircraft.csv", "05_airports.csv"]


def at(hour):
    return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hour)


def made_up_store(rng):
    airports = [("AAA", "A", "X", True), ("BBB", "B", "X", False), ("CCC", "C", "Y", True)]
    aircraft = [("p1", "Air", "M", 2), ("p2", "Sky", "M", 1)]
    flights = [(i, rng.choice(["Air", "Sky"]), rng.choice("ABC") * 3, rng.choice("ABC") * 3, rng.choice(["p1", "p2"]), at(h), at(h + 2))
               for i, h in ((i, rng.randrange(60)) for i in range(1, 9))]
    # Repeated bookings, some of them under two names.
    booked = [(rng.randrange(1, 9), f"t{rng.randrange(3)}", rng.choice(["Ann", "Bo"])) for _ in range(12)]
    return {"airports": airports, "aircraft": aircraft, "flights": flights, "passengers": [("t0", "Ann")], "reservations": booked}


def made_up_lines(rng):
    out = []
    for name in FILES:
        for line_no in range(1, 30):
            flight, hour = rng.randrange(1, 13), rng.randrange(60)
            if name.endswith("_flights.csv"):
                action = rng.choice(["CREATE", "UPDATE", "DELETE"])
                line = f"{action},{flight}" if action == "DELETE" else ",".join(
                    [action, str(flight), rng.choice(["Air", "Sky"]), rng.choice("ABCD") * 3, rng.choice("ABCD") * 3,
                     str(at(hour)), str(at(hour + 2)), rng.choice(["p1", "p2", "p3"])])
            elif name.endswith("_reservations.csv"):
                line = f"{rng.choice(['CREATE', 'DELETE'])},{flight},t{rng.randrange(4)},{rng.choice(['Ann', 'Bo', 'Cy'])}"
            elif name.endswith("_aircraft.csv"):
                line = f"p{rng.randrange(1, 5)},{rng.choice(['Air', 'Sky'])},M,{rng.randrange(3)}"
            else:
                line = f"{rng.choice('ABCDE') * 3},N,{rng.choice('XY')},{rng.choice(['true', 'false'])}"
            out.append((name, line_no, rng.choice([line] * 12 + ["", "CREATE,x", "no record"])))
    return out


def replay(store, lines):
    airports, aircraft = ({row[0]: row for row in store[name]} for name in ("airports", "aircraft"))
    flights, booked = {row[0]: row for row in store["flights"]}, list(store["reservations"])
    written, gained = set(), set()
    for name, _, line in sorted(lines):
        f = line.split(",")
        if len(f) < 2 or f[1] == "x":
            continue
        if name.endswith("_airports.csv"):
            airports.setdefault(f[0], (*f[:3], f[3] == "true"))
        elif name.endswith("_aircraft.csv"):
            aircraft.setdefault(f[0], (*f[:3], int(f[3])))
        elif name.endswith("_flights.csv"):
            key = int(f[1])
            if f[0] == "DELETE":
                flights.pop(key, None)
            elif (f[0] == "UPDATE") == (key in flights):
                flights[key] = (key, f[2], f[3], f[4], f[7], dt.datetime.fromisoformat(f[5]), dt.datetime.fromisoformat(f[6]))
                written.add(key)
        else:
            row = (int(f[1]), f[2], f[3])
            if f[0] == "DELETE":
                booked = [other for other in booked if other != row]
            elif not any(other[:2] == row[:2] for other in booked):
                booked.append(row)
                gained.add(row[:2])
    return {"airports": list(airports.values()), "aircraft": list(aircraft.values()), "flights": list(flights.values()),
            "reservations": booked}, written & set(flights), gained


def frames(spark, store):
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in store.items()}


def whole_audits(db):
    """Violations of the seven rules over all rows."""
    f, a, r = db["flights"], db["aircraft"], db["reservations"]
    found = {"audit_international": flight_audits.international(f, db["airports"]), "audit_airline_match": flight_audits.airline_match(f, a),
             "audit_flight_capacity": flight_audits.flight_capacity(f, a, r), "audit_previous_leg": flight_audits.previous_leg(f),
             "audit_next_leg": flight_audits.next_leg(f), "audit_reservation_capacity": flight_audits.reservation_capacity(f, a, r),
             "audit_passenger_name": flight_audits.passenger_name(r)}
    return {(rule, str(row[0])) for rule, rows in found.items() for row in rows.collect()}


def limited(violations, written, gained):
    keys = {"audit_reservation_capacity": {str(flight) for flight, _ in gained}, "audit_passenger_name": {p for _, p in gained}}
    return {(rule, key) for rule, key in violations if key in keys.get(rule, {str(flight) for flight in written})}


@pytest.mark.parametrize("seed", range(3))
def test_preview_equals_a_replay(spark, seed):
    rng = random.Random(seed)
    store, lines = made_up_store(rng), made_up_lines(rng)
    want, written, gained = replay(store, lines)
    db, rows = frames(spark, store), spark.createDataFrame(lines, SCHEMAS["change_lines"])
    after, found_written, found_gained = change_preview.preview(db, rows)
    for name, table in want.items():
        assert sorted(map(tuple, after[name].collect())) == sorted(table), name
    assert {row[0] for row in found_written.collect()} == written
    assert {tuple(row) for row in found_gained.collect()} == gained
    found = [tuple(row) for row in change_preview.preview_violations(db, rows).collect()]
    assert len(found) == len(set(found))
    assert set(found) == limited(whole_audits(frames(spark, want | {"passengers": []})), written, gained)


def test_changed_rows_equal_the_whole_audits_of_these_rows(spark):
    db = frames(spark, made_up_store(random.Random(7)))
    flights, people = db["flights"].where("flight_id % 2 = 1").select("flight_id"), spark.createDataFrame([("t1",)], "passenger_id string")
    found = {tuple(row) for row in flight_audits.changed_row_violations(db, flights, flights, people).collect()}
    want = {(rule, key) for rule, key in whole_audits(db) if (key == "t1" if rule == "audit_passenger_name" else int(key) % 2)}
    assert found == want and len({rule for rule, _ in found}) > 3


def test_both_leg_rules_share_one_pass(spark, monkeypatch):
    passes, legs = [], flight_audits.leg_neighbours
    monkeypatch.setattr(flight_audits, "leg_neighbours", lambda *args, **named: passes.append(1) or legs(*args, **named))
    db = frames(spark, made_up_store(random.Random(1)))
    flights = db["flights"].select("flight_id")
    flight_audits.changed_row_violations(db, flights, flights, db["reservations"].select("passenger_id"))
    assert len(passes) == 1
