"""Key changes cascade to every referencing row; the whole-store summary equals
the individual audits counted one by one."""

import datetime as dt

import pyarrow.parquet as pq

from strata.plans import flight_audits as A
from strata.plans import flight_keys as K
from strata.sources.tables import schema_of

T0 = dt.datetime(2026, 3, 1, 8, 0)


def small_store(spark):
    # A made-up store with one lower-case airport code and one padded aircraft id.
    airports = [("aaa", "Alpha", "X", True), ("BBB", "Beta", "X", True), ("ccc", "Gamma", "Y", True),
                ("CCC", "Gamma2", "Y", True)]
    aircraft = [(" P1 ", "AIR1", "M", 2), ("P2", "AIR2", "M", 2)]
    flights = [(1, "AIR1", "aaa", "BBB", " P1 ", T0, T0 + dt.timedelta(hours=1)),
               (2, "AIR1", "BBB", "aaa", " P1 ", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=4)),
               (3, "AIR2", "ccc", "BBB", "P2", T0, T0 + dt.timedelta(hours=2))]
    return {"airports": spark.createDataFrame(airports, schema_of("airports")),
            "aircraft": spark.createDataFrame(aircraft, schema_of("aircraft")),
            "flights": spark.createDataFrame(flights, schema_of("flights")),
            "passengers": spark.createDataFrame([("u1", "Ann")], schema_of("passengers")),
            "reservations": spark.createDataFrame([(1, "u1", "Ann")], schema_of("reservations"))}


def test_normalising_fixes_cascade(spark):
    db = small_store(spark)
    maps = K.normalising_mappings(db)
    # 'ccc' would collide with the stored 'CCC', so it is left alone.
    assert [tuple(r) for r in maps[("airports", "airport_code")].collect()] == [("aaa", "AAA")]
    assert [tuple(r) for r in maps[("aircraft", "aircraft_id")].collect()] == [(" P1 ", "P1")]
    out = K.cascade_key_update(db, maps)
    assert sorted(r.airport_code for r in out["airports"].collect()) == ["AAA", "BBB", "CCC", "ccc"]
    got = sorted((r.flight_id, r.source_airport, r.dest_airport, r.aircraft_id)
                 for r in out["flights"].collect())
    assert got == [(1, "AAA", "BBB", "P1"), (2, "BBB", "AAA", "P1"), (3, "ccc", "BBB", "P2")]
    summary = sorted(tuple(r) for r in K.change_summary(db, maps).collect())
    assert summary == [("aircraft", "aircraft_id", " P1 ", "P1", 1),
                       ("airports", "airport_code", "aaa", "AAA", 1),
                       ("flights", "aircraft_id", " P1 ", "P1", 2),
                       ("flights", "dest_airport", "aaa", "AAA", 1),
                       ("flights", "source_airport", "aaa", "AAA", 1)]


def test_summary_counts_match_brute_force(spark, sf001):
    from stored_tables import data_root
    base = f"{data_root()}/sf0.01"
    db = A.store(spark, base)
    got = {(r.rule, r.table_name): r.n_violations for r in A.store_summary(db).collect()}
    flights = pq.read_table(f"{base}/flights.parquet").to_pylist()
    aircraft = {r["aircraft_id"]: r for r in pq.read_table(f"{base}/aircraft.parquet").to_pylist()}
    mismatch = sum(1 for f in flights if f["aircraft_id"] in aircraft
                   and aircraft[f["aircraft_id"]]["airline_name"] != f["airline_name"])
    assert got[("airline_match", "flights")] == mismatch
    reservations = pq.read_table(f"{base}/reservations.parquet").to_pylist()
    names = {}
    for r in reservations:
        names.setdefault(r["passenger_id"], set()).add(r["passenger_name"])
    assert got.get(("passenger_name", "reservations"), 0) == sum(1 for v in names.values() if len(v) > 1)
    assert got[("previous_leg", "flights")] == A.previous_leg(db["flights"]).count()
    assert got[("next_leg", "flights")] == A.next_leg(db["flights"]).count()
    assert sum(v for (rule, _), v in got.items() if rule.startswith("foreign_key_")) == \
        A.foreign_keys(db).count()
