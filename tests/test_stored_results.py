"""Stored results that are kept up to date: dose totals and the merged log. All rows are made up for the test."""

import datetime as dt
import random

from strata.plans import dose_totals, panel
from strata.session import scratch_path
from strata.sources import merged_log
from strata.sources.tables import column_names, schema_of, source_files


def rows_of(spark, table, rows):
    names = column_names(table)
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema_of(table))


def test_delivered_totals_equal_a_rebuild(spark):
    rng, day = random.Random(5), dt.datetime(2022, 1, 1)
    days = [day + dt.timedelta(days=i) for i in range(20)]
    deaths = rows_of(spark, "deaths", [{"iso_code": "X", "continent": "C", "location": place, "date": d, "population": 9.0}
                                       for place in ("Aa", "aa ", "Bb", "Cc") for d in days if rng.random() < 0.9])
    rows = [{"iso_code": "X", "location": place, "date": d, "new_vaccinations": rng.choice([None, "x", "3", "10", "-1"])}
            for place in ("AA", "Bb", "Cc", "Unknown") for d in days for _ in range(rng.randrange(3))]
    parts = [rows_of(spark, "vaccinations", [row for i, row in enumerate(rows) if i % 3 == part and row["location"] != "Cc"]
                     or rows[:1]) for part in range(3)]
    parts.append(rows_of(spark, "vaccinations", [row for row in rows if row["location"] == "Cc"]))
    path, seen, before = scratch_path(spark, "totals"), None, {}
    for i, part in enumerate(parts):
        changes = {(r.location, r.date): r for r in dose_totals.deliver(spark, path, f"d{i}", part, deaths).collect()}
        seen = part if seen is None else seen.union(part)
        whole = panel.rolling_vaccination_rate(deaths, seen).collect()
        want = {(r.location.rstrip().lower(), r.date): r.total_vaccinations for r in whole}
        stored = {(r.place, r.date): r.total_vaccinations for r in dose_totals.read_totals(spark, path).collect()}
        assert stored == want
        changed = {key for key in want if key not in before or before[key] != want[key]}
        assert {(place.lower(), d) for place, d in changes} == changed
        for (place, d), row in changes.items():
            key = (place.lower(), d)
            assert (row.old_total, row.new_total, row.is_new) == (before.get(key), want[key], key not in before)
        before = want
    again = dose_totals.deliver(spark, path, "d3", parts[3], deaths)
    assert {(r.location, r.date) for r in again.collect()} == changes.keys()
    assert {(r.place, r.date): r.total_vaccinations for r in dose_totals.read_totals(spark, path).collect()} == want


def test_merged_log_holds_each_row_once_in_few_files(spark):
    path = scratch_path(spark, "log")
    arriving, log = f"{path}/arriving", f"{path}/log"
    schema = spark.range(1).schema
    for run in range(3):
        for i in range(4):
            start = (run * 4 + i) * 10
            spark.range(start, start + 10).coalesce(1).write.mode("append").parquet(arriving)
        during = merged_log.read_log(spark, arriving, log, schema)
        merged_log.merge_log(spark, arriving, log, schema, ["id"])
        after = merged_log.read_log(spark, arriving, log, schema)
        for rows in (during, after):
            assert sorted(row.id for row in rows.collect()) == list(range((run + 1) * 40))
        assert len(source_files(after)) == 1
    merged_log.merge_log(spark, arriving, log, schema, ["id"])
    assert after.count() == 120
    # With tiny files as the aim, earlier merged folders are large enough and stay.
    spark.range(120, 130).coalesce(1).write.mode("append").parquet(arriving)
    merged_log.merge_log(spark, arriving, log, schema, ["id"], file_bytes=400)
    assert sorted(row.id for row in merged_log.read_log(spark, arriving, log, schema).collect()) == list(range(130))
