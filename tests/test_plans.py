"""Physical-plan properties: filters and projections reach the Parquet scan, no
Python evaluation outside HTML parsing, and every window is partitioned."""

import contextlib
import io
import re

import pytest

from strata.plans import flight_audits, flight_reports, housing, movies, panel

# Jobs that only build a plan (loader, table-writing and streaming jobs run
# actions of their own and are covered elsewhere).
PLAN_ONLY = {
    panel: [n for n in dir(panel) if n.endswith("_job") and n != "rolling_vaccination_table_job"],
    housing: [n for n in dir(housing) if n.endswith("_job") and n != "clean_housing_job"],
    movies: [n for n in dir(movies) if n.endswith("_job") and n != "regression_band_job"],
    flight_audits: [n for n in dir(flight_audits) if n.endswith("_job")],
    flight_reports: [n for n in dir(flight_reports) if n.endswith("_job")],
}
CASES = [(m, n) for m, names in PLAN_ONLY.items() for n in names]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


@pytest.mark.parametrize("module,job", CASES, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in CASES])
def test_native_and_partitioned(spark, sf001, module, job):
    text = plan_text(getattr(module, job)(spark, sf001))
    physical = text.split("== Physical Plan ==")[1]
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", physical)
    if job != "top_grossing_job":
        assert not re.search(r"Window \[.*\], \[\], \[", physical), "unpartitioned window"


def test_country_filter_and_columns_reach_the_scan(spark, sf001):
    physical = plan_text(panel.daily_death_rate_job(spark, sf001)).split("== Physical Plan ==")[1]
    assert "PushedFilters: [IsNotNull(continent)" in physical
    schema = re.search(r"ReadSchema: struct<([^>]*)>", physical).group(1)
    assert "reproduction_rate" not in schema and "new_cases" not in schema


def test_top_k_stays_top_k(spark, sf001):
    physical = plan_text(movies.top_grossing_job(spark, sf001)).split("== Physical Plan ==")[1]
    assert "TakeOrderedAndProject" in physical
