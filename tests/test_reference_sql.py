"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import importlib

import pytest

from compare import assert_same_rows, duck

MODULES = ["panel", "housing", "movies", "flight_audits", "flight_reports", "flight_changes", "flight_store"]
# Where each module's SQL lies.
SQL_MODULES = {m: f"{m}_sql" for m in MODULES} | {m: m for m in ("country_days", "passenger_conflicts")}


def cases():
    out = []
    for m, sql in SQL_MODULES.items():
        mod, sql = (importlib.import_module(f"strata.plans.{name}") for name in (m, sql))
        for name in dir(mod):
            if name.endswith("_job") and hasattr(sql, name[:-4].upper() + "_SQL"):
                out.append((m, name[:-4]))
    return out


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", cases())
def test_job_matches_reference_sql(spark, connections, folder, module, job):
    from stored_tables import data_root
    base = f"{data_root()}/{folder}"
    if base not in connections:
        connections[base] = duck(base)
    mod = importlib.import_module(f"strata.plans.{module}")
    sql = getattr(importlib.import_module(f"strata.plans.{SQL_MODULES[module]}"), job.upper() + "_SQL")
    assert_same_rows(getattr(mod, job + "_job")(spark, base), connections[base], sql)


def test_every_plan_module_has_reference_sql_cases():
    assert len(cases()) >= 55
