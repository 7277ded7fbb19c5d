"""Hand-derived film cases: release years, truncation before de-duplication,
correlation and regression on tiny inputs, and the confidence band."""

import math

import numpy as np

from strata.functions.columns import last_digit_token
from pyspark.sql import functions as F

from strata.operators.stats import corr_long, corr_matrix, corr_with, t_quantile
from strata.plans import movies


def film(**kw):
    base = dict(name="F", rating="R", genre="G", year=2000, released="June 1, 2000 (X)", score=5.0,
                votes=10.0, director="D", writer="W", star="S", country="C", budget=10.0,
                gross=20.0, company="Co", runtime=90.0)
    base.update(kw)
    return base


SCHEMA = ("name string, rating string, genre string, year bigint, released string, score double, "
          "votes double, director string, writer string, star string, country string, "
          "budget double, gross double, company string, runtime double")


def test_release_year_tokens(spark):
    df = spark.createDataFrame([("May 2, 1991 (France)",), ("1987 (Chile)",), ("unknown",),
                                (None,), ("June 3, 1999",), ("99999999999999999999 x",)], "r string")
    assert [r[0] for r in df.select(last_digit_token("r")).collect()] == \
        [1991, 1987, None, None, 1999, None]


def test_budget_fractions_merge_after_truncation(spark):
    df = spark.createDataFrame([film(budget=10.2), film(budget=10.9), film(score=float("nan")),
                                film(gross=None)], SCHEMA)
    rows = movies.clean(df).collect()
    assert len(rows) == 1 and rows[0].budget == 10
    assert movies.duplicate_row_count(df).first().asDict() == {"n_complete": 2, "n_duplicates": 1}
    assert movies.incomplete_row_count(df).first().n_incomplete == 2


def test_correlation_and_fit_small(spark):
    df = spark.createDataFrame([(1.0, 1.0, 7.0), (2.0, 3.0, 7.0), (3.0, 2.0, 7.0)], "x double, y double, z double")
    r = {(x.var_a, x.var_b): x.r for x in corr_long(df, ["x", "y", "z"]).collect()}
    assert math.isclose(r[("x", "y")], 0.5) and r[("y", "x")] == r[("x", "y")]
    assert r[("x", "x")] == 1.0 and r[("z", "z")] is None and r[("x", "z")] is None
    fit = movies.linear_fit(df, "x", "y").first()
    assert math.isclose(fit.slope, 0.5) and math.isclose(fit.intercept, 1.0) and fit.n == 3


def test_missing_profile_counts_nan_for_doubles(spark):
    df = spark.createDataFrame([film(score=float("nan")), film(score=None, name=None)], SCHEMA)
    got = {r.column_name: (r.data_type, r.n_missing) for r in movies.missing_profile(df).collect()}
    assert got["score"] == ("double", 2) and got["name"] == ("string", 1)
    assert got["year"] == ("bigint", 0)


def test_t_quantile_known_values():
    assert math.isclose(t_quantile(0.975, 1), 12.706204736, rel_tol=1e-6)
    assert math.isclose(t_quantile(0.975, 10), 2.228138852, rel_tol=1e-6)
    assert math.isclose(t_quantile(0.975, 1000), 1.962339081, rel_tol=1e-6)


def test_regression_band_matches_closed_form(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 100, 50)
    y = 3 * x + rng.normal(0, 10, 50)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "budget double, gross double")
    band = movies.regression_band(spark, df, points=11).orderBy("x").collect()
    n = len(x)
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    se = math.sqrt((resid ** 2).sum() / (n - 2))
    sxx = ((x - x.mean()) ** 2).sum()
    t = t_quantile(0.975, n - 2)
    for row in band:
        fitted = intercept + slope * row.x
        half = t * se * math.sqrt(1 / n + (row.x - x.mean()) ** 2 / sxx)
        assert math.isclose(row.fitted, fitted, rel_tol=1e-9)
        assert math.isclose(row.upper - row.fitted, half, rel_tol=1e-6)


def test_grid_counts_cover_all_rows(spark, sf001):
    from strata.sources.tables import Tables
    m = Tables(spark, sf001).movies
    grid = movies.scatter_grid(movies.clean(m)).collect()
    assert sum(r.n for r in grid) == movies.clean(m).count()
    assert all(0 <= r.x_bin <= 19 and 0 <= r.y_bin <= 19 for r in grid)


def test_top_grossing_is_ranked(spark):
    df = spark.createDataFrame([film(name=f"F{i}", gross=float(i)) for i in range(8)], SCHEMA)
    top = movies.top_grossing(df).collect()
    assert [(r.rank, r.name) for r in top] == [(1, "F7"), (2, "F6"), (3, "F5"), (4, "F4"), (5, "F3")]


def test_constants_have_no_correlation_on_any_partitioning(spark):
    """Sums merged from seven tasks do not cancel out for every constant; the values are made up."""
    for value in (7.3, 0.1, 123456.789):
        df = spark.range(343).repartition(7).select(F.lit(value).alias("budget"), F.col("id").cast("double").alias("gross"))
        assert {(x.var_a, x.var_b): x.r for x in corr_long(df, ["budget", "gross"]).collect()} == {
            ("budget", "budget"): None, ("budget", "gross"): None, ("gross", "budget"): None, ("gross", "gross"): 1.0}
        assert [r.r for r in corr_with(df, ["budget"], "gross").collect()] == [None]
        assert tuple(corr_matrix(df, ["budget"]).first()) == ("budget", None)
        fit = movies.linear_fit(df).first()
        assert (fit.slope, fit.intercept, fit.r2, fit.n) == (None, None, None, 343)
        assert movies.linear_fit(df, "gross", "budget").first().r2 is None
        assert movies.regression_band(spark, df).count() == 0


def test_a_variable_that_is_constant_where_both_are_known_has_no_correlation(spark):
    df = spark.createDataFrame([(1.5, 1.0), (1.5, 2.0), (9.0, None)], "a double, b double")
    assert {x.r for x in corr_long(df, ["a", "b"]).where("var_a <> var_b").collect()} == {None}
