"""The price index against a least-squares fit over single pairs. All sales are made up for the test."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from strata.plans.price_index import price_index

SCHEMA = "UniqueID bigint, ParcelID string, SaleDate timestamp_ntz, SalePrice double"


def test_index_equals_a_fit_over_all_pairs(spark):
    rng = random.Random(3)
    sales = [(i, rng.choice(["a", "A ", "b", "c", "d"]), dt.datetime(rng.choice([2001, 2002, 2004, 2005]), rng.randrange(1, 13), 1, i % 24),
              rng.choice([0.0, math.nan, None, 90.0, 120.0, 250.5])) for i in range(60)]
    # Sold in two years that no other parcel links to the rest, and once only.
    sales += [(100, "x", dt.datetime(2010, 1, 1), 5.0), (101, "x", dt.datetime(2011, 1, 1), 6.0), (102, "y", dt.datetime(2015, 1, 1), 6.0)]
    priced = sorted((p.rstrip().lower(), d.date(), i, d.year, v) for i, p, d, v in sales if v and v > 0)
    pairs = [(a[3], b[3], math.log(b[4] / a[4])) for a, b in zip(priced, priced[1:]) if a[0] == b[0]]
    years = [2002, 2004, 2005]
    rows = [[(b == y) - (a == y) for y in years] for a, b, _ in pairs if b < 2010]
    fit = np.linalg.lstsq(np.array(rows, float), np.array([r for _, b, r in pairs if b < 2010]), rcond=None)[0]
    want = {2001: 100.0, **{y: 100 * math.exp(level) for y, level in zip(years, fit)}, 2010: None, 2011: None, 2015: None}
    found = price_index(spark.createDataFrame(sales, SCHEMA)).collect()
    assert [row.year for row in found] == sorted(want)
    for row in found:
        assert row.n_sales == sum(sale[3] == row.year for sale in priced)
        assert row.n_pairs == sum(b == row.year for _, b, _ in pairs)
        assert row.price_index == (want[row.year] if want[row.year] is None else pytest.approx(want[row.year]))


def test_no_index_without_repeated_sales(spark):
    assert price_index(spark.createDataFrame([], SCHEMA)).collect() == []
    once = spark.createDataFrame([(1, "a", dt.datetime(2001, 1, 1), 5.0)], SCHEMA)
    assert [tuple(row) for row in price_index(once).collect()] == [(2001, 1, 0, None)]
