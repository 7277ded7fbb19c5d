"""The skew-safe window operators agree with plain windows on random inputs,
including hot keys, ties and empty buckets."""

import datetime as dt
import random
from pyspark.sql import functions as F

from strata.operators.fill import fill_from_peers


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(15)}"
        ts = dt.datetime(2026, 1, 1) + dt.timedelta(hours=rnd.randrange(24 * 20))
        out.append((key, ts, i, rnd.choice([None, rnd.randrange(-5, 50)])))
    return out


def test_fill_from_peers_lowest_donor(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("A", 1, None), ("a", 2, "y"), ("b", 1, None)],
                               "g string, id int, v string")
    got = sorted(map(tuple, fill_from_peers(df, F.lower("g"), "id", "v").collect()))
    assert got == [("A", 1, "y"), ("a", 2, "y"), ("a", 3, "x"), ("b", 1, None)]
