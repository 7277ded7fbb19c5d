"""Joins to one row per key that stay balanced when a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Keys joined by broadcast. Any other key holds less than one in so many rows.
HOT_KEYS = 1000


def join_by_key(rows: DataFrame, lookup: DataFrame, key: str, n_rows: str) -> DataFrame:
    """``rows`` with the columns of ``lookup`` (one row for each ``key``, null included; ``n_rows`` is left out).

    ``n_rows`` says how many rows hold the key. The keys with most rows are sent to all tasks,
    so their rows stay where they are; only the others are shuffled. Both inputs are read more
    than once and should be stored tables. Rows whose key is not in ``lookup`` get nulls.
    """
    lookup = lookup.select(F.col(key).alias("_key"), *(name for name in lookup.columns if name != key))
    largest = lookup.orderBy(F.desc(n_rows), "_key").limit(HOT_KEYS).collect()
    hot = F.broadcast(rows.sparkSession.createDataFrame(largest, lookup.schema).drop(n_rows))
    lookup = lookup.drop(n_rows)
    same = rows[key].eqNullSafe(F.col("_key"))
    others = rows.join(hot.select("_key"), same, "left_anti").join(lookup, same, "left")
    return rows.join(hot, same).unionByName(others).drop("_key")
