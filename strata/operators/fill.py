"""Filling missing values from other rows of the same group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_from_peers(df: DataFrame, group_key: Column, order_col: str, value_col: str,
                    donor_col: str = "_donor") -> DataFrame:
    """Fill NULLs in ``value_col`` with the value of the lowest-``order_col`` row of
    the same group whose value is not NULL; the row count stays the same.

    The donor per group is found by an aggregation (partially combined before the
    shuffle, so a group holding a large share of rows costs no more than any other).
    Only rows that lack a value are joined to it; all others stay where they are.
    """
    donors = (df.where(F.col(value_col).isNotNull())
              .groupBy(group_key.alias("_fill_key"))
              .agg(F.min_by(value_col, order_col).alias(donor_col)))
    lacking = df.where(F.col(value_col).isNull()).withColumn("_fill_key", group_key)
    filled = (lacking.join(donors, "_fill_key", "left")
              .withColumn(value_col, F.col(donor_col)).select(df.columns))
    return df.where(F.col(value_col).isNotNull()).unionByName(filled)
