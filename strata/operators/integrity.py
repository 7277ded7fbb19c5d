"""Set-based integrity audits: declared constraints checked over whole tables.

Each check returns violation rows; an empty result means the rule holds. They
read each table once, evaluate all of its rules in one projection, and use joins
or aggregations (never per-row lookups) for rules that span tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _stack(df: DataFrame, items: list[Column], alias: str = "v") -> DataFrame:
    """Explode an array of optional structs, keeping only the present ones."""
    arr = F.array_compact(F.array(*items))
    return df.select(F.explode(arr).alias(alias)).select(f"{alias}.*")


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(table_name, column_name, n_null) for every required column holding NULLs."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("n_null")) for c in columns]
    return _stack(counts, rows).where(F.col("n_null") > 0)


def key_text(*cols: str) -> Column:
    """Key values as text joined by '|' (numbers as decimal digits)."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """(table_name, key_text, n) for every key value held by more than one row;
    rows with a NULL key part are ignored. Counts combine before the shuffle."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table_name).alias("table_name"), key_text(*keys).alias("key_text"), "n"))


def row_checks(df: DataFrame, table_name: str, row_key: Column,
               rules: Mapping[str, Column]) -> DataFrame:
    """(table_name, row_key, rule) for every row and rule whose test is FALSE.

    A test that is NULL passes, as for a declared CHECK constraint."""
    items = [F.when(~test, F.struct(F.lit(table_name).alias("table_name"),
                                    row_key.alias("row_key"), F.lit(rule).alias("rule")))
             for rule, test in rules.items()]
    return _stack(df, items)


def length_checks(df: DataFrame, table_name: str, row_key: Column,
                  limits: Mapping[str, int]) -> DataFrame:
    """(table_name, column_name, row_key, length, max_length) for every non-NULL
    value longer than its column's limit (in characters)."""
    items = [F.when(F.length(c) > n, F.struct(
        F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
        row_key.alias("row_key"), F.length(c).cast("int").alias("length"),
        F.lit(n).cast("int").alias("max_length")))
        for c, n in limits.items()]
    return _stack(df, items)


def missing_references(child: DataFrame, table_name: str, row_key: Column, child_col: str,
                       parent: DataFrame, parent_col: str, fk: str) -> DataFrame:
    """(fk, table_name, row_key, missing_value) for each child row whose non-NULL
    reference has no parent row (exact match)."""
    parents = parent.select(F.col(parent_col).alias("_ref")).where(F.col("_ref").isNotNull())
    refs = child.where(F.col(child_col).isNotNull()).select(
        row_key.alias("row_key"), F.col(child_col).alias("_ref"))
    return (refs.join(parents, "_ref", "left_anti")
            .select(F.lit(fk).alias("fk"), F.lit(table_name).alias("table_name"), "row_key",
                    F.col("_ref").cast("string").alias("missing_value")))
