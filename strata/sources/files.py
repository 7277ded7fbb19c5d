"""File sources and sinks besides the stored Parquet tables.

* ``read_csv_inferred``: a CSV export with a header, types inferred (double-quote
  escaping, as spreadsheets write it).
* ``read_csv_typed``: a CSV export of a stored table, with that table's declared types.
* ``read_line_files``: raw loader files (one record per line) into the
  ``(file_name, line_no, line)`` layout the loaders read. Large files are read
  in blocks by many tasks; lines are numbered within their block, after the lines
  of the blocks before it.
* ``create_empty_tables``: typed, empty tables for a fresh store.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import schema_of, table_path


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("quote", '"').option("escape", '"').csv(path))


def read_csv_typed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Rows of the stored table ``name`` from a CSV export with a header. Empty fields are NULL; all
    other text stays as it is, line breaks and outer spaces included, whatever it looks like."""
    return (spark.read.schema(schema_of(name)).option("header", "true").option("multiLine", "true")
            .option("lineSep", "\n").option("quote", '"').option("escape", '"').csv(path))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every physical line of the files at ``path``
    (a folder, file or glob); ``file_name`` is the base name, ``line_no`` 1-based.
    A line feed, a carriage return or both together end a line. A final line break does not
    add an empty line, an empty file has no lines, and a leading byte order mark is left out."""
    # Rows of a block come in file order, so the row ids of its task order them.
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"))
    block = ["path", "block"]
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy(*block).count().select(
        *block, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*block).orderBy("place"))
    return lines.withColumn("within", within).join(offsets, block).select(
        "file_name", (F.col("before") + F.col("within")).alias("line_no"), "line")


def create_empty_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> None:
    """Write an empty, typed table for each name below ``base_dir``, replacing any
    table of that name."""
    for name in names:
        (spark.createDataFrame([], schema_of(name)).write.mode("overwrite")
         .parquet(table_path(base_dir, name)))
