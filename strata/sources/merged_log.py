"""A log that arrives as many small Parquet files, and its merged copy in few large ones.

Small files stay where they are. The last row of a ledger lists the merged folders and the small files whose rows they
hold; a reader takes these folders and every other small file, so it sees each row once, also during a merge.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.ledger import append, latest
from strata.sources.tables import source_files

# Merged folders with their sizes in bytes, and the small files merged into them.
LEDGER_SCHEMA = "run int, folders map<string, bigint>, merged array<string>"
FILE_BYTES = 256 << 20


def _state(spark: SparkSession, arriving: str, path: str, schema: StructType):
    """(last run, merged folders, small files merged and still there, other small files with their sizes)"""
    ledger = latest(spark, f"{path}/ledger", LEDGER_SCHEMA, "run")
    run, folders, merged = (ledger.run, ledger.folders, set(ledger.merged)) if ledger else (0, {}, set())
    files = {name: size for _, name, size in source_files(
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(arriving))}
    return run, folders, merged & files.keys(), {name: size for name, size in files.items() if name not in merged}


def read_log(spark: SparkSession, arriving: str, path: str, schema: StructType) -> DataFrame:
    """All rows of the log, each once."""
    _, folders, _, new = _state(spark, arriving, path, schema)
    files = [*folders, *new]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def merge_log(spark: SparkSession, arriving: str, path: str, schema: StructType, order: list[str],
              file_bytes: int = FILE_BYTES) -> None:
    """Merge the small files in the folder ``arriving`` that came since the last run into files of about ``file_bytes`` at ``path``.

    Earlier merged folders smaller than one such file are merged again with them, so the number of files follows
    the size of the log. Rows are sorted into files by the columns of ``order``.
    """
    run, folders, merged, new = _state(spark, arriving, path, schema)
    if not new:
        return
    small = {name: size for name, size in folders.items() if size < file_bytes}
    n_files = math.ceil(sum([*new.values(), *small.values()]) / file_bytes)
    folder = f"{path}/merged-{uuid.uuid4().hex}"
    spark.read.schema(schema).parquet(*new, *small).repartitionByRange(n_files, *order).write.parquet(folder)
    size = sum(size for _, _, size in source_files(spark.read.schema(schema).parquet(folder)))
    kept = {name: size for name, size in folders.items() if name not in small}
    append(spark, f"{path}/ledger", LEDGER_SCHEMA, run + 1, kept | {folder: size}, sorted(merged | new.keys()))
