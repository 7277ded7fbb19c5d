"""Intermediate tables in the shared folder, which outlive the executors that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import scratch_path


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` below ``spark.checkpoint.dir`` under a fresh name and read it back.

    Later steps start from the files, so nothing before them is computed again.
    """
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
