"""Continuous listing extraction: page snapshots arriving as files are parsed into
listings and appended to a price log that survives restarts.

* The source is a file stream of page tables (Parquet), read in arrival order.
* A page id seen before adds nothing: ``dropDuplicates(["page_id"])`` keeps the ids
  already processed in the checkpointed state store (no watermark, because copies
  may arrive at any distance; the state is one id per page).
* Late pages (captured before pages already processed) are handled like any other.
* Each micro-batch writes its listings (Parquet), its price-log rows (UTF-8 CSV with
  header Item,Price,Datetime) and its rejects (pages short of prices) into folders
  named by the batch id, replacing any partial output of an interrupted attempt, so
  a restart from the checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans.listings import (CSV_OPTIONS, LISTING_COLUMNS, PRICE_LOG_COLUMNS,
                                   listings_from_parsed, parse_page_batches, price_log_rows,
                                   rejects_from_parsed)
from strata.session import checkpoint_root
from strata.sources.tables import Tables, schema_of, source_files

# Raise this when the stream changes what it keeps in its checkpoint.
STREAM_VERSION = 3
POLL_SECONDS = 600
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def log_folder(spark: SparkSession, out_dir: str, checkpoint: str) -> str:
    """Where the stream of this checkpoint logs. A new checkpoint has a new stream id, so it starts a new log."""
    return f"{out_dir}/stream={spark.read.json(f'{checkpoint}/metadata').first().id}"


def _write_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        out_dir = f"{root}/stream={stream_id}"
        batch.persist()
        try:
            listings = listings_from_parsed(batch)
            part = f"batch={batch_id}"
            listings.write.mode("overwrite").parquet(f"{out_dir}/listings/{part}")
            (price_log_rows(listings).write.mode("overwrite").options(**CSV_OPTIONS)
             .csv(f"{out_dir}/price_log/{part}"))
            rejects_from_parsed(batch).write.mode("overwrite").parquet(f"{out_dir}/rejects/{part}")
        finally:
            batch.unpersist()
    return write


def start(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
          available_now: bool = False, poll_seconds: int = POLL_SECONDS,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``source`` (a folder, file or glob of page tables).

    With ``available_now`` the query processes what is there and stops; otherwise
    it polls for new pages every ``poll_seconds``.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(schema_of("listing_pages"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(source)
    parsed = parse_page_batches(pages).dropDuplicates(["page_id"])
    writer = (parsed.writeStream.foreachBatch(_write_batch(out_dir))
              .option("checkpointLocation", checkpoint)
              .queryName(f"listings_{hashlib.sha1(out_dir.encode()).hexdigest()[:8]}"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{poll_seconds} seconds"))
    return writer.start()


def read_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/listings").select(*LISTING_COLUMNS)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejects").select(
        "page_id", "captured_at", "n_items", "n_prices")


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.options(**CSV_OPTIONS).csv(f"{out_dir}/price_log")
            .select(*PRICE_LOG_COLUMNS))


def run_to_date(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Process every page available now (resuming from the checkpoint), then return
    all listings the log holds."""
    q = start(spark, source, out_dir, checkpoint, available_now=True)
    q.awaitTermination()
    return read_listings(spark, log_folder(spark, out_dir, checkpoint))


def _run_stored(spark: SparkSession, base_dir: str) -> tuple[str, DataFrame, str]:
    """Run the stream over the stored page table: (log root, listings logged, checkpoint)."""
    # A glob (not the bare file path): a file stream source lists a folder pattern.
    source = f"{base_dir.rstrip('/')}/listing_pages.parque[t]"
    # A file stream never reads a file twice. The folder is named by the oldest file of the table: files added
    # later go on from the checkpoint, and a table written anew under its old name is read from the start.
    pages = source_files(Tables(spark, base_dir).listing_pages)[:1]
    tag = hashlib.sha1(f"{STREAM_VERSION}:{source}:{pages}".encode()).hexdigest()[:12]
    root = f"{checkpoint_root(spark)}/strata-streams/listings-{tag}"
    return f"{root}/out", run_to_date(spark, source, f"{root}/out", f"{root}/checkpoint"), f"{root}/checkpoint"


def stream_listings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listings that the stream logs from the stored page table."""
    return _run_stored(spark, base_dir)[1]


def stream_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pages short of prices that the stream records from the stored page table."""
    out_dir, _, checkpoint = _run_stored(spark, base_dir)
    return read_rejects(spark, log_folder(spark, out_dir, checkpoint))
