"""The current price of every traded item, kept up to date while search pages arrive.

The price of an item is that of its latest listing, a maximum over all listings. So pages may arrive late, twice
or in any order, and no state is needed. After ``n`` batches the price table consists of a few parts, each with the
latest listings of a range of batches: part ``n`` covers as many batches as the lowest set bit of ``n`` says (part 6
covers batches 5 and 6, part 8 the first eight). Readers open one part for each set bit, and a listing is written
again at most once for each doubling of the number of batches. A row in the ledger makes a part valid; a
batch repeated after a stop writes its part anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.listings import listings_from_parsed, parse_page_batches, price_usd
from strata.session import checkpoint_root
from strata.sources.ledger import append, latest
from strata.sources.tables import Tables, schema_of, source_files

LEDGER_SCHEMA = "n int, parts array<string>"
PRICE_SCHEMA = "item string, price_usd decimal(18,2), captured_at timestamp_ntz, page_id bigint, pos int"


def latest_listings(priced: DataFrame) -> DataFrame:
    """The latest listing of each item by capture time, page and position."""
    last = F.max(F.struct("captured_at", "page_id", "pos", "price_usd")).alias("last")
    return priced.groupBy("item").agg(last).select(
        "item", "last.price_usd", "last.captured_at", "last.page_id", "last.pos")


def parts_of(n: int) -> list[int]:
    """The parts that hold the first ``n`` batches."""
    parts = []
    while n:
        parts.append(n)
        n &= n - 1
    return parts


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """The price table after the last finished batch."""
    ledger = latest(spark, f"{path}/ledger", LEDGER_SCHEMA, "n")
    if ledger is None:
        return spark.createDataFrame([], PRICE_SCHEMA)
    return latest_listings(spark.read.schema(PRICE_SCHEMA).parquet(*ledger.parts))


def add_pages(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add the pages of one batch to the table; batches are numbered from 0 without gaps."""
    spark, n = batch.sparkSession, batch_id + 1
    listings = listings_from_parsed(parse_page_batches(batch)).withColumn("price_usd", price_usd(F.col("price")))
    priced = listings.where("price_usd is not null").select("item", "price_usd", "captured_at", "page_id", "pos")
    kept = parts_of(n & (n - 1))
    folded = [f"{path}/part-{part}" for part in parts_of(n - 1) if part not in kept]
    if folded:
        priced = priced.unionByName(spark.read.schema(PRICE_SCHEMA).parquet(*folded))
    latest_listings(priced).write.mode("overwrite").parquet(f"{path}/part-{n}")
    append(spark, f"{path}/ledger", LEDGER_SCHEMA, n, [f"{path}/part-{part}" for part in (n, *kept)])


def run_to_date(spark: SparkSession, source: str, path: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Process all pages in ``source`` that the checkpoint has not seen, and return the price table."""
    reader = spark.readStream.schema(schema_of("listing_pages"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(source).writeStream.foreachBatch(lambda batch, batch_id: add_pages(batch, batch_id, path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_prices(spark, path)


def latest_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current prices from the stored page table; files added to it later go on from the checkpoint."""
    source = f"{base_dir.rstrip('/')}/listing_pages.parque[t]"
    oldest = source_files(Tables(spark, base_dir).listing_pages)[:1]
    tag = hashlib.sha1(f"{source}:{oldest}".encode()).hexdigest()[:12]
    root = f"{checkpoint_root(spark)}/strata-streams/prices-{tag}"
    return run_to_date(spark, source, f"{root}/prices", f"{root}/checkpoint")
