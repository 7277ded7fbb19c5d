"""Market search pages to listings: item names paired with dollar prices.

Items are ``span`` elements with class token ``market_listing_item_name``; prices
are ``span`` elements with class token ``normal_price`` and ``data-currency="1"``
(their enclosing ``normal_price`` span carries no currency and does not count).
The nth item pairs with the nth price; a page with fewer prices than items gives
no listings and is reported as a reject. Pages delivered twice count once.

Each page is parsed once, where it is stored (no shuffle of page HTML); only the
small parsed arrays are de-duplicated by page id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import day_first_text
from strata.operators.windows import day_bucket, neighbours
from strata.session import checkpoint_root, scratch_path
from strata.sources.html_elements import Selector, texts_in_batches
from strata.sources.tables import Tables

ITEM = Selector("span", "market_listing_item_name")
PRICE = Selector("span", "normal_price", {"data-currency": "1"})

LISTING_COLUMNS = ["page_id", "captured_at", "pos", "item", "price", "captured_text"]
PRICE_LOG_COLUMNS = ["Item", "Price", "Datetime"]


PARSED_SCHEMA = "page_id bigint, captured_at timestamp_ntz, items array<string>, prices array<string>"


def parse_page_batches(pages: DataFrame) -> DataFrame:
    """(page_id, captured_at, captured_text, items, prices) per stored page row.

    The capture text is derived here, before any de-duplication, so later steps
    carry it as a plain column."""
    parsed = pages.select("page_id", "captured_at", "html").mapInArrow(
        lambda it: texts_in_batches(it, [ITEM, PRICE], ["items", "prices"],
                                    ["page_id", "captured_at"]), PARSED_SCHEMA)
    return parsed.select("page_id", "captured_at",
                         day_first_text("captured_at").alias("captured_text"), "items", "prices")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parsed pages, one row per distinct page id.

    Rows sharing a page id are identical copies, so whole-row ``distinct`` removes
    them (partially, before the shuffle); it also keeps capture time a grouping
    column rather than a value picked per page id."""
    return parse_page_batches(pages).distinct()


def listings_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per listing of every page whose prices cover its items."""
    ok = parsed.where(F.size("prices") >= F.size("items"))
    return (ok.select("page_id", "captured_at", "captured_text", "prices",
                      F.posexplode("items").alias("pos", "item"))
            .select("page_id", "captured_at", F.col("pos").cast("int").alias("pos"), "item",
                    F.get(F.col("prices"), F.col("pos")).alias("price"), "captured_text"))


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """Pages listing more item names than dollar prices."""
    return (parsed.where(F.size("prices") < F.size("items"))
            .select("page_id", "captured_at", F.size("items").cast("int").alias("n_items"),
                    F.size("prices").cast("int").alias("n_prices")))


def extract_listings(pages: DataFrame) -> DataFrame:
    return listings_from_parsed(parse_pages(pages))


def page_rejects(pages: DataFrame) -> DataFrame:
    return rejects_from_parsed(parse_pages(pages))


def extract_elements(pages: DataFrame, tag: str = "span",
                     css_class: str = "market_listing_item_name",
                     attrs: Mapping[str, str] | None = None) -> DataFrame:
    """(page_id, pos, text) for every element matching the tag, class token and
    exact attribute values, in start-tag order per distinct page."""
    sel = Selector(tag, css_class, dict(attrs or {}))
    parsed = pages.select("page_id", "html").mapInArrow(
        lambda it: texts_in_batches(it, [sel], ["texts"], ["page_id"]),
        "page_id bigint, texts array<string>").distinct()
    return (parsed.select("page_id", F.posexplode("texts").alias("pos", "text"))
            .select("page_id", F.col("pos").cast("int").alias("pos"), "text"))


def price_usd(price) -> F.Column:
    """'$1,234.56 USD' as decimal(18,2); any other shape of text gives NULL."""
    shaped = price.rlike(r"^\$[0-9][0-9,]*(\.[0-9]+)? USD$")
    digits = F.regexp_replace(F.regexp_replace(price, r"^\$| USD$", ""), ",", "")
    return F.when(shaped, digits.try_cast("decimal(18,2)"))


def price_changes(listings: DataFrame) -> DataFrame:
    """Per item, each listing whose dollar price differs from the item's previous
    listing (by capture time, page id, position); first listings are not output.

    Items are split by capture day before the ordered window, so an item present on
    a large share of all pages does not end up in one task."""
    priced = (listings.select("item", "captured_at", "page_id", "pos",
                              price_usd(F.col("price")).alias("price_usd"))
              .where(F.col("price_usd").isNotNull()))
    n = neighbours(priced, ["item"], ["captured_at", "page_id", "pos"],
                   day_bucket("captured_at"), ["price_usd"], next_prefix=None)
    return (n.where(F.col("prev_price_usd").isNotNull()
                    & (F.col("prev_price_usd") != F.col("price_usd")))
            .select("item", "captured_at", "page_id", "pos",
                    F.col("prev_price_usd").alias("previous_price"), "price_usd"))


def price_log_rows(listings: DataFrame) -> DataFrame:
    """Listings in the price log's layout: Item, Price, Datetime (day-first text)."""
    return listings.select(F.col("item").alias("Item"), F.col("price").alias("Price"),
                           F.col("captured_text").alias("Datetime"))


CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
               "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_price_log(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write log rows as UTF-8 CSV with a header; ``overwrite`` starts the log
    afresh, ``append`` adds files to it."""
    rows.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_price_log(spark: SparkSession, path: str) -> DataFrame:
    """The accumulated log, all text, ordered by item then capture time (parsed)."""
    log = (spark.read.options(**CSV_OPTIONS).schema("Item string, Price string, Datetime string")
           .csv(path))
    return log.orderBy("Item", F.to_timestamp_ntz(F.col("Datetime"), F.lit("dd/MM/yyyy HH:mm:ss")))


def price_history(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Build the price log at ``path`` from the pages (replacing any earlier log),
    then read it back for inspection."""
    write_price_log(price_log_rows(extract_listings(pages)), path, mode="overwrite")
    return read_price_log(spark, path)


def daily_prices(listings: DataFrame) -> DataFrame:
    """Per item and day of capture: number of listings, and opening, closing, lowest and highest dollar price."""
    price, at = F.col("price_usd"), F.struct("captured_at", "page_id", "pos")
    return (listings.withColumn("price_usd", price_usd(F.col("price"))).where(price.isNotNull())
            .groupBy("item", F.to_date("captured_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_listings"), F.min_by(price, at).alias("open"),
                 F.max_by(price, at).alias("close"), F.min(price).alias("low"), F.max(price).alias("high")))


# Jobs: each takes (spark, folder of the stored tables) and returns the result.

def extract_listings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_listings(Tables(spark, base_dir).listing_pages)


def page_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_rejects(Tables(spark, base_dir).listing_pages)


def extract_elements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_elements(Tables(spark, base_dir).listing_pages)


def price_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    # The ordered-window step reads its input twice; checkpointing the listings to
    # the shared checkpoint folder keeps the HTML parse to one pass.
    checkpoint_root(spark)
    listings = extract_listings(Tables(spark, base_dir).listing_pages).checkpoint(eager=True)
    return price_changes(listings)


def price_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_history(spark, Tables(spark, base_dir).listing_pages, scratch_path(spark, "price-log"))


def daily_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_prices(extract_listings(Tables(spark, base_dir).listing_pages))
