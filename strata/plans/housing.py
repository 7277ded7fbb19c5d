"""Property sales cleaning: day dates, filled and split addresses, a Yes/No vacancy
flag, and removal of sales entered twice.

Text comparisons (parcel ids, addresses, legal references, the vacancy flag)
ignore letter case and trailing spaces. A parcel sells many times, so every
per-parcel step is an aggregation (combined before the shuffle) joined back, and
de-duplication finds the lowest id per business key with an aggregate
rather than a window, so no single key's rows have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import fold_key, part_from_right, recode_yes_no, split_first
from strata.operators.fill import fill_from_peers
from strata.operators.windows import bucketed_row_number
from strata.session import scratch_path
from strata.sources.tables import Tables, column_names

ADDRESS = "PropertyAddress"
STORED_COLUMNS = column_names("housing")
# Width of the id ranges that split one business key for ranking.
ID_BUCKET = 1 << 20


def fill_addresses(housing: DataFrame) -> DataFrame:
    """A NULL PropertyAddress takes the address of the lowest-UniqueID sale of the
    same parcel that has one; all other columns and the row count are unchanged."""
    return fill_from_peers(housing, fold_key("ParcelID"), "UniqueID", ADDRESS)


def address_peers(housing: DataFrame) -> DataFrame:
    """Preview of the fill: each sale lacking an address paired with every other
    sale of its parcel and the address that sale offers (which may be NULL)."""
    a = (housing.where(F.col(ADDRESS).isNull())
         .select("UniqueID", "ParcelID", fold_key("ParcelID").alias("_pk"), ADDRESS))
    b = housing.select(fold_key("ParcelID").alias("_pk"),
                       F.col("UniqueID").alias("peer_unique_id"),
                       F.col(ADDRESS).alias("peer_property_address"))
    return (a.join(b, "_pk")
            .where(F.col("UniqueID") != F.col("peer_unique_id"))
            .select("UniqueID", "ParcelID", "peer_unique_id", "peer_property_address",
                    F.coalesce(F.col(ADDRESS), F.col("peer_property_address"))
                    .alias("proposed_address")))


def property_address_split(housing: DataFrame) -> DataFrame:
    """Stored PropertyAddress split at its first comma into street part and city."""
    street, city = split_first(ADDRESS)
    return housing.select("UniqueID", street.alias("PropertySplitAddress"),
                          city.alias("PropertySplitCity"))


def owner_split_columns() -> list:
    o = F.col("OwnerAddress")
    return [part_from_right(o, 3).alias("OwnerSplitAddress"),
            part_from_right(o, 2).alias("OwnerSplitCity"),
            part_from_right(o, 1).alias("OwnerSplitState")]


def owner_address_split(housing: DataFrame) -> DataFrame:
    """OwnerAddress split at commas and dots into street, city and state, counted
    from the right; NULL for a missing or empty part or above four parts."""
    return housing.select("UniqueID", *owner_split_columns())


def sold_as_vacant_counts(housing: DataFrame) -> DataFrame:
    """Frequency of each spelling group of SoldAsVacant (case and trailing spaces
    ignored); the group shows its smallest spelling; NULLs count 0."""
    return (housing.groupBy(fold_key("SoldAsVacant").alias("_k"))
            .agg(F.min("SoldAsVacant").alias("SoldAsVacant"),
                 F.count("SoldAsVacant").alias("n"))
            .drop("_k"))


def _business_key(filled: DataFrame) -> DataFrame:
    return filled.withColumns({
        "_k_parcel": fold_key("ParcelID"),
        "_k_address": fold_key(ADDRESS),
        "_k_day": F.to_date("SaleDate"),
        "_k_reference": fold_key("LegalReference"),
    })


KEY_COLUMNS = ["_k_parcel", "_k_address", "SalePrice", "_k_day", "_k_reference"]


def duplicates(housing: DataFrame) -> DataFrame:
    """Every sale after the first (by UniqueID) of its business key, with its rank.

    The key is parcel, filled address, price, sale day and legal reference. Only sales whose key occurs
    more than once are ranked (told by a hash of the key; one shared by chance merely ranks a few more). Ranks
    are counted per id range and offset by the counts of earlier ranges, so a key
    with very many entries is still spread over many tasks."""
    keyed = _business_key(fill_addresses(housing)).withColumn("_k_hash", F.xxhash64(*KEY_COLUMNS))
    repeated = keyed.groupBy("_k_hash").count().where("count > 1")
    ranked = bucketed_row_number(keyed.join(repeated, "_k_hash", "left_semi"), KEY_COLUMNS, "UniqueID",
                                 F.floor(F.col("UniqueID") / F.lit(ID_BUCKET)))
    return (ranked.where(F.col("row_num") > 1)
            .select("UniqueID", "ParcelID", ADDRESS, "SalePrice",
                    F.col("_k_day").alias("sale_day"), "LegalReference", "row_num"))


def _survivors(housing: DataFrame) -> DataFrame:
    """The lowest-UniqueID sale of each business key, with the filled address kept
    beside the stored row as ``_filled``."""
    filled = fill_addresses(housing.withColumn("_stored_address", F.col(ADDRESS)))
    # Only ids and keys are aggregated; whole rows follow by their id.
    first = _business_key(filled).groupBy(*KEY_COLUMNS).agg(F.min("UniqueID").alias("UniqueID"))
    stored = [F.col("_stored_address" if c == ADDRESS else c).alias(c) for c in STORED_COLUMNS]
    return filled.join(first, "UniqueID", "left_semi").select(*stored, F.col(ADDRESS).alias("_filled"))


def remove_duplicates(housing: DataFrame) -> DataFrame:
    """One row per business key: the lowest-UniqueID sale exactly as stored."""
    return _survivors(housing).drop("_filled")


def clean(housing: DataFrame) -> DataFrame:
    """Cleaned sales: addresses filled, vacancy flag recoded, duplicates removed,
    SaleDate reduced to a day, both addresses split, superseded columns dropped."""
    s = _survivors(housing)
    street, city = split_first("_filled")
    kept = [c for c in STORED_COLUMNS if c not in (ADDRESS, "SaleDate", "OwnerAddress")]
    return s.select(
        *[recode_yes_no(c).alias(c) if c == "SoldAsVacant" else F.col(c) for c in kept],
        F.to_date("SaleDate").alias("SaleDateConverted"),
        street.alias("PropertySplitAddress"), city.alias("PropertySplitCity"),
        *owner_split_columns())


def clean_and_store(spark: SparkSession, housing: DataFrame, path: str) -> DataFrame:
    """Write the cleaned table to ``path`` (the input is left as it is) and read it back."""
    clean(housing).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_stats(housing: DataFrame) -> DataFrame:
    """One row that audits the cleaning: n_rows, addresses filled and still missing, flags recoded,
    duplicates removed and n_clean."""
    missing = F.count_if(F.col(ADDRESS).isNull())
    stored = housing.agg(F.count(F.lit(1)).alias("n_rows"), missing.alias("_missing"),
                         F.count_if(fold_key("SoldAsVacant").isin("y", "n")).alias("n_flags_recoded"))
    filled = fill_addresses(housing).agg(missing.alias("n_addresses_missing"))
    cleaned = clean(housing).agg(F.count(F.lit(1)).alias("n_clean"))
    parts = stored.unionByName(filled, allowMissingColumns=True).unionByName(cleaned, allowMissingColumns=True)
    one = parts.agg(*[F.sum(c).alias(c) for c in parts.columns])
    return one.select("n_rows", (F.col("_missing") - F.col("n_addresses_missing")).alias("n_addresses_filled"),
                      "n_addresses_missing", "n_flags_recoded",
                      (F.col("n_rows") - F.col("n_clean")).alias("n_duplicates_removed"), "n_clean")


# Jobs: each takes (spark, folder of the stored tables) and returns the result.

def clean_housing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_and_store(spark, Tables(spark, base_dir).housing, scratch_path(spark, "housing-cleaned"))


def clean_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_stats(Tables(spark, base_dir).housing)


def address_peers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return address_peers(Tables(spark, base_dir).housing)


def fill_addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_addresses(Tables(spark, base_dir).housing).select("UniqueID", "ParcelID", ADDRESS)


def property_address_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return property_address_split(Tables(spark, base_dir).housing)


def owner_address_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return owner_address_split(Tables(spark, base_dir).housing)


def sold_as_vacant_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sold_as_vacant_counts(Tables(spark, base_dir).housing)


def duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicates(Tables(spark, base_dir).housing)


def remove_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_duplicates(Tables(spark, base_dir).housing)
