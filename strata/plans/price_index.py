"""A yearly price index of the housing market from properties sold more than once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import fold_key
from strata.operators.windows import neighbours
from strata.plans.housing import remove_duplicates
from strata.session import stored
from strata.sources.tables import Tables


def year_levels(pairs: list[tuple[int, int, int, float]]) -> dict[int, float]:
    """The level of each year that fits the log price ratios best; 0 in the earliest year of a pair.

    ``pairs`` has (earlier year, later year, number of sale pairs, sum of their log ratios), one entry for each two
    years. Years that no chain of pairs links to the earliest one have no level.
    """
    pairs = [pair for pair in pairs if pair[0] != pair[1]]
    if not pairs:
        return {}
    base = min(pair[0] for pair in pairs)
    linked, size = {base}, 0
    while len(linked) > size:
        size = len(linked)
        linked |= {year for a, b, *_ in pairs if a in linked or b in linked for year in (a, b)}
    place = {year: i for i, year in enumerate(sorted(linked))}
    weights, sums = np.zeros((len(place), len(place))), np.zeros(len(place))
    for a, b, n, ratio in pairs:
        if a in linked:
            i, j = place[a], place[b]
            weights[[i, j], [i, j]] += n
            weights[[i, j], [j, i]] -= n
            sums[[i, j]] += [-ratio, ratio]
    return dict(zip(place, [0.0, *np.linalg.solve(weights[1:, 1:], sums[1:]).tolist()]))


def price_index(sales: DataFrame) -> DataFrame:
    """(year, n_sales, n_pairs, price_index) for every year with a sale at a price above 0.

    Each sale of a parcel is paired with the one before it. Spark sums the log price ratios for each two
    years; only these sums, whose number depends on the calendar and not on the sales, are solved on the driver.
    """
    priced = stored(sales.where((F.col("SalePrice") > 0) & ~F.isnan("SalePrice")).select(
        fold_key("ParcelID").alias("parcel"), F.to_date("SaleDate").alias("day"), "UniqueID",
        F.year("SaleDate").alias("year"), F.ln("SalePrice").alias("log_price")), "priced-sales")
    pairs = neighbours(priced, ["parcel"], ["day", "UniqueID"], F.col("year"), ["year", "log_price"], next_prefix=None)
    sums = pairs.where("prev_year is not null").groupBy("prev_year", "year").agg(
        F.count("*").alias("n"), F.sum(F.col("log_price") - F.col("prev_log_price")).alias("ratio")).collect()
    levels = year_levels([tuple(row) for row in sums])
    later: dict[int, int] = {}
    for row in sums:
        later[row.year] = later.get(row.year, 0) + row.n
    years = [(year, later.get(year, 0), levels.get(year)) for year in sorted(later.keys() | levels.keys())]
    known = sales.sparkSession.createDataFrame(years, "year int, n_pairs bigint, level double")
    return priced.groupBy("year").agg(F.count("*").alias("n_sales")).join(known, "year", "left").select(
        "year", "n_sales", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), (100 * F.exp("level")).alias("price_index")).orderBy("year")


def price_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_index(remove_duplicates(Tables(spark, base_dir).housing))
