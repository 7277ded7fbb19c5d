"""Film catalogue profiling, cleaning and correlation analysis.

Cleaning, in order: drop rows with a NULL or NaN anywhere; truncate budget,
gross, votes and runtime toward zero to whole numbers; remove exact duplicate
rows (copies differing only in a budget fraction merge); add ``yearcorrect``, the
last all-digit token of the release text. Statistics run on the cleaned films.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from strata.functions.columns import last_digit_token
from strata.operators.stats import corr_long, corr_matrix, corr_with, t_quantile, varies
from strata.sources.tables import Tables

TRUNCATED = ["budget", "gross", "votes", "runtime"]
ATTRIBUTES = ["rating", "genre", "director", "writer", "star", "country", "company"]
VARIABLES = ["year", "score", "votes", "budget", "gross", "runtime", "yearcorrect"]


def _missing(df: DataFrame, c: str):
    m = F.col(c).isNull()
    if isinstance(df.schema[c].dataType, DoubleType):
        m = m | F.isnan(c)
    return m


def _any_missing(df: DataFrame):
    out = F.lit(False)
    for c in df.columns:
        out = out | _missing(df, c)
    return out


def complete_truncated(movies: DataFrame) -> DataFrame:
    """Rows without NULL or NaN, with the four measures truncated to bigint."""
    return (movies.na.drop("any")
            .withColumns({c: F.col(c).try_cast("bigint") for c in TRUNCATED}))


def clean(movies: DataFrame) -> DataFrame:
    """The analysis-ready films (unordered); ``clean_sorted`` adds the gross order."""
    return (complete_truncated(movies).distinct()
            .withColumn("yearcorrect", last_digit_token("released")))


def clean_sorted(movies: DataFrame) -> DataFrame:
    return clean(movies).orderBy(F.desc("gross"))


def missing_profile(movies: DataFrame) -> DataFrame:
    """Missing-value count (NULL, or NaN in double columns) and type of each column,
    from one aggregation pass."""
    counts = movies.agg(*[F.count_if(_missing(movies, c)).alias(c) for c in movies.columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                     F.col(c).alias("n_missing")) for c, t in movies.dtypes]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def incomplete_row_count(movies: DataFrame) -> DataFrame:
    return movies.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(_any_missing(movies)).alias("n_incomplete"))


def duplicate_row_count(movies: DataFrame) -> DataFrame:
    """Complete rows after truncation, and how many of them are repeated copies."""
    groups = complete_truncated(movies).groupBy(*movies.columns).count()
    return groups.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_complete"),
                      F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))


def corr_pairs(movies: DataFrame) -> DataFrame:
    return corr_long(clean(movies), VARIABLES).orderBy(F.desc("r"))


def corr_with_gross(movies: DataFrame) -> DataFrame:
    return corr_with(clean(movies), VARIABLES, "gross").orderBy(F.desc("r"))


def _fit_stats(df: DataFrame, x: str, y: str) -> DataFrame:
    X, Y = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(F.regr_count(Y, X).alias("n"), F.regr_sxx(Y, X).alias("sxx"),
                  F.regr_syy(Y, X).alias("syy"), F.regr_sxy(Y, X).alias("sxy"),
                  F.regr_avgx(Y, X).alias("avgx"), F.regr_avgy(Y, X).alias("avgy"),
                  F.min(F.when(Y.isNotNull(), X)).alias("xmin"), F.max(F.when(Y.isNotNull(), X)).alias("xmax"),
                  varies(X, Y).alias("x_varies"), varies(Y, X).alias("y_varies"))


def linear_fit(df: DataFrame, x: str = "budget", y: str = "gross") -> DataFrame:
    """Least-squares line y = intercept + slope * x, r2 and the number of rows used."""
    s = _fit_stats(df, x, y)
    ok = F.col("x_varies")
    slope = F.col("sxy") / F.col("sxx")
    r = F.when(F.col("y_varies"), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return s.select(F.when(ok, slope).alias("slope"),
                    F.when(ok, F.col("avgy") - slope * F.col("avgx")).alias("intercept"),
                    F.when(ok, r * r).alias("r2"),
                    F.col("n").cast("bigint").alias("n"))


def budget_gross_fit(movies: DataFrame) -> DataFrame:
    return linear_fit(clean(movies))


def regression_band(spark: SparkSession, df: DataFrame, x: str = "budget", y: str = "gross",
                    points: int = 100, level: float = 0.95) -> DataFrame:
    """Confidence band of the fitted mean of y over ``points`` evenly spaced x values
    between the smallest and largest x: fitted value and lower and upper bounds,
    from the t distribution with n - 2 degrees of freedom.

    Only the fit's sufficient statistics are aggregated; the band itself is a
    small grid computed from them.
    """
    s = _fit_stats(df, x, y).first()
    n = int(s["n"] or 0)
    if n < 3 or not s["x_varies"]:
        schema = "x double, fitted double, lower double, upper double"
        return spark.createDataFrame([], schema)
    slope = s["sxy"] / s["sxx"]
    intercept = s["avgy"] - slope * s["avgx"]
    sse = max(s["syy"] - slope * s["sxy"], 0.0)
    se = (sse / (n - 2)) ** 0.5
    t = t_quantile(0.5 + level / 2, n - 2)
    step = (s["xmax"] - s["xmin"]) / (points - 1)
    grid = spark.range(points).select(
        (F.lit(s["xmin"]) + F.col("id").cast("double") * F.lit(step)).alias("x"))
    fitted = F.lit(intercept) + F.lit(slope) * F.col("x")
    half = F.lit(t * se) * F.sqrt(F.lit(1.0 / n) + (F.col("x") - F.lit(s["avgx"])) ** 2
                                  / F.lit(s["sxx"]))
    return grid.select("x", fitted.alias("fitted"), (fitted - half).alias("lower"),
                       (fitted + half).alias("upper"))


def scatter_grid(df: DataFrame, x: str = "budget", y: str = "gross", bins: int = 20) -> DataFrame:
    """Counts of films on a ``bins`` x ``bins`` grid of equal-width bins between the
    minimum and maximum of each axis (the maximum falls in the last bin)."""
    bounds = df.agg(F.struct(F.min(x).alias("xmin"), F.max(x).alias("xmax"),
                             F.min(y).alias("ymin"), F.max(y).alias("ymax"))).scalar()

    def bin_of(c: str, lo: Column, hi: Column) -> Column:
        raw = F.floor((F.col(c) - lo).cast("double") / (hi - lo).cast("double") * bins)
        return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")

    return (df.select(x, y, bounds.alias("_b"))
            .select(bin_of(x, F.col("_b.xmin"), F.col("_b.xmax")).alias("x_bin"),
                    bin_of(y, F.col("_b.ymin"), F.col("_b.ymax")).alias("y_bin"))
            .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n")))


def top_grossing(movies: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-grossing cleaned films, ranked 1..k (ties by name, year,
    released, budget). The top-k runs per task before one small merge."""
    order = [F.desc("gross"), F.asc("name"), F.asc("year"), F.asc("released"), F.asc("budget")]
    top = clean(movies).orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "name", "year", "released", "budget", "gross"))


def release_year(movies: DataFrame) -> DataFrame:
    return movies.select("name", "year", "released",
                         last_digit_token("released").alias("yearcorrect"))


def gross_by_decade(films: DataFrame) -> DataFrame:
    """Films, gross and budget per release decade of cleaned films; films without a release year have decade NULL."""
    year = F.col("yearcorrect")
    return (films.groupBy((year - F.pmod(year, F.lit(10))).alias("decade"))
            .agg(F.count("*").alias("n_films"), F.sum("gross").alias("total_gross"), F.sum("budget").alias("total_budget"))
            .orderBy("decade"))


def attribute_effects(films: DataFrame) -> DataFrame:
    """The share of the variance of gross that each text attribute of cleaned films explains, largest adjusted share first.

    The films are grouped by all attributes in one pass. Variances are merged from central moments, so large
    sums do not cancel out. Shares are NULL for fewer than two films or a constant gross; the adjusted one also
    where no two films share a value.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in ATTRIBUTES])
    groups = (films.select(F.explode(pairs).alias("pair"), "gross").groupBy("pair.attribute", "pair.value")
              .agg((F.var_pop("gross") * F.count("*")).alias("rest")))
    within = groups.groupBy("attribute").agg(F.count("*").alias("k"), F.sum("rest").alias("within"))
    whole = films.agg(F.count("*").alias("n"), (F.var_pop("gross") * F.count("*")).alias("total"),
                      (F.min("gross") < F.max("gross")).alias("varies"))
    rows = whole.select("*", F.explode(F.array(*map(F.lit, ATTRIBUTES))).alias("attribute")).join(within, "attribute", "left")
    n, k, left = F.col("n"), F.col("k"), F.try_divide("within", "total")
    adjusted = F.when(F.col("varies") & (n > k), 1 - F.try_divide(left * (n - 1), n - k))
    return rows.select("attribute", F.coalesce("k", F.lit(0)).alias("n_values"),
                       F.when(F.col("varies"), F.greatest(1 - left, F.lit(0.0))).alias("explained"),
                       adjusted.alias("explained_adjusted")).orderBy(F.desc("explained_adjusted"))


# Jobs: each takes (spark, folder of the stored tables) and returns the result.

def clean_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_sorted(Tables(spark, base_dir).movies)


def missing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_profile(Tables(spark, base_dir).movies)


def incomplete_row_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return incomplete_row_count(Tables(spark, base_dir).movies)


def duplicate_row_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_row_count(Tables(spark, base_dir).movies)


def corr_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return corr_matrix(clean(Tables(spark, base_dir).movies), VARIABLES)


def corr_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return corr_pairs(Tables(spark, base_dir).movies)


def corr_with_gross_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return corr_with_gross(Tables(spark, base_dir).movies)


def budget_gross_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return budget_gross_fit(Tables(spark, base_dir).movies)


def budget_gross_grid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scatter_grid(clean(Tables(spark, base_dir).movies))


def top_grossing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_grossing(Tables(spark, base_dir).movies)


def release_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return release_year(Tables(spark, base_dir).movies)


def regression_band_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression_band(spark, clean(Tables(spark, base_dir).movies))


def gross_by_decade_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gross_by_decade(clean(Tables(spark, base_dir).movies))


def attribute_effects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribute_effects(clean(Tables(spark, base_dir).movies))
