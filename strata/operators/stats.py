"""Correlation and least-squares helpers built on Spark's pairwise aggregates.

``regr_sxx``, ``regr_syy`` and ``regr_sxy`` skip rows where either side is NULL, so every
pair uses exactly the rows where both variables are present. Whether a variable is constant there is told by its
least and greatest value: sums of squares merged from several tasks can leave a tiny rest. All pairs
come out of one aggregation pass (partial aggregates per task, merged after the
shuffle), however many rows there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def varies(x: Column, y: Column) -> Column:
    """Whether ``x`` has two different values among the rows where both are non-NULL."""
    both = F.when(y.isNotNull(), x)
    return F.coalesce(F.min(both) < F.max(both), F.lit(False))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL when either
    variable is constant there or fewer than two such rows exist."""
    a, b = F.col(x), F.col(y)
    if x == y:
        return F.when(varies(a, a), F.lit(1.0))
    return F.when(varies(a, b) & varies(b, a), F.try_divide(
        F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a))))


def _pair(a: str, b: str) -> str:
    return "\u0001".join(sorted((a, b)))


def _correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row with the correlation of each pair, from one aggregation."""
    names = {_pair(a, b): sorted((a, b)) for a, b in pairs}
    used = sorted({c for pair in pairs for c in pair})
    return df.select(*[F.col(c).cast("double").alias(c) for c in used]).agg(
        *[pearson(a, b).cast("double").alias(name) for name, (a, b) in names.items()])


def _as_rows(wide: DataFrame, rows: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def corr_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair (var_a, var_b, r) of ``cols``, diagonal included; r(a, b) is
    computed once for both orders."""
    pairs = [(a, b) for a in cols for b in cols]
    return _as_rows(_correlations(df, pairs), [
        F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(f"`{_pair(a, b)}`").alias("r"))
        for a, b in pairs])


def corr_with(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """(variable, r) of each of ``cols`` with ``target``; no other pair is computed."""
    return _as_rows(_correlations(df, [(c, target) for c in cols]), [
        F.struct(F.lit(c).alias("variable"), F.col(f"`{_pair(c, target)}`").alias("r")) for c in cols])


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The correlation matrix: one row per variable, one double column per variable."""
    return _as_rows(_correlations(df, [(a, b) for a in cols for b in cols]), [
        F.struct(F.lit(a).alias("variable"), *[F.col(f"`{_pair(a, b)}`").alias(b) for b in cols])
        for a in cols])


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t distribution with ``df`` degrees of freedom, for
    0.5 <= p < 1, by bisection on the exact distribution function."""
    if df <= 0 or not 0.5 <= p < 1:
        return float("nan")
    lo, hi = 0.0, 1.0
    while _t_cdf(hi, df) < p:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if _t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _t_cdf(t: float, df: float) -> float:
    """P(T <= t) for t >= 0: 1 - I_x(df/2, 1/2) / 2 with x = df / (df + t^2)."""
    x = df / (df + t * t)
    return 1.0 - 0.5 * _beta_inc(df / 2.0, 0.5, x)


def _beta_inc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b) (continued fraction, Lentz)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _beta_inc(b, a, 1.0 - x)
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    f = d
    for m in range(1, 500):
        for num in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                    -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            f *= c * d
        if abs(c * d - 1.0) < 1e-16:
            break
    return math.exp(ln_front) * f / a
