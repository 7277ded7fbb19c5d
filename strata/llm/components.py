"""Connected components of a link table, by repeated aggregations and joins on node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.session import checkpoint_root


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them (or on the node itself).

    With ``larger_only`` each node passes on its larger neighbours, otherwise its smaller
    ones. Both keep the components as they are, and taken in turn they flatten every
    component to a star around its smallest node.
    """
    if larger_only:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.least(F.col("a"), F.min("b"))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = F.min("b")
    roots = sides.groupBy("a").agg(least.alias("root"))
    moved = sides.join(roots, "a")
    if larger_only:
        pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            roots.select("a", F.col("root").alias("b")))
    return pairs.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the smallest node reachable from it.

    Links to itself and repeated links do no harm; nodes without another node are left out.
    Each round is checkpointed in the shared folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").distinct().checkpoint()
    before = None
    while True:
        links = _star(_star(links, True), False).checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                          F.count_if(F.col("a") < F.col("b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
