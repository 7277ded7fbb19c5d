"""Preference pairs for training: one prompt, and a chosen and a rejected completion with marks for the loss.

The turns that both conversations share from the start form the prompt and are rendered
once. Each completion is a list of text parts; only what the assistant says is learned from.
All steps are built-in functions around one aggregation by pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

TURN_START, ROLE_END, TURN_END = "<|", "|>\n", "<|end|>\n"


def escaped(text: Column) -> Column:
    r"""``text`` with one more backslash inside whatever looks like a mark: ``<|`` becomes ``<\|``, and ``|>`` becomes ``|\>``.

    So no text can end its turn or open another one. Taking one backslash away again restores the text."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|"), r"\|(\\*)>", r"|$1\\>")


def _turns(side: str, gather: Callable[[Column], Column]) -> Column:
    """The turns of one side in order, as (role, text). Equal turn numbers are ordered by role and text."""
    turn = F.struct("turn", *(escaped(F.coalesce(name, F.lit(""))).alias(name) for name in ("role", "text")))
    found = F.sort_array(gather(F.when(F.col("side") == side, turn)))
    return F.transform(found, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(ROLE_END))


def _completion(turns: str) -> Column:
    rest = F.slice(F.col(turns), F.col("n_shared") + 1, F.size(turns))
    return F.flatten(F.transform(rest, lambda turn: F.array(
        F.struct(_header(turn).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(turn["text"], F.lit(TURN_END)).alias("text"), (turn["role"] == "assistant").alias("learn")))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, n_shared, prompt, chosen and rejected (arrays of text and learn).

    ``turns`` has pair_id, side (``chosen`` or ``rejected``; others are ignored), turn, role and text. Null roles
    and texts are empty. A repeated row is a repeated turn. A side that ends within the shared turns has an empty
    completion. Nothing tells which rows without a pair_id belong together: each forms a pair of its own with one
    side empty, and is not gathered with others, however many there are. Marks within roles and texts are ``escaped``.
    """
    used = turns.where(F.col("side").isin("chosen", "rejected"))
    paired = used.where("pair_id is not null").groupBy("pair_id").agg(
        _turns("chosen", F.collect_list).alias("a"), _turns("rejected", F.collect_list).alias("b"))
    single = used.where("pair_id is null").select(
        "pair_id", *(_turns(side, lambda turn: F.array_compact(F.array(turn))).alias(name)
                     for side, name in (("chosen", "a"), ("rejected", "b"))))
    sides = paired.unionByName(single)
    shorter = F.least(F.size("a"), F.size("b"))
    differing = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | (F.get("a", i) != F.get("b", i)))
    shared = sides.withColumn("n_shared", F.array_min(differing))
    prompt = F.transform(F.slice("a", F.lit(1), F.col("n_shared")),
                         lambda turn: F.concat(_header(turn), turn["text"], F.lit(TURN_END)))
    return shared.select("pair_id", "n_shared", F.array_join(prompt, "").alias("prompt"),
                         _completion("a").alias("chosen"), _completion("b").alias("rejected"))
