"""Licence texts found by digest: two texts that say the same have the same canonical form.

The canonical form drops copyright lines, case, punctuation and line breaks and settles on
one spelling of words that licences write differently. The digests of entire texts are
hash-joined to those of the known licences.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.licence_texts import LICENCE_TEXTS
from strata.llm.text_arrays import split_words, text_slices

# A line that names a holder or a year, not one that speaks about "the above copyright notice"
# nor item (c) of a list in the Apache and Mozilla licences.
_COPYRIGHT_LINE = re.compile(
    rb"^[^\w\n]*(?:copyright[ \t]*(?:\(c\)|\xc2\xa9|[0-9<\[]|by\b)|\(c\)(?![ \t]+(?:you|under|the licenses|representations)\b)"
    rb"|\xc2\xa9|all rights reserved)[^\n]*$", re.I | re.M)
_LINE_MARKS = re.compile("‘|’|“|”|–|—|•| ".encode())

# Spellings that licence matching treats as equal.
EQUIVALENT_WORDS = {
    b"licence": b"license", b"licences": b"licenses", b"licenced": b"licensed", b"sublicence": b"sublicense",
    b"authorisation": b"authorization", b"authorised": b"authorized", b"centre": b"center",
    b"favour": b"favor", b"favourite": b"favorite", b"fulfil": b"fulfill", b"fulfilment": b"fulfillment",
    b"initialise": b"initialize", b"judgement": b"judgment", b"labelling": b"labeling", b"merchantibility": b"merchantability",
    b"organisation": b"organization", b"organisations": b"organizations", b"owner": b"holder", b"owners": b"holders",
    b"percent": b"per cent", b"recognised": b"recognized", b"utilisation": b"utilization", b"whilst": b"while",
    b"wilful": b"willful", b"https": b"http",
}


def canonical_digest(text: bytes) -> bytes | None:
    """SHA-256 of the canonical form; None for a text without words."""
    words = split_words(_LINE_MARKS.sub(b" ", _COPYRIGHT_LINE.sub(b"", text)))
    return hashlib.sha256(b" ".join(map(EQUIVALENT_WORDS.get, words, words))).digest() if words else None


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, texts in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(map(canonical_digest, texts), pa.binary())], names=["doc_id", "digest"])


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """(digest, licence) of the known texts; of equal texts the first name counts."""
    digests: dict[bytes, str] = {}
    for name, text in texts:
        digests.setdefault(canonical_digest(text.encode()), name)
    return spark.createDataFrame(list(digests.items()), "digest binary, licence string")


def licence_scan(documents: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest in hex, licence) of every document; licence is null unless the entire text is a known one.

    Null and empty texts, and texts of copyright lines alone, have no digest.
    """
    digests = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _digest_rows, "doc_id long, digest binary")
    return digests.join(known, "digest", "left").select(
        "doc_id", F.lower(F.hex("digest")).alias("digest"), "licence")


def licence_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document of the folder whose entire text is one."""
    return licence_scan(spark.read.parquet(f"{folder}/documents.parquet"), known_digests(spark, LICENCE_TEXTS))
