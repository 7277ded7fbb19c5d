"""Groups of documents with nearly equal SimHash fingerprints, found through an index of their bytes by position.

Two 64-bit fingerprints that differ in ``MAX_BITS`` = 2 bits differ in two bytes at most, so at
least ``LEAST_EQUAL`` = 6 of their 8 bytes are equal at the same position. That is the filter:

1. The index lists each distinct fingerprint under six keys of four bytes and their positions.
   The positions are chosen so that any two bytes may differ and one key still holds.
2. In each list the equal bytes of every pair are counted. Pairs with fewer than six are
   dropped, the others verified bit by bit.
3. A list with more than ``LONG_LIST`` fingerprints is cut up first: its fingerprints are listed again
   under each pair of the four bytes left. Six bytes are fixed then, so no such list can hold
   more than 65,536 fingerprints, whatever the data.

Copies share one fingerprint and enter the index once, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm.components import components
from strata.llm.hot_keys import join_by_key
from strata.llm.shared_tables import stored
from strata.llm.text_arrays import text_slices

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
LEAST_EQUAL = 8 - MAX_BITS
LONG_LIST = 4096
# Shingles hashed, and pairs compared, at a time.
BLOCK = 1 << 16
BLOCK_PAIRS = 1 << 20

# Bytes are kept in pairs (0, 1), (2, 3), (4, 5), (6, 7): two differing bytes leave two pairs whole.
FOUR_BYTES = [(*a, *b) for a, b in combinations([(0, 1), (2, 3), (4, 5), (6, 7)], 2)]


def fingerprint(text: bytes) -> int:
    """A bit is 1 if it is set in the hashes of over half the word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    span = min(SHINGLE_WORDS, len(words))
    edges = np.cumsum([0, *(len(word) + 1 for word in words)])
    line = b" ".join(words)
    n = len(words) - span + 1 if words else 0
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        stop = min(n, at + BLOCK)
        cuts = zip(edges[at:stop].tolist(), edges[at + span:stop + span].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in cuts], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprint_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, texts in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array([fingerprint(text) for text in texts], pa.int64())],
            names=["doc_id", "bits"])


def _key(positions: tuple[int, ...]) -> Column:
    """The bytes at the positions, all others 0, with the positions themselves."""
    mask = sum(0xFF << 8 * i for i in positions)
    return F.struct(F.lit(sum(1 << i for i in positions)).alias("positions"),
                    F.col("bits").bitwiseAND(F.lit(int(np.uint64(mask).astype(np.int64)))).alias("bytes"))


def similar_pairs(fingerprints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``MAX_BITS`` bits do, but without circles."""
    group = np.arange(len(fingerprints))
    rows = max(1, BLOCK_PAIRS // len(fingerprints))
    for at in range(0, len(fingerprints), rows):
        differing = (fingerprints[at:at + rows, None] ^ fingerprints[at:]).view(np.uint64)
        equal = (differing.view(np.uint8).reshape(*differing.shape, 8) == 0).sum(axis=2, dtype=np.uint8)
        left, right = np.nonzero(equal >= LEAST_EQUAL)
        close = (np.bitwise_count(differing[left, right]) <= MAX_BITS) & (left < right)
        for i, j in zip((left[close] + at).tolist(), (right[close] + at).tolist()):
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield int(fingerprints[i]), int(fingerprints[j])


def _link_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the posting lists, each of which is one row."""
    for batch in batches:
        for listed in batch.column("listed"):
            links = np.array(list(similar_pairs(listed.values.to_numpy())), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _lists(postings: DataFrame) -> DataFrame:
    return postings.groupBy("key").agg(F.collect_list("bits").alias("listed"))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """(a, b) pairs of the distinct ``bits`` that link all those within ``MAX_BITS`` bits, directly or through others."""
    postings = fingerprints.select("bits", F.explode(F.array(*map(_key, FOUR_BYTES))).alias("key"))
    sizes = stored(postings.groupBy("key").count().where("count > 1"), "posting-sizes")
    short = postings.join(sizes.where(F.col("count") <= LONG_LIST), "key", "left_semi")
    cut = [F.when(F.col("key.positions") == sum(1 << i for i in four),
                  F.array(*(_key((*four, *two)) for two in combinations(sorted({*range(8)} - {*four}), 2))))
           for four in FOUR_BYTES]
    long = (postings.join(sizes.where(F.col("count") > LONG_LIST), "key", "left_semi")
            .select("bits", F.explode(F.coalesce(*cut)).alias("key")).distinct())
    return _lists(short).unionByName(_lists(long)).where(F.size("listed") > 1).select("listed").mapInArrow(
        _link_rows, "a long, b long")


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in two bits or fewer.
    Texts without words, null ones included, have the fingerprint zero and are linked like any
    other. Rows may share a doc_id or lack it; a group without any doc_id has no component_id.
    """
    signed = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _fingerprint_rows, "doc_id long, bits long"), "fingerprints")
    nodes = stored(signed.groupBy("bits").agg(F.min("doc_id").alias("head"), F.count("*").alias("n_rows")), "distinct")
    roots = components(fingerprint_links(nodes.select("bits"))).withColumnRenamed("node", "bits")
    rooted = nodes.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    heads = rooted.groupBy("root").agg(F.min("head").alias("component_id"))
    found = stored(rooted.join(heads, "root").select("bits", "component_id", "n_rows"), "fingerprint-groups")
    return join_by_key(signed, found, "bits", "n_rows").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint groups of the documents of the folder."""
    return fingerprint_groups(spark.read.parquet(f"{folder}/documents.parquet"))
