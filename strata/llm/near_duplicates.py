"""Groups of near-duplicate documents: MinHash bands for candidates, odd sketches to screen them, full sets to confirm.

1. Each text becomes the set of its distinct word shingles. From ``SAMPLES`` MinHash values
   of the set come ``BANDS`` band keys and an odd sketch: a bitmap in which every sample flips
   one bit. Two samples that agree cancel out, so the number of set bits in the XOR of two
   sketches tells how many samples differ, most precisely for very similar sets.
2. Sets that share a band key are candidates. They are not paired up: each is linked to the
   smallest node of its band, and the connected components of these links are clusters
   that hold every candidate pair.
3. Each cluster is resolved with its full sets. A set is compared only with sets that no
   confirmed link joins to it yet: first by sketch, then by the exact size of the
   intersection. So a group of thousands of copies costs about one comparison for each copy.
   Large clusters are cut into blocks, and each pair of blocks is a task of its own.

A pair at 80 % similarity shares no band with probability (1 - 0.8 ** 5) ** 32, about three in a
million; at 85 % it is below 1e-8.
Equal sets are one node from the start. Node ids and shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.components import components
from strata.llm.hot_keys import join_by_key
from strata.llm.shared_tables import stored
from strata.llm.text_arrays import WordHashes, distinct, mix, ngram_hashes, text_slices

SHINGLE_WORDS = 5
PERCENT = 85
# The lowest similarity the bands are laid out for; copies from here on are of no use for training.
LEAST_PERCENT = 80
BANDS, BAND_SAMPLES = 32, 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
# Shingles in one block of a large cluster: what a task holds is two such blocks.
BLOCK_SHINGLES = 3_000_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, SAMPLES, np.uint32)
_SIGNATURE = ("doc_id long, text_key long, node long, n_shingles long, bands array<long>, sketch binary")


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, in order; all words as one run if there are fewer."""
    if not len(words):
        return words
    return distinct(ngram_hashes(words, tuple(range(min(size, len(words))))))


def minhash(sets: list[np.ndarray]) -> np.ndarray:
    """``SAMPLES`` MinHash values of each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(sets), SAMPLES), np.uint32)
    scratch = np.empty_like(values)
    for i in range(SAMPLES):
        np.multiply(values, _FACTORS[i], out=scratch)
        scratch ^= _SHIFTS[i]
        found[:, i] = np.minimum.reduceat(scratch, starts)
    return found


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples, one row of bytes for each set."""
    spots = mix(samples.astype(np.uint64) << np.uint64(8) | np.arange(SAMPLES, dtype=np.uint64))
    spots = (spots >> np.uint64(55)).astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(spots.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), SKETCH_BITS), axis=1)


def band_keys(samples: np.ndarray) -> np.ndarray:
    parts = samples.reshape(len(samples), BANDS, BAND_SAMPLES).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_SAMPLES):
        keys = mix(keys + parts[:, :, i])
    return keys.view(np.int64)


def max_sketch_bits(percent: int) -> int:
    """Bits in which the sketches of a pair with ``percent`` % similarity may differ.

    Each differing sample flips two bits at most. At 85 % similarity more than 48 of the 160
    samples differ once in two million pairs, at 80 % more than 59 once in four million.
    """
    return 2 * (48 if percent >= 85 else 59)


def _sets(texts: list[bytes], hashes: WordHashes) -> list[np.ndarray]:
    words, starts = hashes.of_texts(texts, lambda text: text.lower().split())
    return [shingle_set(words[a:b]) for a, b in zip(starts[:-1], starts[1:])]


def _node(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[:1].view(np.int64)[0])


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for piece, texts in text_slices(batches, max_bytes=1 << 20):
        sets = _sets(texts, hashes)
        full = [i for i, x in enumerate(sets) if len(x)]
        bands, sketches, nodes = ([None] * len(sets) for _ in range(3))
        if full:
            samples = minhash([sets[i] for i in full])
            for i, keys, sketch in zip(full, band_keys(samples), odd_sketches(samples)):
                bands[i], sketches[i], nodes[i] = keys, sketch.tobytes(), _node(sets[i])
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), piece.column("text_key"), pa.array(nodes, pa.int64()),
             pa.array([len(x) for x in sets], pa.int64()), pa.array(bands, pa.list_(pa.int64())),
             pa.array(sketches, pa.binary())],
            names=["doc_id", "text_key", "node", "n_shingles", "bands", "sketch"])


def confirmed_links(nodes: list[int], sets: list[np.ndarray], sketches: np.ndarray,
                    percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Links that join the same nodes as all pairs with ``percent`` % similarity do, but without circles."""
    sizes = np.array([len(x) for x in sets])
    group = np.arange(len(sets))
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        least, most = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * least >= percent * most]
        differing = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        others = others[differing <= max_sketch_bits(percent)]
        for at in range(0, len(others), 256):
            part = others[at:at + 256]
            together = np.concatenate([sets[j] for j in part])
            place = np.searchsorted(sets[i], together)
            place[place == sizes[i]] = 0
            common = np.add.reduceat(sets[i][place] == together, np.cumsum([0, *sizes[part[:-1]]]), dtype=np.int64)
            linked = part[100 * common >= percent * (sizes[i] + sizes[part] - common)]
            for j in linked:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    yield nodes[i], nodes[j]


def _cluster_rows(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Confirmed links of the clusters, which come one after another."""
    hashes, current = WordHashes(), None
    members: dict[int, tuple[np.ndarray, bytes]] = {}

    def resolved() -> pa.RecordBatch:
        sketches = np.frombuffer(b"".join(x[1] for x in members.values()), np.uint64)
        links = list(confirmed_links(list(members), [x[0] for x in members.values()],
                                     sketches.reshape(len(members), -1), percent))
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                                          names=["a", "b"])

    for piece, texts in text_slices(batches):
        columns = (piece.column(name).to_pylist() for name in ("cluster", "low", "high", "node", "sketch"))
        for cluster, low, high, node, sketch, shingles in zip(*columns, _sets(texts, hashes)):
            if (cluster, low, high) != current:
                if len(members) > 1:
                    yield resolved()
                members, current = {}, (cluster, low, high)
            if _node(shingles) == node:  # another text under the same id and text hash is not meant
                members[node] = shingles, sketch
    if len(members) > 1:
        yield resolved()


def _clusters(nodes: DataFrame) -> DataFrame:
    """(node, root) of the nodes that share band keys, directly or through others."""
    keys = nodes.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return components(keys.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b")))


def _blocks(members: DataFrame) -> DataFrame:
    """Give every member the pairs of blocks (low, high) in which its cluster is resolved.

    A cluster of k blocks has a task for each pair of them; nearly all clusters have one block.
    """
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    pairs = F.when(F.col("n_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda other: other != F.col("block")))
    return (members.join(sizes, "cluster").withColumn("block", block)
            .withColumn("other", F.explode(pairs))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable over links) and kept.

    Two documents are linked if their shingle sets have at least ``percent`` % in common
    (``LEAST_PERCENT`` or more; the bands are laid out for that). Null and empty texts have no shingles and
    are linked with nothing. ``kept`` marks the document whose id names the component.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"the bands find similarities from {LEAST_PERCENT} % on")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.xxhash64("text").alias("text_key"))
    signed = stored(texts.mapInArrow(_signature_rows, _SIGNATURE), "signatures")
    filled = signed.where("node is not null")
    clusters = _clusters(filled.select("node", "bands").dropDuplicates(["node"]))
    # One text stands for each node; its id and hash find it among the documents.
    chosen = (filled.join(clusters.union(clusters.select("root", "root").distinct()), "node")
              .groupBy("node").agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "root", "sketch")).alias("row"))
              .select("node", F.col("row.doc_id").alias("chosen_id"), "row.text_key", "row.n_shingles",
                      F.col("row.root").alias("cluster"), "row.sketch"))
    members = _blocks(chosen).drop("block", "other", "n_blocks")
    with_text = members.join(texts, (texts["text_key"] == members["text_key"])
                             & texts["doc_id"].eqNullSafe(members["chosen_id"]))
    order = ["cluster", "low", "high"]
    links = (with_text.select(*order, "node", "sketch", "text").repartition(*order).sortWithinPartitions(*order)
             .mapInArrow(partial(_cluster_rows, percent=percent), "a long, b long"))
    # Texts without shingles share the node null, which has no head. Copies are one row here, however many they are.
    sets = signed.groupBy("node").agg(F.min(F.when(F.col("node").isNotNull(), F.col("doc_id"))).alias("least"),
                                      F.count("*").alias("n_rows"))
    rooted = sets.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    heads = rooted.groupBy("root").agg(F.min("least").alias("head"))
    found = stored(rooted.join(heads, rooted["root"].eqNullSafe(heads["root"])).select("node", "head", "n_rows"), "groups")
    component = F.coalesce("head", "doc_id")
    return join_by_key(signed.select("doc_id", "n_shingles", "node"), found, "node", "n_rows").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without those that another one of their group stands for, with all their columns.

    Groups are linked from ``LEAST_PERCENT`` % similarity on. Rows that share a doc_id stay or
    go together; rows without a doc_id stay.
    """
    repeated = near_duplicate_groups(documents, LEAST_PERCENT).where("not kept").select("doc_id").distinct()
    return documents.join(repeated, "doc_id", "left_anti").select(documents.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents of the folder."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
