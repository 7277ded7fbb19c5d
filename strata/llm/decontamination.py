"""Benchmark passages inside training documents, found through a positional inverted index.

``build_index`` stores the postings of every training word: for each segment (a run of
whole documents of about ``SEGMENT_WORDS`` words) and each word, the positions at which
it occurs. ``phrase_matches`` takes test items in blocks of bounded size. For each window of an
item it starts from the posting list of the window's rarest word in the corpus, shifted by
the word's place in the window, and intersects it with the shifted lists of the next rarer
words; what is left are exact occurrences. With ``distance`` it also returns places where all
words of a window stand near each other in any order.

Words are 64-bit hashes, so a false match would need ten chance collisions in a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.llm.shared_tables import stored
from strata.llm.text_arrays import WordHashes, split_words, text_slices

SEGMENT_WORDS = 2_000_000
WINDOW_WORDS = 10
# Words of test items matched at a time; bounds what is sent to every task.
BLOCK_WORDS = 500_000

# A row without a term lists the segment's documents: their ids, and where each starts (with the end of the last).
INDEX_SCHEMA = "segment long, term long, n long, positions array<int>, doc_ids array<long>"


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def _segment_rows(segment: int, words: np.ndarray, starts: np.ndarray, doc_ids: list) -> Iterator[pa.RecordBatch]:
    """Posting lists as gaps between positions, which Parquet packs into a few bits each."""
    yield pa.RecordBatch.from_pydict(
        {"segment": [segment], "term": [None], "n": [len(doc_ids)],
         "positions": [starts.tolist()], "doc_ids": [doc_ids]},
        schema=pa.schema([("segment", pa.int64()), ("term", pa.int64()), ("n", pa.int64()),
                          ("positions", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64()))]))
    order = np.argsort(words, kind="stable").astype(np.int32)
    sorted_words = words[order]
    first = np.flatnonzero(np.append(len(words) > 0, sorted_words[1:] != sorted_words[:-1])[:len(words)])
    gaps = np.diff(order, prepend=np.int32(0))
    gaps[first] = order[first]
    counts = np.diff(np.append(first, len(words)))
    for at in range(0, len(first), 50_000):
        part = slice(at, at + 50_000)
        last = first[at + 50_000] if at + 50_000 < len(first) else len(words)
        n = len(first[part])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, segment)), pa.array(sorted_words[first[part]].view(np.int64)),
             pa.array(counts[part]), _lists(gaps[first[at]:last], first[part] - first[at]),
             pa.nulls(n, pa.list_(pa.int64()))],
            names=["segment", "term", "n", "positions", "doc_ids"])


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, number = WordHashes(), TaskContext.get().partitionId() << 32
    words, starts, doc_ids, total = [], [0], [], 0
    for piece, texts in text_slices(batches):
        found, ends = hashes.of_texts(texts, split_words)
        words.append(found)
        starts += (ends[1:] + total).tolist()
        doc_ids += piece.column("doc_id").to_pylist()
        total += len(found)
        if total >= SEGMENT_WORDS:
            yield from _segment_rows(number, np.concatenate(words), np.array(starts), doc_ids)
            words, starts, doc_ids, total, number = [], [0], [], 0, number + 1
    if doc_ids:
        yield from _segment_rows(number, np.concatenate(words), np.array(starts), doc_ids)


def build_index(documents: DataFrame) -> DataFrame:
    """The stored index over (doc_id, text). A null text has no words; every row is a document of its own."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(_index_rows, INDEX_SCHEMA), "word-index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """(segment, document, doc_id, n_words) of every indexed row; ``document`` is its place in the segment."""
    return (index.where("term is null")
            .select("segment", "positions", F.posexplode("doc_ids").alias("document", "doc_id"))
            .select("segment", "document", "doc_id",
                    F.expr("cast(positions[document + 1] - positions[document] as long)").alias("n_words")))


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Word hashes of the test items, in blocks of about ``BLOCK_WORDS`` words."""
    hashes, block, size = WordHashes(), [], 0
    for item_id, text in items.where("text is not null").select("item_id", "text").toLocalIterator():
        words = hashes.of(split_words(text.encode()))
        if len(words):
            block.append((item_id, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def intersect(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The values of ``starts`` that ``positions`` holds too; both are in order."""
    at = np.searchsorted(positions, starts)
    at[at == len(positions)] = 0
    return starts[positions[at] == starts]


def exact_starts(window: np.ndarray, by_rarity: np.ndarray, postings: dict[int, np.ndarray]) -> np.ndarray:
    """Where the words of ``window`` stand in a row, from its rarest word to its commonest."""
    starts = None
    for place in by_rarity:
        positions = postings.get(int(window[place]))
        if positions is None:
            return np.empty(0, np.int64)
        starts = positions - place if starts is None else intersect(starts, positions - place)
        if not len(starts):
            break
    return starts


def near_places(window: np.ndarray, by_rarity: np.ndarray, postings: dict[int, np.ndarray],
                distance: int) -> np.ndarray:
    """Positions of the rarest word that have every other word within ``distance`` words."""
    places = postings.get(int(window[by_rarity[0]]), np.empty(0, np.int64))
    for place in by_rarity[1:]:
        positions = postings.get(int(window[place]), np.empty(0, np.int64))
        low = np.searchsorted(positions, places - distance)
        places = places[low < np.searchsorted(positions, places + distance, side="right")]
    return places


def _spans(first: np.ndarray, after: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of the runs covered by the ranges; ranges that leave their document are no match."""
    order = np.lexsort((after, first))
    first, after = first[order], after[order]
    document = np.searchsorted(bounds, first, side="right") - 1
    inside = (first >= 0) & (after <= bounds[np.minimum(document + 1, len(bounds) - 1)])
    first, after, document = first[inside], after[inside], document[inside]
    reach = np.maximum.accumulate(after) if len(after) else after
    opens = np.flatnonzero(np.append(True, (first[1:] > reach[:-1]) | (document[1:] != document[:-1]))[:len(first)])
    closes = np.append(opens[1:] - 1, len(first) - 1)[:len(opens)]
    base = bounds[document[opens]]
    return document[opens], first[opens] - base, reach[closes] - base


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    rows = (row for batch in batches
            for row in zip(batch.column("segment").to_pylist(), batch.column("term").to_pylist(),
                           (x.values.to_numpy() for x in batch.column("positions"))))
    return groupby(rows, key=lambda row: row[0])


def phrase_matches(index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                   distance: int | None = None) -> DataFrame:
    """(segment, document, item_id, kind, first, after): runs of document words covered by windows of an item.

    A window is ``window_words`` consecutive words of an item, or all of a shorter item.
    ``kind`` is ``phrase``, and with ``distance`` also ``near``: then ``first`` is a place of
    the window's rarest word around which all others stand within ``distance`` words.
    Items without words match nothing; items with the same id count as one.
    """
    spark = index.sparkSession
    schema = "segment long, document long, item_id long, kind string, first long, after long"
    found = spark.createDataFrame([], schema)
    for block in _item_blocks(items):
        terms = np.unique(np.concatenate([words for _, words in block])).view(np.int64)
        # At most BLOCK_WORDS numbers: sent to every task, so that the postings stay where they are.
        wanted = F.broadcast(spark.createDataFrame(pd.DataFrame({"term": terms})))
        # One row for each word of the block: as bounded as the block itself.
        frequency = dict(index.join(wanted, "term", "left_semi").groupBy("term").agg(F.sum("n")).collect())
        shared = spark.sparkContext.broadcast((block, frequency))

        def match(batches, shared=shared):
            block, frequency = shared.value
            for segment, rows in _groups(batches):
                postings, bounds = {}, None
                for _, term, positions in rows:
                    if term is None:
                        bounds = positions.astype(np.int64)
                    else:
                        postings[term & 0xFFFFFFFFFFFFFFFF] = np.cumsum(positions, dtype=np.int64)
                for item_id, words in block:
                    width = min(window_words, len(words))
                    counts = np.array([frequency.get(int(x), 0) for x in words.view(np.int64)])
                    starts, near = [], []
                    for at in range(len(words) - width + 1):
                        window = words[at:at + width]
                        by_rarity = np.argsort(counts[at:at + width], kind="stable")
                        if int(window[by_rarity[0]]) in postings:
                            starts.append(exact_starts(window, by_rarity, postings))
                            if distance is not None:
                                near.append(near_places(window, by_rarity, postings, distance))
                    for kind, places, length in (("phrase", starts, width), ("near", near, 1)):
                        if sum(map(len, places)):
                            first = np.unique(np.concatenate(places))
                            document, first, after = _spans(first, first + length, bounds)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(first), segment)), pa.array(document),
                                 pa.array([item_id] * len(first), pa.int64()), pa.array([kind] * len(first), pa.string()),
                                 pa.array(first), pa.array(after)],
                                names=["segment", "document", "item_id", "kind", "first", "after"])

        lists = (index.join(wanted, "term", "left_semi").select("segment", "term", "positions")
                 .union(index.where("term is null").select("segment", "term", "positions")))
        found = found.union(lists.repartition("segment").sortWithinPartitions("segment").mapInArrow(match, schema))
    return found


def contamination(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its words, how many lie in passages of test items, and of which items.

    Columns: doc_id, n_words, n_hit, n_items, item_ids (as strings, in order), contaminated.
    Null and empty texts have no words and are clean.
    """
    index = build_index(documents)
    matches = phrase_matches(index, items, window_words)
    key = ["segment", "document"]
    earlier = Window.partitionBy(*key).orderBy("first", "after", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    hits = (matches.withColumn("covered", F.coalesce(F.max("after").over(earlier), F.lit(0)))
            .groupBy(*key)
            .agg(F.sum(F.greatest(F.lit(0), F.col("after") - F.greatest("first", "covered"))).alias("n_hit"),
                 F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return indexed_documents(index).join(hits, key, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"), (n_hit > 0).alias("contaminated"))


def without_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any passage of a test item, with all their columns. Rows without a doc_id stay."""
    found = contamination(documents, items).where("contaminated").select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found in it."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
