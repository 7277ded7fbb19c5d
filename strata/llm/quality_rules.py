"""Quality filter: fixed rules, then a log-likelihood ratio between trusted and all text.

The texts that people labelled as good form the trusted target; all documents form the raw
corpus. Both become a multinomial distribution over hashed n-grams of ``GRAM_BYTES`` bytes,
counted over every whole text. A document's score is the mean over its n-grams of
log(target / raw), so that long and short texts compare; below ``LEAST_SCORE`` it goes.
Byte n-grams see symbols, capitals and markup in any language without a word list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from strata.llm.shared_tables import stored
from strata.llm.text_arrays import WordHashes, ngram_hashes, text_slices, whole_rows

GRAM_BYTES = 4
BUCKET_BITS = 16
LEAST_SCORE = -0.5
# Log-likelihood ratios are summed in units of 1 / RATIO_UNITS.
RATIO_UNITS = 1 << 24
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5
# Marks for the ids of trusted texts: 2 ** 26 bits, so 8 MB go to every task whatever the corpus.
ID_BITS = 26

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTERS = _CAPITALS | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_MARKS = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
# A code point has one byte that does not continue another.
_WORD_CHARS = ~_SPACES & ((np.arange(256) & 0xC0) != 0x80)


def _totals(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the flags within each text."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[ends])


def _text_ends(texts: list[bytes]) -> np.ndarray:
    return np.cumsum([0, *map(len, texts)])


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte but the last three."""
    grams = np.zeros(max(0, len(data) - GRAM_BYTES + 1), np.uint32)
    for i in range(GRAM_BYTES):
        grams |= data[i:i + len(grams)].astype(np.uint32) << np.uint32(8 * i)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _inside(texts_ends: np.ndarray, n: int) -> np.ndarray:
    """False for n-grams that run over the end of their text."""
    inside = np.ones(n, bool)
    for back in range(1, GRAM_BYTES):
        at = texts_ends[1:] - back
        inside[at[(at >= 0) & (at < n)]] = False
    return inside


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for _, texts in text_slices(batches):
        buckets = gram_buckets(np.frombuffer(b"".join(texts), np.uint8))
        counts += np.bincount(buckets[_inside(_text_ends(texts), len(buckets))], minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def gram_counts(texts: DataFrame) -> np.ndarray:
    """N-grams of all texts by bucket: each task sends one count for each bucket, at most ``2 ** BUCKET_BITS``."""
    rows = texts.select("text").mapInArrow(_count_rows, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(1 << BUCKET_BITS)
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def texts_with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents whose doc_id is among ``ids``.

    A bitmap of hashed ids picks them where they lie, with a few strays that share a mark. An exact
    join of ids alone finds the strays. They are stored, so Spark knows their size: while they are
    few it sends them to the texts, and only beyond that does it shuffle texts.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << ID_BITS)) + 1
    marks = (ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = documents.select("doc_id", "text").join(
        F.broadcast(marks), (F.bitmap_bucket_number(slot) == F.col("bucket"))
        & (F.getbit(byte, (place % 8).cast("int")) == 1), "left_semi")
    strays = stored(likely.select("doc_id").join(ids, "doc_id", "left_anti"), "stray-ids")
    return likely.where("doc_id is not null").join(strays, "doc_id", "left_anti")


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """log(target / raw) of each bucket's probability. The raw distribution, as heavy as a thousandth of
    the target counts (at least one n-gram), smooths the target; without target texts all ratios are 0."""
    base = (raw + 1) / (raw + 1).sum()
    smoothing = max(1.0, target.sum() / 1000)
    return np.log((target + smoothing * base) / (target.sum() + smoothing) / base)


def repeated_words(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, its words in runs of ``REPEAT_WORDS`` words that occur twice or more in it."""
    runs = ngram_hashes(words, tuple(range(REPEAT_WORDS)))
    owners = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    # Runs of different texts never count as equal; one that leaves its text equals nothing.
    keys = ngram_hashes(runs + owners[:len(runs)] * np.uint64(0x9E3779B97F4A7C15), (0,))
    keys[owners[:len(runs)] != owners[REPEAT_WORDS - 1:]] = 0
    in_order = np.sort(keys)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    covered = np.zeros(len(words), bool)
    if len(twice):
        place = np.searchsorted(twice, keys)
        place[place == len(twice)] = 0
        at = np.flatnonzero((twice[place] == keys) & (keys != 0))
        for i in range(REPEAT_WORDS):
            covered[at + i] = True
    return _totals(covered, starts)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def text_counts(texts: list[bytes], hashes: WordHashes) -> dict[str, np.ndarray]:
    """Counts of each text that heuristics about its quality use."""
    data, ends = np.frombuffer(b"".join(texts), np.uint8), _text_ends(texts)
    words, starts = hashes.of_texts(texts, bytes.split)
    return {"n_words": np.diff(starts), "n_symbols": _totals(_SYMBOLS[data], ends),
            "n_marks": _totals(_MARKS[data], ends), "n_letters": _totals(_LETTERS[data], ends),
            "n_capitals": _totals(_CAPITALS[data], ends), "n_repeat_words": repeated_words(words, starts),
            "n_lines": np.array([text.count(b"\n") + 1 for text in texts]),
            "n_dup_lines": np.array([repeated_lines(text) for text in texts])}


def _judge_rows(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for piece, texts in text_slices(batches):
        data, ends = np.frombuffer(b"".join(texts), np.uint8), _text_ends(texts)
        words, starts = hashes.of_texts(texts, bytes.split)
        buckets = gram_buckets(data)
        values = np.append(np.where(_inside(ends, len(buckets)), ratios[buckets], 0), np.zeros(GRAM_BYTES - 1, np.int64))
        sums = np.diff(np.append(0, np.cumsum(values))[np.minimum(ends, len(values))]) / RATIO_UNITS
        yield pa.RecordBatch.from_arrays(
            [whole_rows(piece), pa.array(np.diff(starts)), pa.array(_totals(_WORD_CHARS[data], ends)),
             pa.array(_totals(_SYMBOLS[data], ends)), pa.array([repeated_lines(text) for text in texts], pa.int64()),
             pa.array(repeated_words(words, starts)),
             pa.array(sums / np.maximum(1, np.diff(ends) - GRAM_BYTES + 1))],
            names=["row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])


def judge(documents: DataFrame, labels: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """One row per document: ``row`` with all its columns, its counts, base_failed, score and kept.

    ``labels`` has (doc_id, quality); quality 1 marks the trusted texts. ``base_failed`` holds for
    fewer than ``MIN_WORDS`` words, or when over ``MAX_REPEAT_PERCENT`` % of the words lie in
    repeated runs. Null and empty texts have no words and fail.
    """
    trusted = labels.where("quality = 1").select("doc_id")
    raw = gram_counts(documents)
    # Whole numbers add up to the same sum wherever a text lies among others.
    ratios = np.rint(log_ratios(gram_counts(texts_with_ids(documents, trusted)), raw) * RATIO_UNITS).astype(np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def judge_rows(batches):
        return _judge_rows(batches, shared.value)

    schema = StructType().add("row", documents.schema)
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        schema = schema.add(name, "long")
    counted = documents.mapInArrow(judge_rows, schema.add("score", "double"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= least_score))


def without_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns."""
    return judge(documents, labels).where("kept").select("row.*")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document of the folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    judged = judge(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("row.doc_id", *judged.columns[1:])
