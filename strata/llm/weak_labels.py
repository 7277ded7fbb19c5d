"""Quality classifier without hand-made labels: heuristic labellers vote, and a model learns from what they agree on.

Each labeller says good, bad or nothing about a text. How often each combination of votes
occurs, over all documents, is all that expectation-maximisation needs to estimate how
reliable each labeller is and how likely each combination is to mean a good text. These
posteriors label a bounded sample of ``MAX_ROWS`` documents, from which a linear scorer over hashed byte
n-grams is trained. It then scores every whole text, also where no labeller spoke.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.quality_rules import BUCKET_BITS, gram_buckets, text_counts
from strata.llm.text_arrays import WordHashes, text_slices

MAX_ROWS = 5_000
EPOCHS = 8
GOOD, BAD, SILENT = 1, 0, 2


def votes(counts: dict[str, np.ndarray]) -> np.ndarray:
    """A row of votes for each text, one column for each labeller."""
    words = np.maximum(1, counts["n_words"])
    lines = np.maximum(1, counts["n_lines"])
    letters = np.maximum(1, counts["n_letters"])

    def vote(bad, good):
        return np.where(bad, BAD, np.where(good, GOOD, SILENT))

    return np.stack([
        vote(counts["n_words"] < 10, counts["n_words"] >= 50),
        vote(counts["n_symbols"] > 0.1 * words, counts["n_symbols"] < 0.01 * words),
        vote(counts["n_repeat_words"] > 0.2 * words, counts["n_repeat_words"] < 0.02 * words),
        vote(counts["n_capitals"] > 0.3 * letters, counts["n_capitals"] < 0.1 * letters),
        vote(counts["n_dup_lines"] > 0.3 * lines, counts["n_dup_lines"] == 0),
        vote(counts["n_marks"] > 0.5 * words, counts["n_marks"] < 0.25 * words),
    ], axis=1)


def estimate(patterns: np.ndarray, n: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of a good text for each vote pattern, and each labeller's chance of each vote by true class.

    ``patterns`` has a row for each combination of votes, ``n`` its number of texts. Starts from the
    share of good votes among those cast, so that class 1 stays the good one.
    """
    cast = (patterns != SILENT).sum(axis=1)
    good = ((patterns == GOOD).sum(axis=1) + 0.5) / (cast + 1)
    chosen = patterns[:, :, None] == np.arange(3)
    for _ in range(rounds):
        weights = np.stack([(1 - good) * n, good * n])
        chances = np.einsum("cp,pkv->ckv", weights, chosen) + 1.0
        chances /= chances.sum(axis=2, keepdims=True)
        prior = (weights.sum(axis=1) + 1) / (n.sum() + 2)
        logs = np.log(prior)[:, None] + np.einsum("pkv,ckv->cp", chosen, np.log(chances))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return good, chances


def _vote_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for _, texts in text_slices(batches):
        patterns, n = np.unique(votes(text_counts(texts, hashes)), axis=0, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(["".join(map(str, x)) for x in patterns], pa.string()), pa.array(n)], names=["votes", "n"])


def _shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-gram buckets and the square roots of their shares, a vector of length 1."""
    buckets, n = np.unique(gram_buckets(np.frombuffer(text, np.uint8)), return_counts=True)
    return buckets.astype(np.int32), np.sqrt(n / max(1, n.sum())).astype(np.float32)


def _train_rows(batches: Iterator[pa.RecordBatch], posteriors: dict[str, float]) -> Iterator[pa.RecordBatch]:
    hashes, rows = WordHashes(), []
    for _, texts in text_slices(batches):
        cast = votes(text_counts(texts, hashes))
        rows += [(*_shares(text), posteriors["".join(map(str, x))]) for text, x in zip(texts, cast)]
    weights, squares = np.zeros(1 << BUCKET_BITS), np.full(1 << BUCKET_BITS, 1e-4)
    bias = 0.0
    for epoch in range(EPOCHS):
        for buckets, shares, good in rows:
            error = 1 / (1 + np.exp(-np.clip(weights[buckets] @ shares + bias, -35, 35))) - good
            slopes = error * shares
            squares[buckets] += slopes * slopes
            weights[buckets] -= 0.5 * slopes / np.sqrt(squares[buckets])
            bias -= 0.1 / (1 + epoch) * error
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(weights[used], bias))],
                                     names=["feature", "weight"])


def _score_rows(batches: Iterator[pa.RecordBatch], weights: np.ndarray, bias: float) -> Iterator[pa.RecordBatch]:
    for piece, texts in text_slices(batches):
        margins = np.array([weights[buckets] @ shares for buckets, shares in map(_shares, texts)])
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margins + bias, -35, 35))))],
            names=["doc_id", "score"])


def classify(documents: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is better) and kept (from 0.5 on).

    Null and empty texts get the score of the bias alone. The sample holds the documents whose
    ids have the smallest hashes; rows without an id are scored but not learned from.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # At most three to the power of the number of labellers rows.
    counted = rows.select("text").mapInArrow(_vote_rows, "votes string, n long").groupBy("votes").agg(F.sum("n")).collect()
    if not counted:
        return spark.createDataFrame([], "doc_id long, score double, kept boolean")
    patterns = np.array([[int(x) for x in cast] for cast, _ in counted])
    good, _ = estimate(patterns, np.array([n for _, n in counted]))
    posteriors = {cast: float(x) for (cast, _), x in zip(counted, good)}
    chosen = rows.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # The ids of the sample are few enough for every task, so the other texts stay where they are.
    sample = rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "text").repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id"), "text")
    weights, bias = np.zeros(1 << BUCKET_BITS), 0.0
    for feature, weight in sample.mapInArrow(lambda batches: _train_rows(batches, posteriors),
                                             "feature long, weight double").collect():
        if feature < 0:
            bias = weight
        else:
            weights[feature] = weight
    shared = spark.sparkContext.broadcast(weights)
    return rows.mapInArrow(lambda batches: _score_rows(batches, shared.value, bias), "doc_id long, score double").withColumn(
        "kept", F.col("score") >= 0.5)


def weak_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document of the folder."""
    return classify(spark.read.parquet(f"{folder}/documents.parquet"))
