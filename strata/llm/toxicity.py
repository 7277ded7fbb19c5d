"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The weights are fitted by FTRL-proximal: each coordinate has its own learning rate, and the
L1 term keeps a coordinate at exactly zero until its gradients add up to evidence. Few
weights remain, so the model is a small array that every task can hold.

Fitting reads at most ``max_rows`` labelled documents (those with the smallest hash of
their id, so the choice is the same on every run). Scoring reads every whole text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StructType

from strata.llm.text_arrays import WordHashes, crossing, distinct, ngram_hashes, split_words, text_slices, whole_rows

BITS = 20
# Word offsets of a feature: single words, neighbours, and pairs that skip one word.
GRAMS = ((0,), (0, 1), (0, 2))
MAX_ROWS = 20_000
EPOCHS = 2
# A feature of fewer labelled texts than this is left at zero, as too rare to judge.
MIN_TEXTS = 4
THRESHOLD = 0.3


def text_features(words: np.ndarray, starts: np.ndarray, keep: np.ndarray | None = None,
                  bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every distinct feature of each text, ordered by text.

    ``keep`` tells which of the ``2 ** bits`` features matter; the others are left out early.
    """
    owners = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    found = []
    for kind, offsets in enumerate(GRAMS):
        hashes = ngram_hashes(words, offsets) + np.uint64(kind)
        slots = (ngram_hashes(hashes, (0,)) >> np.uint64(64 - bits)).astype(np.int64)
        chosen = crossing(starts, len(slots), offsets[-1] + 1)
        if keep is not None:
            chosen &= keep[slots]
        found.append((owners[:len(slots)][chosen] << bits) | slots[chosen])
    pairs = distinct(np.concatenate(found))
    return pairs >> bits, pairs & ((1 << bits) - 1)


class Ftrl:
    """FTRL-proximal logistic regression over binary features."""

    def __init__(self, bits: int = BITS, alpha: float = 1.0, beta: float = 1.0,
                 l1: float = 5.0, l2: float = 0.1):
        self.z = np.zeros(1 << bits)
        self.n = np.zeros(1 << bits)
        self.bias_z = self.bias_n = 0.0
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[features], self.n[features]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0,
                        shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def bias(self) -> float:
        return -self.bias_z * self.alpha / (self.beta + self.bias_n ** 0.5)

    def learn(self, features: np.ndarray, label: int) -> None:
        weights, bias = self.weights(features), self.bias()
        error = float(logistic(weights.sum() + bias)) - label
        n = self.n[features]
        self.z[features] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * weights
        self.n[features] = n + error * error
        grown = self.bias_n + error * error
        self.bias_z += error - (grown ** 0.5 - self.bias_n ** 0.5) / self.alpha * bias
        self.bias_n = grown


def logistic(margin):
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -35, 35)))


def _fit_rows(batches: Iterator[pa.RecordBatch], epochs: int) -> Iterator[pa.RecordBatch]:
    hashes, rows = WordHashes(), []
    for piece, texts in text_slices(batches):
        words, starts = hashes.of_texts(texts, split_words)
        owners, features = text_features(words, starts)
        cuts = np.searchsorted(owners, np.arange(1, len(texts)))
        rows += zip(np.split(features.astype(np.int32), cuts), piece.column("label").to_pylist())
    if not rows:
        return
    seen = np.zeros(1 << BITS, np.int32)
    for features, _ in rows:
        seen[features] += 1
    rows = [(features[seen[features] >= MIN_TEXTS], label) for features, label in rows]
    model = Ftrl()
    for _ in range(epochs):
        for features, label in rows:
            model.learn(features, label)
    weights = model.weights()
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, -1)), pa.array(np.append(weights[used], model.bias()))],
        names=["feature", "weight"])


def fit(labelled: DataFrame, max_rows: int = MAX_ROWS, epochs: int = EPOCHS) -> DataFrame:
    """Non-zero weights (feature, weight) learned from (doc_id, text, label 0 or 1); feature -1 is the bias.

    One task learns, from ``max_rows`` documents at most. Rows without a label are left
    out. Without any labelled row the result is empty, and every text then scores 0.5.
    """
    order = F.xxhash64(F.col("doc_id"))
    sample = (labelled.where("label is not null")
              .select("doc_id", "text", F.col("label").cast("int").alias("label"))
              .orderBy(order, "doc_id", "text", "label").limit(max_rows).coalesce(1))
    return sample.select("text", "label").mapInArrow(
        partial(_fit_rows, epochs=epochs), "feature long, weight double")


def _scores(batches: Iterator[pa.RecordBatch], weights: np.ndarray, bias: float) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    hashes, used = WordHashes(), weights != 0
    for piece, texts in text_slices(batches):
        words, starts = hashes.of_texts(texts, split_words)
        owners, features = text_features(words, starts, used)
        yield piece, logistic(bias + np.bincount(owners, weights[features], minlength=len(texts)))


def score(documents: DataFrame, weights: list[Row]) -> DataFrame:
    """(row, score) of every row of ``documents``; ``row`` holds all its columns. Null and empty texts get the bias alone.

    ``weights`` are the collected rows of ``fit``: at most ``2 ** BITS`` numbers, whatever the corpus.
    """
    dense, bias = np.zeros(1 << BITS), 0.0
    for feature, weight in weights:
        if feature < 0:
            bias = weight
        else:
            dense[feature] = weight
    shared = documents.sparkSession.sparkContext.broadcast(dense)

    def score_rows(batches):
        for piece, scores in _scores(batches, shared.value, bias):
            yield pa.RecordBatch.from_arrays([whole_rows(piece), pa.array(scores)], names=["row", "score"])

    return documents.mapInArrow(score_rows, StructType().add("row", documents.schema).add("score", "double"))


def held_out():
    """Documents whose labels are never learned from: a quarter, chosen by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def learnable(documents: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents that are not held out."""
    chosen = (labels.select("doc_id", F.col(label).alias("label"))
              .where("label is not null and doc_id is not null").where(~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    # At most max_rows ids, a few hundred kilobytes: sent to every task, so that the texts stay where they are.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_documents(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from ``THRESHOLD`` on).

    A null doc_id counts as not held out; repeated rows are scored each.
    """
    weights = fit(learnable(documents, labels, "toxic")).collect()
    return score(documents.select("doc_id", "text"), weights).select("row.doc_id", "score").select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``THRESHOLD``, with all their columns.

    Without a label to learn from nothing is known against any document, and all of them stay.
    """
    weights = fit(learnable(documents, labels, "toxic")).collect()
    if not weights:
        return documents
    return score(documents, weights).where(F.col("score") < THRESHOLD).select("row.*")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder."""
    return score_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/labels.parquet"))
