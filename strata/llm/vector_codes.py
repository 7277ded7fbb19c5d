"""Short codes for vectors: each of four parts becomes the index of the nearest entry in that part's codebook.

Vectors are whole numbers here, so every distance, tie and mean is exact and the result does
not depend on how the rows are spread. The codebooks are improved in rounds: a task assigns its
parts and sums them for each entry, and only those sums are gathered.

The nearest entry is found through a grid. A part lies in a cell of ``CELL`` units a side. For
each cell a task remembers the entries that can be nearest somewhere in it: an entry is left out
if even its least distance to the cell exceeds another entry's greatest. Only the remembered
entries are measured against the parts in the cell. So repeated and close vectors cost little;
where hardly two vectors share a cell, each costs about as much as measuring all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.hot_keys import join_by_key
from strata.llm.shared_tables import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Side of a grid cell, in units of 1 / SCALE.
CELL = 32
# Cells that a task remembers for each part, cells looked at together, and (part, entry) pairs measured at once.
MAX_CELLS = 50_000
CELL_BLOCK = 128
BLOCK_PAIRS = 1 << 16


class GridCells:
    """Nearest entries of one codebook, by the cell a part lies in."""

    def __init__(self, codebook: np.ndarray):
        self.codebook = codebook
        self.candidates: dict[bytes, np.ndarray] = {}

    def _remember(self, cells: np.ndarray) -> None:
        """Find the entries that are not farther than another one all over the cell."""
        entries = self.codebook.T.astype(np.float64)
        for at in range(0, len(cells), CELL_BLOCK):
            block = cells[at:at + CELL_BLOCK]
            least, most = np.zeros((2, len(block), entries.shape[1]))
            for middle, entry in zip((block * CELL + (CELL - 1) / 2).T, entries):
                away = np.abs(middle[:, None] - entry)  # from the middle of the cell
                far = away + (CELL - 1) / 2
                most += np.multiply(far, far, out=far)
                near = np.maximum(np.subtract(away, (CELL - 1) / 2, out=away), 0, out=away)
                least += np.multiply(near, near, out=near)
            possible = least <= most.min(axis=1, keepdims=True)
            for cell, row in zip(block, possible):
                self.candidates[cell.tobytes()] = np.flatnonzero(row)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each part (the lowest of equals) and its squared distance."""
        found = np.empty(len(parts), np.int64)
        cells, cell_of = np.unique(parts // CELL, axis=0, return_inverse=True)
        if len(self.candidates) + len(cells) > MAX_CELLS:
            self.candidates.clear()
        self._remember(cells[[cell.tobytes() not in self.candidates for cell in cells]])
        lists = [self.candidates[cell.tobytes()] for cell in cells]
        entries, sizes = np.concatenate(lists), np.array([len(x) for x in lists])
        first = np.cumsum(sizes) - sizes
        order = np.arange(len(parts))
        ends = np.cumsum(sizes[cell_of])
        start = 0
        while start < len(parts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_PAIRS, side="right")))
            n = sizes[cell_of[start:stop]]
            starts = np.cumsum(n) - n
            row = np.repeat(order[start:stop], n)
            entry = entries[np.arange(len(row)) + np.repeat(first[cell_of[start:stop]] - starts, n)]
            distance = np.zeros(len(row), np.int64)
            for value, known in zip(parts.T, self.codebook.T):
                distance += (value[row] - known[entry]) ** 2
            found[start:stop] = np.minimum.reduceat(distance * ENTRIES + entry, starts)
            start = stop
        return found % ENTRIES, found // ENTRIES


def _parts(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Each batch with (values, nearest entries, squared distances) of every part."""
    grids = [GridCells(codebook) for codebook in codebooks]
    for batch in batches:
        if batch.num_rows:
            values = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, len(codebooks), -1)
            yield batch, [(values[:, i], *grid.nearest(values[:, i])) for i, grid in enumerate(grids)]


def _sum_rows(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each entry used by the task: how many parts chose it, and their sum."""
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for _, parts in _parts(batches, codebooks):
        for total, (values, entry, _) in zip(sums, parts):
            np.add.at(total, entry, np.pad(values, ((0, 0), (1, 0)), constant_values=1))
    part, entry = np.nonzero(sums[:, :, 0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(part), pa.array(entry), *map(pa.array, np.ascontiguousarray(sums[part, entry].T))],
        names=["part", "entry", "n", *(f"s{i}" for i in range(codebooks.shape[2]))])


def _code_rows(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, parts in _parts(batches, codebooks):
        codes = np.stack([entry for _, entry, _ in parts], axis=1).astype(np.uint8)
        error = sum(distance for _, _, distance in parts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes]),
             pa.array(error)], names=["vec_id", "label", "code", "error"])


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with the components times ``SCALE`` as whole numbers, rounded down.

    Rows are left out if the vector is null or holds a null or a value that is not finite, or if its
    length is not the most common one (the longer of equals) that can be cut into ``PARTS`` parts.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = embeddings.where(value.isNotNull() & finite).select(
        "vec_id", "label", F.transform(value, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    length = F.size("vector")
    common = (rows.where((length > 0) & (length % PARTS == 0)).groupBy(length.alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    return rows.where(length == (common.length if common else -1))


def fit_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) after ``rounds`` rounds over all rows of ``whole_vectors``.

    They start as the vectors with the smallest ids (nulls last, then by value), ``ENTRIES`` or
    all there are. An entry that no part chooses stays as it is. An error is raised if components
    are so large that distances are no longer exact.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(ENTRIES).collect()
    if not first:
        return np.zeros((PARTS, 0, 0), np.int64)
    books = np.array([row.vector for row in first], np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2).copy()
    largest = vectors.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if books.shape[2] * (2 * largest + CELL) ** 2 >= 1 << 51:
        raise ValueError(f"vector components up to {largest / SCALE} are too large for exact distances")
    for _ in range(rounds):
        width = range(books.shape[2])
        schema = ", ".join(f"{name} long" for name in ["part", "entry", "n", *(f"s{i}" for i in width)])
        sums = (vectors.mapInArrow(partial(_sum_rows, codebooks=books), schema).groupBy("part", "entry")
                .agg(F.sum("n").alias("n"), F.array(*(F.sum(f"s{i}") for i in width)).alias("total")))
        for row in sums.collect():
            books[row.part, row.entry] = np.array(row.total) // row.n
    return books


def vector_codes(embeddings: DataFrame) -> DataFrame:
    """One row per usable vector: vec_id, label, code, error, label_error and codebooks_sha256.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance to the coded
    vector in units of 1 / ``SCALE`` squared, ``label_error`` its sum over all rows with the same label
    (rows without a label count as one), and the hash tells which codebooks a code belongs to. Repeated
    ids are coded row by row. ``whole_vectors`` says which rows are left out; without any the result is empty.
    """
    vectors = stored(whole_vectors(embeddings.select("vec_id", "label", "embedding")), "vectors")
    books = fit_codebooks(vectors)
    columns = ["vec_id", "label"]
    schema = ", ".join(f"{name} {vectors.schema[name].dataType.simpleString()}" for name in columns)
    coded = stored(vectors.mapInArrow(partial(_code_rows, codebooks=books), f"{schema}, code string, error long"), "codes")
    totals = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n_rows")),
                    "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_by_key(coded, totals, "label", "n_rows").withColumn("codebooks_sha256", F.lit(digest))


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors of the folder."""
    return vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet")).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
