"""Text batches as numpy arrays of word hashes, shared by the operators that run over Arrow batches.

A task reads its rows as Arrow record batches. ``text_slices`` cuts them into pieces of a
bounded number of text bytes, so that memory follows the longest text, not the batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
# Distinct words remembered by a task before it starts afresh.
MAX_WORDS = 400_000

# Letters and digits after lower-casing A-Z; every non-ASCII character belongs to a word.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Pieces of the batches with their texts as UTF-8 bytes; a null text is empty.

    A piece holds at most ``max_bytes`` of text, or one text that is longer.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary()).fill_null(b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop


def whole_rows(piece: pa.RecordBatch) -> pa.StructArray:
    """All columns of the piece as one, so that a result column beside it clashes with none of them."""
    return pa.StructArray.from_arrays(piece.columns, fields=list(piece.schema))


class WordHashes(dict):
    """64-bit hashes of words, each computed once while the task remembers the word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MAX_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

    def of_texts(self, texts: list[bytes], split) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of the texts, end to end, and where each text starts (one more than texts)."""
        words: list[bytes] = []
        starts = [0]
        for text in texts:
            words += split(text)
            starts.append(len(words))
        return self.of(words), np.array(starts, np.int64)


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words of letters and digits."""
    return WORD.findall(text.lower())


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can be used as a hash."""
    values = values * _MIX
    values ^= values >> np.uint64(32)
    values *= _MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def ngram_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``i + offset`` for every i for which all of them exist."""
    n = len(words) - offsets[-1]
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for offset in offsets:
        total = total * _MULTIPLIER + words[offset:offset + n]
    return mix(total)


def crossing(starts: np.ndarray, n: int, span: int) -> np.ndarray:
    """True for each of the ``n`` n-grams over ``span`` words that lies within one text."""
    inside = np.ones(max(n, 0), bool)
    for start in starts[1:-1]:
        inside[max(0, start - span + 1):start] = False
    return inside


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
