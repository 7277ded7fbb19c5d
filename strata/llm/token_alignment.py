"""How the tokens of two tokenizers lie against each other in every text, and how common each pair of tokens is.

Tokens of both sides are linked where they cover a common byte. The pairs of all texts are counted
in three passes over the stored token ids:

1. The distinct pairs are found, and cut into segments by their first id, so that a segment has at most
   ``SEGMENT_PAIRS`` pairs (or the pairs of one id, which the other vocabulary bounds).
2. A minimal perfect hash numbers the pairs of a segment without gaps. Each task counts texts in
   a plain vector indexed by that number, and the vectors are summed up in a tree.
3. The texts are aligned again and look their pairs up in the sums. The pair stored at each number is
   compared first, so that an unknown pair is never taken for a known one.

What a task holds is one segment, however many pairs there are.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.shared_tables import stored
from strata.llm.text_arrays import distinct, mix, text_slices

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SEGMENT_PAIRS = 1 << 22
# Longer texts are encoded in stretches of at least so many characters.
STRETCH = 1 << 16
# Tokens of the first side aligned at a time, unless one text has more.
SLICE_TOKENS = 1 << 19

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A single space between other characters, where both tokenizers start a new token.
_CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
# tiktoken gives up on longer runs of white space; the tokenizers library takes them, but is slower.
_LONG_SPACE = re.compile(r"\s{1000}")


class TokenizerPair:
    """A byte-level BPE (the text of its JSON file, ids in the order of the merges) and a sentencepiece model."""

    def __init__(self, byte_level: str, pieces: bytes):
        # Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in json.loads(byte_level)["model"]["vocab"].items()}
        self._fast = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._byte_level = byte_level
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = map(self._pieces.id_to_piece, range(self._pieces.get_piece_size()))
        second = [bytes([int(name[3:5], 16)]) if self._pieces.is_byte(i) else name.replace("▁", " ").encode()
                  for i, name in enumerate(names)]
        first = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            first[i] = token
        self.token_bytes = first, second

    @cached_property
    def _patient(self) -> tokenizers.Tokenizer:
        found = tokenizers.Tokenizer.from_str(self._byte_level)
        found.encode_special_tokens = True
        return found

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both sides; none if the tokens of a side do not give back a space and the text."""
        found = [], []
        start = 0
        while start < len(text):
            cut = _CUT.search(text, start + STRETCH)
            part = text[start:cut.start() if cut else len(text)]
            start += len(part) + 1
            if _LONG_SPACE.search(part):
                ids = self._patient.encode(" " + part, add_special_tokens=False).ids
            else:
                ids = self._fast.encode_ordinary(" " + part)
            whole = (" " + part).encode()
            for side, mine, known in zip(found, (ids, self._pieces.encode(part)), self.token_bytes):
                if b"".join(map(known.__getitem__, mine)) != whole:
                    return [], []
                side += mine
        return found


# Loaded once in each process that encodes.
tokenizer_pair = lru_cache(maxsize=1)(TokenizerPair)


def id_type(n_tokens: int) -> type:
    """Token ids are stored as bytes of this type."""
    return np.uint16 if n_tokens <= 1 << 16 else np.uint32


def _token_rows(batches: Iterable[pa.RecordBatch], files: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    pair = tokenizer_pair(*files)
    for piece, texts in text_slices(batches):
        sides = ([], [])
        for text in texts:
            for side, ids, known in zip(sides, pair.encode(text.decode()), pair.token_bytes):
                side.append(np.array(ids, id_type(len(known))).tobytes())
        yield pa.RecordBatch.from_arrays([piece.column("row"), piece.column("doc_id"), *map(pa.array, sides)],
                                         names=["row", "doc_id", "a", "b"])


@dataclass
class Aligned:
    """Tokens of several texts, one text after another: how many each has, their ids, and the bytes at which they end."""
    sizes: tuple[np.ndarray, np.ndarray]
    ids: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and pair of ids of every link.

        Both sides cover the same bytes. Between two neighbouring token ends there is one token of
        each side, and every link has exactly one such stretch.
        """
        ends = distinct(np.concatenate(self.ends))
        first, second = (np.searchsorted(mine, ends) for mine in self.ends)
        texts = np.repeat(np.arange(len(self.sizes[0])), self.sizes[0])[first]
        return texts, self.ids[0][first].astype(np.uint64) << np.uint64(32) | self.ids[1][second].astype(np.uint64)

    def groups(self) -> tuple[np.ndarray, list[str]]:
        """Number of groups of each text, and the hash of its ids: ``a1,a2|b1;a3|b2,b3``. A text without tokens has ''."""
        shared = np.intersect1d(*self.ends, assume_unique=True)
        upto = [np.searchsorted(mine, shared) + 1 for mine in self.ends]  # tokens before the end of each group
        inside = [np.diff(n, prepend=0) for n in upto]
        digits = np.array([b"%d" % i for i in range(1 + max(ids.max(initial=0) for ids in self.ids))])
        written = np.zeros(sum(map(len, self.ids)), [("id", digits.dtype), ("mark", "S1")])
        # A token follows the tokens of its own side before it, and those of the other side in earlier groups (and its own).
        for ids, n, other, close in ((0, inside[0], upto[1] - inside[1], b"|"), (1, inside[1], upto[0], b";")):
            place = np.arange(len(self.ids[ids])) + np.repeat(other, n)
            written["id"][place], written["mark"][place] = digits[self.ids[ids]], b","
            written["mark"][place[upto[ids] - 1]] = close
        bounds = np.cumsum([0, *(self.sizes[0] + self.sizes[1])])
        written["mark"][bounds[1:][np.diff(bounds) > 0] - 1] = b""
        hashes = [hashlib.sha256(written[a:b].tobytes().replace(b"\0", b"")).hexdigest() if b > a else ""
                  for a, b in zip(bounds[:-1], bounds[1:])]
        return np.diff(np.searchsorted(upto[0], np.cumsum([0, *self.sizes[0]]), side="right")), hashes


def _aligned(batches: Iterable[pa.RecordBatch], lengths: tuple[np.ndarray, np.ndarray]
             ) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Pieces of the token table, each of bounded size or one text."""
    types = [np.dtype(id_type(len(size))) for size in lengths]
    for batch in batches:
        n_tokens = [pc.binary_length(batch.column(name)).to_numpy() // kind.itemsize for name, kind in zip("ab", types)]
        upto = np.cumsum(n_tokens[0], dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = upto[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(upto, before + SLICE_TOKENS, side="right")))
            piece = batch.slice(start, stop - start)
            ids = tuple(np.frombuffer(b"".join(piece.column(name).to_pylist()), kind) for name, kind in zip("ab", types))
            yield piece, Aligned(tuple(n[start:stop].astype(np.int64) for n in n_tokens), ids,
                                 tuple(np.cumsum(size[mine]) for size, mine in zip(lengths, ids)))
            start = stop


def _pair_rows(batches: Iterable[pa.RecordBatch], lengths) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of the task, given out whenever there are more than fit in a segment."""
    held = np.empty(0, np.uint64)
    for _, aligned in _aligned(batches, lengths):
        held = distinct(np.concatenate([held, distinct(aligned.links()[1])]))
        if len(held) > SEGMENT_PAIRS:
            yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64))], names=["pair"])
            held = held[:0]
    yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64))], names=["pair"])


class PairNumbers:
    """Minimal perfect hash: numbers the given distinct pairs from 0 on, without gaps.

    Pairs are thrown into twice as many slots. Those alone in their slot stay there, the others go
    to the next, smaller level. A pair's number is how many slots are taken before its own.
    """

    def __init__(self, pairs: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        rest, before = pairs, 0
        while len(rest):
            n = 2 * len(rest)
            slots = self._slots(rest, n, len(self.levels))
            taken = np.bincount(slots, minlength=n) == 1
            bits = np.packbits(np.pad(taken, (0, -n % 64)), bitorder="little").view(np.uint64)
            counts = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((bits, before + counts - np.bitwise_count(bits), n))
            before += int(counts[-1])
            rest = rest[~taken[slots]]
        self.keys = np.empty(len(pairs), np.uint64)
        self.keys[self._numbers(pairs)] = pairs

    def _slots(self, pairs: np.ndarray, n: int, level: int) -> np.ndarray:
        # Every level scatters anew: the next one is as large as this one if no pair was alone in its slot.
        return (mix(pairs ^ mix(np.uint64([level + 1]))) % np.uint64(n)).astype(np.int64)

    def _numbers(self, pairs: np.ndarray) -> np.ndarray:
        found, rest = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
        for level, (bits, before, n) in enumerate(self.levels):
            slots = self._slots(pairs[rest], n, level)
            word, bit = bits[slots >> 6], (slots & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[rest[here]] = (before[slots >> 6] + lower)[here]
            rest = rest[~here]
        return found

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the pairs are known, and the numbers of those."""
        numbers = self._numbers(pairs)
        known = self.keys[numbers] == pairs
        return known, numbers[known]


def _count_rows(batches: Iterable[pa.RecordBatch], lengths, shared) -> Iterator[pa.RecordBatch]:
    """In how many texts of the task each numbered pair is linked, as one vector."""
    numbers: PairNumbers = shared.value
    counts = np.zeros(len(numbers.keys), np.int32)
    for _, aligned in _aligned(batches, lengths):
        texts, pairs = aligned.links()
        known, number = numbers.find(pairs)
        each = distinct(texts[known] * len(counts) + number)
        counts += np.bincount(each % len(counts), minlength=len(counts)).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], names=["counts"])


def _lookup_rows(batches: Iterable[pa.RecordBatch], lengths, shared) -> Iterator[pa.RecordBatch]:
    """For each text: its links that are the most common of their first id, and the sum of all counts."""
    numbers, counts, is_best = shared.value
    for piece, aligned in _aligned(batches, lengths):
        texts, pairs = aligned.links()
        known, number = numbers.find(pairs)
        best, total = np.zeros((2, piece.num_rows), np.int64)
        np.add.at(best, texts[known], is_best[number])
        np.add.at(total, texts[known], counts[number])
        yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(best), pa.array(total)],
                                         names=["row", "n_best", "count_sum"])


def _group_rows(batches: Iterable[pa.RecordBatch], lengths) -> Iterator[pa.RecordBatch]:
    for piece, aligned in _aligned(batches, lengths):
        n_groups, hashes = aligned.groups()
        n_a, n_b = aligned.sizes
        yield pa.RecordBatch.from_arrays(
            [piece.column("row"), piece.column("doc_id"), *map(pa.array, (n_a, n_b, n_groups, n_a + n_b - n_groups, hashes))],
            names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])


def _segments(pairs: DataFrame) -> list[tuple[int, int]]:
    """Ranges of first ids, both ends included, that have at most ``SEGMENT_PAIRS`` pairs or are one id."""
    found, size = [], 0
    for row in pairs.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.count("*").alias("n")).orderBy("a").collect():
        if found and size + row.n <= SEGMENT_PAIRS:
            found[-1], size = (found[-1][0], row.a), size + row.n
        else:
            found.append((row.a, row.a))
            size = row.n
    return found


def align_tokens(documents: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """One row per document: doc_id, numbers of tokens, groups and links, and how common its links are.

    ``files`` holds the contents of the two vocabularies (see ``TokenizerPair``). A group ends where
    tokens of both sides end. ``n_best`` counts links whose pair is found in as many documents as any pair of
    its first id, ``count_sum`` adds up the number of documents of each link's pair, and
    ``groups_sha256`` is the hash of the grouped ids. Null and empty texts, and texts that the tokens of a
    side do not give back, have no tokens: zeros and an empty hash. Every row counts as a document of
    its own, also without a doc_id or with a repeated one. Long texts are encoded in stretches.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = stored(rows.mapInArrow(partial(_token_rows, files=files), "row long, doc_id long, a binary, b binary"),
                    "tokens")
    lengths = tuple(np.array([len(token) for token in side]) for side in tokenizer_pair(*files).token_bytes)
    pairs = stored(tokens.mapInArrow(partial(_pair_rows, lengths=lengths), "pair long").distinct(), "token-pairs")
    broadcast = documents.sparkSession.sparkContext.broadcast
    found = tokens.mapInArrow(
        partial(_group_rows, lengths=lengths),
        "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string")
    sums = tokens.select("row", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for low, high in _segments(pairs):
        inside = pairs.where(F.shiftright("pair", 32).between(low, high)).toArrow().column("pair")
        numbers = PairNumbers(inside.to_numpy().view(np.uint64))
        vectors = tokens.mapInArrow(partial(_count_rows, lengths=lengths, shared=broadcast(numbers)), "counts binary")
        counts = vectors.rdd.map(lambda row: np.frombuffer(row.counts, np.int32).astype(np.int64)).treeReduce(np.add)
        first = (numbers.keys >> np.uint64(32)).astype(np.int64)
        most = np.zeros(high + 1, np.int64)
        np.maximum.at(most, first, counts)
        shared = broadcast((numbers, counts, counts == most[first]))
        sums = sums.unionByName(tokens.mapInArrow(partial(_lookup_rows, lengths=lengths, shared=shared),
                                                  "row long, n_best long, count_sum long"))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def read_files(folder: str | None = None) -> tuple[str, bytes]:
    """The two vocabularies in the folder, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as first, open(os.path.join(folder, PIECE_FILE), "rb") as second:
        return first.read(), second.read()


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment figures of every document of the folder."""
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), read_files())
