"""Byte-level BPE encoding of whole texts and decoding back to bytes.

A text falls into pieces by the split pattern; BPE never merges across pieces. Each task
remembers the ids of the pieces it has met, and encodes the new ones of a batch together:
pieces of similar length form a padded matrix of token ids, one row each. In every round
each row merges the leftmost pair of lowest rank, found in a hash table of pairs; the row
closes the gap, and rows without a pair left leave the matrix. An unbroken run of letters or symbols
may be as long as its text: very long pieces are rows of their own, and a round merges all their pairs of that rank.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.text_arrays import text_slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces above this many bytes are rows of their own, so that no row is padded to their length.
LONGEST_ROW = 1024
# Memory for the ids of stretches met, in bytes: about 700,000 common words.
REMEMBERED_BYTES = 150_000_000
# What a dictionary entry takes besides its key and value.
ENTRY_BYTES = 100
NO_PAIR = np.int32(2**31 - 1)

# The characters that \s stands for in the pattern. No piece crosses the border of a
# stretch without them (with a space before it), so such stretches are split one by one.
_SPACES = "\t-\r \x85\xa0  -     　"
STRETCH = re.compile(f" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    tokens = [token for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(tokens))) or not {bytes([i]) for i in range(256)} <= set(tokens):
        raise ValueError("ranks must count up from 0 and cover every single byte")
    return tokens


class BytePairs:
    """Vocabulary with a hash table from pairs of ids to the id (the rank) of the merged token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        rank = {token: i for i, token in enumerate(tokens)}
        self.byte_ids = np.array([rank[bytes([i])] for i in range(256)], np.int32)
        pairs = {(rank[token[:i]] << 32) | rank[token[i:]]: merged for token, merged in rank.items()
                 for i in range(1, len(token)) if token[:i] in rank and token[i:] in rank}
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        merged = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.shift = np.uint64(64 - max(4, (4 * len(pairs)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.merged = np.full(len(self.keys), NO_PAIR, np.int32)
        self.probes = 0
        while len(keys):  # a taken slot sends the key to the next one
            slots = self._slots(keys, self.probes)
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.merged[slots[placed]] = keys[placed], merged[placed]
            keys, merged = np.delete(keys, placed), np.delete(merged, placed)
            self.probes += 1

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        spread = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        return (spread.astype(np.int64) + probe) & (len(self.keys) - 1)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token each pair merges to, ``NO_PAIR`` if there is none or an id is -1."""
        keys = (left.astype(np.int64) << 32) | right
        found = np.full(keys.shape, NO_PAIR, np.int32)
        slots = self._slots(keys, 0)
        open_keys = np.flatnonzero((self.keys[slots] != -1).ravel() & (left >= 0).ravel() & (right >= 0).ravel())
        flat, out = keys.ravel(), found.ravel()
        for probe in range(self.probes):
            slots = self._slots(flat[open_keys], probe)
            held = self.keys[slots]
            hit = held == flat[open_keys]
            out[open_keys[hit]] = self.merged[slots[hit]]
            open_keys = open_keys[~hit & (held != -1)]
            if not len(open_keys):
                break
        return out.reshape(keys.shape)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as bytes of 32-bit integers."""
        found: list[bytes] = [b""] * len(pieces)
        rows: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if len(piece) > LONGEST_ROW:
                found[i] = self._merge_row(piece)
            else:
                rows.setdefault(-(-len(piece) // 4) * 4 if len(piece) <= 32 else 1 << len(piece).bit_length(), []).append(i)
        for width, members in rows.items():
            step = max(1, (1 << 18) // width)
            for at in range(0, len(members), step):
                self._merge_rows(pieces, members[at:at + step], width, found)
        return found

    def _merge_rows(self, pieces: list[bytes], rows: list[int], width: int, found: list[bytes]) -> None:
        data = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(-1, width)
        sizes = np.array([len(pieces[i]) for i in rows])
        ids = np.where(np.arange(width) < sizes[:, None], self.byte_ids[data], np.int32(-1))
        ranks = np.full_like(ids, NO_PAIR)
        ranks[:, :-1] = self.rank_of(ids[:, :-1], ids[:, 1:])
        rows = np.array(rows)
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            done = best == NO_PAIR
            if done.any():
                for i, row, size in zip(rows[done], ids[done], sizes[done]):
                    found[i] = row[:size].tobytes()
                going = ~done
                rows, ids, ranks, sizes, at, best = (x[going] for x in (rows, ids, ranks, sizes, at, best))
                if not len(rows):
                    break
                every, width = every[:len(rows)], int(sizes.max())
                ids, ranks = ids[:, :width], ranks[:, :width]
            ids[every, at] = best
            kept = np.ones(ids.shape, bool)
            kept[every, at + 1] = False
            sizes, width = sizes - 1, width - 1
            ids, ranks = ids[kept].reshape(-1, width), ranks[kept].reshape(-1, width)
            ranks[every, at] = NO_PAIR
            right, left = np.flatnonzero(at + 1 < sizes), np.flatnonzero(at > 0)
            rows_of, places = np.concatenate([right, left]), np.concatenate([at[right], at[left] - 1])
            ranks[rows_of, places] = self.rank_of(ids[rows_of, places], ids[rows_of, places + 1])

    def _merge_row(self, piece: bytes) -> bytes:
        """Ids of one long piece. Merging every pair of the lowest rank from left to right is the same as always
        taking the leftmost, up to a merge that makes a pair of a still lower rank: there the round ends.

        Gaps are closed by links to the next token on either side, and the places of each rank are kept
        by rank, so that a round looks only at the pairs it merges and their neighbours."""
        ids = np.full(len(piece) + 3, -1, np.int32)  # no pair reaches over the ends
        ids[1:-2] = self.byte_ids[np.frombuffer(piece, np.uint8)]
        before, after = np.arange(-1, len(ids) - 1, dtype=np.int32), np.arange(1, len(ids) + 1, dtype=np.int32)
        ranks = np.append(self.rank_of(ids[:-1], ids[1:]), NO_PAIR)
        waiting: list[int] = []
        places: dict[int, list[np.ndarray]] = {}

        def note(at: np.ndarray) -> None:
            at = at[ranks[at] != NO_PAIR]
            at = at[np.argsort(ranks[at], kind="stable")]
            cuts = [0, *(np.flatnonzero(np.diff(ranks[at])) + 1).tolist(), len(at)]
            for rank, start, end in zip(ranks[at[cuts[:-1]]].tolist() if len(at) else (), cuts[:-1], cuts[1:]):
                if rank not in places:
                    heapq.heappush(waiting, rank)
                    places[rank] = []
                places[rank].append(at[start:end])

        note(np.arange(len(ids), dtype=np.int32))
        while waiting:
            best = heapq.heappop(waiting)
            found = np.unique(np.concatenate(places.pop(best)))
            found = found[ranks[found] == best]
            if not len(found):
                continue
            # Of pairs that overlap, as in a run of one letter, every other one is merged.
            order = np.arange(len(found))
            run = np.maximum.accumulate(np.where(np.append(False, after[found[:-1]] == found[1:]), 0, order))
            at = found[(order - run) % 2 == 0]
            right, merged = after[at], np.full(len(at), best, np.int32)
            beyond = after[right]
            left = np.where(np.append(False, beyond[:-1] == at[1:]), merged, ids[before[at]])
            lower = np.minimum(self.rank_of(left, merged), self.rank_of(merged, ids[beyond])) < best
            if lower.any():
                at, right, beyond = (x[:lower.argmax() + 1] for x in (at, right, beyond))
            ids[at], ids[right], ranks[right] = best, -1, NO_PAIR
            after[at], before[beyond] = beyond, at
            changed = np.unique(np.concatenate([before[at], at]))
            ranks[changed] = self.rank_of(ids[changed], ids[after[changed]])
            note(np.concatenate([changed, found[found > at[-1]]]) if lower.any() else changed)
        return ids[ids >= 0].tobytes()


class Encoder:
    """Encodes texts, remembering the ids of the stretches met so far (in this process, over all its tasks)."""

    def __init__(self, pairs: BytePairs):
        self.pairs, self.pattern = pairs, regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        stretches: list[str] = []
        ends = [0]
        for text in texts:
            stretches += STRETCH.findall(text)
            ends.append(len(stretches))
        found = list(map(self.known.get, stretches))
        missing = [i for i, ids in enumerate(found) if ids is None]
        self._learn(list({stretches[i] for i in missing}))
        for i in missing:
            found[i] = self.known[stretches[i]]
        return [np.frombuffer(b"".join(found[a:b]), np.int32) for a, b in zip(ends[:-1], ends[1:])]

    def _learn(self, stretches: list[str]) -> None:
        # Letters alone, after a space or not, are one piece.
        split = [(x,) if x[x[0] == " ":].isalpha() else self.pattern.findall(x) for x in stretches]
        pieces = list({piece for found in split for piece in found})
        ids = dict(zip(pieces, self.pairs.encode_pieces([piece.encode() for piece in pieces])))
        for stretch, found in zip(stretches, split):
            self.known[stretch] = joined = ids[found[0]] if len(found) == 1 else b"".join(map(ids.__getitem__, found))
            self.known_bytes += getsizeof(stretch) + getsizeof(joined) + ENTRY_BYTES


def _encode_rows(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = shared.value
    for piece, texts in text_slices(batches):
        ids = encoder.encode([text.decode() for text in texts])
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), lists], names=["doc_id", "token_ids"])


def _decode_rows(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    token = shared.value.pairs.tokens.__getitem__
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            lists = part.column("token_ids")
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            decoded = pa.array([b"".join(map(token, ids[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, decoded],
                                             names=["doc_id", "token_ids", "decoded"])


def vocabulary(spark: SparkSession, rank_path: str | None = None) -> Broadcast:
    """The vocabulary of a rank file (by default the multilingual one in ``TOKENIZER_DIR``) for all tasks: a few MB."""
    return spark.sparkContext.broadcast(
        Encoder(BytePairs(read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))))


def encode(documents: DataFrame, shared: Broadcast) -> DataFrame:
    """(doc_id, token_ids) of every row; a null or empty text has no tokens. No text is special."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _encode_rows(batches, shared), "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, shared: Broadcast) -> DataFrame:
    """Adds ``decoded``, the bytes that the token ids stand for."""
    return encoded.select("doc_id", "token_ids").mapInArrow(
        lambda batches: _decode_rows(batches, shared), "doc_id long, token_ids array<int>, decoded binary")


def round_trip(documents: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids, and return the token count with digests of both."""
    shared = vocabulary(documents.sparkSession, rank_path)
    return decode(encode(documents, shared), shared).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document of the folder."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"))
