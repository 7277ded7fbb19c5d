"""Token counts under a unigram vocabulary, without keeping any tokens.

The score of a segmentation is the sum of its tokens' log-probabilities. The distinct
pieces of a batch of texts go into a trie. Each node holds the best score of the
prefix it stands for and the number of tokens in that segmentation, worked out once when the node is made; so pieces with
the same beginning share the work. The node at which a piece ends gives its count.
An unbroken run of letters may be as long as its text. Nodes reach ``DEEPEST`` bytes down; from there on the same
scores follow one after another, and only the last few are kept, so memory does not grow with a run.

Rank files have no probabilities. A token's rank follows its frequency, so Zipf's law
stands in: log-probability = -log(rank + 1), the same constant left out for all.
"""

from __future__ import annotations

import math
import os
from collections import deque
from collections.abc import Iterator, Sequence
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.byte_bpe import ENTRY_BYTES, PATTERN, RANK_FILE, STRETCH, read_ranks
from strata.llm.text_arrays import text_slices

# Memory for stretches remembered with their counts; the trie lives for one slice of texts of this size,
# or up to this many nodes, about 200 bytes each.
REMEMBERED_BYTES, TRIE_TEXT_BYTES, MAX_NODES = 100_000_000, 2 << 20, 1_000_000
DEEPEST = 1024


def zipf_scores(tokens: list[bytes]) -> dict[bytes, float]:
    """Log-probabilities of tokens given in order of rank, up to a common constant."""
    constant = math.log(sum(1 / (rank + 1) for rank in range(len(tokens))))
    return {token: -math.log(rank + 1) - constant for rank, token in enumerate(tokens)}


def with_endings(scores: dict[bytes, float]) -> dict[bytes, float]:
    """The scores, and minus infinity for each ending of a token that is no token itself."""
    return {token[i:]: -math.inf for token in scores for i in range(1, len(token))} | scores


class ScoredTrie:
    """Prefixes with the best score and the token count of their best segmentation.

    ``endings`` are scores from ``with_endings``: looking back from a byte stops where no token can end."""

    def __init__(self, endings: dict[bytes, float]):
        self.endings, self.longest = endings, max(map(len, endings))
        self.children: dict[int, int] = {}
        self.best, self.tokens = [0.0], [0]

    def _step(self, piece: bytes, end: int, states: Sequence[tuple[float, int]]) -> tuple[float, int]:
        """Best score and token count of ``piece[:end]``, given those of the prefixes before it, the last one last.
        Of equal scores the longest last token wins."""
        top, tokens = -math.inf, 0
        for size in range(1, min(end, self.longest) + 1):
            score = self.endings.get(piece[end - size:end])
            if score is None:
                break
            before, count = states[-size]
            if score > -math.inf and before + score >= top:
                top, tokens = before + score, count + 1
        return top, tokens

    def count(self, piece: bytes) -> int:
        """Insert a piece and return its number of tokens."""
        node, states = 0, [(0.0, 0)]
        for end, byte in enumerate(piece[:DEEPEST], 1):
            edge = node << 8 | byte
            child = self.children.get(edge)
            if child is None:
                top, tokens = self._step(piece, end, states)
                child = self.children[edge] = len(self.best)
                self.best.append(top)
                self.tokens.append(tokens)
            node = child
            states.append((self.best[node], self.tokens[node]))
        last = deque(states, self.longest)
        for end in range(DEEPEST + 1, len(piece) + 1):
            last.append(self._step(piece, end, last))
        return last[-1][1]


def _count_rows(batches: Iterator[pa.RecordBatch], endings: dict[bytes, float]) -> Iterator[pa.RecordBatch]:
    split = regex.compile(PATTERN).findall
    words: dict[str, tuple[int, int]] = {}  # pieces and tokens of each stretch between spaces
    held = 0
    for part, texts in text_slices(batches, max_bytes=TRIE_TEXT_BYTES):
        if held > REMEMBERED_BYTES:
            words.clear()
            held = 0
        trie, totals = ScoredTrie(endings), []
        for text in texts:
            pieces = tokens = 0
            for word in STRETCH.findall(text.decode()):
                found = words.get(word)
                if found is None:
                    if len(trie.best) > MAX_NODES:
                        trie = ScoredTrie(endings)
                    parts = split(word)
                    found = words[word] = len(parts), sum(trie.count(x.encode()) for x in parts)
                    held += getsizeof(word) + ENTRY_BYTES
                pieces += found[0]
                tokens += found[1]
            totals.append((pieces, tokens))
        counts = np.array(totals, np.int64)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts[:, 0]), pa.array(counts[:, 1])],
                                         names=["doc_id", "n_pieces", "n_tokens"])


def count_tokens(documents: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """(doc_id, n_pieces, n_tokens) of every whole text; null and empty texts have none. A very long
    text is worked on whole; its time grows with its length, and its memory with its distinct pieces.

    ``scores`` must hold every single byte. The vocabulary is sent to every task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(with_endings(scores))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _count_rows(batches, shared.value), "doc_id long, n_pieces long, n_tokens long")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of the folder, by the multilingual vocabulary in ``TOKENIZER_DIR``."""
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), zipf_scores(tokens))
