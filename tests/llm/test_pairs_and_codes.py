"""Fingerprint groups, token alignment and vector codes against brute-force versions on small made-up rows."""

import collections
import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import hot_keys, simhash_duplicates, token_alignment, vector_codes

DOCS = "doc_id long, text string, bits string, row int"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts with copies, near copies, white space of several kinds, odd characters, nulls and repeated ids."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeéß漢", k=pick.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=n)) for n in (1, 2, 3, 4, 60, 400, 2500)]
    for at in range(40):
        changed = texts[5 + at % 2].split()
        changed[pick.randrange(len(changed))] = "other"
        texts.append(" ".join(changed))
    texts += [texts[4].upper(), texts[4], "", None, " \n\t ", "x" * 70_000 + " y z", " " * 3000 + "a  b", "▁under", "<s> <0x0A> </s>",
              "<|endoftext|> don't\r\n wörld 12345 \x00 🎉🎉", "a  b   c    d\n\n\n e", "Ａ ﬁne line"]
    rows = [(i, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[4], None, 0), (3, texts[3], None, 0)], DOCS).repartition(3)


def roots(nodes, linked):
    """Smallest node reachable from each."""
    found = {}
    for start in sorted(nodes):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += [other for other in nodes if other not in found and linked(node, other)]
    return found


def brute_fingerprint(text):
    words = [w for w in (text or "").translate(ASCII_LOWER).encode().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_brute_force(documents):
    rows = documents.collect()
    prints = [brute_fingerprint(r.text) for r in rows]
    component = roots(set(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    members = collections.defaultdict(list)
    for r, value in zip(rows, prints):
        members[component[value]] += [] if r.doc_id is None else [r.doc_id]
    expected = [(r.doc_id, f"{value:016x}", min(members[component[value]])) for r, value in zip(rows, prints)]
    found = [tuple(r) for r in simhash_duplicates.fingerprint_groups(documents).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert len({r[2] for r in expected}) < len(rows) - 10


@pytest.mark.parametrize("long_list", [4096, 3])
def test_fingerprint_links_join_all_close_pairs(spark, monkeypatch, long_list):
    """Made-up fingerprints: chains and clusters a few bits apart, in short lists and in lists that are cut up."""
    monkeypatch.setattr(simhash_duplicates, "LONG_LIST", long_list)
    pick = random.Random(1)
    values = set()
    for _ in range(25):
        value = pick.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for _ in range(pick.choice([1, 2, 2, 3])):
                value ^= 1 << pick.randrange(64)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash_duplicates.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    close = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    assert all(close(r.a, r.b) for r in links)
    found = {frozenset((r.a, r.b)) for r in links}
    assert roots(signed, lambda a, b: frozenset((a, b)) in found) == roots(signed, close)


def test_alignment_equals_brute_force(documents):
    files = token_alignment.read_files()
    first = Tokenizer.from_str(files[0])
    first.encode_special_tokens = True
    pair = token_alignment.tokenizer_pair(*files)
    spans, linked = {}, collections.Counter()
    rows = documents.collect()
    for at, r in enumerate(rows):
        whole = (" " + (r.text or "")).encode()
        sides = []
        for ids, known in zip((first.encode(" " + (r.text or ""), add_special_tokens=False).ids, pair._pieces.encode(r.text or "")),
                              pair.token_bytes):
            ends = np.cumsum([len(known[i]) for i in ids]).tolist()
            sides.append(list(zip(ids, [0, *ends], ends)) if b"".join(known[i] for i in ids) == whole else None)
        spans[at] = sides if r.text and None not in sides else ([], [])
        links = []
        start = 0
        for i, low, high in spans[at][0]:
            while start < len(spans[at][1]) and spans[at][1][start][2] <= low:
                start += 1
            other = start
            while other < len(spans[at][1]) and spans[at][1][other][1] < high:
                links.append((i, spans[at][1][other][0]))
                other += 1
        spans[at] = (*spans[at], links)
        linked.update(set(links))
    best = collections.Counter()
    for (i, _), n in linked.items():
        best[i] = max(best[i], n)
    expected = []
    for at, r in enumerate(rows):
        a, b, links = spans[at]
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        text = ";".join("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
                        for low, high in zip([0, *cuts], cuts)) if len(a) < 8000 else None
        expected.append((r.doc_id, len(a), len(b), len(cuts), len(links), sum(linked[x] == best[x[0]] for x in links),
                         sum(linked[x] for x in links), text and hashlib.sha256(text.encode()).hexdigest()))
    found = token_alignment.align_tokens(documents, files).collect()
    without_hash = lambda rows: sorted((tuple(r)[:7] for r in rows), key=str)
    assert without_hash(found) == without_hash(expected)
    assert {r[7] for r in expected if r[7] is not None} <= {r.groups_sha256 for r in found}
    assert sum(r.n_links == 0 for r in found) == 3  # null, empty and a text with U+2581


def test_alignment_by_segments_is_the_same(documents, monkeypatch):
    few = documents.where(F.length("text") < 3000)
    files = token_alignment.read_files()
    expected = sorted(map(tuple, token_alignment.align_tokens(few, files).collect()), key=str)
    monkeypatch.setattr(token_alignment, "SEGMENT_PAIRS", 400)
    monkeypatch.setattr(token_alignment, "SLICE_TOKENS", 1000)
    monkeypatch.setattr(token_alignment, "STRETCH", 50)
    assert sorted(map(tuple, token_alignment.align_tokens(few, files).collect()), key=str) == expected


def test_pair_numbers_have_no_gaps():
    pairs = np.unique(np.random.default_rng(2).integers(0, 1 << 62, 50_000, np.uint64))
    numbers = token_alignment.PairNumbers(pairs)
    known, found = numbers.find(pairs)
    assert known.all() and sorted(found) == list(range(len(pairs)))
    assert not numbers.find(pairs + np.uint64(1 << 63))[0].any()


def test_pair_numbers_end_when_all_pairs_share_slots():
    for other in range(1, 300):
        pairs = np.array([0, other << 32 | other], np.uint64)
        assert sorted(token_alignment.PairNumbers(pairs).find(pairs)[1]) == [0, 1]


def brute_codes(rows, rounds=4):
    """Codes by measuring every entry, in Python's whole numbers."""
    kept = [(i, label, [int(np.floor(np.float64(x) * 1024)) for x in v]) for i, v, label in rows
            if v and None not in v and all(np.isfinite(v))]
    kept.sort(key=lambda row: row[0])
    width = len(kept[0][2]) // 4
    parts = [[v[p * width:(p + 1) * width] for _, _, v in kept] for p in range(4)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books, codes, errors = [], [], []
    for mine in parts:
        book = [list(v) for v in mine[:256]]
        for at in range(rounds + 1):
            nearest = [min((distance(v, entry), i) for i, entry in enumerate(book)) for v in mine]
            if at < rounds:
                for i in range(len(book)):
                    members = [v for v, (_, j) in zip(mine, nearest) if i == j]
                    if members:
                        book[i] = [sum(x) // len(members) for x in zip(*members)]
        books.append(book)
        codes.append([i for _, i in nearest])
        errors.append([d for d, _ in nearest])
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    totals = collections.Counter()
    for (_, label, _), error in zip(kept, zip(*errors)):
        totals[label] += sum(error)
    return [(i, label, "".join(f"{x:02x}" for x in code), sum(error), totals[label], digest)
            for (i, label, _), code, error in zip(kept, zip(*codes), zip(*errors))]


@pytest.mark.parametrize("cell", [64, 500])
def test_vector_codes_equal_brute_force(spark, monkeypatch, cell):
    """Made-up vectors: clusters, copies, ties, nulls, values that are not finite, and another length."""
    monkeypatch.setattr(vector_codes, "CELL", cell)
    draw = np.random.default_rng(4)
    centres = draw.normal(0, .3, (40, 8))
    vectors = (centres[draw.integers(0, 40, 420)] + draw.normal(0, .05, (420, 8))).astype(np.float32).tolist()
    vectors[300:340] = [vectors[7]] * 40
    rows = [(i * 3, v, None if i % 11 == 0 else i % 5) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2001, [None] * 8, 1), (2002, [float("nan")] * 8, 1), (2003, [float("-inf")] * 8, None)]
    frame = spark.createDataFrame([*rows, *odd, (-5, [.5] * 4, 1), (2005, [], 1)], "vec_id int, embedding array<float>, label long")
    found = vector_codes.vector_codes(frame.withColumn("code", F.lit(1)).repartition(5))
    columns = ["vec_id", "label", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.select(columns).collect()), key=lambda r: r[0]) == brute_codes(rows + odd)


def test_too_large_components_are_refused(spark):
    with pytest.raises(ValueError, match="too large"):
        vector_codes.vector_codes(spark.createDataFrame([(1, [1e30] * 8, 1)], "vec_id int, embedding array<double>, label long"))


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.where("false")
    assert simhash_duplicates.fingerprint_groups(none).collect() == []
    assert token_alignment.align_tokens(none, token_alignment.read_files()).collect() == []
    assert token_alignment.align_tokens(documents.where("text = ''"), token_alignment.read_files()).collect()[0].n_a == 0
    assert vector_codes.vector_codes(spark.createDataFrame([], "vec_id int, embedding array<float>, label long")).collect() == []


def test_hot_keys_join_like_a_plain_join(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 2)
    keys = [None] * 50 + [1] * 40 + [2] * 3 + [3, 4]
    rows = spark.createDataFrame([(key, i) for i, key in enumerate(keys)], "key long, i long")
    lookup = spark.createDataFrame([("n", 50, None), ("a", 40, 1), ("b", 3, 2), ("c", 1, 3)], "value string, n long, key long")
    found = {r.i: (r.key, r.value) for r in hot_keys.join_by_key(rows, lookup, "key", "n").collect()}
    assert found == {i: (key, {None: "n", 1: "a", 2: "b", 3: "c"}.get(key)) for i, key in enumerate(keys)}
