"""Removed byte strings against a plain search over all strings."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from gridweek.llm import suffix_dedup
from gridweek.llm.suffix_dedup import anchored, cut_repeats, multikey_order


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + bytes(gone) + b"\0", np.uint8).astype(int)))
        yield edges.reshape(-1, 2).tolist(), bytes(c for c, g in zip(t, gone) if not g)


def made_up_texts():
    """Invented texts: copies, edited copies, shared passages, runs and odd rows."""
    rng = random.Random(7)

    def prose(n):
        return " ".join("".join(rng.choices("abcdeé漢", k=rng.randint(1, 9))) for _ in range(n))

    passage, base = prose(90), prose(400)
    texts = [None, "", "short", base, base, base[3:], "x" * 900, "y" * 400, "y" * 400, "ab" * 450, "z" * 401]
    texts += [prose(rng.randint(1, 60)) + passage + prose(rng.randint(0, 60)) for _ in range(12)]
    for n in range(12):
        words = base.split(" ")
        for _ in range(n % 4 + 1):
            words[rng.randrange(len(words))] = prose(1)
        texts.append(" ".join(words))
    texts += [passage + base + passage, prose(500)]
    return texts


def test_matches_plain_search(spark):
    texts = made_up_texts()
    rows = [(None if n == 4 else n, t, 0) for n, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, span int").repartition(5)
    found = {r["doc_id"]: r for r in cut_repeats(documents, 256).collect()}
    assert len(found) == len(texts)
    for (doc_id, _, _), (runs, kept) in zip(rows, plain(texts, 256), strict=True):
        assert [[r["start"], r["stop"]] for r in found[doc_id]["removed"]] == runs, doc_id
        assert bytes(found[doc_id]["kept"]) == kept


def test_long_texts_are_anchored_in_chunks(monkeypatch):
    text = random.Random(1).randbytes(5000)
    whole = list(anchored(text, 300))
    monkeypatch.setattr(suffix_dedup, "CHUNK", 1000)
    parts = list(anchored(text, 300))
    starts = [i for found in (whole, parts) for _, first, last in found for i in range(first, last + 1)]
    assert starts == 2 * list(range(4701))
    assert {at for at, _, _ in whole} == {at for at, _, _ in parts}


def test_multikey_order():
    rng = np.random.default_rng(2)
    keys = [rng.integers(0, 3, 40_000), rng.integers(0, 50, 40_000), rng.integers(0, 9, 40_000)]
    found = np.stack([k[multikey_order(keys)] for k in keys])
    assert (found == np.stack(keys)[:, np.lexsort(keys[::-1])]).all()


def test_repeated_rows_and_empty_tables(spark):
    text = "made up for the test, " * 20
    rows = spark.createDataFrame([(1, text)] * 3, "doc_id long, text string")
    assert [(r["doc_id"], bytes(r["kept"])) for r in cut_repeats(rows).collect()] == [(1, b"")] * 3
    assert cut_repeats(rows.limit(0)).count() == 0


def test_a_full_bucket_is_sorted_in_little_memory():
    tokens = np.random.default_rng(4).integers(0, 1 << 40, (len(suffix_dedup.NAMES), suffix_dedup.BUCKET))
    bucket = pa.table(list(tokens), suffix_dedup.NAMES)
    tracemalloc.start()
    found = suffix_dedup.sorted_bucket(bucket, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {0, suffix_dedup.BUCKET - 1} <= set(found["place"].to_pylist())
    assert peak < 64e6
