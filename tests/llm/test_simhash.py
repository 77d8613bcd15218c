"""Fingerprints against Spark's own hash, groups against brute force over all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridweek.llm.components import connected_components
from gridweek.llm.simhash import close_links, near_duplicates, text_fingerprint

DOCS = "doc_id long, text string, fingerprint string"


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_is_the_majority_of_spark_hashes(spark):
    text = "One TWO\tthree  four\nfive one two three"
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(text.encode(), 3) % (1 << 64) == expected


@pytest.mark.parametrize("block_limit", [64, 2])
def test_links_join_exactly_the_fingerprints_within_two_bits(spark, block_limit):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(12)]
    marks = set(base)
    for b in base:
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                b ^= 1 << bit
            marks.add(b)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    linked = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    frame = spark.createDataFrame([(m, m) for m in signed], "node long, fingerprint long")
    found = {r[0]: r[1] for r in connected_components(close_links(frame, block_limit)).collect()}
    assert {m: found.get(m, m) for m in signed} == smallest_reachable(signed, linked)


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, 100 + i) for i in range(1, 30)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (3, 2)], "a long, b long")
    found = {r[0]: r[1] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{100 + i: 100 for i in range(1, 30)}}
    assert connected_components(links.limit(0)).count() == 0


def test_odd_documents(spark):
    long_text = " ".join(f"w{i}" for i in range(80_000))
    rows = [(5, None), (3, ""), (9, " \n\t"), (1, "a b c d"), (2, "A b  c D"), (7, long_text), (8, long_text), (None, "a b c d"), (1, "a b c d")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], DOCS)
    got = [(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()]
    expected = [(5, 3), (3, 3), (9, 3), (1, 1), (2, 1), (7, 7), (8, 7), (None, None), (1, 1)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
