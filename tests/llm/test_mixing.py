"""The mix: targets against repeated sharing, quotas exact, every word accounted for."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gridweek.llm.mixing import mix_documents, mixed_texts


def shared_out(sizes, weights=(1, 2, 3)):
    """Targets by sharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / free for s in order}
        if not (over := {s for s in order if s not in full and target[s] > 3 * sizes[s]}):
            return target
        full |= over


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sources = ["b", "a", "ä", "Z", None, "tiny", "none", "huge"]
    rows = []
    for i in range(600):
        source = rng.choice(sources) if i % 3 else "huge"
        size = {"none": 0, "tiny": 1}.get(source, rng.choice([0, 1, 30, 200]))
        rows.append((i, source, "  ".join(f"w{j}" for j in range(size)) + "\n", "clash"))
    return [*rows, (600, "a", None, None), (601, "b", "", None)]


def test_sources_come_to_their_targets(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    got = mix_documents(docs, shards=8).collect()
    size = {i: len((t or "").split()) for i, _, t, _ in rows}
    source_size = Counter()
    for i, source, _, _ in rows:
        source_size[source] += size[i]
    target = shared_out(source_size)
    taken, by_source, by_shard = Counter(), Counter(), Counter()
    for r in got:
        assert r["size"] == size[r["doc_id"]]
        assert r["source_size"] == source_size[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert (r["shard"] is None) == (r["words"] == 0)
        taken[r["doc_id"]] += r["words"]
        by_source[r["source"]] += r["words"]
        by_shard[r["shard"]] += r["words"]
    assert set(taken) == set(size)
    assert all(words <= 3 * size[i] for i, words in taken.items())
    assert all(abs(by_source[s] - target[s]) <= 1 for s in target)
    assert set(by_shard) == {None, *range(8)}
    again = mix_documents(docs.repartition(7, "text"), shards=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_shards_get_even_parts_of_every_source(spark):
    rows = [(i, "ab"[i % 4 == 0], "one two three four") for i in range(8000)]
    mix = mix_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"), shards=8)
    parts = mix.filter("words > 0").groupBy("source", "shard").sum("words").collect()
    target = shared_out({"a": 6000 * 4, "b": 2000 * 4})
    assert len(parts) == 16
    assert all(words == pytest.approx(target[source] / 8, rel=0.2) for source, _, words in parts)


def test_texts_follow_the_mix(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    mix = mix_documents(docs, shards=2)
    taken = mix.filter("words > 0").collect()
    wanted = Counter(r["doc_id"] for r in taken if r["size"] - r["words"] <= r["words"])
    assert any(r["words"] < r["size"] for r in taken)
    out = mixed_texts(docs, mix)
    assert out.columns == docs.columns
    texts = {r[0]: r[2] for r in rows}
    got = out.collect()
    assert all(r["text"] == texts[r["doc_id"]] for r in got)
    assert Counter(r["doc_id"] for r in got) == wanted


def test_the_last_document_is_taken_whole_or_not_at_all(spark):
    text = "one two three four"
    docs = spark.createDataFrame([(1, "a", text), (2, "a", text), (3, "a", text)], "doc_id long, source string, text string")
    mix = spark.createDataFrame([(1, 4, 4), (2, 4, 2), (3, 4, 1)], "doc_id long, size long, words long")
    assert sorted((r["doc_id"], r["text"]) for r in mixed_texts(docs, mix).collect()) == [(1, text), (2, text)]


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, "a", None), (None, None, " ")], "doc_id long, source string, text string")
    assert [(r["words"], r["target"]) for r in mix_documents(docs).collect()] == [(0, 0.0), (0, 0.0)]
    assert mix_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_documents(docs, shards=6)
