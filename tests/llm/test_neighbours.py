"""Nearest vectors against brute force: recall over learned parts, exact results over one."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridweek.llm import neighbours
from gridweek.llm.neighbours import balanced_parts, nearest_vectors, sample_neighbours

SCHEMA = "vec_id long, embedding array<float>, part string"


def brute_force(vectors, query_ids, count):
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids], np.float32).astype(float)
    table /= np.sqrt((table**2).sum(axis=1, keepdims=True))
    out = {}
    for query in query_ids:
        score = np.round(table @ table[ids == query][0], 12)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:count]
        out[query] = [(int(ids[i]), score[i]) for i in order]
    return out


def result(frame, is_query, count):
    out = {}
    for r in nearest_vectors(frame, is_query, count).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_parts_are_equal_and_cut_few_edges():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 16)) * 3
    points = np.repeat(centres, 50, axis=0) + rng.standard_normal((400, 16)) / 3
    near = sample_neighbours(points / np.linalg.norm(points, axis=1, keepdims=True), 5)
    part = balanced_parts(near, 8, rng)
    assert set(np.bincount(part)) == {50}
    assert (part[near] == part[:, None]).mean() > 0.9


def test_recall_over_learned_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_SAMPLE", 64)
    monkeypatch.setattr(neighbours, "CHUNK", 100)
    rng = np.random.default_rng(2)
    points = np.repeat(rng.standard_normal((30, 12)), 50, axis=0) + rng.standard_normal((1500, 12)) / 4
    vectors = {i: v.tolist() for i, v in enumerate(points)}
    frame = spark.createDataFrame([(i, v, "clash") for i, v in vectors.items()], SCHEMA)
    got = result(frame, F.col("vec_id") % 10 == 0, 5)
    expected = brute_force(vectors, range(0, 1500, 10), 5)
    assert got.keys() == expected.keys()
    assert all(len(found) == 5 for found in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 5 * len(expected)


def test_odd_vectors_and_ties(spark):
    same = {i: [1.0, 2.0, 0.5] for i in range(10, 40)}
    vectors = {**same, 1: [1.0, 0.0, 0.0], 2: [-1.0, 0.0, 0.1], 3: [0.1, 0.7, 0.3]}
    bad = [(50, None), (60, [0.0] * 3), (70, [1.0, None, 1.0]), (80, [1.0, float("nan"), 1.0])]
    bad += [(90, [float("inf"), 1.0, 1.0]), (100, [1.0, 2.0]), (None, [1.0, 2.0, 3.0]), (3, vectors[3]), (110, [])]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in [*vectors.items(), *bad]], SCHEMA)
    got = result(frame, F.expr("vec_id % 10 = 0 OR vec_id < 4"), 4)
    expected = brute_force(vectors, [1, 2, 3, 10, 20, 30], 4)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in f] for q, f in expected.items()}
    assert all(g[1] == pytest.approx(e[1]) for q in got for g, e in zip(got[q], expected[q], strict=True))
    assert len(result(frame.filter("vec_id < 4"), F.col("vec_id") == 1, 5)[1]) == 2
    assert result(frame.limit(0), F.col("vec_id") == 1, 5) == {}


def test_a_full_sample_is_compared_in_little_memory():
    unit = np.random.default_rng(3).standard_normal((neighbours.SAMPLE, 8))
    tracemalloc.start()
    near = sample_neighbours(unit, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert near.shape == (len(unit), 10)
    assert peak < 100e6
