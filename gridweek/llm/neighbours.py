"""Nearest vectors by cosine, searched in learned partitions.

A bounded sample teaches the partitions: its neighbour graph is cut into equal
parts with few edges between them, and a small classifier learns to tell a
vector's part. Every vector is then filed under its most probable part. A query
visits its few most probable parts, where all vectors are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweek.llm.staging import staged

#: Vectors that the partitions are learned from, chosen by hash.
SAMPLE = 8192
#: Neighbours of each sampled vector in the graph.
GRAPH_NEIGHBOURS = 10
#: Sampled vectors per part, at least, and parts, at most.
PART_SAMPLE, MOST_PARTS = 128, 64
#: Share of the sample's neighbours that a query's parts must hold.
LEAST_FOUND = 0.95
#: Vectors and queries that one comparison task takes at a time.
CHUNK = 20_000


def sample_neighbours(unit: np.ndarray, count: int) -> np.ndarray:
    """Row numbers of each row's nearest other rows."""
    out = np.empty((len(unit), count), np.int64)
    for start in range(0, len(unit), 256):
        far = unit[start : start + 256] @ unit.T
        np.negative(far, out=far)
        far[np.arange(len(far)), np.arange(start, start + len(far))] = np.inf
        # Copied, as a view would keep the numbers of all rows in memory.
        out[start : start + len(far)] = np.argpartition(far, count - 1, axis=1)[:, :count]
    return out


def balanced_parts(edges: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a graph into equal parts (a power of two) by halving it again and again.

    ``edges`` holds each node's neighbours. A half is cut along the slowest
    mixing direction of a random walk, found by power iteration, at its median.
    """
    nodes = len(edges)
    a, b = np.repeat(np.arange(nodes), edges.shape[1]), edges.ravel()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    part = np.zeros(nodes, np.int64)
    for _ in range(parts.bit_length() - 1):
        inside = part[a] == part[b]
        x, y = a[inside], b[inside]
        degree = np.bincount(x, minlength=nodes) + 1.0
        sizes = np.bincount(part)
        weight = np.bincount(part, degree)
        value = rng.standard_normal(nodes)
        for _ in range(60):
            value = (np.bincount(x, value[y], nodes) + value) / degree + value
            value -= (np.bincount(part, value * degree) / weight)[part]
            value /= np.sqrt(np.bincount(part, value**2) / sizes)[part] + 1e-12
        order = np.lexsort((value, part))
        place = np.empty(nodes, np.int64)
        place[order] = np.arange(nodes) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (2 * place >= sizes[part])
    return part


@dataclass(frozen=True)
class Router:
    """A linear classifier of unit vectors; ``probes`` is how many parts a query visits."""

    weights: np.ndarray
    probes: int

    @property
    def parts(self) -> int:
        return self.weights.shape[1]

    def ranked(self, unit: np.ndarray) -> np.ndarray:
        """All parts of each vector, most probable first."""
        scores = unit @ self.weights[:-1] + self.weights[-1]
        return np.argsort(-scores, axis=1, kind="stable")


def train_router(vectors: np.ndarray, seed: int = 5, steps: int = 300) -> Router:
    """Learn parts from sampled vectors; few vectors make a single part."""
    parts = 1 << max(0, min(MOST_PARTS, len(vectors) // PART_SAMPLE).bit_length() - 1)
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = sample_neighbours(unit, GRAPH_NEIGHBOURS)
    part = balanced_parts(near, parts, np.random.default_rng(seed))
    # A vector should be sent where it and its neighbours are.
    wanted = np.eye(parts)[part] / 2 + np.eye(parts)[part[near]].mean(axis=1) / 2
    inputs = np.hstack([unit, np.ones((len(unit), 1))])
    weights = np.zeros((inputs.shape[1], parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):  # Adam on the cross entropy
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = inputs.T @ (chance / chance.sum(axis=1, keepdims=True) - wanted) / len(inputs)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    ranked = Router(weights, parts).ranked(unit)
    rank_of = np.argsort(ranked, axis=1)
    filed = ranked[:, 0]
    needed = np.sort(np.take_along_axis(rank_of, filed[near], axis=1).ravel())
    return Router(weights, int(needed[int(LEAST_FOUND * (len(needed) - 1))]) + 1)


def _stacked(vectors: pd.Series | pa.ChunkedArray) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def compared(rows: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The nearest ``count`` rows of each query within one block.

    A matrix product finds the candidates. Their scores are then computed pair by
    pair in a fixed order, so that equal vectors have equal scores in every block.
    """
    found = []
    if len(rows) and len(queries):
        vectors, asked = _stacked(rows["vector"]), _stacked(queries["vector"])
        ids, lengths = rows["vec_id"].to_numpy(), np.sqrt((vectors**2).sum(axis=1))
        for start in range(0, len(asked), 256):
            part = asked[start : start + 256]
            near = part @ vectors.T / lengths / np.linalg.norm(part, axis=1)[:, None]
            for query_id, query, score in zip(queries["query_id"][start : start + 256], part, near, strict=True):
                score[ids == query_id] = -np.inf
                least = np.partition(score, -count)[-count] if count < len(score) else -2.0
                at = np.flatnonzero(score >= max(least - 1e-9, -2.0))
                exact = (vectors[at] * query).sum(axis=1) / (lengths[at] * np.sqrt((query**2).sum()))
                best = np.lexsort((ids[at], -exact))[:count]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per id: its smallest vector without nulls, NaN or infinity that isn't zero."""
    numbers = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    return (
        numbers.filter("vec_id IS NOT NULL AND forall(vector, x -> coalesce(abs(x) < double('infinity'), false))")
        .filter("exists(vector, x -> x <> 0)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``. Nearness is the cosine, ties go to the smaller id. The search is
    approximate: the parts that a query visits held at least 95 % of the true
    neighbours in the sample. With few vectors there is one part and the result
    is exact. Queries get all others if there are fewer than ``count``.

    Vectors that are null, zero or hold a null, NaN or infinity take no part,
    nor do those that aren't of the commonest length. Repeated ids count once.
    """
    usable = staged(_usable(vectors), "vectors")
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.filter(F.size("vector") == (lengths["length"] if lengths else 0))
    # At most SAMPLE vectors are learned from.
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    router = train_router(_stacked(sample["vector"])) if len(sample) else Router(np.zeros((1, 1)), 1)

    def ranked(rows: pd.Series) -> np.ndarray:
        found = _stacked(rows)
        return router.ranked(found / np.linalg.norm(found, axis=1, keepdims=True))

    @F.pandas_udf("int")
    def part_of(rows: pd.Series) -> pd.Series:
        return pd.Series(ranked(rows)[:, 0] if len(rows) else [], dtype="int32")

    # Of equal vectors, only the first few ids can be among a query's nearest.
    copies = F.expr("row_number() OVER (PARTITION BY vector ORDER BY vec_id)")
    distinct = usable.withColumn("copy", copies).filter(F.col("copy") <= count + 1).drop("copy")
    filed = staged(distinct.withColumn("part", part_of("vector")), "filed-vectors")
    sizes = np.zeros(router.parts, np.int64)
    for row in filed.groupBy("part").count().collect():  # a row for each part
        sizes[row["part"]] = row["count"]

    @F.pandas_udf("array<int>")
    def parts_to_visit(rows: pd.Series) -> pd.Series:
        order = ranked(rows) if len(rows) else np.zeros((0, router.parts), int)
        enough = (np.cumsum(sizes[order], axis=1) <= count).sum(axis=1) + 1
        return pd.Series([o[: max(router.probes, n)].tolist() for o, n in zip(order, enough, strict=True)])

    queries = usable.filter(is_query).withColumnRenamed("vec_id", "query_id")
    query_chunks = 1 + queries.count() // CHUNK
    row_chunks = F.array(*(F.lit(int(1 + size // CHUNK)) for size in sizes))
    block = ["part", "row_chunk", "query_chunk"]
    rows = filed.withColumn(
        "row_chunk", F.pmod(F.xxhash64("vec_id"), row_chunks[F.col("part")]).cast("int")
    ).withColumn("query_chunk", F.explode(F.sequence(F.lit(0), F.lit(query_chunks - 1))))
    asked = (
        queries.withColumn("part", F.explode(parts_to_visit("vector")))
        .withColumn("query_chunk", F.pmod(F.xxhash64("query_id"), F.lit(query_chunks)).cast("int"))
        .withColumn("row_chunk", F.explode(F.sequence(F.lit(0), row_chunks[F.col("part")] - 1)))
    )
    found = (
        rows.groupBy(*block)
        .cogroup(asked.groupBy(*block))
        .applyInPandas(lambda r, q: compared(r, q, count), "query_id long, vec_id long, score double")
    )
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
