"""Whitened embeddings from exact integer cross-products.

Components are rounded to integers first, so that the sums behind the
covariance are exact and don't depend on how the rows are split. The products
come from bit planes: of each dimension, one bit of all rows of a batch is packed
into words, and the number of common bits of two planes, times their weights,
adds up to the cross-product. Only when everything is summed and centred, still
in integers, does it become floating point for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of one unit when components are rounded down.
SCALE = 64
ORIGIN = 1_000_000
#: Rows whose bits are packed and compared at once.
ROWS = 1 << 13
#: An eigenvalue below this share of the largest is rounding noise, not variance.
NOISE = 1e-12


def bit_planes(numbers: np.ndarray) -> list[np.ndarray]:
    """For each bit of non-negative rows x dimensions, lowest first: dimensions x words over the rows."""
    planes = []
    for bit in range(int(numbers.max(initial=0)).bit_length()):
        packed = np.packbits((numbers.T >> bit & 1).astype(np.uint8), axis=1)
        padded = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
        planes.append(np.ascontiguousarray(padded).view(np.uint64))
    return planes


def cross_products(numbers: np.ndarray) -> np.ndarray:
    """Exact sums over all rows of the products of any two dimensions, as Python integers."""
    low = numbers.min(axis=0)
    above = numbers - low
    planes = bit_planes(above)
    total = np.zeros((len(low), len(low)), object)
    for i, first in enumerate(planes):
        for j, second in enumerate(planes[i:], i):
            common = np.array([np.bitwise_count(row & second).sum(axis=1) for row in first], np.int64)
            total += (common if i == j else common + common.T).astype(object) << (i + j)
    sums, low = above.sum(axis=0, dtype=object), low.astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(numbers) * np.outer(low, low)


def _finite(vector: str) -> Column:
    """Whether a vector holds only finite numbers that a long can take after scaling."""
    return F.expr(f"{vector} IS NOT NULL AND forall({vector}, v -> coalesce(abs(cast(v AS double)) < 1e15, false))")


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Scaled components, less the origin, which drops out of every centred figure."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return np.floor(SCALE * values).astype(np.int64)


def _moments(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums and cross-products of all dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            numbers = _matrix(batch.column(0), dims)
            for i in range(0, len(numbers), ROWS):
                part = numbers[i : i + ROWS]
                count, sums, products = count + len(part), sums + part.sum(axis=0, dtype=object), products + cross_products(part)
        values = [[str(v) for v in row] for row in (np.full(dims, count), sums, *products)]
        yield pa.record_batch([pa.array(range(len(values)), pa.int32()), pa.array(values)], ["line", "numbers"])

    parts = vectors.select("vector").mapInArrow(run, "line int, numbers array<string>")
    each = parts.select("line", F.posexplode("numbers").alias("at", "number"))
    total = each.groupBy("line", "at").agg(F.sum(F.col("number").cast("decimal(38,0)")).cast("string").alias("number"))
    table = np.zeros((dims + 2, dims), object)
    for row in total.toArrow().to_pylist():
        table[row["line"], row["at"]] = int(row["number"])
    return int(table[0, 0]), table[1], table[2:]


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = 32) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors
    used), ``deviation`` (the vector's exact squared distance from the mean, in
    scaled integers times ``n`` squared), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``, by how much the
    whitened covariance misses the identity at most.

    Vectors that are null, hold null or non-finite components or some of 1e15 or more
    are left out, and so are those of another length than most have (of equally
    frequent lengths the longer counts). Repeated rows count each time. Components
    without variance can't be scaled and are left out; a table whose vectors are all
    equal, a single one or none gives no rows. ``deviation`` is null where a long
    can't hold it. Columns other than ``vec_id`` and ``vector`` aren't read.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    usable = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")
    ).filter(_finite("vector"))
    lengths = usable.filter("size(vector) > 0").groupBy(F.size("vector").alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    dims = common["dims"]
    usable = usable.filter(F.size("vector") == dims)

    n, sums, products = _moments(usable, dims)
    centred = n * products - np.outer(sums, sums)
    covariance = centred.astype(float) / float(n) ** 2
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > NOISE * max(values.max(), 0.0)]
    values, vectors = values[order], vectors[:, order]
    explained = values / np.trace(covariance) if len(values) else values
    scaled = vectors / np.sqrt(values)
    off = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _matrix(batch.column(1), dims)
            for i in range(0, len(numbers), ROWS):
                part = numbers[i : i + ROWS]
                most = n * int(np.abs(part).max()) + max(map(abs, sums.tolist()))
                kind = np.int64 if dims * most**2 < 2**63 else object
                apart = n * part.astype(kind) - sums.astype(kind)
                squares = (apart * apart).sum(axis=1)
                deviation = pa.array([s if s < 2**63 else None for s in squares.tolist()], pa.int64())
                white = apart.astype(float) / n @ scaled
                rows, k = white.shape
                row = pa.array(np.repeat(np.arange(rows), k))
                columns = [
                    batch.column(0)[i : i + ROWS].take(row),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, n)),
                    deviation.take(row),
                    pa.array(white.ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * k, off)),
                ]
                names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.record_batch(columns, names)

    return usable.mapInArrow(run, schema)
