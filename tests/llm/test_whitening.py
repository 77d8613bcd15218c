"""Whitened embeddings against plain integer and floating-point arithmetic."""

import math

import numpy as np
import pytest

from gridweek.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def expected(rows):
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in rows], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = n * (x.T @ x) - np.outer(sums, sums)
    covariance = centred.astype(float) / n**2
    apart = n * x - sums
    return n, (apart * apart).sum(axis=1).tolist(), covariance, apart.astype(float) / n


def test_cross_products_are_exact():
    numbers = np.random.default_rng(3).integers(-(2**40), 2**40, (70, 5))
    wide = numbers.astype(object)
    assert (cross_products(numbers) == wide.T @ wide).all()


def test_whitens_like_plain_arithmetic(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    good += good[:3]
    bad = [None, [], [None] * 6, [float("nan")] * 6, [float("inf"), *[0.0] * 5], [1.0, 2.0]]
    rows = [(i if i else None, v, "clash") for i, v in enumerate(good + bad)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).toPandas()
    assert len(found) == 4 * len(good)
    n, deviation, covariance, apart = expected(good)
    assert (found["n"] == n).all()
    assert found["identity_error"].max() < 1e-9
    values, vectors = np.linalg.eigh(covariance)
    found["vec_id"] = found["vec_id"].fillna(0).astype(int)
    for k in range(4):
        mine = found[found["component"] == k + 1].sort_values("vec_id")
        assert mine["deviation"].tolist() == deviation
        assert np.allclose(mine["explained"], values[-1 - k] / values.sum(), rtol=1e-9)
        plain = apart @ vectors[:, -1 - k] / math.sqrt(values[-1 - k])
        white = mine["whitened"].to_numpy()
        assert np.allclose(white, plain * np.sign(white @ plain), atol=1e-8)


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 1.0, 2.0 * i], "") for i in range(5)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(found["component"]) == {1}
    assert len(found) == 5


def test_far_outliers_stay_exact_and_too_long_deviations_are_null(spark):
    rows = [(0, [1e14], ""), (1, [0.0], ""), (2, [1.0], "")]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values("vec_id")
    assert found["deviation"].isna().all()
    assert found["whitened"].tolist() == pytest.approx([math.sqrt(2), -math.sqrt(0.5), -math.sqrt(0.5)])


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], "")], [(1, [3.0], ""), (2, [3.0], "")]])
def test_no_variance_gives_no_rows(spark, rows):
    found = whiten(spark.createDataFrame(rows, SCHEMA))
    assert found.columns[:3] == ["vec_id", "component", "n"]
    assert found.count() == 0
