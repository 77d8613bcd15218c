"""No row with a key is lost, and few others pass."""

from __future__ import annotations

from gridweek.llm.key_filter import split_by_keys


def test_rows_are_split_without_loss(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) AS doc_id", "id AS text")
    keys = spark.range(0, 20_000, 100).selectExpr("nullif(id, 500) AS doc_id")
    near, far = (part.collect() for part in split_by_keys(rows, keys))
    assert len(near) + len(far) == 20_000
    passed = {r["doc_id"] for r in near}
    assert {r["doc_id"] for r in keys.collect()} <= passed | {None}
    assert None in passed
    assert len(near) < 300
    assert split_by_keys(rows, keys.limit(0))[0].count() == 0
