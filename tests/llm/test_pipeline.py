"""The corpus pipeline: each stage's decisions take effect, odd rows don't stop it."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from gridweek.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(6)
    fresh = lambda size: " ".join(f"w{rng.randrange(10**6)}" for _ in range(size))
    passage = fresh(60)
    texts = [f"{fresh(80)}\n{fresh(30)}" for _ in range(60)]
    texts += [texts[0], f"{passage}\n{fresh(60)}", f"{fresh(70)}\n{passage}", None, "", "too short"]
    texts += [" ".join(w + "***" for w in fresh(80).split()) for _ in range(40)]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    path = new_work_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in [*range(60), *range(66, 106)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, {r[0]: r[1] for r in rows}


def test_stages_build_on_each_other(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.staged(stage(spark, docs, path), "stage")
        assert docs.columns == columns
        assert docs.filter("n_chars <> length(text)").count() == 0
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    quality, lines, near, mixed = kept
    assert set(quality) == set(range(63))
    assert set(lines) == set(range(60)) | {61, 62}
    assert lines[62] == texts[62].split("\n")[0]
    assert near == lines
    assert set(mixed) < set(near)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.select("doc_id").distinct().count() == len(mixed)


def test_rows_count_on_their_own_whatever_their_ids(spark):
    rng = random.Random(7)
    fresh = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(50))
    a, b, c, d = (fresh() for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, b)]
    path = new_work_dir(spark, "pipeline-test")
    spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA).write.parquet(path)
    near = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(path), path)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in near.collect()) == [(0, d), (1, a), (2, b), (3, c)]
    # A single source is taken once, as it is.
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(path), path)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in mixed.collect()) == sorted((i or 0, t) for i, t in rows)


def test_further_columns_pass_through_whatever_their_names(spark, folder):
    path, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    names = ["row_key", "row", "kept", "base_failed", "text_counts", "words", "shard", "gone_lines"]
    docs = corpus_pipeline.staged(docs.selectExpr("*", *(f"doc_id AS {name}" for name in names)), "clashes")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.staged(stage(spark, docs, path), "stage")
        assert docs.columns == columns
        assert docs.filter(" OR ".join(f"NOT {name} <=> doc_id" for name in names)).count() == 0
    assert docs.count() > 0


def test_whole_run_on_odd_and_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0
    path = new_work_dir(spark, "pipeline-test")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder[0]}/{table}.parquet").limit(0).write.parquet(f"{path}/{table}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
