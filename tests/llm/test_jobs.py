"""Every job over a data folder: its columns, and one row or more per input row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridweek.llm import jobs
from gridweek.sources.tables import read_table
from tests.conftest import data_dir

PIECES = "doc_id start length ids_crc32 doc_tokens sequence_id offset"
JOBS = {
    jobs.judged_documents: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    jobs.packed_documents: PIECES,
    jobs.stored_token_ids: "doc_id start n_tokens ids_crc32",
    jobs.near_duplicate_documents: "doc_id fingerprint component_id",
    jobs.sharded_documents: "doc_id size text_crc32 law shard slot grown_shard",
    jobs.repeated_document_lines: "doc_id n_lines line_no",
    jobs.mixed_documents: "doc_id size source_size target taken shards",
    jobs.license_scan: "doc_id n_words n_base first_word last_word base_labels labels score",
    jobs.documents_without_repeats: "doc_id n_bytes n_removed n_spans kept_sha256",
    jobs.aligned_documents: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_columns_and_documents(spark, job):
    found = job(spark, data_dir("odd"))
    wanted = JOBS[job].split()
    assert found.columns[: len(wanted)] == wanted
    documents = read_table(spark, data_dir("odd"), "documents")
    assert found.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()


def test_taken_words_go_to_shards_of_nearly_equal_size(spark):
    mixed = jobs.mixed_documents(spark, data_dir("sf0.01"))
    assert mixed.filter("taken <> aggregate(shards, 0L, (n, s) -> n + s.words)").count() == 0
    parts = mixed.select(F.explode("shards").alias("part")).groupBy("part.shard").agg(F.sum("part.words").alias("words"))
    words = [r["words"] for r in parts.collect()]
    assert len(words) == 8
    # Documents stay whole, so a shard may miss its share by the longest ones.
    longest = mixed.agg(F.max("size")).first()[0]
    assert all(abs(w - sum(words) / 8) <= 2 * longest for w in words)
