"""Shards: a permutation, equal counts, gapless slots, the same in every run."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from gridweek.llm.sharding import permuted, shard_documents


@pytest.mark.parametrize("rows", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(rows):
    places = permuted(np.arange(rows), rows, seed=3)
    assert sorted(places) == list(range(rows))
    if rows > 100:
        assert abs(np.corrcoef(places, np.arange(rows))[0, 1]) < 0.1
        assert (permuted(np.arange(rows), rows, seed=4) != places).any()


def test_documents_land_in_even_gapless_shards(spark):
    rows = [(i, f"texté {i}", "clash") for i in range(100)] + [(200, None, "x"), (201, "", None), (5, "texté 5", "clash"), (None, "t", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_documents(docs, shards=8).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(8)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} == {13}
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[7]["size"] == len("texté 7".encode()) + 1
    assert by_id[7]["text_crc32"] == zlib.crc32("texté 7".encode())
    assert (by_id[200]["size"], by_id[200]["text_crc32"]) == (1, 0)
    again = shard_documents(docs.repartition(7, "text"), shards=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert shard_documents(docs.limit(0)).count() == 0
