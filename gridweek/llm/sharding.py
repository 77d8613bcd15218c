"""Reproducible shuffle of a corpus into shards of equal row counts.

Every row has a number; a keyed Feistel permutation sends it to its place in
the shuffled corpus, from which shard and slot follow by arithmetic. A reader
can thus compute where any row lies without a lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.llm.staging import staged

ROUNDS = 4
#: Groups in which rows are numbered on their own, before the groups are lined up.
NUMBER_GROUPS = 4096


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit mixing function of the half block and the round key."""
    x = x + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """Place of each row number in a keyed permutation of ``range(rows)``.

    The Feistel network permutes the next even power of two. A place beyond
    ``rows`` is permuted again until it lies within (cycle walking), which
    keeps the mapping one to one and takes under four steps on average.
    """
    half = max(1, (max(rows - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    places = numbers.astype(np.uint64)
    todo = np.ones(len(places), bool)
    while todo.any():
        left, right = places[todo] >> shift, places[todo] & mask
        for i in range(ROUNDS):
            key = (seed * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % (1 << 64)
            left, right = right, left ^ (_mix(right, key) & mask)
        places[todo] = (left << shift) | right
        todo &= places >= rows
    return places.astype(np.int64)


def numbered(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Number all rows from 0 in a fixed order, whatever their partitions.

    Rows are numbered inside hash groups of the ``order`` columns; the groups'
    counts then say where each group begins. No step sorts the whole table.
    Rows alike in all ``order`` columns are interchangeable. Returns the rows
    with ``row_number`` and their count.
    """
    names = ", ".join(order)
    grouped = rows.withColumn("number_group", F.expr(f"pmod(xxhash64({names}), {NUMBER_GROUPS})"))
    counts = grouped.groupBy("number_group").agg(F.count("*").alias("members"))
    begins = counts.selectExpr(
        "number_group",
        "sum(members) OVER (ORDER BY number_group) - members AS begins",
        "sum(members) OVER () AS total",
    )
    begins = staged(begins, "row-groups")
    total = begins.agg(F.max("total")).first()[0] or 0
    within = grouped.selectExpr(
        "*", f"row_number() OVER (PARTITION BY number_group ORDER BY {names}) - 1 AS place_in_group"
    )
    out = within.join(F.broadcast(begins), "number_group")
    return out.select(*rows.columns, (F.col("begins") + F.col("place_in_group")).alias("row_number")), total


def shard_rows(rows: DataFrame, order: list[str], shards: int = 8, seed: int = 7) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long): shards differ by one row at most.

    Slots of a shard run from 0 without gaps. The same rows get the same places
    in every run with the same seed, in any partitioning. An empty table stays
    empty; nulls in the ``order`` columns count as values. ``rows`` must not
    have columns named ``row_number``, ``number_group``, ``place_in_group``,
    ``shard`` or ``slot``.
    """
    with_numbers, total = numbered(rows, *order)

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, seed))

    placed = with_numbers.withColumn("place", place("row_number"))
    return placed.select(
        *rows.columns,
        F.expr(f"cast(place % {shards} AS int)").alias("shard"),
        F.expr(f"place div {shards}").alias("slot"),
    )


def shard_documents(documents: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """Place every document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's length in UTF-8 bytes plus one; a null text counts as
    empty. Texts are read once; only ids, sizes and checksums are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_rows(staged(measured, "measured"), ["doc_id", "text_crc32", "size"], shards, seed)
