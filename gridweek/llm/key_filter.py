"""A filter of fixed size that lets most rows without a match skip a join.

The keys of one side set bits in a bitmap. Rows of the other side whose bit isn't
set have no match for certain, so only the rest has to be shuffled. With very
many keys the bitmap fills up and the filter passes everything, which costs
nothing but the saving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.llm.staging import staged

#: Bits of the map; a megabyte, whatever the number of keys.
BITS = 1 << 23


def split_by_keys(rows: DataFrame, keys: DataFrame, name: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Rows that may have a key in ``keys``, and rows that certainly have none.

    Both tables have a long column ``name``; a null is a key like any other.
    """
    place = F.xxhash64(F.col(name).cast("long")).bitwiseAND(F.lit(BITS - 1))
    words = (
        keys.select(place.alias("place"))
        .groupBy(F.expr("place div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("bits"))
    )
    every = keys.sparkSession.range(BITS // 64).join(words, F.col("id") == F.col("word"), "left")
    ordered = every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("m"))
    bitmap = staged(ordered.select(F.expr("transform(m, x -> x.bits)").alias("bitmap")), "key-filter").scalar()
    bits = F.element_at(bitmap, (F.floor(place / 64) + 1).cast("int"))
    is_set = F.call_function("shiftrightunsigned", bits, (place % 64).cast("int")).bitwiseAND(F.lit(1)) == 1
    return rows.filter(is_set), rows.filter(~is_set)
