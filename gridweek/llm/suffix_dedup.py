"""Cuts out byte strings that occur more than once in the corpus, by sorting suffixes.

All suffixes of all texts would take many times the texts' own space, so they are
sorted in two steps. Every string of the given length has one anchor in its
first bytes, the place whose next eight bytes have the smallest hash. First,
only suffixes at anchors are sorted, each by two tokens: a hash of the bytes that
all strings with this anchor have in common, and one of all bytes that belong to
any of them. Anchors with an equal neighbour in both tokens settle all their
strings at once, and without one in the first token none of them repeats. Only
where the first token alone is shared, at the edges of repeated passages and
around edits, every single suffix is sorted as well.

The sort itself is the same in both steps: sampled splitters deal the suffixes
to buckets by their leading tokens, each bucket is sorted by multikey quicksort,
and neighbours are compared within buckets and across their boundaries. Splitters
cover the whole key, so even one passage in a third of all texts is spread over
many buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweek.llm.key_filter import split_by_keys
from gridweek.llm.staging import staged

#: Starts of strings among which an anchor is chosen; a power of two.
REACH = 128
#: Starts of strings of one text that are handled at once.
CHUNK = 1 << 21
#: Suffixes that a bucket is meant to hold. Sorting takes about 100 bytes for each.
BUCKET = 1 << 19
#: Below this size, quicksort leaves a part to a plain sort.
SMALL = 1 << 12
#: Suffixes that a task hands on at once.
ROWS = 1 << 16

#: Two tokens, the text's key, and the starts that a suffix stands for: the first one times REACH plus how many follow.
SUFFIX = "first long, second long, row_key long, span long"
NAMES = ["first", "second", "row_key", "span"]


def anchored(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Anchors of all strings of ``length`` bytes: place, and first and last start of its strings."""
    for begin in range(0, len(text) - length + 1, CHUNK):
        data = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - begin), begin).astype(np.uint64)
        for width in (1, 2, 4):
            data = data[:-width] | data[width:] << np.uint64(8 * width)
        data *= np.uint64(0x9E3779B97F4A7C15)
        data ^= data >> np.uint64(29)
        data *= np.uint64(0xD6E8FEB86659FD93)
        # Hash above, place below: the minimum is the leftmost of the smallest hashes.
        least = data >> np.uint64(32) << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
        width = 1
        while width < REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        places = (least[: len(data) + 8 - length] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(places, prepend=-1))
        lasts = np.append(firsts[1:], len(places)) - 1
        yield from zip(*((begin + x).tolist() for x in (places[firsts], firsts, lasts)), strict=True)


def _suffixes(*columns: list[int]) -> pa.RecordBatch:
    kinds = (np.uint64, np.uint64, np.int64, np.int64)
    arrays = [np.fromiter(c, k, len(c)).view(np.int64) for c, k in zip(columns, kinds, strict=True)]
    return pa.record_batch([pa.array(a) for a in arrays], NAMES)


def anchor_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Suffixes at all anchors of ``texts`` (``row_key``, ``text``)."""
    digest, common = xxhash.xxh3_64_intdigest, length - REACH + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, own, keys, spans = rows = [], [], [], []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                text = value.as_py()
                for at, first, last in anchored(text, length):
                    shared.append(digest(text[at : at + common]))
                    own.append(digest(text[first : last + length], at - first))
                    keys.append(key)
                    spans.append(first * REACH + last - first)
                if len(keys) >= ROWS:
                    yield _suffixes(*rows)
                    shared, own, keys, spans = rows = [], [], [], []
            yield _suffixes(*rows)

    return texts.select("row_key", "text").mapInArrow(run, SUFFIX)


def all_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """A suffix for every start in ``spans`` of ``texts`` (``row_key``, ``text``, ``spans``)."""
    digest, half = xxhash.xxh3_64_intdigest, length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails, keys, spans = rows = [], [], [], []
            texts = batch.column(1).cast(pa.large_binary())
            for key, value, unclear in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), strict=True):
                text = value.as_py()
                for span in unclear:
                    first, more = divmod(span, REACH)
                    starts = range(first, first + more + 1)
                    heads += [digest(text[i : i + half]) for i in starts]
                    tails += [digest(text[i + half : i + length]) for i in starts]
                    keys += [key] * len(starts)
                    spans += [i * REACH for i in starts]
                if len(keys) >= ROWS:
                    yield _suffixes(*rows)
                    heads, tails, keys, spans = rows = [], [], [], []
            yield _suffixes(*rows)

    return texts.select("row_key", "text", "spans").mapInArrow(run, SUFFIX)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys, later ones looked at only where earlier ones tie."""
    order = np.arange(len(keys[0]))
    parts = [(0, len(order), 0)]
    while parts:
        start, stop, depth = parts.pop()
        rows = order[start:stop]
        if len(rows) <= SMALL:
            order[start:stop] = rows[np.lexsort([k[rows] for k in reversed(keys[depth:])])] if depth < len(keys) else rows
        elif depth < len(keys):
            values = keys[depth][rows]
            pivot = np.sort(values[:: len(values) // 64])[32]
            below, above = values < pivot, values > pivot
            order[start:stop] = np.concatenate([rows[below], rows[~(below | above)], rows[above]])
            low, high = start + int(below.sum()), stop - int(above.sum())
            parts += [(start, low, depth), (low, high, depth + 1), (high, stop, depth)]
    return order


def sorted_bucket(suffixes: pa.Table, bucket: int) -> pa.Table:
    """Sort a bucket's suffixes and count the leading tokens that neighbours share.

    Keeps those that share any, and the bucket's two ends with their tokens.
    """
    keys = [suffixes[n].to_numpy() for n in NAMES]
    order = multikey_order(keys)
    for n, key in enumerate(keys):
        keys[n] = key[order]
    equal = keys[0][1:] == keys[0][:-1]
    shared = np.pad(equal.astype(np.int32) + (equal & (keys[1][1:] == keys[1][:-1])), 1)
    end = np.zeros(len(order), bool)
    end[[0, -1]] = True
    places = np.flatnonzero((shared[:-1] > 0) | (shared[1:] > 0) | end)
    tokens = [pa.array(k[places], mask=~end[places]) for k in keys[:2]]
    numbers = np.full(len(places), bucket, np.int32)
    columns = [keys[2][places], keys[3][places], shared[:-1][places], shared[1:][places], numbers, places]
    names = ["row_key", "span", "before", "after", "bucket", "place", "first", "second"]
    return pa.table([*map(pa.array, columns), *tokens], names)


def shared_tokens(suffixes: DataFrame, count: int) -> DataFrame:
    """How many leading tokens each suffix shares with its neighbours in sorted order.

    ``count`` is the number of suffixes. Returns ``row_key``, ``span``,
    ``before`` and ``after`` (0 to 2) of all suffixes that share any.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([(n, pa.int64()) for n in NAMES]))
        if len(table):
            yield from sorted_bucket(table, TaskContext.get().partitionId()).to_batches(ROWS)

    buckets = max(suffixes.sparkSession.sparkContext.defaultParallelism, -(-count // BUCKET))
    ranged = suffixes.repartitionByRange(buckets, *NAMES)
    schema = "row_key long, span long, before int, after int, bucket int, place long, first long, second long"
    found = staged(ranged.mapInArrow(sort, schema), "sorted-suffixes")

    # The ends of the buckets, two rows each, are compared with one another.
    ends = found.filter("first IS NOT NULL")
    line = Window.orderBy("bucket", "place")

    def across(step) -> F.Column:
        equal = [(step(name).over(line) == F.col(name)).cast("int") for name in ("first", "second")]
        other = step("bucket").over(line) != F.col("bucket")
        return F.when(other, F.coalesce(equal[0] * (1 + equal[1]), F.lit(0))).otherwise(F.lit(0))

    compared = ends.select(
        "row_key",
        "span",
        F.greatest("before", across(F.lag)).alias("before"),
        F.greatest("after", across(F.lead)).alias("after"),
    )
    inner = found.filter("first IS NULL").select("row_key", "span", "before", "after")
    return inner.unionByName(compared).filter("before > 0 OR after > 0")


def cut_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """What is left of every text without the byte strings that occur elsewhere, too.

    A byte goes if a string of ``length`` bytes that covers it also starts at
    another place of any text, its own included. All occurrences go, the first one
    too, and strings are judged on the texts as given. Returns ``doc_id``,
    ``removed`` (runs of removed bytes, ``start`` and ``stop``) and ``kept`` (the
    rest as binary, as a cut may split a character), one row per input row.

    Null texts are empty, shorter texts than ``length`` stay whole. Repeated rows
    are copies of each other; ids may be null or repeat. Only ``doc_id`` and
    ``text`` are read. ``length`` must be at least 256.
    """
    if length < 2 * REACH:
        raise ValueError(f"length must be at least {2 * REACH}")
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("row_key", F.xxhash64("doc_id", "text"))
    long_enough = keyed.filter(F.octet_length("text") >= length)

    size = long_enough.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    anchors = staged(shared_tokens(anchor_suffixes(long_enough, length), 2 * size // REACH), "anchors")
    repeated = anchors.filter("before = 2 OR after = 2").select("row_key", "span")

    unclear = anchors.filter("before = 1 OR after = 1")
    unclear = staged(unclear.groupBy("row_key").agg(F.collect_set("span").alias("spans")), "unclear-spans")
    starts = unclear.agg(F.sum(F.expr(f"aggregate(spans, 0L, (n, s) -> n + s % {REACH} + 1)"))).first()[0] or 0
    edges = all_suffixes(split_by_keys(long_enough, unclear, "row_key")[0].join(unclear, "row_key"), length)
    single = shared_tokens(edges, starts).filter("before = 2 OR after = 2").select("row_key", "span")

    spans = repeated.unionByName(single).groupBy("row_key").agg(F.collect_set("span").alias("spans"))
    spans = staged(spans, "repeated-spans")
    touched, untouched = split_by_keys(keyed, spans, "row_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for value, found in zip(batch.column(1).cast(pa.large_binary()), batch.column(2), strict=True):
                text = value.as_py()
                firsts, more = np.divmod(np.sort(found.values.to_numpy()) if found.is_valid else np.zeros(0, int), REACH)
                stops = np.maximum.accumulate(firsts + more + length)
                new = np.flatnonzero(np.append(True, firsts[1:] > stops[:-1])[: len(firsts)])
                starts, stops = firsts[new], stops[np.append(new[1:], len(firsts))[: len(new)] - 1]
                removed.append([{"start": a, "stop": b} for a, b in zip(starts.tolist(), stops.tolist(), strict=True)])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *stops], [*starts, len(text)], strict=True)))
            runs = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.record_batch([batch.column(0), runs, pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])

    schema = "doc_id long, removed array<struct<start: long, stop: long>>, kept binary"
    parts = touched.join(spans, "row_key", "left").select(F.col("doc_id").cast("long"), "text", "spans")
    whole = untouched.select(
        F.col("doc_id").cast("long"),
        F.expr("cast(array() AS array<struct<start: long, stop: long>>)").alias("removed"),
        F.col("text").cast("binary").alias("kept"),
    )
    return parts.mapInArrow(cut, schema).unionByName(whole)
