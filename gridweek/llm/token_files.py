"""Token ids of a corpus in compact binary form, in the order of document ids.

Ids are stored in blocks of 128 by patched frame of reference: a block keeps
its minimum and packs the differences at a width that holds nine tenths of
them; of larger ones the low bits are packed and the rest goes to an exception
list. An index of block starts lets a reader decode any range alone.

The blocks of a run of documents form the payload of one row of a Parquet
table. Spark's writer thus commits whole files to any store, also when tasks
fail or run twice, and readers find documents by the columns beside the payload.

Payload, all numbers little-endian: number of ids (8 bytes), number of
exceptions (8); for each block its start in the packed bits (8), its minimum (4)
and width (1); for each exception its place among the ids (8) and its high bits
(4); the packed bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweek.llm.tokens import ID_TYPE, word_encoder

BLOCK = 128
#: Share of a block's differences that its width holds.
PERCENTILE = 0.9
#: Ids after which a payload is closed; a document is never split.
PAYLOAD_IDS = 1 << 20
INDEX = np.dtype([("start", "<u8"), ("minimum", "<u4"), ("width", "u1")])
EXCEPTION = np.dtype([("place", "<u8"), ("high", "<u4")])

SEGMENTS = "part int, segment int, doc_ids array<long>, lengths array<long>, n_ids long, payload binary"


def _bits(numbers: np.ndarray) -> np.ndarray:
    """Bits of unsigned numbers, lowest first, along a new last axis."""
    parts = np.ascontiguousarray(numbers, ID_TYPE).view(np.uint8).reshape(*numbers.shape, ID_TYPE.itemsize)
    return np.unpackbits(parts, axis=-1, bitorder="little")


def encode_ids(ids: np.ndarray) -> bytes:
    """Payload of unsigned 32-bit ids."""
    count = len(ids)
    blocks = np.pad(ids, (0, -count % BLOCK), mode="edge" if count else "constant").reshape(-1, BLOCK)
    index = np.zeros(len(blocks), INDEX)
    index["minimum"] = blocks.min(axis=1)
    above = (blocks - index["minimum"][:, None]).astype(np.uint64)
    at = int(PERCENTILE * (BLOCK - 1))
    index["width"] = np.frexp(np.partition(above, at, axis=1)[:, at].astype(float))[1]
    sizes = index["width"].astype(np.int64) * (BLOCK // 8)
    index["start"] = np.cumsum(sizes) - sizes
    high = above >> index["width"][:, None].astype(np.uint64)
    places = np.flatnonzero(high)
    exceptions = np.zeros(len(places), EXCEPTION)
    exceptions["place"], exceptions["high"] = places, high.ravel()[places]
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(index["width"][index["width"] > 0]).tolist():
        of = index["width"] == width
        rows = np.packbits(_bits(above[of])[:, :, :width].reshape(-1, BLOCK * width), axis=1, bitorder="little")
        packed[index["start"][of].astype(np.int64)[:, None] + np.arange(rows.shape[1])] = rows
    head = np.array([count, len(exceptions)], "<u8")
    return b"".join(x.tobytes() for x in (head, index, exceptions, packed))


def decode_ids(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a payload; reads only the blocks that hold them."""
    count, patched = (int(x) for x in np.frombuffer(payload, "<u8", 2))
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.zeros(0, ID_TYPE)
    blocks, at = -(-count // BLOCK), 16
    index = np.frombuffer(payload, INDEX, blocks, at)
    at += blocks * INDEX.itemsize
    exceptions = np.frombuffer(payload, EXCEPTION, patched, at)
    packed = np.frombuffer(payload, np.uint8, offset=at + patched * EXCEPTION.itemsize)
    first, last = start // BLOCK, -(-stop // BLOCK)
    index = index[first:last]
    above = np.zeros((last - first, BLOCK), np.uint64)
    for width in np.unique(index["width"][index["width"] > 0]).tolist():
        of = index["width"] == width
        size = width * (BLOCK // 8)
        rows = packed[index["start"][of].astype(np.int64)[:, None] + np.arange(size)]
        bits = np.zeros((len(rows), BLOCK, 8 * ID_TYPE.itemsize), np.uint8)
        bits[:, :, :width] = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        above[of] = np.packbits(bits, axis=2, bitorder="little").view(ID_TYPE)[:, :, 0]
    low, high = np.searchsorted(exceptions["place"], [first * BLOCK, last * BLOCK])
    places = exceptions["place"][low:high].astype(np.int64) - first * BLOCK
    widths = index["width"][places // BLOCK].astype(np.uint64)
    above.reshape(-1)[places] |= exceptions["high"][low:high].astype(np.uint64) << widths
    ids = (above + index["minimum"][:, None]).astype(ID_TYPE).ravel()
    return ids[start - first * BLOCK : stop - first * BLOCK]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text, each followed by ``end_id``, by ascending ``doc_id``.

    ``tokenizer`` is the path of a file for the tokenizers library, see
    ``tokens``. Null and empty texts have ``end_id`` alone; null ids come first,
    rows with equal ids are ordered by text. Only ``doc_id`` and ``text`` are
    read. ``path`` must not exist yet.
    """
    end = end_id.to_bytes(ID_TYPE.itemsize, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), ID_TYPE)
            lengths = [len(t) // ID_TYPE.itemsize for t in texts]
            kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            values = (part, segment, doc_ids, lengths, len(ids), encode_ids(ids))
            names = ("part", "segment", "doc_ids", "lengths", "n_ids", "payload")
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text.as_py()) + end)
                size += len(texts[-1]) // ID_TYPE.itemsize
                if size >= PAYLOAD_IDS:
                    yield row()
                    doc_ids, texts, size = [], [], 0
                    segment += 1
        if texts:
            yield row()

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of written token files: ``part``, ``segment``, ``within``, ``doc_id``, ``ids``.

    ``within`` is the number of ids before the document in its segment, ``ids``
    holds little-endian unsigned 32-bit numbers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["payload"]).tobytes()
                ends = np.cumsum(row["lengths"]) * ID_TYPE.itemsize
                starts = np.concatenate([[0], ends[:-1]])
                columns = [
                    pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array([row["segment"]] * len(ends), pa.int32()),
                    pa.array(starts // ID_TYPE.itemsize, pa.int64()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([ids[a:b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ]
                yield pa.record_batch(columns, ["part", "segment", "within", "doc_id", "ids"])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    return segments.select("part", "segment", "doc_ids", "lengths", "payload").mapInArrow(
        decode, "part int, segment int, within long, doc_id long, ids binary"
    )


def with_starts(documents: DataFrame, path: str) -> DataFrame:
    """Add ``start``, the number of ids before a document in all files, to rows read from ``path``.

    Select the columns that are needed first, as the rows may be shuffled. The
    starts follow from the segments' sizes; payloads aren't read for them.
    """
    segments = documents.sparkSession.read.schema(SEGMENTS).parquet(path).select("part", "segment", "n_ids")
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("total"))
    parts = parts.selectExpr("part", "sum(total) OVER (ORDER BY part) - total AS before_part")
    begins = segments.join(parts, "part").selectExpr(
        "part",
        "segment",
        "before_part + sum(n_ids) OVER (PARTITION BY part ORDER BY segment) - n_ids AS begins",
    )
    return documents.join(begins, ["part", "segment"]).withColumn("start", F.expr("begins + within")).drop("begins")
