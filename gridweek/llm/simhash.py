"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per majority vote over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. Close pairs
are found by the pigeonhole principle: the 64 bits are cut into blocks, of
which a close pair must share all but as many as it has differing bits. A
join on the shared blocks gives candidates, whose distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweek.llm.components import connected_components
from gridweek.llm.staging import staged

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once; bounds the memory for long texts.
CHUNK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, count, CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].astype(">u8").view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            marks = [text_fingerprint(t.as_py(), shingle_words) for t in texts]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def block_keys(fingerprint: str, distance: int, blocks: int) -> Column:
    """One key per choice of ``blocks - distance`` blocks, as an array of longs.

    Two fingerprints within ``distance`` bits have at least one key in common.
    """
    width = BITS // blocks
    masks = [((1 << (width if b < blocks - 1 else BITS - width * b)) - 1) << (width * b) for b in range(blocks)]
    keys = []
    for n, kept in enumerate(combinations(masks, blocks - distance)):
        mask = sum(kept)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(n).alias("choice"), F.col(fingerprint).bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def _flips(fingerprint: str) -> Column:
    """The fingerprint itself and its 64 neighbours at one differing bit."""
    return F.concat(
        F.array(F.col(fingerprint)),
        F.transform(
            F.sequence(F.lit(0), F.lit(BITS - 1)),
            lambda i: F.col(fingerprint).bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)),
        ),
    )


def close_links(marks: DataFrame, block_limit: int = 64, blocks: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at two or fewer differing bits.

    ``marks`` has one ``node`` per distinct ``fingerprint``. In blocks of up to
    ``block_limit`` fingerprints, all pairs are compared. Fuller blocks, such as
    those of thousands of edited copies, would give too many pairs: there each
    fingerprint is linked to the smallest node that has a one-bit neighbour in
    common with it. Two fingerprints have such a neighbour exactly if they
    differ in at most two bits, so the same groups hang together.
    """
    keyed = marks.select("node", "fingerprint", F.explode(block_keys("fingerprint", 2, blocks)).alias("key"))
    keyed = staged(keyed, "blocks")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    sized = keyed.join(sizes, "key")
    few = sized.filter(F.col("members") <= block_limit)
    other = few.select("key", F.col("node").alias("b"), F.col("fingerprint").alias("other"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= 2
    pairs = few.join(other, (few["key"] == other["key"]) & (F.col("node") < F.col("b")) & near)
    pairs = pairs.select(F.col("node").alias("a"), "b")

    many = sized.filter(F.col("members") > block_limit).select("node", "fingerprint").distinct()
    spread = many.select("node", F.explode(_flips("fingerprint")).alias("neighbour"))
    shared = spread.groupBy("neighbour").agg(F.collect_set("node").alias("nodes")).filter(F.size("nodes") > 1)
    stars = shared.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).filter("a <> b")
    return pairs.unionByName(stars.distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 3, block_limit: int = 64) -> DataFrame:
    """Fingerprint and group of every document, groups linked at up to two bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest id that can be reached over links. Texts without words (null,
    empty, blank) have fingerprint 0 and are linked like any other. Rows without
    an id get a fingerprint and no component. An id that occurs in several rows
    ties their texts' groups only where their fingerprints do. Only ``doc_id``
    and ``text`` are read, so further columns can't clash.
    """
    marks = staged(fingerprints(documents, shingle_words), "fingerprints")
    nodes = (
        marks.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    # Fingerprints are distinct here and ids may repeat, so fingerprints are the nodes.
    links = close_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), block_limit)
    found = connected_components(links)
    roots = nodes.join(found, nodes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    roots = staged(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = roots.join(smallest, "root").select("fingerprint", "component_id")
    return marks.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
