"""Finds licence notices in whole texts, also with a few words changed.

All rolling three-word grams of the texts are joined to their places in the
notices below. Words copied from a notice keep their distance to it, so matches
are counted by offset (diagonal). Inserted or missing words shift the offset a
little, so neighbouring diagonals are merged. A span counts if its grams cover
most of the notice and it is hardly longer than the notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_WORDS = 3
#: Words that may be inserted or missing between two parts of one notice.
SHIFT = 3
#: Share of a notice's words that matching grams must cover.
LEAST_COVER = 0.8

#: Label and words of common notices.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction",
    ),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by-4.0", "licensed under cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-nd-4.0", "licensed under cc by nd 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
]

#: Phrases that give a label wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Lower-cases ASCII letters and turns every other ASCII character but digits into a blank.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def text_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, ASCII letters in lower case and all other non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


def gram_hashes(words: list[bytes]) -> np.ndarray:
    """Signed 64-bit hashes of all runs of three words."""
    grams = map(b" ".join, zip(*(words[i:] for i in range(GRAM_WORDS)), strict=False))
    count = max(0, len(words) - GRAM_WORDS + 1)
    return np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(0)), np.uint64, count).view(np.int64)


def phrase_places(words: list[bytes]) -> tuple[list[int], set[str]]:
    """Word numbers at which a phrase begins, and the phrases' labels."""
    line, places, labels = b" " + b" ".join(words) + b" ", [], set()
    for phrase, label in PHRASES.items():
        at, counted, place = line.find(wanted := f" {phrase} ".encode()), 0, 0
        while at >= 0:
            place += line.count(b" ", counted, at)
            places.append(place)
            labels.add(label)
            counted, at = at, line.find(wanted, at + 1)
    return places, labels


def _texts(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    return (text_words(t.as_py()) for t in batch.column(1).cast(pa.large_binary()))


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for words in _texts(batch):
            places, labels = phrase_places(words)
            rows.append((len(words), len(places), min(places, default=None), max(places, default=None), sorted(labels)))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = [pa.int64()] * 4 + [pa.list_(pa.string())]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        names = ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels"]
        yield pa.record_batch([batch.column(0), *arrays], names)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = pa.array([gram_hashes(words) for words in _texts(batch)], pa.list_(pa.int64()))
        yield pa.record_batch([batch.column(0), grams], ["doc_id", "grams"])


def notice_grams(spark: SparkSession) -> DataFrame:
    """Each notice's grams with their places; a few hundred rows."""
    rows = []
    for number, (label, notice) in enumerate(NOTICES):
        words = notice.encode().split()
        rows += [(int(h), number, label, len(words), i) for i, h in enumerate(gram_hashes(words))]
    return spark.createDataFrame(rows, "gram long, notice int, label string, notice_words int, notice_place int")


def notice_spans(documents: DataFrame) -> DataFrame:
    """Spans of words that hold a notice: ``doc_id``, ``label``, ``first_word``, ``end_word``, ``cover``."""
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    grams = source.mapInArrow(_grams, "doc_id long, grams array<long>")
    places = grams.select("doc_id", F.posexplode("grams").alias("place", "gram"))
    matches = places.join(F.broadcast(notice_grams(documents.sparkSession)), "gram")
    diagonals = matches.groupBy(
        "doc_id", "notice", "label", "notice_words", (F.col("place") - F.col("notice_place")).alias("diagonal")
    ).agg(
        F.min("place").alias("first_word"),
        F.max("place").alias("last_gram"),
        F.collect_set("notice_place").alias("found"),
    )
    merged = (
        diagonals.selectExpr(
            "*",
            f"""coalesce(diagonal - lag(diagonal) OVER (PARTITION BY doc_id, notice ORDER BY diagonal) > {SHIFT}, true)
                  AS is_new""",
        )
        .selectExpr("*", "count_if(is_new) OVER (PARTITION BY doc_id, notice ORDER BY diagonal) AS span")
        .groupBy("doc_id", "notice", "label", "notice_words", "span")
        .agg(
            F.min("first_word").alias("first_word"),
            (F.max("last_gram") + GRAM_WORDS).alias("end_word"),
            F.flatten(F.collect_list("found")).alias("found"),
        )
    )
    covered = f"size(array_distinct(flatten(transform(found, p -> sequence(p, p + {GRAM_WORDS - 1})))))"
    spans = (
        merged.withColumn("cover", F.expr(f"{covered} / notice_words"))
        .filter((F.col("cover") >= LEAST_COVER) & F.expr(f"end_word - first_word <= notice_words + {SHIFT}"))
    )
    # Notices of one family begin alike: the one that fits best counts, then the longest.
    best = F.max(F.struct("cover", "notice_words", "label", "end_word")).alias("best")
    return (
        spans.groupBy("doc_id", "first_word")
        .agg(best)
        .select("doc_id", "best.label", "first_word", "best.end_word", "best.cover")
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``n_phrases`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (the first and last such place, null without
    one), ``phrase_labels``, ``labels`` (also those of notices; both sorted) and
    ``score``: 1 with a phrase, else the largest share of a notice that was found,
    or 0. Null and empty texts have no words. Rows that share an id, or have
    none, share their notices. Only ``doc_id`` and ``text`` are read.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    phrases = source.mapInArrow(
        _phrases,
        "doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>",
    )
    notices = notice_spans(documents).groupBy(F.col("doc_id").alias("notice_doc_id")).agg(
        F.collect_set("label").alias("notice_labels"), F.max("cover").alias("cover")
    )
    both = phrases.join(notices, F.col("doc_id").eqNullSafe(F.col("notice_doc_id")), "left")
    none = F.array().cast("array<string>")
    return both.select(
        *phrases.columns,
        F.array_sort(F.array_union("phrase_labels", F.coalesce("notice_labels", none))).alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"),
    )
