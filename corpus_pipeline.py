"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. Its result is
written to the shared work folder and reread, so that a lost executor costs
little and every stage can be looked at by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweek.llm import line_dedup, mixing, packing, quality_rules, simhash
from gridweek.llm.row_keys import with_row_keys
from gridweek.llm.staging import staged
from gridweek.llm.tokens import tokenizer_file
from gridweek.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _with_length(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a text that a stage has changed."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base check and the rules learned from the labels."""
    rules = quality_rules.learned_from(docs, read_table(spark, sf_dir, "labels"))
    # The whole row in one column, so that none of its names can clash with new ones.
    return quality_rules.judged(docs.select("text", F.struct("*").alias("row")), rules).filter("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document or line already has."""
    return _with_length(line_dedup.drop_repeated_lines(docs, line_dedup.repeated_lines(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, one without an id only if none has any."""
    keyed = with_row_keys(docs.select("doc_id", "text", F.struct("*").alias("row")))
    found = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=3)
    grouped = found.select(F.col("doc_id").alias("row_key"), "component_id").join(
        keyed.select("row_key", F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"), "row_key").alias("rank")), "row_key"
    )
    firsts = grouped.groupBy("component_id").agg(F.min("rank").alias("first"), F.count("*").alias("members"))
    others = grouped.join(firsts.filter("members > 1"), "component_id").filter("row_key <> first.row_key")
    return keyed.join(others.select("row_key"), "row_key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of all sources by weight takes them."""
    keyed = with_row_keys(docs.select("source", "text", F.struct("*").alias("row")))
    # Drawn by content: ids may be missing or repeat, and row keys change with the files.
    drawn = keyed.withColumn("doc_id", F.xxhash64("row"))
    mix = mixing.mix_documents(drawn, carried=("row_key",))
    return mixing.mixed_texts(keyed, mix, "row_key").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file(TOKENIZER), END_ID, length=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
