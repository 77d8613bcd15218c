"""Jobs over a data folder: each takes (spark, data_dir) and returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweek.llm import (
    chat,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
    token_alignment,
    token_files,
    whitening,
)
from gridweek.llm.tokens import tokenizer_file
from gridweek.session import new_work_dir
from gridweek.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether base check and learned rules keep it."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality_rules.learned_from(documents, read_table(spark, data_dir, "labels"))
    counts = [f"text_counts.{name}" for name in quality_rules.COUNTS]
    base, more = counts[:5], counts[5:]
    return quality_rules.judged(documents.select("doc_id", "text"), rules).select(
        "doc_id", *base, "base_failed", "kept", *more
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(documents, tokenizer_file(TOKENIZER), end_id=1, length=2048)
    return pieces.select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what reading them back gives."""
    path = new_work_dir(spark, "token-files")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, path, tokenizer_file(TOKENIZER), end_id=2)
    found = token_files.read_token_files(spark, path).select(
        "part",
        "segment",
        "within",
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return token_files.with_starts(found, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3)
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shuffled shards of equal row counts."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines and, for each line that matches another, its class, links and removal.

    A document without such lines has one row, in which all but ``n_lines`` is null.
    """
    documents = read_table(spark, data_dir, "documents")
    counted = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return counted.join(line_dedup.line_classes(documents), "doc_id", "left")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight, and to which of its shards."""
    mix = mixing.mix_documents(read_table(spark, data_dir, "documents"))
    part = F.when(F.col("words") > 0, F.struct("shard", "copy", "words"))
    return mix.groupBy("doc_id", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_list(part)).alias("shards")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered as training text."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return neighbours.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, count=5)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=32)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    documents = read_table(spark, data_dir, "documents")
    return token_alignment.align_tokenizers(documents, tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses if all 400-byte strings that occur more than once are cut out."""
    found = suffix_dedup.cut_repeats(read_table(spark, data_dir, "documents"), length=400)
    removed = F.expr("aggregate(removed, 0L, (n, r) -> n + r.stop - r.start)")
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
