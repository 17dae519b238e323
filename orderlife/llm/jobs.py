"""The subpackage's operators applied to the tables of an input folder: documents, labels, pages and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlife.llm import (
    decontamination,
    histogram_packing,
    language_model,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    token_alignment,
    token_counts,
    toxicity,
)

GOOD_SCORE = 0.7
TOXIC_SCORE = 0.5
SHARDS = 24
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept for testing a classifier: one part of ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_machine(spark: SparkSession, data_dir: str) -> quality_classifier.Machine:
    """The quality classifier fitted to the labelled documents that are not held out."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    docs = _table(spark, data_dir, "documents")
    return quality_classifier.train(docs, labels.where(~_held_out(F.col("doc_id"), 4, 2)))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality: higher means more like the documents labelled good."""
    docs = _table(spark, data_dir, "documents")
    score = quality_classifier.score(docs, quality_machine(spark, data_dir))
    return docs.select("doc_id", _held_out(docs["doc_id"], 4, 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document by quality rules and decide which to keep, by its own failures and its source's."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents"), host="source")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "failure_rate"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with insults learned from the labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    lexicon = toxicity.learn_lexicon(docs, labels.where(~_held_out(F.col("doc_id"), 5, 0)))
    score = toxicity.score(docs, lexicon)
    return docs.select("doc_id", _held_out(docs["doc_id"], 5, 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item's text, with the item and the place."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 words without two of one source or two copies in any."""
    return packing.pack(_table(spark, data_dir, "documents"), capacity=packing.CAPACITY)


def score_by_language_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much more every document reads like the English documents than like the whole corpus."""
    docs = _table(spark, data_dir, "documents")
    return language_model.score(docs, docs["lang"] == "en")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 24 shards of nearly equal bytes, similar documents together."""
    placed = sharding.shard(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document with the vocabulary in the folder that TOKENIZER_DIR names."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.read_vocabulary())


def align_tokenizers(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Align every document's byte-level tokens with its sentence pieces; the groups are given by their checksum.

    ``vocabularies`` is the folder of both vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in (BYTE_LEVEL_FILE, PIECE_FILE))
    aligned = token_alignment.align(_table(spark, data_dir, "documents"), *files).documents
    checksum = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", checksum).drop("groups")


def pack_by_histogram(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2,048; each piece's ids are given by their checksum.

    ``vocabularies`` is the folder of the vocabulary file, by default the one that TOKENIZER_DIR names.
    """
    file = os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)
    pieces = histogram_packing.pack(histogram_packing.encode(_table(spark, data_dir, "documents"), file))
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", F.col("sequence").alias("sequence_id"), "offset",
    )
