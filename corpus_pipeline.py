"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes the documents that the stage before kept. ``run`` writes each result to the cluster's shared folder and
reads it again, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlife.llm import decontamination, jobs, near_duplicates, packing, quality_classifier, quality_rules
from orderlife.llm.shared import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality_classifier.score(docs, jobs.quality_machine(spark, data_dir)) >= jobs.GOOD_SCORE)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that neither break a base rule nor come from a source that is mostly bad."""
    return quality_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2,048 words."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", keep_rule_abiding),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
