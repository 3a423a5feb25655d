"""Prepare the documents for training: filter, deduplicate, decontaminate and tokenize them.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
source tables, and returns a DataFrame. Between stages the documents are written and read again,
so a stage that is repeated never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportkit.llm import bpe, decontaminate, near_dup, rules, toxicity
from reportkit.session import work_dir


def passing_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the current rule policy rejects."""
    return rules.keep_good(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dup.keep_first(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the token IDs of each text and their number."""
    return bpe.encode_documents(docs, bpe.default_tokenizer())


STAGES = [
    ("quality rules", passing_quality_rules),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("tokens", tokenized),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns those that are left, with their tokens."""
    folder = work_dir(spark, "corpus", fresh=True)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        kept = stage(spark, docs, source_dir)
        kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{number}")
    return docs
