"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote, in full. All but the last return documents in their
original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.llm import decontaminate, exact_dedup, language, near_duplicates, packing
from turnstile.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages the corpus is labelled with, and those without a letter."""
    return language.keep_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the smallest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share at least 80% of their five-word sequences, keep the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in full training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("languages", keep_known_languages),
    ("copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; what each returns is written to the shared scratch folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
