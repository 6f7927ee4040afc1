"""From raw documents to packed training sequences.

Each stage reads the documents that the stage before it kept, written as a table of their own. ``run``
applies all stages to the documents of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.llm import exact_dedup, jobs, packing, quality_model, quality_rules, simhash
from weekcast.session import work_path


def keep_predicted_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    return quality_model.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines from texts, and the documents that the quality rules reject."""
    return quality_rules.clean_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_predicted_quality),
    ("quality_rules", clean_lines),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    base = work_path(spark, "corpus", unique=True)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
