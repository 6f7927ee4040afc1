"""Corpus jobs over the tables of a data folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from weekcast.llm import alignment, bpe, exact_dedup, packing, quality_model, quality_rules, sharding, simhash, token_counts, toxicity

SEQUENCE_TOKENS = 2048
SHARDS = 24


def tokenizer_file(name: str) -> str:
    """Path of a public vocabulary in the folder that TOKENIZER_DIR names, on the driver and all executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts and the line-first verdict of every document."""
    return quality_rules.score_texts(_documents(spark, data_dir)).drop("clean_text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the unigram reading of the 32k piece vocabulary."""
    return token_counts.count_tokens(_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return bpe.encoding_digests(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, data_dir), shingle=3, max_distance=2)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document; a third of the labels is held out for measuring it."""
    return quality_model.score_quality(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays among those with the same text."""
    return exact_dedup.find_copies(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with equal texts together and shard sizes near equal."""
    return sharding.assign_shards(_documents(spark, data_dir), SHARDS)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and of the piece vocabulary overlap in every document."""
    return alignment.align_tokenizers(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned toxicity of every document; a fifth of the labels is held out for measuring it."""
    return toxicity.score_toxicity(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
