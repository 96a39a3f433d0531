"""Ready-made jobs over the corpus tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import (
    byte_bpe,
    decontaminate,
    embedding_dedup,
    filter_audit,
    passages,
    pii,
    quality,
    rule_cascade,
    secret_scan,
    simhash,
    token_counts,
)
from cartwheel.llm.vocabulary import default_rank_file


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents whose perplexity stays within what trusted text of their language reaches."""
    return quality.accepted_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    return byte_bpe.round_trip_digests(table(spark, data_dir, "documents"), default_rank_file())


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings at cosine 0.95 or more."""
    return embedding_dedup.near_duplicates(table(spark, data_dir, "embeddings"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and other random strings in every document."""
    return secret_scan.secrets_report(table(spark, data_dir, "documents"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens a unigram model needs for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, default_rank_file()).select("doc_id", "n_tokens")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents by fingerprints of four-word shingles."""
    return simhash.fingerprint_groups(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that an earlier one holds."""
    return passages.repeats_report(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, exactly or with few edits."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers, and terms that give their owners away."""
    return pii.personal_data_report(table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per source, in every order they could run in."""
    return filter_audit.audit_text_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return rule_cascade.judge_texts(table(spark, data_dir, "documents"))
