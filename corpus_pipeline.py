"""From raw documents to token ids: filter, deduplicate, decontaminate, sanitise, encode.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again for the next stage.  All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import byte_bpe, decontaminate, pii, quality, simhash
from cartwheel.llm.queries import table
from cartwheel.llm.vocabulary import default_rank_file
from cartwheel.sources.store import fresh_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that read unlike trusted text of their language."""
    return quality.drop_rejected(docs, table(spark, data_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=4, max_bits=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With personal data replaced by placeholders."""
    return pii.sanitise(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With the token ids of each text in place of the text."""
    return byte_bpe.encode_documents(docs, default_rank_file()).drop("text")


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored under the session's shared folder."""
    docs = table(spark, data_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
