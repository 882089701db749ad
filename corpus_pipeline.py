"""Turns raw documents into packed training data, in stages that are each written to shared storage.

Every stage takes the documents that the one before it kept. All but the last return the columns of
``documents``; the last returns each document's place in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, packing, quality_rules, secret_scan, simhash
from ledgerline.llm.jobs import tokenizer_path
from ledgerline.llm.texts import read_table
from ledgerline.session import work_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, with the smallest id, of each near-duplicate group."""
    return simhash.keep_one_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secret values in the texts by a mark, and count the characters again."""
    redacted = secret_scan.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every token of every document its place in a training sequence."""
    return packing.pack_documents(packing.measure_documents(docs, tokenizer_path()), size_col="n_tokens")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("secret scan", secrets),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    path = work_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
