"""Runnable jobs: each applies one corpus operator to a whole table, as a function of ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``benchmark``, ``labels``, ``pages``, ``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    language_model,
    nearest,
    packing,
    prefix_trie,
    quality_rules,
    secret_scan,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
    url_rules,
    warc,
)
from ledgerline.llm.texts import read_table
from ledgerline.session import work_path

TOKENIZER_FILE, BYTE_LEVEL_FILE = "piece_bpe_32k.model", "byte_bpe_50k.json"
#: Verdict, host and path of the rules for page URLs.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A vocabulary in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in a training sequence for every token of every document."""
    sized = packing.measure_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
    return packing.pack_documents(sized, size_col="n_tokens")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder, as read back from them."""
    path = work_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.page_records(warc.read_archives(spark, path, payloads=False))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the training documents."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and the verdict for every page's URL."""
    pages = read_table(spark, data_dir, "pages")
    return url_rules.judge_urls(pages, url_rules.rule_table(pages, URL_RULES))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ids whose CRC-32, as text, is divisible by 5 are held out from learning."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))

    def held_out(table: DataFrame):
        return F.crc32(F.coalesce(table["doc_id"].cast("string"), F.lit(""))) % 5 == 0

    model = toxicity.learn(docs, labels.where(~held_out(labels)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(scored).alias("held_out"), "score", "predicted", "offending")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    docs = read_table(spark, data_dir, "documents")
    return token_alignment.align_tokenizers(docs, tokenizer_path(BYTE_LEVEL_FILE), tokenizer_path())


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of conversations that begin alike, each rebuilt on the first turns of its block."""
    return prefix_trie.prefix_trie(*prefix_trie.rebuild(read_table(spark, data_dir, "conversations")))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
