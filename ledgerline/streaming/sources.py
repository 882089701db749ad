"""Streaming sources of raw card transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import RAW_TRANSACTION


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``card_txn`` feed of ``data_dir`` as a stream, be it one file or a folder that gains part files."""
    name = "card_txn.parquet"
    files = spark.read.schema(RAW_TRANSACTION).parquet(f"{data_dir}/{name}").inputFiles()
    if files and f"/{name}/" not in files[0]:
        return transaction_file_stream(spark, data_dir, name, max_files_per_trigger)
    return transaction_file_stream(spark, f"{data_dir}/{name}", max_files_per_trigger=max_files_per_trigger)


def transaction_file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Raw transactions arriving as files in ``folder`` (matching ``file_glob``), oldest first.

    Any streaming DataFrame with the raw transaction columns works with the processors in
    ``ledgerline.streaming.incremental``; a message-queue source is a drop-in replacement.
    """
    reader = (
        spark.readStream.schema(RAW_TRANSACTION)
        .format(fmt)
        .option("pathGlobFilter", file_glob)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
