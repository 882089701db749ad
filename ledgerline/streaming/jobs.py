"""Streaming jobs of ``(spark, data_dir)``: stream ``card_txn`` to the end, return the result.

A run with ``state_dir`` resumes from the progress and state saved in that folder, and reads only files
that arrived since. Without it, each run starts afresh under the session's shared checkpoint folder. The
same processors run continuously with ``TransactionStreamProcessor.start(..., available_now=False)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import columns as C
from ledgerline.plans.cleaning import current_branches
from ledgerline.plans.refresh import add_transactions
from ledgerline.session import checkpoint_root, table_root, work_path
from ledgerline.sources import feeds
from ledgerline.streaming.incremental import Rollup, TransactionStreamProcessor
from ledgerline.streaming.sources import feed_stream

LATENESS_DAYS = 4
#: Files read by one batch, which bounds the work after a backlog.
FILES_PER_BATCH = 200
MONEY_SUM = schemas.MONEY_SUM.simpleString()


def type_totals_rollup() -> Rollup:
    def prepare(df: DataFrame) -> DataFrame:
        return df.filter(F.col("transaction_type").isNotNull()).withColumn(
            "transaction_type", C.fold_type("transaction_type")
        )

    return Rollup(
        "type_totals",
        ("transaction_type",),
        {
            "transaction_count": ("count", F.count("transaction_value")),
            "total_value": ("sum", F.sum("transaction_value")),
        },
        prepare,
        {"transaction_count": "long", "total_value": MONEY_SUM},
    )


def card_month_rollup() -> Rollup:
    return Rollup(
        "card_month",
        ("credit_card_no", "year", "month"),
        {
            "transaction_count": ("count", F.count(F.lit(1))),
            "total_value": ("sum", F.sum("transaction_value")),
            "first_day": ("min", F.min("day")),
            "last_day": ("max", F.max("day")),
        },
        lambda df: df.filter(F.col("month").isNotNull()),
        {"transaction_count": "long", "total_value": MONEY_SUM},
    )


def card_slot_rollup(every: int = 10) -> Rollup:
    """Running totals per card and slot of arrival time; slots last ``every`` minutes and start from 00:00 UTC."""
    step = every * 60_000_000

    def prepare(df: DataFrame) -> DataFrame:
        start = F.floor(F.unix_micros("received_at") / step) * step
        return df.withColumn("slot", F.timestamp_micros(start.cast("long")))

    return Rollup(
        "card_slots",
        ("credit_card_no", "slot"),
        {
            "transaction_count": ("count", F.count(F.lit(1))),
            "total_value": ("sum", F.sum("transaction_value")),
        },
        prepare,
        {"transaction_count": "long", "total_value": MONEY_SUM},
    )


def busy_windows(slots: DataFrame, min_count: int, minutes: int = 60, every: int = 10) -> DataFrame:
    """Sliding windows of ``minutes`` with at least ``min_count`` transactions of a card, from its totals per slot.

    Only slots with enough transactions around them are copied into all windows that hold them.
    """
    reach = (minutes - every) * 60
    around = Window.partitionBy("credit_card_no").orderBy(F.unix_seconds("slot")).rangeBetween(-reach, reach)
    busy = slots.withColumn("_around", F.sum("transaction_count").over(around)).where(F.col("_around") >= min_count)
    starts = F.array(*[F.col("slot") - F.make_dt_interval(mins=F.lit(back)) for back in range(0, minutes, every)])
    totals = busy.withColumn("window_start", F.explode(starts)).groupBy("credit_card_no", "window_start").agg(
        F.sum("transaction_count").alias("transaction_count"), F.sum("total_value").cast(MONEY_SUM).alias("total_value")
    )
    return totals.where(F.col("transaction_count") >= min_count)


def state_totals_rollup(branches: DataFrame) -> Rollup:
    """Running totals per upper-cased branch state; ``branches`` is a static current snapshot.

    The snapshot is computed once and checkpointed, so micro-batches do not recompute it.
    """
    checkpoint_root(branches.sparkSession)
    states = (
        branches.select("branch_code", F.upper("branch_state").alias("branch_state"))
        .filter(F.col("branch_state").isNotNull())
        .checkpoint(eager=True)
    )

    def prepare(df: DataFrame) -> DataFrame:
        return df.join(states, "branch_code", "inner")

    return Rollup(
        "state_totals",
        ("branch_state",),
        {
            "transaction_count": ("count", F.count(F.lit(1))),
            "total_value": ("sum", F.sum("transaction_value")),
        },
        prepare,
        {"transaction_count": "long", "total_value": MONEY_SUM},
    )


def _run(
    spark: SparkSession, data_dir: str, name: str, state_dir: str | None, **kwargs
) -> TransactionStreamProcessor:
    processor = TransactionStreamProcessor(state_dir or work_path(spark, name), **kwargs)
    processor.run_available(feed_stream(spark, data_dir, FILES_PER_BATCH))
    return processor


def transaction_incremental_load(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, stored: str | None = None
) -> DataFrame:
    """The cleaned transaction table built from the stream: first arrival of every id.

    What isn't in the catalog table ``stored`` yet is added to it. Only the months it belongs to are rewritten.
    """
    processor = _run(spark, data_dir, "transaction_incremental_load", state_dir, keep_cleaned=True)
    loaded = processor.table(spark, "transactions").select(*schemas.TRANSACTION_COLUMNS)
    if stored:
        add_transactions(spark, stored, loaded, table_root(spark, "transaction_incremental_load"))
    return loaded


def stream_dedup_transactions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every transaction once, as first delivered, from the stream."""
    processor = _run(spark, data_dir, "stream_dedup_transactions", state_dir)
    return processor.table(spark, "first_arrivals").select(*schemas.RAW_TRANSACTION.fieldNames())


def stream_totals_by_type(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running count and total per transaction type from the stream."""
    processor = _run(spark, data_dir, "stream_totals_by_type", state_dir, rollups=[type_totals_rollup()])
    return processor.totals(spark, "type_totals")


def stream_card_month_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running statement totals per card and month from the stream."""
    processor = _run(spark, data_dir, "stream_card_month_totals", state_dir, rollups=[card_month_rollup()])
    return processor.totals(spark, "card_month")


def stream_card_bursts(spark: SparkSession, data_dir: str, state_dir: str | None = None, min_count: int = 5) -> DataFrame:
    """Cards charged at least ``min_count`` times within an hour, per window of arrival time.

    Windows last an hour and start every ten minutes, so a burst shows in each window that holds enough of it.
    """
    processor = _run(spark, data_dir, "stream_card_bursts", state_dir, rollups=[card_slot_rollup()])
    bursts = busy_windows(processor.totals(spark, "card_slots"), min_count)
    window_end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return bursts.select("credit_card_no", "window_start", window_end.alias("window_end"), "transaction_count", "total_value")


def stream_state_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running count and total per branch state from the stream."""
    branches = current_branches(feeds.branch_feed(spark, data_dir), ["branch_state"])
    processor = _run(spark, data_dir, "stream_state_totals", state_dir, rollups=[state_totals_rollup(branches)])
    return processor.totals(spark, "state_totals")


def stream_daily_branch_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """On-time totals per day and branch from the stream (days close after four days)."""
    processor = _run(spark, data_dir, "stream_daily_branch_totals", state_dir, daily_lateness_days=LATENESS_DAYS)
    return processor.totals(spark, "daily_branch")


def stream_late_transactions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Transactions that arrived too late for the daily totals."""
    processor = _run(spark, data_dir, "stream_late_transactions", state_dir, daily_lateness_days=LATENESS_DAYS)
    return processor.table(spark, "late")
