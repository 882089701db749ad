"""Cheap estimates over card transactions with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters

# 4096 registers: a standard error of 1.6 % keeps nearly all estimates within 5 %.
DISTINCT_BITS = 12
# Greenwald-Khanna accuracy: rank error at most n / 10000, far inside 1 % of n.
QUANTILE_ACCURACY = 10000
# Misra-Gries counters: underestimates stay below total / 5001 < 0.0002 of total spend.
SPENDER_COUNTERS = 5000
REPORT_FLOOR = 0.0008


def approx_distinct_cards_by_branch(raw_txn: DataFrame) -> DataFrame:
    """Estimated distinct cards per branch code, from the raw rows (repeats change nothing)."""
    return (
        raw_txn.filter(F.col("branch_code").isNotNull())
        .groupBy("branch_code")
        .agg(approx_distinct("credit_card_no", DISTINCT_BITS).alias("cards"))
    )


def approx_distinct_cards_by_month(raw_txn: DataFrame) -> DataFrame:
    """Estimated active cards per (year, month)."""
    return (
        raw_txn.filter(F.col("month").isNotNull())
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(approx_distinct("credit_card_no", DISTINCT_BITS).alias("active_cards"))
    )


def approx_value_quantiles_by_type(transactions: DataFrame) -> DataFrame:
    """Exact count and estimated quartiles and 99th percentile of amounts per folded type."""
    probs = (0.25, 0.5, 0.75, 0.99)
    amounts = transactions.filter(
        F.col("transaction_type").isNotNull() & F.col("transaction_value").isNotNull()
    ).select(
        C.fold_type("transaction_type").alias("transaction_type"),
        F.col("transaction_value").cast("double").alias("v"),
    )
    q = (
        amounts.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("n"), approx_quantiles("v", probs, QUANTILE_ACCURACY).alias("q"))
    )
    return q.select(
        "transaction_type",
        "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )


def approx_top_spenders(transactions: DataFrame) -> DataFrame:
    """Cards whose spend (positive amounts) may exceed one per mille of all spend, in one pass.

    Every card with at least 0.1 % of total spend is reported; no card under 0.08 % is.
    """
    cents = transactions.filter(F.col("transaction_value") > 0).select(
        "credit_card_no", (F.col("transaction_value") * 100).cast("long").alias("cents")
    )
    counters, total = heavy_hitters(cents, "credit_card_no", "cents", SPENDER_COUNTERS)
    floor = REPORT_FLOOR * total
    return counters.filter(F.col("estimate") >= F.lit(floor)).select(
        "credit_card_no", (F.col("estimate") / 100.0).alias("est_spend")
    )
