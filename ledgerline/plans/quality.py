"""Checks on the raw feeds: sizes and repeats, orphans, duplicate deliveries, shared cards, dates."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators.dedup import first_per_key
from ledgerline.operators.relational import money_total
from ledgerline.plans.cleaning import clean_transactions


def feed_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct non-null first-column keys and exact repeated rows of one feed.

    One aggregation over the distinct rows (with their multiplicities) gives all three counts.
    """
    key = df.columns[0]
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.sum("_copies").cast("long").alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("exact_repeats"),
    )


def feed_quality_summary(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One profile row per raw feed."""
    parts = [feed_profile(name, df) for name, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_transactions(transactions: DataFrame, customer_feed: DataFrame, branch_feed: DataFrame) -> DataFrame:
    """Distinct transactions whose card no customer row carries, or whose branch is null or unknown."""
    cards = customer_feed.select("credit_card_no").distinct().withColumn("_card_known", F.lit(True))
    codes = branch_feed.select("branch_code").distinct().withColumn("_branch_known", F.lit(True))
    flagged = (
        transactions.select("transaction_id", "credit_card_no", "branch_code")
        .join(cards, "credit_card_no", "left")
        .join(codes, "branch_code", "left")
        .select(
            "transaction_id",
            "credit_card_no",
            "branch_code",
            F.col("_card_known").isNull().alias("missing_card"),
            F.col("_branch_known").isNull().alias("missing_branch"),
        )
    )
    return flagged.filter(F.col("missing_card") | F.col("missing_branch"))


def duplicate_transaction_report(raw_txn: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: deliveries, distinct versions, first and last arrival.

    Ids are counted first, so only the rows of repeated ids are compared in full.
    """
    others = [c for c in raw_txn.columns if c not in ("transaction_id", "received_at")]
    repeated = (
        raw_txn.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("deliveries") > 1)
    )
    versions = (
        raw_txn.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(F.count_distinct(F.struct(*others)).alias("versions"))
    )
    return repeated.join(versions, "transaction_id").select(
        "transaction_id", "deliveries", "versions", "first_received_at", "last_received_at"
    )


def transaction_dedup(raw_txn: DataFrame) -> DataFrame:
    """One cleaned row per transaction id (its first delivery) with the number of deliveries."""
    counted = raw_txn.withColumn("deliveries", F.count(F.lit(1)).over(Window.partitionBy("transaction_id")))
    first = first_per_key(counted, ["transaction_id"], [F.col("received_at").asc_nulls_last()], ["received_at"])
    return clean_transactions(first)


def shared_card_report(customers: DataFrame, raw_txn: DataFrame) -> DataFrame:
    """Cards held by two or more current customers, with the distinct transactions on each."""
    shared = (
        customers.groupBy("credit_card_no")
        .agg(F.count_distinct("ssn").alias("holders"))
        .filter(F.col("holders") >= 2)
    )
    on_shared = raw_txn.select("credit_card_no", "transaction_id").join(
        shared.select("credit_card_no"), "credit_card_no", "left_semi"
    )
    counts = on_shared.groupBy("credit_card_no").agg(F.count_distinct("transaction_id").alias("transactions"))
    return shared.join(counts, "credit_card_no", "left").select(
        "credit_card_no", "holders", F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions")
    )


def invalid_transaction_dates(transactions: DataFrame) -> DataFrame:
    """Distinct transactions whose date is missing a part or names no calendar day."""
    missing = F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull()
    impossible = C.calendar_date("year", "month", "day").isNull()
    return transactions.filter(missing | impossible).select(
        "transaction_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        F.when(missing, F.lit("missing_part")).otherwise(F.lit("impossible_date")).alias("reason"),
    )


def card_spend_anomalies(transactions: DataFrame, factor: int = 10, history: int = 30) -> DataFrame:
    """Days on which a card spends over ``factor`` times the exact median of its last ``history`` spending days.

    Only positive amounts count. A card's first spending day has no median and is never listed. Amounts are
    summed per card and day first, so a busy card brings one row per day to its window.
    """
    daily = (
        transactions.filter((F.col("transaction_value") > 0) & F.col("transaction_date").isNotNull())
        .groupBy("credit_card_no", "transaction_date")
        .agg(money_total().alias("spend"))
    )
    before = Window.partitionBy("credit_card_no").orderBy("transaction_date").rowsBetween(-history, -1)
    n = F.size("_past")
    middle = [F.try_element_at("_past", F.floor((n + k) / 2).cast("int")) for k in (1, 2)]
    median = ((middle[0] + middle[1]) * F.lit(Decimal("0.5"))).cast("decimal(29,3)")
    return (
        daily.withColumn("_past", F.array_sort(F.collect_list("spend").over(before)))
        .filter(n > 0)
        .withColumn("trailing_median", median)
        .filter(F.col("spend") > F.col("trailing_median") * F.lit(factor))
        .select("credit_card_no", "transaction_date", "spend", "trailing_median", n.alias("history_days"))
    )
