"""Whole-table rollups: statements for every card, totals for every type, state, ZIP and day.

All are hash aggregations with partial (map-side) aggregation, so a hot card or branch is
combined inside each task before the shuffle. Joins to the customer table happen after the
transactions are pre-aggregated per card, which shrinks the join input to one row per card
and period instead of one per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import columns as C
from ledgerline.operators.relational import money_total
from ledgerline.plans.requests import branch_totals, combined_totals
from ledgerline.streaming.incremental import late_flag


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """Count, total and first/last day for every (card, year, month)."""
    return (
        transactions.filter(F.col("month").isNotNull())
        .groupBy("credit_card_no", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_total().alias("total_value"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def totals_by_type_all(transactions: DataFrame) -> DataFrame:
    """Count of non-null amounts and their total for every type, folded to ``'Healthcare'`` case."""
    return (
        transactions.filter(F.col("transaction_type").isNotNull())
        .groupBy(C.fold_type("transaction_type").alias("transaction_type"))
        .agg(F.count("transaction_value").alias("transaction_count"), money_total().alias("total_value"))
    )


def state_type_totals(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Count and total for every (upper-cased branch state, folded type) pair."""
    per_branch = branch_totals(
        transactions.filter(F.col("transaction_type").isNotNull()).withColumn(
            "transaction_type", C.fold_type("transaction_type")
        ),
        ("transaction_type",),
    )
    states = branches.select("branch_code", F.upper("branch_state").alias("branch_state"))
    return (
        per_branch.join(states, "branch_code", "inner")
        .filter(F.col("branch_state").isNotNull())
        .groupBy("branch_state", "transaction_type")
        .agg(*combined_totals())
    )


def _per_card(transactions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return transactions.groupBy("credit_card_no", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("transaction_value").alias("_v")
    )


def zip_month_totals(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions of residents of each ZIP code, per month (one pair per customer and transaction)."""
    per_card = _per_card(transactions.filter(F.col("month").isNotNull()), ("year", "month"))
    residents = customers.select("credit_card_no", C.normalize_zip("cust_zip").alias("cust_zip")).filter(
        F.col("cust_zip").isNotNull()
    )
    return (
        per_card.join(residents, "credit_card_no", "inner")
        .groupBy("cust_zip", "year", "month")
        .agg(*combined_totals())
    )


def customer_state_spend(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend of customers by state of residence: customers, pairs and total."""
    per_card = _per_card(transactions)
    holders = customers.filter(F.col("cust_state").isNotNull()).select("ssn", "credit_card_no", "cust_state")
    return (
        per_card.join(holders, "credit_card_no", "inner")
        .groupBy("cust_state")
        .agg(
            F.count_distinct("ssn").alias("customers"),
            F.sum("_n").cast("long").alias("transaction_count"),
            F.sum("_v").cast(schemas.MONEY_SUM).alias("total_value"),
        )
    )


def branch_monthly_totals(transactions: DataFrame) -> DataFrame:
    """Count and total of each branch per month; unknown branch codes kept."""
    return (
        transactions.filter(F.col("branch_code").isNotNull() & F.col("month").isNotNull())
        .groupBy("branch_code", "year", "month")
        .agg(F.count(F.lit(1)).alias("transaction_count"), money_total().alias("total_value"))
    )


def type_month_trend(transactions: DataFrame) -> DataFrame:
    """Monthly count and total per folded type, with the change from the previous calendar month."""
    monthly = (
        transactions.filter(F.col("transaction_type").isNotNull() & F.col("month").isNotNull())
        .groupBy(C.fold_type("transaction_type").alias("transaction_type"), "year", "month")
        .agg(F.count(F.lit(1)).alias("transaction_count"), money_total().alias("total_value"))
        .withColumn("_m", F.col("year") * 12 + F.col("month"))
    )
    previous = monthly.select(
        "transaction_type", (F.col("_m") + 1).alias("_m"), F.col("total_value").alias("_prev")
    )
    return (
        monthly.join(previous, ["transaction_type", "_m"], "left")
        .withColumn("value_change", (F.col("total_value") - F.col("_prev")).cast("decimal(29,2)"))
        .select("transaction_type", "year", "month", "transaction_count", "total_value", "value_change")
    )


def card_activity_summary(transactions: DataFrame) -> DataFrame:
    """Per card: count, total, mean amount and first and last transaction dates."""
    return transactions.groupBy("credit_card_no").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_total().alias("total_value"),
        F.try_divide(F.sum("transaction_value").cast("double"), F.count("transaction_value")).alias("avg_value"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Per calendar date: count, total and distinct cards."""
    return (
        transactions.filter(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_total().alias("total_value"),
            F.count_distinct("credit_card_no").alias("cards"),
        )
    )


def restated_daily_totals(transactions: DataFrame, lateness_days: int = 4) -> DataFrame:
    """Totals per day and branch as first closed, what arrived too late for them, and both together.

    A transaction is late as in the daily stream totals. Transactions without a date or branch have no
    day to correct and are left out.
    """
    late = late_flag(days=lateness_days)
    value = F.col("transaction_value")
    return (
        transactions.filter(F.col("transaction_date").isNotNull() & F.col("branch_code").isNotNull())
        .groupBy("transaction_date", "branch_code")
        .agg(
            F.count_if(~late).alias("closed_count"),
            F.sum(F.when(~late, value)).cast(schemas.MONEY_SUM).alias("closed_value"),
            F.count_if(late).alias("late_count"),
            F.sum(F.when(late, value)).cast(schemas.MONEY_SUM).alias("late_value"),
            F.count(F.lit(1)).alias("corrected_count"),
            money_total().alias("corrected_value"),
        )
    )
