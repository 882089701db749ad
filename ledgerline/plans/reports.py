"""Reports behind the bank's charts: frequencies, top customers, months and branches.

Every top-k is ``orderBy().limit()`` over an aggregate, which Spark plans as a bounded
``TakeOrderedAndProject``; ties are broken by the key, ascending, so results are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.relational import equals_ignore_case, money_total, share_pct, top_k, value_counts


def transaction_type_counts(transactions: DataFrame) -> DataFrame:
    """Transactions per type exactly as stored, largest first."""
    return value_counts(transactions, "transaction_type", "transaction_count")


def customers_per_state(customers: DataFrame) -> DataFrame:
    """Current customers per state of residence, largest first."""
    return value_counts(customers, "cust_state", "customer_count")


def top_customers(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The k SSNs with the highest total spend, ranked; no join to customers."""
    totals = (
        transactions.filter(F.col("cust_ssn").isNotNull())
        .groupBy("cust_ssn")
        .agg(money_total(zero_when_empty=True).alias("total_value"))
    )
    ranked = top_k(totals, [F.desc("total_value"), F.asc("cust_ssn")], k)
    return ranked.select("rank", F.col("cust_ssn").cast("string").alias("cust_ssn"), "total_value")


def highest_spending_customer(transactions: DataFrame) -> DataFrame:
    """The single SSN with the highest total spend."""
    return top_customers(transactions, 1).select("cust_ssn", "total_value")


def top_months(transactions: DataFrame, k: int = 3) -> DataFrame:
    """The k month numbers with the largest total, pooling all years."""
    totals = (
        transactions.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(money_total(zero_when_empty=True).alias("total_value"))
    )
    return top_k(totals, [F.desc("total_value"), F.asc("month")], k).select("rank", "month", "total_value")


def top_months_by_year(transactions: DataFrame, k: int = 3) -> DataFrame:
    """The k (year, month) pairs with the largest total."""
    totals = (
        transactions.filter(F.col("month").isNotNull() & F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(money_total(zero_when_empty=True).alias("total_value"))
    )
    order = [F.desc("total_value"), F.asc("year"), F.asc("month")]
    return top_k(totals, order, k).select("rank", "year", "month", "total_value")


def top_branches(transactions: DataFrame, transaction_type: str | None = "Healthcare", k: int = 10) -> DataFrame:
    """The k branch codes with the highest total of one type (``None``: all types), with shares.

    ``share_pct`` is each total's percentage of the sum of the k totals shown.
    """
    txn = transactions.filter(F.col("branch_code").isNotNull())
    if transaction_type is not None:
        txn = txn.filter(equals_ignore_case("transaction_type", transaction_type))
    totals = txn.groupBy("branch_code").agg(money_total(zero_when_empty=True).alias("total_value"))
    ranked = top_k(totals, [F.desc("total_value"), F.asc("branch_code")], k)
    name, share = share_pct("total_value")
    return ranked.withColumn(name, share).select("rank", "branch_code", "total_value", "share_pct")


def highest_branch_by_type(transactions: DataFrame, transaction_type: str = "Healthcare") -> DataFrame:
    """The branch with the highest total of one type."""
    return top_branches(transactions, transaction_type, 1).select("branch_code", "total_value")
