"""Account and transaction requests: lookups, bills, statements by date or ZIP, totals.

Parameters are bound as literal values in column expressions, never pasted into SQL text, so
a quote or ``OR`` in a name matches literally. ``transactions`` arguments are distinct, cleaned
transactions (see ``ledgerline.plans.cleaning``); ``customers`` and ``branches`` are the current
snapshots, one row per SSN and per branch code.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import columns as C
from ledgerline.operators.relational import equals_ignore_case, money_total, update_where

_FOUR_DIGITS = re.compile(r"^[0-9]{4}$")


def _suffix_matches(ssn_last4: str) -> Column:
    if not isinstance(ssn_last4, str) or not _FOUR_DIGITS.match(ssn_last4):
        return F.lit(False)
    return C.ssn_suffix("ssn") == F.lit(ssn_last4)


def customer_account_lookup(customers: DataFrame, first_name: str, ssn_last4: str) -> DataFrame:
    """Customers whose first name matches ignoring case and whose SSN ends in ``ssn_last4``."""
    hit = equals_ignore_case("first_name", first_name) & _suffix_matches(ssn_last4)
    return customers.filter(hit).select(*schemas.CUSTOMER_COLUMNS)


def customers_by_ssn_suffix(customers: DataFrame, ssn_last4: str) -> DataFrame:
    """Customers whose SSN ends in the four digits ``ssn_last4``."""
    return customers.filter(_suffix_matches(ssn_last4)).select(*schemas.CUSTOMER_COLUMNS)


def checked_zip(new_zip: str) -> str:
    """A typed ZIP, trimmed: five digits, or four digits padded with ``'0'``; else ``ValueError``."""
    z = (new_zip or "").strip()
    if re.fullmatch(r"[0-9]{5}", z):
        return z
    if re.fullmatch(r"[0-9]{4}", z):
        return "0" + z
    raise ValueError(f"not a ZIP code: {new_zip!r}")


def apply_zip_update(customers: DataFrame, first_name: str, ssn_last4: str, new_zip: str) -> DataFrame:
    """The customer table with ``cust_zip`` set on every lookup match; other rows unchanged."""
    zip_code = checked_zip(new_zip)
    hit = equals_ignore_case("first_name", first_name) & _suffix_matches(ssn_last4)
    return update_where(customers, hit, {"cust_zip": F.lit(zip_code)})


def monthly_bill(transactions: DataFrame, credit_card_no: str, month: int, year: int) -> DataFrame:
    """Line items of one card for one month; no total row, no order."""
    card = (credit_card_no or "").strip()
    return transactions.filter(
        (F.col("credit_card_no") == F.lit(card))
        & (F.col("year") == F.lit(int(year)))
        & (F.col("month") == F.lit(int(month)))
    ).select("transaction_id", "credit_card_no", "transaction_type", "transaction_value", "timeid")


def parse_bound(value: str | dt.date) -> dt.date:
    """A date bound given as a date, ``YYYYMMDD`` or ``YYYY-MM-DD``; anything else is an error."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    for fmt, pattern in (("%Y%m%d", r"[0-9]{8}"), ("%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}")):
        if re.fullmatch(pattern, text):
            return dt.datetime.strptime(text, fmt).date()
    raise ValueError(f"not a date: {value!r}")


def transactions_between_dates(
    transactions: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    credit_card_no: str,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """One card's transactions between two dates (inclusive) with the branch name.

    Statement order: year and month ascending, day descending, then transaction id. The year
    range is added so that a table partitioned by year prunes its folders.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    card = (credit_card_no or "").strip()
    txn = transactions.filter(
        (F.col("credit_card_no") == F.lit(card))
        & F.col("timeid").between(lo.strftime("%Y%m%d"), hi.strftime("%Y%m%d"))
        & F.col("year").between(lo.year, hi.year)
    )
    holders = customers.filter(F.col("credit_card_no") == F.lit(card)).select("credit_card_no")
    named = branches.select("branch_code", "branch_name")
    return (
        txn.join(holders, "credit_card_no", "inner")
        .join(named, "branch_code", "inner")
        .orderBy(F.asc("year"), F.asc("month"), F.desc("day"), F.asc("transaction_id"))
        .select("credit_card_no", "transaction_type", "transaction_value", "branch_name", "transaction_id")
    )


def residents(customers: DataFrame, zip_code: str) -> DataFrame:
    """``credit_card_no, cust_zip`` of the customers living in a ZIP."""
    normal = customers.select("credit_card_no", C.normalize_zip("cust_zip").alias("cust_zip"))
    return normal.filter(F.col("cust_zip") == C.normalize_zip(F.lit(zip_code)))


def transactions_by_zip(
    transactions: DataFrame, customers: DataFrame, zip_code: str, month: int, year: int
) -> DataFrame:
    """A month's transactions by customers living in a ZIP, latest day first."""
    txn = transactions.filter((F.col("year") == F.lit(int(year))) & (F.col("month") == F.lit(int(month))))
    return (
        txn.join(residents(customers, zip_code), "credit_card_no", "inner")
        .orderBy(F.desc("day"), F.asc("transaction_id"))
        .select("transaction_value", "cust_zip", "month", "year", "day", "transaction_id")
    )


def totals_by_type(transactions: DataFrame, transaction_type: str) -> DataFrame:
    """Count of non-null amounts and their total for one type (matched ignoring case)."""
    return (
        transactions.filter(equals_ignore_case("transaction_type", transaction_type))
        .groupBy(F.lit(transaction_type).alias("transaction_type"))
        .agg(F.count("transaction_value").alias("transaction_count"), money_total().alias("total_value"))
    )


def branch_totals(transactions: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Transactions pre-aggregated per branch code (and ``extra_keys``) before meeting branches.

    Aggregating first turns the fact side of the branch join into one row per branch, so the
    join moves a few rows instead of every transaction and a hot branch costs nothing extra.
    """
    return (
        transactions.filter(F.col("branch_code").isNotNull())
        .groupBy("branch_code", *extra_keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("transaction_value").alias("_v"))
    )


def combined_totals() -> list[Column]:
    """Count and total of pre-aggregated ``_n`` and ``_v`` partial totals."""
    return [
        F.sum("_n").cast("long").alias("transaction_count"),
        F.sum("_v").cast(schemas.MONEY_SUM).alias("total_value"),
    ]


def totals_by_branch_state_all(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Count and total of joined transactions for each (upper-cased) branch state."""
    states = branches.select("branch_code", F.upper("branch_state").alias("branch_state"))
    return (
        branch_totals(transactions)
        .join(states, "branch_code", "inner")
        .filter(F.col("branch_state").isNotNull())
        .groupBy("branch_state")
        .agg(*combined_totals())
    )


def totals_by_branch_state(transactions: DataFrame, branches: DataFrame, state: str) -> DataFrame:
    """Count and total of transactions processed by the branches of one state (ignoring case)."""
    states = branches.filter(equals_ignore_case("branch_state", state)).select("branch_code")
    return (
        branch_totals(transactions)
        .join(states, "branch_code", "inner")
        .groupBy(F.lit(state.upper()).alias("branch_state"))
        .agg(*combined_totals())
    )
