"""Each building block of the jobs, run on its own over the whole feeds.

These are the single operations the loads, requests and reports are composed of: projections,
derived and dropped columns, column formats, filters, the update, the joins, the basic
aggregates and sorts, and the four cleaning steps without publishing. Each takes
``(spark, data_dir)``, reads whole feeds and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators.relational import equals_ignore_case, money_total
from ledgerline.plans import cleaning, loads, loans, requests
from ledgerline.sources import feeds
from ledgerline.sources.catalog import register_views as expose_views
from ledgerline.sources.sqltext import TOTALS_BY_BRANCH_STATE_SQL
from ledgerline.sources.sqltext import parameterized_sql as run_sql

# Example parameters of the filters and the update.
EXAMPLE_TYPE = "healthcare"
EXAMPLE_START, EXAMPLE_END = "20210301", "20210630"
EXAMPLE_FIRST_NAME, EXAMPLE_SSN_LAST4, EXAMPLE_NEW_ZIP = "norulsel", "0004", "07001"
EXAMPLE_STATE = "ca"


def _distinct(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return cleaning.distinct_clean_transactions(feeds.card_txn(spark, data_dir), columns or None)


# --- views and SQL text ------------------------------------------------------------------------


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the four cleaned tables as global views and count each through its view."""
    tables = {
        "branches": loads.branch_table(feeds.branch_feed(spark, data_dir)),
        "customers": loads.customer_table(feeds.customer_feed(spark, data_dir)),
        "transactions": loads.transaction_table(feeds.card_txn(spark, data_dir)),
        "loans": loads.loan_table(feeds.loan_page(spark, data_dir)),
    }
    expose_views(tables, global_views=True)
    parts = [
        spark.table(f"global_temp.{name}").agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
        for name in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def parameterized_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch-state totals from SQL text with the state bound as a parameter."""
    expose_views(
        {
            "transactions": _distinct(spark, data_dir, "branch_code", "transaction_value"),
            "branches": cleaning.current_branches(feeds.branch_feed(spark, data_dir), ["branch_state"]),
        }
    )
    return run_sql(spark, TOTALS_BY_BRANCH_STATE_SQL, {"state": EXAMPLE_STATE})


# --- projections and column formats ------------------------------------------------------------


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned name columns of every customer row."""
    customers = loads.customer_table(feeds.customer_feed(spark, data_dir))
    return customers.select("ssn", "first_name", "middle_name", "last_name")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction row with its derived time key and calendar date."""
    return loads.transaction_table(feeds.card_txn(spark, data_dir)).select(
        "transaction_id", "year", "month", "day", "timeid", "transaction_date"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feed without its street and apartment columns."""
    return feeds.customer_feed(spark, data_dir).drop("street_name", "apt_no")


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer phone numbers as text."""
    return feeds.customer_feed(spark, data_dir).select("ssn", C.cast_to_string("cust_phone").alias("cust_phone"))


def default_if_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch ZIPs as text, ``'99999'`` when missing."""
    return feeds.branch_feed(spark, data_dir).select("branch_code", C.default_if_null("branch_zip").alias("branch_zip"))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer first names in title case."""
    return feeds.customer_feed(spark, data_dir).select("ssn", C.title_case("first_name").alias("first_name"))


def lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer middle names in lower case."""
    return feeds.customer_feed(spark, data_dir).select("ssn", C.lower_case("middle_name").alias("middle_name"))


def format_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch phones as ``(XXX)XXX-XXXX``."""
    branches = feeds.branch_feed(spark, data_dir)
    return branches.select("branch_code", C.format_phone("branch_phone").alias("branch_phone"))


def format_local_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer phones as ``(880)XXX-XXXX``."""
    return feeds.customer_feed(spark, data_dir).select("ssn", C.format_local_phone("cust_phone").alias("cust_phone"))


def full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street and apartment merged for every customer row."""
    feed = feeds.customer_feed(spark, data_dir)
    return feed.select("ssn", C.full_address("street_name", "apt_no").alias("full_street_address"))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``YYYYMMDD`` key of every transaction row."""
    return feeds.card_txn(spark, data_dir).select("transaction_id", C.date_key("year", "month", "day").alias("timeid"))


def parse_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar date of every transaction row; null when impossible."""
    raw = feeds.card_txn(spark, data_dir)
    return raw.select("transaction_id", C.calendar_date("year", "month", "day").alias("transaction_date"))


def outcome_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval and rejection percentages over all loan applications."""
    return loans.loan_segment_rate(loads.loan_table(feeds.loan_page(spark, data_dir)), [])


# --- filters and the update --------------------------------------------------------------------


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions of one type, matched ignoring case."""
    txn = _distinct(spark, data_dir, "credit_card_no", "transaction_type", "transaction_value")
    return txn.filter(equals_ignore_case("transaction_type", EXAMPLE_TYPE)).select(
        "transaction_id", "credit_card_no", "transaction_type", "transaction_value"
    )


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions whose time key lies between two dates, inclusive."""
    lo, hi = requests.parse_bound(EXAMPLE_START), requests.parse_bound(EXAMPLE_END)
    txn = _distinct(spark, data_dir, "credit_card_no", "year", "month", "day")
    return txn.filter(F.col("timeid").between(lo.strftime("%Y%m%d"), hi.strftime("%Y%m%d"))).select(
        "transaction_id", "credit_card_no", "timeid"
    )


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan applications from married male applicants (exact, case-sensitive)."""
    apps = loads.loan_table(feeds.loan_page(spark, data_dir))
    return apps.filter(loans.segment_filter([("gender", "Male"), ("married", "Yes")]))


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current customers, with a new ZIP on those matching a first name and SSN suffix."""
    customers = cleaning.current_customers(feeds.customer_feed(spark, data_dir))
    return requests.apply_zip_update(customers, EXAMPLE_FIRST_NAME, EXAMPLE_SSN_LAST4, EXAMPLE_NEW_ZIP)


# --- joins -------------------------------------------------------------------------------------


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions with their card holders; unknown cards drop, shared cards repeat."""
    txn = _distinct(spark, data_dir, "credit_card_no", "transaction_value")
    holders = cleaning.current_customers(feeds.customer_feed(spark, data_dir), ["credit_card_no", "cust_state"])
    return txn.join(holders, "credit_card_no", "inner").select(
        "transaction_id", "credit_card_no", "transaction_value", "ssn", "cust_state"
    )


def join_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions with their branch; unknown branches drop."""
    txn = _distinct(spark, data_dir, "branch_code", "transaction_value")
    named = cleaning.current_branches(feeds.branch_feed(spark, data_dir), ["branch_name", "branch_state"])
    return txn.join(named, "branch_code", "inner").select(
        "transaction_id", "branch_code", "transaction_value", "branch_name", "branch_state"
    )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions joined to both card holders and branches."""
    txn = _distinct(spark, data_dir, "credit_card_no", "branch_code", "transaction_value")
    holders = cleaning.current_customers(feeds.customer_feed(spark, data_dir), ["credit_card_no"])
    named = cleaning.current_branches(feeds.branch_feed(spark, data_dir), ["branch_name"])
    return (
        txn.join(holders, "credit_card_no", "inner")
        .join(named, "branch_code", "inner")
        .select("transaction_id", "credit_card_no", "ssn", "branch_code", "branch_name", "transaction_value")
    )


# --- aggregates and sorts ----------------------------------------------------------------------


def count_and_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored type (null included): non-null amounts and their total."""
    txn = _distinct(spark, data_dir, "transaction_type", "transaction_value")
    return txn.groupBy("transaction_type").agg(
        F.count("transaction_value").alias("transaction_count"), money_total().alias("total_value")
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend of every SSN; an all-null group totals 0."""
    txn = _distinct(spark, data_dir, "cust_ssn", "transaction_value")
    return (
        txn.filter(F.col("cust_ssn").isNotNull())
        .groupBy("cust_ssn")
        .agg(money_total(zero_when_empty=True).alias("total_value"))
    )


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved and rejected loan applications, counted in one pass."""
    return loads.loan_table(feeds.loan_page(spark, data_dir)).agg(*loans.approval_counts())


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions by amount, largest first (nulls last, ties by id)."""
    txn = _distinct(spark, data_dir, "transaction_value")
    return txn.select("transaction_id", "transaction_value").orderBy(
        F.col("transaction_value").desc_nulls_last(), F.asc("transaction_id")
    )


def sort_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions in statement order: year and month ascending, day descending."""
    txn = _distinct(spark, data_dir, "year", "month", "day")
    return txn.select("transaction_id", "year", "month", "day").orderBy(
        F.asc("year"), F.asc("month"), F.desc("day"), F.asc("transaction_id")
    )


# --- cleaning without publishing ---------------------------------------------------------------


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned branch table, without publishing."""
    return loads.branch_table(feeds.branch_feed(spark, data_dir))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table, without publishing."""
    return loads.customer_table(feeds.customer_feed(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned transaction table, without publishing."""
    return loads.transaction_table(feeds.card_txn(spark, data_dir))


def load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan applications parsed from the fetched pages, without publishing."""
    return loads.loan_table(feeds.loan_page(spark, data_dir))
