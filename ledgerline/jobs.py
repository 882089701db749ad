"""Runnable jobs: one function per request, report or load, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw feeds as ``<feed>.parquet`` (see ``ledgerline.sources.feeds``). Each
job reads the whole feeds it needs, so its work grows with them, and returns a DataFrame; jobs
that publish write their tables into the folder that ``ledgerline.session.table_root`` gives first.

Requests take their parameters as keyword arguments, which default to the examples below. The snapshot
and ZIP jobs take ``stored``, the name of a catalog table that they build on and publish again. Without
it they start from the feed alone and publish a table of their own, so stored data is never lost.

With the session setting ``ledgerline.published.database``, requests and reports read the tables that
``full_refresh`` or ``warehouse_publish`` put into that catalog database, and not the feeds.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.columns import calendar_date
from ledgerline.operators.dedup import latest_version
from ledgerline.plans import (
    cleaning,
    estimates,
    extracts,
    identity,
    lapse,
    loads,
    loans,
    previews,
    publishing,
    quality,
    refresh,
    reports,
    requests,
    rollups,
    segments,
    sequences,
    snapshots,
    summary,
)
from ledgerline.session import table_root, work_path
from ledgerline.sources import feeds
from ledgerline.sources.catalog import check_name, publish_table, qualified_name

# Example parameters of the requests.
EXAMPLE_FIRST_NAME = "norulsel"
EXAMPLE_SSN_LAST4 = "0004"
EXAMPLE_NEW_ZIP = " 7001 "
EXAMPLE_CARD = "4000308841000128"
EXAMPLE_MONTH, EXAMPLE_YEAR = 5, 2022
EXAMPLE_START, EXAMPLE_END = "2021-03-01", "20210630"
EXAMPLE_ZIP, EXAMPLE_ZIP_MONTH, EXAMPLE_ZIP_YEAR = "1068", 12, 2021
EXAMPLE_TYPE = "healthcare"
EXAMPLE_STATE = "ca"

# Raw transaction columns read by each family of jobs (besides id and arrival time).
BILL_COLUMNS = ("credit_card_no", "transaction_type", "transaction_value", "year", "month", "day")
STATEMENT_COLUMNS = (
    "credit_card_no",
    "branch_code",
    "transaction_type",
    "transaction_value",
    "year",
    "month",
    "day",
)
CARD_DAY_COLUMNS = ("credit_card_no", "transaction_value", "year", "month", "day")
BRANCH_DAY_COLUMNS = ("branch_code", "transaction_value", "year", "month", "day")
TYPE_AMOUNT = ("transaction_type", "transaction_value")
BRANCH_AMOUNT = ("branch_code", "transaction_value")
TYPE_ONLY = ("transaction_type",)
SSN_AMOUNT = ("cust_ssn", "transaction_value")
MONTH_AMOUNT = ("month", "transaction_value")
YEAR_MONTH_AMOUNT = ("year", "month", "transaction_value")
BRANCH_TYPE_AMOUNT = ("branch_code", "transaction_type", "transaction_value")
CARD_MONTH_AMOUNT = ("credit_card_no", "transaction_value", "year", "month")
CARD_AMOUNT = ("credit_card_no", "transaction_value")
BRANCH_MONTH_AMOUNT = ("branch_code", "transaction_value", "year", "month")
TYPE_MONTH_AMOUNT = ("transaction_type", "transaction_value", "year", "month")
CARD_BRANCH = ("credit_card_no", "branch_code")
DATE_PARTS = ("year", "month", "day")
CARD_DAYS = ("credit_card_no", *DATE_PARTS)
NUMERIC_COLUMNS = ("cust_ssn", "branch_code", "transaction_value", "year", "month", "day")


def _published(spark: SparkSession, table: str) -> DataFrame | None:
    """The published ``table``, if the session names a database to read instead of the feeds."""
    database = spark.conf.get("ledgerline.published.database", None)
    return spark.table(qualified_name(spark, table, check_name(database))) if database else None


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deliveries of transactions, published or raw."""
    stored = _published(spark, "transactions")
    return feeds.card_txn(spark, data_dir) if stored is None else stored.select(*schemas.TRANSACTION_COLUMNS)


def _txn(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct cleaned transactions carrying only ``columns`` (all columns when none are named)."""
    return cleaning.distinct_clean_transactions(_deliveries(spark, data_dir), columns or None)


def _txn_matching(
    spark: SparkSession, data_dir: str, condition: Column, *columns: str, cards: DataFrame | None = None
) -> DataFrame:
    """Distinct cleaned transactions of which some delivery meets ``condition`` and is on one of the ``cards``.

    The condition is pushed into a scan that finds their ids, and only deliveries of those are
    de-duplicated. The chosen delivery itself may fail the condition, so callers filter again.
    """
    raw = _deliveries(spark, data_dir)
    matching = raw.filter(condition)
    if cards is not None:
        matching = matching.join(cards, "credit_card_no", "left_semi")
    ids = matching.select("transaction_id").distinct()
    return cleaning.distinct_clean_transactions(raw.join(ids, "transaction_id", "left_semi"), columns or None)


def _stored(spark: SparkSession, table: str | None) -> DataFrame | None:
    """The stored snapshot ``table``, if it is named and exists."""
    if not table or not spark.catalog.tableExists(f"{spark.catalog.currentDatabase()}.{check_name(table)}"):
        return None
    return spark.table(qualified_name(spark, table))


def _own_table(name: str) -> str:
    """A table name for a run that builds on no stored table, so that it replaces none either."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def _customers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current customers carrying only ``columns`` besides the SSN (all when none are named)."""
    if (stored := _published(spark, "customers")) is not None:
        return latest_version(stored, "ssn").select("ssn", *[c for c in columns or schemas.CUSTOMER_COLUMNS if c != "ssn"])
    return cleaning.current_customers(feeds.customer_feed(spark, data_dir), columns or None)


def _branches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current branches carrying only ``columns`` besides the code (all when none are named)."""
    if (stored := _published(spark, "branches")) is not None:
        wanted = [c for c in columns or schemas.BRANCH_COLUMNS if c != "branch_code"]
        return latest_version(stored, "branch_code").select("branch_code", *wanted)
    return cleaning.current_branches(feeds.branch_feed(spark, data_dir), columns or None)


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _published(spark, "loans")
    return loads.loan_table(feeds.loan_page(spark, data_dir)) if stored is None else stored


# --- loads -------------------------------------------------------------------------------------


def branch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned branch feed (every row), published as table ``branches`` with a CSV copy."""
    out = work_path(spark, "branch_load")
    return loads.branch_load(spark, feeds.branch_feed(spark, data_dir), table_root(spark, "branch_load"), f"{out}/csv")


def customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customer feed (every row), published as table ``customers`` with a CSV copy."""
    out = work_path(spark, "customer_load")
    return loads.customer_load(spark, feeds.customer_feed(spark, data_dir), table_root(spark, "customer_load"), f"{out}/csv")


def transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned card transactions (every row), published by year and month with a CSV copy."""
    out = work_path(spark, "transaction_load")
    return loads.transaction_load(spark, feeds.card_txn(spark, data_dir), table_root(spark, "transaction_load"), f"{out}/csv")


def transaction_month_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2022-12-01", versions: int = 2, stored: str | None = None
) -> DataFrame:
    """A late delivery added to the transaction table by rewriting only the months it adds to.

    The delivery is what arrived at or after ``cutoff`` (UTC). It goes into the table ``stored``, or, without
    one, into a new table that starts with everything before.
    """
    raw, root = feeds.card_txn(spark, data_dir), table_root(spark, "transaction_month_refresh")
    late = F.unix_micros("received_at") >= F.unix_micros(F.to_timestamp(F.lit(f"{cutoff} 00:00:00+00:00")))
    table = stored or _own_table("transactions")
    if not stored:
        refresh.add_transactions(spark, table, cleaning.distinct_clean_transactions(raw.where(~late)), root, versions)
    return refresh.add_transactions(spark, table, cleaning.distinct_clean_transactions(raw.where(late)), root, versions)


def loan_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan applications from the usable fetched pages, published with a CSV copy and quarantine."""
    out = work_path(spark, "loan_load")
    return loads.loan_load(
        spark, feeds.loan_page(spark, data_dir), table_root(spark, "loan_load"), f"{out}/csv", f"{out}/quarantine"
    )


def loan_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched loan pages that cannot be loaded, with the reason."""
    return cleaning.loan_page_quarantine(feeds.loan_page(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four loads published together (or none), with rows per table."""
    out = work_path(spark, "full_refresh")
    return loads.full_refresh(
        spark,
        feeds.branch_feed(spark, data_dir),
        feeds.customer_feed(spark, data_dir),
        feeds.card_txn(spark, data_dir),
        feeds.loan_page(spark, data_dir),
        table_root(spark, "full_refresh"),
        f"{out}/quarantine",
    )


def loan_service_refresh(spark: SparkSession, data_dir: str, attempts: int = 5) -> DataFrame:
    """Every page known from earlier fetches fetched again by its URL, and the loan table replaced."""
    out = work_path(spark, "loan_service_refresh")
    urls = feeds.loan_page(spark, data_dir).select("page_url")
    return loads.loan_service_refresh(spark, urls, loads.ask_by_url(attempts), out, table_root(spark, "loan_service_refresh"))


# --- snapshots ---------------------------------------------------------------------------------


def branch_snapshot(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """One current row per branch, merged from the feed by latest update."""
    merged = snapshots.branch_snapshot(feeds.branch_feed(spark, data_dir), _stored(spark, stored))
    return snapshots.publish_snapshot(spark, stored or _own_table("branch_snapshot"), merged, table_root(spark, "branch_snapshot"))


def branch_snapshot_history(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Every version of each branch with the period in which it was current, published as a table."""
    merged = snapshots.branch_history(feeds.branch_feed(spark, data_dir), _stored(spark, stored))
    return snapshots.publish_snapshot(spark, stored or _own_table("branch_snapshot_history"), merged, table_root(spark, "branch_snapshot_history"))


def customer_snapshot(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """One current row per customer, merged from the feed by latest update."""
    merged = snapshots.customer_snapshot(feeds.customer_feed(spark, data_dir), _stored(spark, stored))
    return snapshots.publish_snapshot(spark, stored or _own_table("customer_snapshot"), merged, table_root(spark, "customer_snapshot"))


def customer_zip_batch_update(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Current customers with queued ZIP changes applied, saved as a new snapshot."""
    out = work_path(spark, "customer_zip_batch_update")
    customers = _stored(spark, stored) or _customers(spark, data_dir)
    requests_df = feeds.zip_change(spark, data_dir)
    snapshots.zip_change_rejects(customers, requests_df).write.parquet(f"{out}/rejects")
    updated = snapshots.customer_zip_batch_update(customers, requests_df)
    return snapshots.publish_snapshot(spark, stored or _own_table("customer_snapshot"), updated, table_root(spark, "customer_zip_batch_update"))


def zip_change_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP change requests that change no customer, with the reason."""
    customers = _customers(spark, data_dir, "first_name")
    return snapshots.zip_change_rejects(customers, feeds.zip_change(spark, data_dir))


def customer_zip_update(
    spark: SparkSession,
    data_dir: str,
    first_name: str = EXAMPLE_FIRST_NAME,
    ssn_last4: str = EXAMPLE_SSN_LAST4,
    new_zip: str = EXAMPLE_NEW_ZIP,
    stored: str | None = None,
) -> DataFrame:
    """A customer's records after a ZIP change, read back from the saved snapshot."""
    customers = _stored(spark, stored) or _customers(spark, data_dir)
    updated = requests.apply_zip_update(customers, first_name, ssn_last4, new_zip)
    saved = snapshots.publish_snapshot(spark, stored or _own_table("customer_snapshot"), updated, table_root(spark, "customer_zip_update"))
    return requests.customer_account_lookup(saved, first_name, ssn_last4)


# --- requests ----------------------------------------------------------------------------------


def customer_account_lookup(
    spark: SparkSession, data_dir: str, first_name: str = EXAMPLE_FIRST_NAME, ssn_last4: str = EXAMPLE_SSN_LAST4
) -> DataFrame:
    """Account details of customers matching a first name and SSN suffix."""
    return requests.customer_account_lookup(_customers(spark, data_dir), first_name, ssn_last4)


def customers_by_ssn_suffix(spark: SparkSession, data_dir: str, ssn_last4: str = EXAMPLE_SSN_LAST4) -> DataFrame:
    """Customers whose SSN ends in four given digits."""
    return requests.customers_by_ssn_suffix(_customers(spark, data_dir), ssn_last4)


def monthly_bill(
    spark: SparkSession,
    data_dir: str,
    credit_card_no: str = EXAMPLE_CARD,
    month: int = EXAMPLE_MONTH,
    year: int = EXAMPLE_YEAR,
) -> DataFrame:
    """Line items of one card for one month."""
    wanted = (F.col("credit_card_no") == credit_card_no.strip()) & (F.col("year") == year) & (F.col("month") == month)
    return requests.monthly_bill(_txn_matching(spark, data_dir, wanted, *BILL_COLUMNS), credit_card_no, month, year)


def transactions_between_dates(
    spark: SparkSession,
    data_dir: str,
    credit_card_no: str = EXAMPLE_CARD,
    start: str = EXAMPLE_START,
    end: str = EXAMPLE_END,
) -> DataFrame:
    """One card's transactions between two dates with branch names, in statement order."""
    return requests.transactions_between_dates(
        _txn_matching(spark, data_dir, F.col("credit_card_no") == credit_card_no.strip(), *STATEMENT_COLUMNS),
        _customers(spark, data_dir, "credit_card_no"),
        _branches(spark, data_dir, "branch_name"),
        credit_card_no,
        start,
        end,
    )


def transactions_by_zip(
    spark: SparkSession,
    data_dir: str,
    zip_code: str = EXAMPLE_ZIP,
    month: int = EXAMPLE_ZIP_MONTH,
    year: int = EXAMPLE_ZIP_YEAR,
) -> DataFrame:
    """A month's transactions by residents of one ZIP code, latest day first."""
    customers = _customers(spark, data_dir, "credit_card_no", "cust_zip")
    cards = requests.residents(customers, zip_code).select("credit_card_no").distinct()
    in_month = (F.col("year") == year) & (F.col("month") == month)
    return requests.transactions_by_zip(
        _txn_matching(spark, data_dir, in_month, *CARD_DAY_COLUMNS, cards=cards),
        customers,
        zip_code,
        month,
        year,
    )


def totals_by_type(spark: SparkSession, data_dir: str, transaction_type: str = EXAMPLE_TYPE) -> DataFrame:
    """Count and total of one transaction type."""
    return requests.totals_by_type(_txn(spark, data_dir, *TYPE_AMOUNT), transaction_type)


def totals_by_branch_state(spark: SparkSession, data_dir: str, state: str = EXAMPLE_STATE) -> DataFrame:
    """Count and total of transactions processed by one state's branches."""
    txn = _txn(spark, data_dir, *BRANCH_AMOUNT)
    return requests.totals_by_branch_state(txn, _branches(spark, data_dir, "branch_state"), state)


def transaction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first transactions by number, cleaned."""
    return previews.transaction_preview(feeds.card_txn(spark, data_dir))


def loan_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last loan applications by id."""
    return loans.loan_tail(_loans(spark, data_dir))


# --- reports -----------------------------------------------------------------------------------


def transaction_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per stored type, largest first."""
    return reports.transaction_type_counts(_txn(spark, data_dir, *TYPE_ONLY))


def customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per state, largest first."""
    return reports.customers_per_state(_customers(spark, data_dir, "cust_state"))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten SSNs with the highest spend."""
    return reports.top_customers(_txn(spark, data_dir, *SSN_AMOUNT))


def highest_spending_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SSN with the highest spend."""
    return reports.highest_spending_customer(_txn(spark, data_dir, *SSN_AMOUNT))


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three month numbers with the largest totals, across years."""
    return reports.top_months(_txn(spark, data_dir, *MONTH_AMOUNT))


def top_months_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three year-months with the largest totals."""
    return reports.top_months_by_year(_txn(spark, data_dir, *YEAR_MONTH_AMOUNT))


def top_branches_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten branches with the most healthcare value, with shares."""
    return reports.top_branches(_txn(spark, data_dir, *BRANCH_TYPE_AMOUNT), "Healthcare")


def top_branches_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten branches with the most value of any type, with shares."""
    return reports.top_branches(_txn(spark, data_dir, *BRANCH_TYPE_AMOUNT), None)


def highest_branch_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch with the most healthcare value."""
    return reports.highest_branch_by_type(_txn(spark, data_dir, *BRANCH_TYPE_AMOUNT), "Healthcare")


# --- loans -------------------------------------------------------------------------------------


def self_employed_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval counts and rate of self-employed applicants."""
    return loans.self_employed_approval_rate(_loans(spark, data_dir))


def married_male_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection counts and rate of married male applicants."""
    return loans.married_male_rejection_rate(_loans(spark, data_dir))


def loan_segment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval counts and rates of an example applicant segment."""
    conditions = [("education", "Graduate"), ("property_area", "Urban")]
    return loans.loan_segment_rate(_loans(spark, data_dir), conditions)


def loan_rates_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate for every value of every applicant attribute."""
    return loans.loan_rates_by_attribute(_loans(spark, data_dir))


def loan_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate for every gender, marital status and self-employment mix."""
    return loans.loan_segment_matrix(_loans(spark, data_dir))


def loan_attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per value of each attribute, most frequent first."""
    return loans.loan_attribute_counts(_loans(spark, data_dir))


def loan_duplicate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application ids loaded more than once, with copies and versions."""
    return loans.loan_duplicate_applications(_loans(spark, data_dir))


# --- rollups -----------------------------------------------------------------------------------


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and first and last day for every card and month."""
    return rollups.monthly_statements(_txn(spark, data_dir, *CARD_DAY_COLUMNS))


def totals_by_type_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total for every (case-folded) transaction type."""
    return rollups.totals_by_type_all(_txn(spark, data_dir, *TYPE_AMOUNT))


def totals_by_branch_state_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total for the branches of every state."""
    txn = _txn(spark, data_dir, *BRANCH_AMOUNT)
    return requests.totals_by_branch_state_all(txn, _branches(spark, data_dir, "branch_state"))


def state_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total for every branch state and transaction type."""
    txn = _txn(spark, data_dir, *BRANCH_TYPE_AMOUNT)
    return rollups.state_type_totals(txn, _branches(spark, data_dir, "branch_state"))


def zip_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of each ZIP code's residents per month."""
    txn = _txn(spark, data_dir, *CARD_MONTH_AMOUNT)
    return rollups.zip_month_totals(txn, _customers(spark, data_dir, "credit_card_no", "cust_zip"))


def customer_state_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of customers by state of residence."""
    txn = _txn(spark, data_dir, *CARD_AMOUNT)
    return rollups.customer_state_spend(txn, _customers(spark, data_dir, "credit_card_no", "cust_state"))


def branch_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of every branch per month."""
    return rollups.branch_monthly_totals(_txn(spark, data_dir, *BRANCH_MONTH_AMOUNT))


def type_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per type with the change from the month before."""
    return rollups.type_month_trend(_txn(spark, data_dir, *TYPE_MONTH_AMOUNT))


def card_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: count, total, mean and first and last dates."""
    return rollups.card_activity_summary(_txn(spark, data_dir, *CARD_DAY_COLUMNS))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: count, total and distinct cards."""
    return rollups.daily_totals(_txn(spark, data_dir, *CARD_DAY_COLUMNS))


def daily_branch_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily branch totals corrected by late transactions, published as a table."""
    totals = rollups.restated_daily_totals(_txn(spark, data_dir, *BRANCH_DAY_COLUMNS))
    return publish_table(spark, "daily_branch_totals", totals, table_root(spark, "daily_branch_restatement"))


# --- feed checks -------------------------------------------------------------------------------


def feed_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and exact repeats of each raw feed."""
    names = ("branch_feed", "customer_feed", "card_txn", "loan_page", "zip_change")
    return quality.feed_quality_summary({n: feeds.read_feed(spark, data_dir, n) for n in names})


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose card or branch is unknown."""
    return quality.orphan_transactions(
        _txn(spark, data_dir, *CARD_BRANCH),
        feeds.customer_feed(spark, data_dir),
        feeds.branch_feed(spark, data_dir),
    )


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, with versions and arrival times."""
    return quality.duplicate_transaction_report(feeds.card_txn(spark, data_dir))


def transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per transaction (first delivery) with its delivery count."""
    return quality.transaction_dedup(feeds.card_txn(spark, data_dir))


def shared_card_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards held by several current customers, with their transactions."""
    return quality.shared_card_report(_customers(spark, data_dir, "credit_card_no"), feeds.card_txn(spark, data_dir))


def card_spend_anomalies(spark: SparkSession, data_dir: str, factor: int = 10, history: int = 30) -> DataFrame:
    """Days on which a card spends a multiple of its usual daily spend."""
    return quality.card_spend_anomalies(_txn(spark, data_dir, *CARD_DAY_COLUMNS), factor, history)


def invalid_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with a missing or impossible date."""
    invalid = calendar_date(*DATE_PARTS).isNull()
    return quality.invalid_transaction_dates(_txn_matching(spark, data_dir, invalid, *DATE_PARTS))


# --- estimates, identities, model --------------------------------------------------------------


def approx_distinct_cards_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards per branch."""
    return estimates.approx_distinct_cards_by_branch(feeds.card_txn(spark, data_dir))


def approx_distinct_cards_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active cards per month."""
    return estimates.approx_distinct_cards_by_month(feeds.card_txn(spark, data_dir))


def approx_value_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts and estimated amount quantiles per type."""
    return estimates.approx_value_quantiles_by_type(_txn(spark, data_dir, *TYPE_AMOUNT))


def approx_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards that may hold one per mille of all spend, from a bounded sketch."""
    return estimates.approx_top_spenders(_txn(spark, data_dir, *CARD_AMOUNT))


def shared_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SSN's group of records linked through shared cards."""
    return identity.shared_identity_groups(feeds.customer_feed(spark, data_dir))


def loan_approval_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals per gender, marital status and self-employment, against those of comparable applications."""
    return loans.approval_parity(_loans(spark, data_dir))


def loan_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval predictions for held-out applications from a trained classifier."""
    return loans.loan_approval_model(_loans(spark, data_dir))


def loan_approval_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate and model score of each month's applications, under a model of the first months."""
    out = work_path(spark, "loan_approval_model_drift")
    return loans.loan_approval_model_drift(_loans(spark, data_dir), feeds.loan_submission(spark, data_dir), out)


def card_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Every card's segment of similar spending."""
    return segments.card_segments(_txn(spark, data_dir, *CARD_AMOUNT), work_path(spark, "card_segments"), k)


def card_lapse_model(spark: SparkSession, data_dir: str, cutoff: str = "2022-10-01") -> DataFrame:
    """The chance that each card goes unused for three months from a date, and whether it did."""
    work = work_path(spark, "card_lapse_model")
    return lapse.card_lapse_model(_txn(spark, data_dir, *CARD_DAYS), feeds.customer_feed(spark, data_dir), work, cutoff)


def type_sequences(spark: SparkSession, data_dir: str, days: int = 14, min_pct: float = 5) -> DataFrame:
    """Sequences of transaction types that many cards show within two weeks."""
    return sequences.type_sequences(_txn(spark, data_dir, *CARD_DAYS, "transaction_type"), work_path(spark, "type_sequences"), days, min_pct)


def transaction_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each numeric column."""
    return summary.transaction_value_summary(_txn(spark, data_dir, *NUMERIC_COLUMNS))


# --- publishing --------------------------------------------------------------------------------

EXAMPLE_DATABASE = "card_warehouse"


def table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table exported as CSV, with whether it reads back identically."""
    out = work_path(spark, "table_csv_export")
    customers = loads.customer_table(feeds.customer_feed(spark, data_dir))
    return publishing.table_csv_export(spark, "customers", customers, f"{out}/customers")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures behind every chart, computed from newly published tables and published as one table."""
    return publishing.dashboard_refresh(
        spark,
        feeds.customer_feed(spark, data_dir),
        feeds.card_txn(spark, data_dir),
        feeds.loan_page(spark, data_dir),
        table_root(spark, "dashboard_refresh"),
        work_path(spark, "dashboard_refresh"),
    )


def analyst_extract(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Transactions and customers published with tokens in place of social security and card numbers.

    Without ``secret``, it is taken from the environment variable ``LEDGERLINE_TOKEN_SECRET``, which keeps
    it out of the command line. If that is unset too, the run draws its own, and its tokens fit no other run.
    """
    secret = secret or os.environ.get("LEDGERLINE_TOKEN_SECRET") or secrets.token_hex(32)
    customers = _customers(spark, data_dir, "credit_card_no", "cust_state")
    root = table_root(spark, "analyst_extract")
    return extracts.analyst_extract(spark, _txn(spark, data_dir), customers, secret, root)


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four cleaned tables published into a catalog database, listed with counts."""
    return publishing.warehouse_publish(
        spark,
        EXAMPLE_DATABASE,
        feeds.branch_feed(spark, data_dir),
        feeds.customer_feed(spark, data_dir),
        feeds.card_txn(spark, data_dir),
        feeds.loan_page(spark, data_dir),
        table_root(spark, "warehouse_publish"),
    )
