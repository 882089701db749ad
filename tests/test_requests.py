"""Requests and reports on small made-up rows: ordering, bounds, joins, nulls and ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import reports, requests, rollups
from ledgerline.plans.cleaning import clean_transactions, current_branches, current_customers

RAW_TXN = (
    "transaction_id long, credit_card_no string, cust_ssn long, branch_code long, transaction_type string, "
    "transaction_value double, year long, month long, day long, received_at timestamp"
)
T0 = dt.datetime(2023, 1, 1)


def _txn(spark, rows):
    """Made-up card transactions, all received at the same instant."""
    return clean_transactions(spark.createDataFrame([(*r, T0) for r in rows], RAW_TXN))


def _branches(spark, rows):
    return current_branches(
        spark.createDataFrame(
            [(code, name, "St", "City", state, 10001, "5550100123", "2020-01-01T00:00:00.000-04:00") for code, name, state in rows],
            "branch_code long, branch_name string, branch_street string, branch_city string, branch_state string, "
            "branch_zip long, branch_phone string, last_updated string",
        )
    )


def _customers(spark, rows):
    """Made-up current customers: (ssn, card, state, zip) per row."""
    return current_customers(
        spark.createDataFrame(
            [
                (ssn, "Ann", None, "Doe", card, "1 Elm", None, "Town", state, "US", zip_code, 5550123, None, "2020-01-01T00:00:00.000-04:00")
                for ssn, card, state, zip_code in rows
            ],
            "ssn long, first_name string, middle_name string, last_name string, credit_card_no string, street_name string, "
            "apt_no string, cust_city string, cust_state string, cust_country string, cust_zip string, cust_phone long, "
            "cust_email string, last_updated string",
        )
    )


def test_statement_order_and_joins(spark):
    txn = _txn(
        spark,
        [
            (1, "c1", 1, 10, "Food", 5.0, 2020, 1, 5),
            (2, "c1", 1, 10, "Food", 6.0, 2020, 1, 20),
            (3, "c1", 1, 10, "Food", 7.0, 2020, 2, 3),
            (4, "c1", 1, 99, "Food", 8.0, 2020, 1, 9),
            (5, "c9", 1, 10, "Food", 9.0, 2020, 1, 9),
        ],
    )
    branches = _branches(spark, [(10, "Main", "NY")])
    customers = _customers(spark, [(1, "c1", "NY", "07001"), (2, "c1", "NY", "07001"), (3, "c9x", "NY", "07001")])
    got = requests.transactions_between_dates(txn, customers, branches, "c1", "2020-01-01", "20200229").collect()
    # Unknown branch (4) and unknown card (5) drop; the card held by two customers repeats rows.
    assert [r.transaction_id for r in got] == [2, 2, 1, 1, 3, 3]
    assert requests.transactions_between_dates(txn, customers, branches, "c1", "20200229", "20200101").count() == 0
    assert requests.transactions_between_dates(txn, customers, branches, "c1", "20200105", "20200105").count() == 2
    with pytest.raises(ValueError):
        requests.transactions_between_dates(txn, customers, branches, "c1", "soon", "20200101")


def test_totals_count_rules(spark):
    txn = _txn(spark, [(1, "c1", 1, 10, "Travel", None, 2020, 1, 1), (2, "c1", 1, 10, "TRAVEL", 4.0, 2020, 1, 2)])
    branches = _branches(spark, [(10, "Main", "NY")])
    by_type = requests.totals_by_type(txn, "travel").first()
    assert (by_type.transaction_type, by_type.transaction_count, float(by_type.total_value)) == ("travel", 1, 4.0)
    by_state = requests.totals_by_branch_state(txn, branches, "ny").first()
    assert (by_state.branch_state, by_state.transaction_count, float(by_state.total_value)) == ("NY", 2, 4.0)
    assert requests.totals_by_type(txn, "Food").count() == 0
    assert requests.totals_by_branch_state(txn, branches, "CA").count() == 0


def test_zip_match_pads_both_sides(spark):
    txn = _txn(spark, [(1, "c1", 1, 10, "Food", 3.0, 2020, 3, 1), (2, "c1", 1, 10, "Food", 4.0, 2020, 3, 9)])
    customers = _customers(spark, [(1, "c1", "NJ", " 07001")])
    got = requests.transactions_by_zip(txn, customers, "7001", 3, 2020).collect()
    assert [(r.transaction_id, r.cust_zip) for r in got] == [(2, "07001"), (1, "07001")]


def test_top_k_ties_nulls_and_shares(spark):
    txn = _txn(
        spark,
        [
            (1, "a", 5, 1, "Healthcare", 5.0, 2019, 3, 1),
            (2, "a", 5, 1, "Travel", 50.0, 2020, 3, 1),
            (3, "b", 4, 2, "healthcare", 20.0, 2020, 3, 1),
            (4, "c", None, 3, "Food", None, 2020, 4, 1),
            (5, "d", 7, 4, "Food", None, 2020, 5, 1),
            (6, "e", 3, None, "Healthcare", 1.0, 2020, 3, 1),
        ],
    )
    top = reports.top_branches(txn, "Healthcare", 10).collect()
    assert [(r.rank, r.branch_code) for r in top] == [(1, 2), (2, 1)]
    assert [round(r.share_pct, 6) for r in top] == [80.0, 20.0]
    assert reports.top_branches(txn, None, 1).first().branch_code == 1
    customers = reports.top_customers(txn, 10).collect()
    # SSN 7 has only a null amount (total 0); the all-null group sorts after real totals.
    assert [(r.cust_ssn, float(r.total_value)) for r in customers] == [("5", 55.0), ("4", 20.0), ("3", 1.0), ("7", 0.0)]
    months = reports.top_months(txn, 1).collect()
    assert [(r.month, float(r.total_value)) for r in months] == [(3, 76.0)]
    by_year = reports.top_months_by_year(txn, 3).collect()
    assert [(r.year, r.month) for r in by_year] == [(2020, 3), (2019, 3), (2020, 4)]
    tie = _txn(spark, [(1, "a", 9, 1, "Food", 5.0, 2020, 1, 1), (2, "b", 8, 2, "Food", 5.0, 2020, 1, 1)])
    assert reports.highest_spending_customer(tie).first().cust_ssn == "8"
    assert reports.highest_branch_by_type(tie, "food").first().branch_code == 1


def test_trend_and_statements(spark):
    txn = _txn(
        spark,
        [
            (1, "a", 1, 1, "Food", 10.0, 2020, 12, 3),
            (2, "a", 1, 1, "food", 5.0, 2021, 1, 9),
            (3, "a", 1, 1, "Food", 1.0, 2021, 3, 1),
            (4, "a", 1, 1, "Food", 2.0, 2021, None, 1),
        ],
    )
    trend = {(r.year, r.month): r.value_change for r in rollups.type_month_trend(txn).collect()}
    assert trend[(2020, 12)] is None and float(trend[(2021, 1)]) == -5.0 and trend[(2021, 3)] is None
    stmt = {(r.year, r.month): (r.transaction_count, r.first_day, r.last_day) for r in rollups.monthly_statements(txn).collect()}
    assert stmt == {(2020, 12): (1, 3, 3), (2021, 1): (1, 9, 9), (2021, 3): (1, 1, 1)}


def test_row_helpers(spark):
    from ledgerline.operators.relational import arg_max, first_rows, last_rows

    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id long, v long")
    assert [r.id for r in first_rows(df, 3, [F.asc("id")]).collect()] == [0, 1, 2]
    assert [r.id for r in last_rows(df, 2, ["id"]).collect()] == [8, 9]
    assert [(r.v, r.id) for r in last_rows(df, 2, ["v", "id"]).collect()] == [(2, 5), (2, 8)]
    assert arg_max(df, "id", "v").first() == (2, 2)
