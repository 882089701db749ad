"""Results of the reports and checks on a few made-up rows, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import quality, rollups
from ledgerline.plans.cleaning import distinct_clean_transactions

JAN_1, JAN_2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def at(hour):
    return dt.datetime(2024, 1, 3, hour, tzinfo=dt.UTC)


@pytest.fixture(scope="module")
def raw(spark):
    """Six deliveries of four transactions: 1 comes three times, once changed; 3 has no amount; 4 no branch and a bad date."""
    rows = [
        (1, "A", 11, 7, "Gas", 10.25, 2024, 1, 1, at(2)),
        (1, "A", 11, 7, "Gas", 99.0, 2024, 1, 1, at(3)),
        (1, "A", 11, 7, "Gas", 10.25, 2024, 1, 1, at(4)),
        (2, "A", 11, 8, "Bills", 5.5, 2024, 1, 2, at(2)),
        (3, "B", 12, 7, "Gas", None, 2024, 1, 1, at(2)),
        (4, "C", 13, None, "gas", 1.0, 2024, 2, 30, at(2)),
    ]
    schema = (
        "transaction_id long, credit_card_no string, cust_ssn long, branch_code long, transaction_type string, "
        "transaction_value double, year long, month long, day long, received_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def customers(spark):
    """Two people share card A; card D has never been used."""
    rows = [(11, "A", "NY", "501"), (12, "A", "NY", "00501"), (13, "B", "OH", None), (14, "D", "OH", "44101")]
    return spark.createDataFrame(rows, "ssn long, credit_card_no string, cust_state string, cust_zip string")


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_deliveries(raw):
    (row,) = quality.duplicate_transaction_report(raw).collect()
    assert (row.transaction_id, row.deliveries, row.versions) == (1, 3, 2)
    hours = row.last_received_at - row.first_received_at
    assert hours == dt.timedelta(hours=2)
    kept = quality.transaction_dedup(raw).select("transaction_id", "transaction_value", "transaction_date", "deliveries")
    assert found(kept) == [
        (1, Decimal("10.25"), JAN_1, 3),
        (2, Decimal("5.50"), JAN_2, 1),
        (3, None, JAN_1, 1),
        (4, Decimal("1.00"), None, 1),
    ]


def test_orphans_and_shared_cards(spark, raw, customers):
    branches = spark.createDataFrame([(7,)], "branch_code long")
    orphans = quality.orphan_transactions(distinct_clean_transactions(raw), customers, branches)
    assert found(orphans) == [(2, "A", 8, False, True), (4, "C", None, True, True)]
    assert found(quality.shared_card_report(customers, raw)) == [("A", 2, 2)]


def test_totals_of_residents(raw, customers):
    txn = distinct_clean_transactions(raw)
    # Both holders of card A live in 00501, so each of its two transactions counts twice.
    assert found(rollups.zip_month_totals(txn, customers)) == [("00501", 2024, 1, 4, Decimal("31.50"))]
    assert found(rollups.customer_state_spend(txn, customers)) == [("NY", 2, 4, Decimal("31.50")), ("OH", 1, 1, None)]


def test_totals_of_cards_and_days(raw):
    txn = distinct_clean_transactions(raw)
    assert found(rollups.card_activity_summary(txn)) == [
        ("A", 2, Decimal("15.75"), 7.875, JAN_1, JAN_2),
        ("B", 1, None, None, JAN_1, JAN_1),
        ("C", 1, Decimal("1.00"), 1.0, None, None),
    ]
    assert found(rollups.daily_totals(txn)) == [(JAN_1, 2, Decimal("10.25"), 2), (JAN_2, 1, Decimal("5.50"), 1)]
