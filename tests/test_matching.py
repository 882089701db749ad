"""Refunds and branch versions matched by going through the rows one by one."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerline.plans.matching import match_refunds, with_branch_of_day

DAY = dt.date(2022, 1, 1)
TXN = "transaction_id long, credit_card_no string, transaction_value decimal(18,2), transaction_date date, note string"


def one_by_one(rows, days):
    """Each refund in turn takes the latest purchase that fits and is left."""
    taken, out = set(), set()
    refunds = sorted((r for r in rows if r[2] is not None and r[2] < 0), key=lambda r: (r[3] is not None, r[3] or DAY, r[0]))
    for number, card, value, date, _ in refunds:
        fitting = [
            (d, i) for i, c, v, d, _ in rows
            if v == -value and c == card and date and d and i not in taken and 0 <= (date - d).days <= days
        ]
        bought, found = max(fitting, default=(None, None))
        taken.add(found)
        out.add((number, card, value, date, found, bought))
    return out


@pytest.mark.parametrize("days", [0, 6, 90])
def test_refunds_take_the_latest_purchase_left(spark, days):
    rng = random.Random(days)
    rows = []
    for number in range(600):
        value = rng.choice([5, 5, -5, -5, 7, -7, 0, None])
        date = None if rng.random() < 0.03 else DAY + dt.timedelta(days=rng.randint(0, 60))
        rows.append((number, rng.choice("abc"), None if value is None else Decimal(value), date, None))
    found = [tuple(r) for r in match_refunds(spark.createDataFrame(rows, TXN), days).collect()]
    assert len(found) == len(set(found))
    assert set(found) == one_by_one(rows, days)
    bought = [r[4] for r in found if r[4] is not None]
    assert len(bought) == len(set(bought))


def test_transactions_get_the_branch_of_their_day(spark):
    at = [dt.datetime(2022, 1, 5, tzinfo=dt.timezone.utc), dt.datetime(2022, 1, 9, 12, tzinfo=dt.timezone.utc)]
    details = "branch_name string, branch_street string, branch_city string, branch_state string, branch_zip string, branch_phone string"
    versions = [(1, at[0], at[1], "old", *"abcde"), (1, at[1], None, "new", *"abcde"), (2, at[1], None, "two", *"abcde"), (3, None, at[0], "x", *"abcde")]
    history = spark.createDataFrame(versions, f"branch_code long, valid_from timestamp, valid_to timestamp, {details}")
    days = [(1, 4), (1, 5), (1, 9), (1, 10), (2, 9), (2, 10), (3, 1), (9, 9), (None, 9), (1, None)]
    rows = [(i, code, day and dt.date(2022, 1, day), "more") for i, (code, day) in enumerate(days)]
    txn = spark.createDataFrame(rows, "transaction_id long, branch_code long, transaction_date date, branch_name string")
    found = {r.transaction_id: r.branch_name for r in with_branch_of_day(txn, history).collect()}
    assert found == {0: None, 1: "old", 2: "old", 3: "new", 4: None, 5: "two", 6: None, 7: None, 8: None, 9: None}
