"""Type sequences against a search card by card, and lapse predictions against what cards did."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from ledgerline import jobs
from ledgerline.plans.lapse import card_lapse_model
from ledgerline.session import work_path

DAY = dt.date(2022, 1, 1)
TYPED = "credit_card_no string, transaction_type string, transaction_date date"
DATED = "credit_card_no string, transaction_date date"


def shown_by(events, days):
    """Every sequence that one card shows, found by trying all ways to go on."""
    found, open_ = set(), [((kind,), day, day) for day, kind in events]
    while open_:
        kinds, start, end = open_.pop()
        found.add(kinds)
        open_ += [((*kinds, kind), start, day) for day, kind in events if end < day < start + days]
    return found


def test_lapse_predictions_order_cards_well(spark, sf001):
    rows = jobs.card_lapse_model(spark, sf001).collect()
    lapsed, used = ([r.p_lapsed for r in rows if r.lapsed is kind] for kind in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in lapsed for b in used)
    share = len(lapsed) / len(rows)
    assert right >= 0.8 * len(lapsed) * len(used)
    assert sum((r.p_lapsed - r.lapsed) ** 2 for r in rows) / len(rows) < share * (1 - share)


def test_later_transactions_change_no_prediction(spark):
    rng = random.Random(5)
    cutoff, rows = dt.date(2022, 10, 1), []
    for card in range(60):
        rows += [(str(card), cutoff - dt.timedelta(days=rng.randint(-80, 600))) for _ in range(1 + card // 4)]
    early = [r for r in rows if r[1] < cutoff]
    cards = spark.createDataFrame([(str(c),) for c in range(50)], "credit_card_no string")

    def predicted(used):
        found = card_lapse_model(spark.createDataFrame(used, DATED), cards, work_path(spark, "test")).collect()
        return {r.credit_card_no: r.p_lapsed for r in found}, {r.credit_card_no for r in found if r.lapsed}

    chances, lapsed = predicted(rows)
    without_later, all_lapsed = predicted(early)
    assert chances == without_later and len(set(chances.values())) > 5
    assert set(chances) == {c for c, _ in early if int(c) < 50} == all_lapsed
    assert lapsed == all_lapsed - {c for c, day in rows if day >= cutoff}


def test_cards_without_a_past_get_the_same_chance(spark):
    cards = spark.createDataFrame([("a",), ("b",)], "credit_card_no string")
    new = spark.createDataFrame([("a", dt.date(2022, 9, 30)), ("b", None), ("x", DAY)], DATED)
    assert [tuple(r) for r in card_lapse_model(new, cards, work_path(spark, "test")).collect()] == [("a", 0.5, True)]
    assert card_lapse_model(new.limit(0), cards, work_path(spark, "test")).isEmpty()
