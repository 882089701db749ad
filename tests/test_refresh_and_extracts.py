"""Scheduled refreshes, extracts, segments and cohorts against expected values made by hand.

All people, cards, pages and applications here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs, schemas
from ledgerline.plans import extracts, loads, reports, rollups, segments
from ledgerline.plans.cleaning import distinct_clean_transactions
from ledgerline.plans.publishing import chart_totals


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_restated_totals_add_late_transactions(spark):
    day = dt.date(2022, 3, 1)
    rows = [
        (day, 7, Decimal("10.00"), _at("2022-03-01T10:00:00")),
        (day, 7, None, _at("2022-03-04T23:59:59")),
        (day, 7, Decimal("5.50"), _at("2022-03-05T00:00:00")),  # late to the second
        (day, 8, Decimal("-1.00"), _at("2022-05-01T00:00:00")),
        (None, 7, Decimal("9.00"), _at("2022-03-01T10:00:00")),
        (day, None, Decimal("9.00"), _at("2022-03-01T10:00:00")),
    ]
    schema = "transaction_date date, branch_code long, transaction_value decimal(18,2), received_at timestamp"
    got = {r.branch_code: tuple(r)[2:] for r in rollups.restated_daily_totals(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        7: (2, Decimal("10.00"), 1, Decimal("5.50"), 3, Decimal("15.50")),
        8: (0, None, 1, Decimal("-1.00"), 1, Decimal("-1.00")),
    }


def test_dashboard_equals_each_report(spark, sf0001):
    rows = jobs.dashboard_refresh(spark, sf0001).collect()
    shown = {}
    for r in sorted(rows, key=lambda r: (r.report, r.position)):
        shown.setdefault(r.report, []).append((r.label, r.measure, r.share_pct))
    for name in ("transaction_type_counts", "customers_per_state"):
        assert shown.pop(name) == [(r[0], r[1], None) for r in getattr(jobs, name)(spark, sf0001).collect()]
    for name in ("top_customers", "top_months"):
        assert shown.pop(name) == [(str(r[1]), r[2], None) for r in getattr(jobs, name)(spark, sf0001).collect()]
    best = jobs.top_branches_by_type(spark, sf0001).collect()
    assert shown.pop("top_branches_by_type") == [(str(r[1]), r[2], r[3]) for r in best]
    rate = jobs.self_employed_approval_rate(spark, sf0001).first()
    assert shown.pop("self_employed_approval_rate") == [
        ("Approved", rate.approved, rate.approved_pct),
        ("Rejected", rate.rejected, rate.rejected_pct),
    ]
    rate = jobs.married_male_rejection_rate(spark, sf0001).first()
    assert shown.pop("married_male_rejection_rate") == [
        ("Rejected", rate.rejected, rate.rejected_pct),
        ("Approved", rate.approved, rate.approved_pct),
    ]
    assert not shown


def test_charts_choose_among_tied_deliveries_as_their_reports_do(spark):
    rng, noon = random.Random(3), dt.datetime(2022, 1, 1, 12)
    fields = {f.name: None for f in schemas.TRANSACTION}
    rows = []
    for _ in range(800):
        own = {
            "transaction_id": rng.randint(1, 200), "cust_ssn": rng.choice([None, 1, 2, 3]), "branch_code": rng.choice([None, 7, 8]),
            "transaction_type": rng.choice([None, "Healthcare", "HEALTHCARE", "Fuel"]), "month": rng.choice([None, 1, 2, 12]),
            "transaction_value": rng.choice([None, Decimal("1.10"), Decimal("-3.00"), Decimal("20.05")]),
            "received_at": rng.choice([None, noon, noon + dt.timedelta(hours=1)]),
        }
        rows.append(tuple((fields | own).values()))
    deliveries = spark.createDataFrame(rows, schemas.TRANSACTION)
    totals = chart_totals(deliveries)
    for name, report, columns in (
        ("top_customers", reports.top_customers, ["cust_ssn", "transaction_value"]),
        ("top_months", reports.top_months, ["month", "transaction_value"]),
        ("top_branches_by_type", reports.top_branches, ["branch_code", "transaction_type", "transaction_value"]),
    ):
        alone = report(distinct_clean_transactions(deliveries, columns)).collect()
        assert report(totals.where(F.col("report") == name)).collect() == alone and len(alone) > 1
    types = reports.transaction_type_counts(distinct_clean_transactions(deliveries, ["transaction_type"])).collect()
    counted = totals.where("report = 'transaction_type_counts' and transaction_type is not null")
    assert {(r.transaction_type, r.transaction_count) for r in counted.collect()} == {tuple(r) for r in types}


def test_tokens_join_tables_and_hide_numbers(spark, scratch):
    txn = [(1, "4000", 111223333), (2, "4000", None), (3, "4001", 111223333), (4, "111223333", 4000)]
    fields = {f.name: None for f in schemas.TRANSACTION}
    rows = [tuple({**fields, "transaction_id": i, "credit_card_no": c, "cust_ssn": s}.values()) for i, c, s in txn]
    transactions = spark.createDataFrame(rows, schemas.TRANSACTION)
    customers = spark.createDataFrame([(111223333, "4000", "CA")], "ssn long, credit_card_no string, cust_state string")

    def run(secret: str, folder: str):
        got = extracts.analyst_extract(spark, transactions, customers, secret, f"{scratch}/{folder}")
        assert not {"credit_card_no", "cust_ssn"} & set(got.columns)
        people = spark.table(extracts.CUSTOMERS)
        assert people.columns == ["holder_token", "card_token", "cust_state"]
        return {r.transaction_id: (r.card_token, r.holder_token) for r in got.collect()}, people.first()

    tokens, person = run("made-up secret", "a")
    assert tokens[1][0] == tokens[2][0] == person.card_token != tokens[3][0]
    assert tokens[1][1] == tokens[3][1] == person.holder_token
    assert tokens[2][1] is None
    assert tokens[4][0] != tokens[1][1]  # the same digits as a card and as a person
    assert all(re.fullmatch("[a-p]{64}", t) for pair in tokens.values() for t in pair if t)
    assert run("made-up secret", "b")[0] == tokens
    assert not set(run("another", "c")[0].values()) & set(tokens.values())
    with pytest.raises(ValueError, match="secret"):
        run("", "d")


def test_secret_is_not_in_the_plan(spark, scratch):
    from ledgerline.functions.tokens import tokenizer

    masked = spark.range(3).select(tokenizer("made-up secret", "card")(F.col("id")))
    assert "made-up" not in masked._jdf.queryExecution().toString()


def _least_squares(points: list[tuple[float, float]], k: int) -> float:
    """The smallest sum of squared distances over all ways to split the points into ``k`` groups."""
    best = math.inf
    for groups in itertools.product(range(k), repeat=len(points)):
        total = 0.0
        for g in set(groups):
            mine = [p for p, of in zip(points, groups, strict=True) if of == g]
            centre = [sum(c) / len(mine) for c in zip(*mine, strict=True)]
            total += sum(math.dist(p, centre) ** 2 for p in mine)
        best = min(best, total)
    return best


def _scaled(values: list[float]) -> list[float]:
    mean = sum(values) / len(values)
    deviation = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    return [(v - mean) / deviation if deviation else 0.0 for v in values]


def test_segments_are_the_best_split(spark, scratch):
    spending = {"a": [1, 2], "b": [2, 2], "c": [500], "d": [450, -3], "e": [9] * 20, "f": [8] * 22, "g": [None], "h": [-5]}
    rows = [(card, None if v is None else Decimal(v)) for card, values in spending.items() for v in values]
    transactions = spark.createDataFrame(rows, "credit_card_no string, transaction_value decimal(18,2)")
    got = {r.credit_card_no: r for r in segments.card_segments(transactions, f"{scratch}/s", k=3).collect()}
    assert {c: (r.transaction_count, r.avg_spend) for c, r in got.items()} == {
        c: (len(v), sum(x for x in v if x and x > 0) / len(v)) for c, v in spending.items()
    }
    assert {r.segment for r in got.values()} == {1, 2, 3}
    cards = sorted(got)
    axes = [_scaled([math.log1p(got[c][i]) for c in cards]) for i in (1, 2)]
    points = list(zip(*axes, strict=True))
    total = 0.0
    for s in (1, 2, 3):
        mine = [p for p, c in zip(points, cards, strict=True) if got[c].segment == s]
        total += sum(math.dist(p, [sum(x) / len(mine) for x in zip(*mine, strict=True)]) ** 2 for p in mine)
    assert total <= 1.05 * _least_squares(points, 3)


def test_segments_of_few_or_no_cards(spark, scratch):
    one = spark.createDataFrame([("a", Decimal(3)), ("b", Decimal(3))], "credit_card_no string, transaction_value decimal(18,2)")
    assert len({r.segment for r in segments.card_segments(one, f"{scratch}/one").collect()}) == 1
    assert segments.card_segments(one.limit(0), f"{scratch}/none").collect() == []


def test_service_is_asked_until_an_answer_is_usable(spark, scratch):
    good = json.dumps([{"Application_ID": "LP1"}, {"Application_ID": "LP2"}])
    answers = {
        "late": [(503, "{}"), (200, '[{"Application_ID": "LP'), (200, good), (200, good)],
        "empty": [(200, "[]")],
        "broken": [(503, "{}"), (503, "{}")],
        "silent": [],
    }
    rows = [(page, n, status, body) for page, all_ in answers.items() for n, (status, body) in enumerate(all_, 1)]
    service = spark.createDataFrame(rows, "page_url string, n int, http_status int, body string")
    asked = []

    def ask(pages, attempt):
        asked.append(sorted(r.page_url for r in pages.collect()))
        found = service.filter(service.n == attempt).join(pages, "page_url", "left_semi")
        return found.selectExpr("page_url", "timestamp_seconds(n) AS fetched_at", "http_status", "body")

    urls = spark.createDataFrame([(p,) for p in [*answers, "late"]], "page_url string")
    got = loads.loan_service_refresh(spark, urls, ask, f"{scratch}/work", f"{scratch}/tables")
    assert {tuple(r) for r in got.collect()} == {
        ("late", 3, "loaded", 2), ("empty", 1, "loaded", 0), ("broken", 2, "failed", 0), ("silent", 0, "failed", 0),
    }
    assert asked == [["broken", "empty", "late", "silent"], ["broken", "late"], ["broken", "late"], []]
    assert sorted(r.application_id for r in spark.table("loans").collect()) == ["LP1", "LP2"]
