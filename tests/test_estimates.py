"""Estimates checked against exact brute-force answers within their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.cleaning import distinct_clean_transactions
from ledgerline.plans.estimates import approx_top_spenders
from ledgerline.sources import feeds


def _within(est: int, exact: int) -> bool:
    if exact < 100:
        return abs(est - exact) <= 5
    return abs(est - exact) <= 0.05 * exact


def test_distinct_cards_by_branch(spark, sf001):
    got = {r.branch_code: r.cards for r in jobs.approx_distinct_cards_by_branch(spark, sf001).collect()}
    raw = feeds.card_txn(spark, sf001).filter(F.col("branch_code").isNotNull())
    exact = {r.branch_code: r.c for r in raw.groupBy("branch_code").agg(F.count_distinct("credit_card_no").alias("c")).collect()}
    assert set(got) == set(exact)
    ok = sum(_within(got[k], exact[k]) for k in exact)
    assert ok >= 0.95 * len(exact)
    assert all(_within(got[k], exact[k]) for k in exact if exact[k] < 100)


def test_distinct_cards_by_month(spark, sf001):
    got = {(r.year, r.month): r.active_cards for r in jobs.approx_distinct_cards_by_month(spark, sf001).collect()}
    raw = feeds.card_txn(spark, sf001).filter(F.col("month").isNotNull())
    exact = {
        (r.year, r.month): r.c
        for r in raw.groupBy("year", "month").agg(F.count_distinct("credit_card_no").alias("c")).collect()
    }
    assert set(got) == set(exact)
    assert sum(_within(got[k], exact[k]) for k in exact) >= 0.95 * len(exact)


def test_value_quantiles_rank_error(spark, sf001):
    got = {r.transaction_type: r for r in jobs.approx_value_quantiles_by_type(spark, sf001).collect()}
    txn = distinct_clean_transactions(feeds.card_txn(spark, sf001))
    values = defaultdict(list)
    for r in txn.filter(F.col("transaction_type").isNotNull() & F.col("transaction_value").isNotNull()).select(
        "transaction_type", "transaction_value"
    ).collect():
        t = r.transaction_type
        values[t[:1].upper() + t[1:].lower()].append(float(r.transaction_value))
    assert set(got) == set(values)
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[t].n == n
        slack = max(1, 0.01 * n)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = getattr(got[t], name)
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - slack <= target <= hi + slack


def test_top_spenders_bounds(spark, sf001):
    txn = distinct_clean_transactions(feeds.card_txn(spark, sf001))
    spend = {
        r.credit_card_no: float(r.s)
        for r in txn.filter(F.col("transaction_value") > 0).groupBy("credit_card_no").agg(F.sum("transaction_value").alias("s")).collect()
    }
    total = sum(spend.values())
    got = {r.credit_card_no: r.est_spend for r in approx_top_spenders(txn).collect()}
    for card, s in spend.items():
        if s >= 0.001 * total:
            assert card in got
    for card, est in got.items():
        assert spend[card] >= 0.0008 * total
        assert spend[card] - 0.0002 * total - 1e-6 <= est <= spend[card] + 1e-6


def test_top_spenders_with_more_cards_than_counters(spark):
    # Made-up spend: one dominant card and many small ones, more cards than the sketch keeps.
    rows = [("hot", 5_000_000.0)] + [(f"c{i}", float(1 + i % 50)) for i in range(12000)]
    df = spark.createDataFrame(rows, "credit_card_no string, transaction_value double").withColumn(
        "transaction_value", F.col("transaction_value").cast("decimal(18,2)")
    ).repartition(4)
    got = {r.credit_card_no: r.est_spend for r in approx_top_spenders(df).collect()}
    total = sum(v for _, v in rows)
    assert set(got) == {"hot"}
    assert 5_000_000.0 - 0.0002 * total <= got["hot"] <= 5_000_000.0


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, folder):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), folder)
    feed = feeds.customer_feed(spark, path)
    rows = feed.select("ssn", "credit_card_no").filter(F.col("ssn").isNotNull()).collect()
    by_card = defaultdict(set)
    pairs = []
    for r in rows:
        pairs.append((r.ssn, r.ssn))
        if r.credit_card_no is not None:
            by_card[r.credit_card_no].add(r.ssn)
    for holders in by_card.values():
        h = sorted(holders)
        pairs += [(h[0], x) for x in h[1:]]
    comp = _components(pairs)
    sizes = defaultdict(int)
    for root in comp.values():
        sizes[root] += 1
    got = {r.ssn: (r.group_id, r.group_size) for r in jobs.shared_identity_groups(spark, path).collect()}
    assert got == {s: (root, sizes[root]) for s, root in comp.items()}


def test_identity_groups_follow_long_chains(spark):
    from ledgerline.plans.identity import shared_identity_groups

    # Made-up records: a chain of 40 people, each sharing a card with the next, plus one loner.
    rows = [(1000 + i, f"card{i}") for i in range(40)] + [(1000 + i + 1, f"card{i}") for i in range(40)]
    rows.append((5000, "lonely"))
    df = spark.createDataFrame(rows, "ssn long, credit_card_no string")
    got = {r.ssn: (r.group_id, r.group_size) for r in shared_identity_groups(df).collect()}
    assert got[5000] == (5000, 1)
    assert all(got[1000 + i] == (1000, 41) for i in range(41))


def test_loan_model_beats_majority(spark):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), "sf0.1")
    out = jobs.loan_approval_model(spark, path).collect()
    assert len(out) >= 500
    assert all(0.0 <= r.p_approved <= 1.0 for r in out)
    assert all(r.predicted == ("Y" if r.p_approved >= 0.5 else "N") for r in out)
    assert all(r.application_id[-1] in "01" for r in out)
    accuracy = sum(r.predicted == r.actual for r in out) / len(out)
    loans = jobs._loans(spark, path)
    train = loans.filter(F.col("application_status").isin("Y", "N")).filter(
        ~F.substring("application_id", -1, 1).isin("0", "1")
    )
    majority = train.groupBy("application_status").count().orderBy(F.desc("count")).first()["application_status"]
    baseline = sum(r.actual == majority for r in out) / len(out)
    assert accuracy >= 0.75
    assert accuracy > baseline
