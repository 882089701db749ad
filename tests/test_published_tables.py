"""Requests and reports give the same answers from published tables as from the feeds."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import publishing
from ledgerline.sources import feeds
from tests.compare import rows_of, same_multiset

NAMES = (
    "customer_account_lookup", "monthly_bill", "transactions_between_dates", "transactions_by_zip", "totals_by_type",
    "totals_by_branch_state", "customers_per_state", "top_customers", "top_months", "top_branches_by_type",
    "self_employed_approval_rate", "loan_tail", "zip_month_totals",
)


@pytest.fixture()
def published(spark, sf0001, tmp_path):
    raw = [read(spark, sf0001) for read in (feeds.branch_feed, feeds.customer_feed, feeds.card_txn, feeds.loan_page)]
    publishing.warehouse_publish(spark, "published_for_test", *raw, str(tmp_path))
    yield "published_for_test"
    spark.conf.unset("ledgerline.published.database")
    spark.sql("DROP DATABASE published_for_test CASCADE")


def test_same_answers_without_the_feeds(spark, sf0001, published):
    expected = {name: rows_of(getattr(jobs, name)(spark, sf0001).collect()) for name in NAMES}
    spark.conf.set("ledgerline.published.database", published)
    for name in NAMES:
        assert same_multiset(rows_of(getattr(jobs, name)(spark, "/no/such/folder").collect()), expected[name]), name
