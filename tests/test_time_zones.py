"""Results do not depend on the session time zone: instants are compared as instants."""

from __future__ import annotations

from ledgerline import jobs
from ledgerline.plans.cleaning import distinct_clean_transactions
from ledgerline.sources import feeds
from ledgerline.streaming.incremental import late_flag


def _run_in_zone(spark, zone, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lateness_dates_and_versions_ignore_the_zone(spark, odd_dir):
    def compute():
        txn = distinct_clean_transactions(feeds.card_txn(spark, odd_dir))
        late = sorted(r.transaction_id for r in txn.filter(late_flag(days=4)).select("transaction_id").collect())
        dates = sorted((r.transaction_id, r.transaction_date) for r in txn.select("transaction_id", "transaction_date").collect())
        current = sorted(tuple(r) for r in jobs._customers(spark, odd_dir).collect())
        return late, dates, current

    utc = _run_in_zone(spark, "UTC", compute)
    pacific = _run_in_zone(spark, "America/Los_Angeles", compute)
    tokyo = _run_in_zone(spark, "Asia/Tokyo", compute)
    assert utc == pacific == tokyo
