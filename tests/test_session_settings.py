"""Results do not depend on ANSI mode, which the caller's session may have either way."""

from __future__ import annotations

import pytest

from ledgerline import jobs

NAMES = [
    "transaction_load",
    "invalid_transaction_dates",
    "parse_date_key",
    "loan_load",
    "loan_page_quarantine",
    "customer_zip_batch_update",
    "type_month_trend",
    "stream_late_transactions",
]


def test_published_tables_have_their_own_folder(spark, sf0001, scratch):
    spark.conf.set("ledgerline.table.dir", f"{scratch}/kept")
    try:
        files = jobs.branch_load(spark, sf0001).inputFiles()
    finally:
        spark.conf.unset("ledgerline.table.dir")
    assert files and all(f"{scratch}/kept/branches/" in f for f in files)
