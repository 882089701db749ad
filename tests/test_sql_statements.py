"""Every query with a SQL statement of its result matches that SQL on the sf0.01 tables."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerline import jobs
from ledgerline.plans import building_blocks
from ledgerline.streaming import jobs as stream_jobs
from tests.compare import SQL_DIR, same_multiset, spark_rows, sql_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))

# Queries whose row order is part of the result.
ORDERED = {
    "transaction_type_counts",
    "customers_per_state",
    "loan_attribute_counts",
    "transactions_between_dates",
    "transactions_by_zip",
    "loan_tail",
    "transaction_preview",
    "top_customers",
    "top_months",
    "top_months_by_year",
    "top_branches_by_type",
    "top_branches_all_types",
    "sort_descending",
    "sort_mixed",
}


def check(spark, data_dir, name):
    job = getattr(jobs, name, None) or getattr(stream_jobs, name, None) or getattr(building_blocks, name)
    df = job(spark, data_dir)
    cols, got = spark_rows(df)
    want_cols, want = sql_rows(data_dir, (SQL_DIR / f"{name}.sql").read_text())
    assert cols == want_cols
    assert len(got) == len(want)
    if name in ORDERED:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert same_multiset(got, want), (list(missing.items())[:3], list(extra.items())[:3])


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
