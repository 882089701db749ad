"""Physical plans have the shape that keeps the jobs cheap at scale."""

from __future__ import annotations

from ledgerline import jobs


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_dedup_limits_before_the_shuffle(spark, sf001):
    text = _formatted(jobs.totals_by_type_all(spark, sf001))
    assert "WindowGroupLimit" in text
    assert "Partial" in text
    # Only the columns the report reads are scanned.
    read = [line for line in text.splitlines() if "ReadSchema" in line and "transaction_id" in line][0]
    assert "credit_card_no" not in read and "cust_ssn" not in read


def test_top_k_is_bounded(spark, sf001):
    for name in ("top_customers", "top_months", "top_branches_by_type", "loan_tail"):
        assert "TakeOrderedAndProject" in _formatted(getattr(jobs, name)(spark, sf001)), name


def test_branch_totals_aggregate_before_the_join(spark, sf001):
    text = _formatted(jobs.totals_by_branch_state_all(spark, sf001))
    tree = text.split("\n\n")[0]
    join_at = tree.index("Join")
    assert "HashAggregate" in tree[join_at:]


def test_no_python_in_relational_jobs(spark, sf001):
    for name in ("monthly_statements", "daily_totals", "customer_state_spend", "loan_rates_by_attribute", "orphan_transactions"):
        text = _formatted(getattr(jobs, name)(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text, name
