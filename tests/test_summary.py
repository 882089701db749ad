"""Exact quartiles and moments of the numeric columns, against numpy on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerline.operators.quantiles import order_statistics
from ledgerline.plans.cleaning import distinct_clean_transactions
from ledgerline.plans.summary import NUMERIC_COLUMNS, describe_numeric
from ledgerline.sources import feeds


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_describe_matches_numpy(spark, folder):
    import os

    from tests.conftest import data_root

    txn = distinct_clean_transactions(feeds.card_txn(spark, os.path.join(data_root(), folder)))
    got = {r.column_name: r for r in describe_numeric(txn).collect()}
    pdf = txn.select(*[n for n, _ in NUMERIC_COLUMNS]).toPandas()
    for name, _ in NUMERIC_COLUMNS:
        vals = np.array([float(v) for v in pdf[name] if v is not None and not (isinstance(v, float) and math.isnan(v))])
        r = got[name]
        assert r["count"] == len(vals)
        q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
        assert _close(r.q1, q1) and _close(r.median, med) and _close(r.q3, q3), name
        assert _close(r.min, vals.min()) and _close(r.max, vals.max())
        assert math.isclose(r.mean, vals.mean(), rel_tol=1e-9)
        assert math.isclose(r.stddev, vals.std(ddof=1), rel_tol=1e-6)


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v long")
    got = order_statistics(df, {"v": df["v"]}, {"v": [1, 2, 3, 4]}, {"v": (1, 4)})
    assert got == {("v", 1): 1, ("v", 2): 2, ("v", 3): 3, ("v", 4): 4}


def test_order_statistics_with_repeats_and_wide_range(spark):
    # Made-up values: heavy repeats and a range far wider than one pass of buckets.
    vals = [7] * 500 + [10**12, -(10**9), 3, 3, 42] + list(range(1000, 1100))
    df = spark.createDataFrame([(v,) for v in vals], "v long").repartition(3)
    ranks = [1, 2, 250, 500, 501, 600, len(vals)]
    got = order_statistics(df, {"v": df["v"]}, {"v": ranks}, {"v": (min(vals), max(vals))}, buckets=16)
    s = sorted(vals)
    assert got == {("v", r): s[r - 1] for r in ranks}


def test_describe_any_decimal_and_integer_columns(spark):
    from decimal import Decimal

    # Made-up measurements with three decimals and a plain count.
    rows = [(Decimal("1.001"), 1), (Decimal("2.002"), 2), (Decimal("3.003"), 3), (Decimal("4.004"), None)]
    df = spark.createDataFrame(rows, "weight decimal(10,3), n int")
    got = {r.column_name: r for r in describe_numeric(df).collect()}
    assert _close(got["weight"].q1, 1.75175) and _close(got["weight"].median, 2.5025) and _close(got["weight"].max, 4.004)
    assert got["n"]["count"] == 3 and _close(got["n"].median, 2.0)
    with pytest.raises(TypeError):
        describe_numeric(spark.createDataFrame([(1.5,)], "x double"), ["x"])
