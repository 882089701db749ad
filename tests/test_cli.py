"""The command-line runner writes a job's whole result."""

from __future__ import annotations

import json
import os

import pytest

from ledgerline.__main__ import available_jobs, main


def test_cli_writes_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    assert main(["totals_by_type_all", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["transaction_type", "transaction_count", "total_value"]
    assert written.count() > 0
    assert {"full_refresh", "stream_totals_by_type", "format_phone"} <= set(available_jobs())


def test_parameters_and_json_feeds(spark, scratch):
    # Feeds made up for the test, with upper-case keys.
    rows = [{"TRANSACTION_ID": i, "CREDIT_CARD_NO": "77", "TRANSACTION_TYPE": t, "TRANSACTION_VALUE": 1.5} for i, t in enumerate(["Gas", "gas", "Food"])]
    with open(os.path.join(scratch, "card_txn.json"), "w") as f:
        f.writelines(json.dumps(r) + "\n" for r in rows)
    out = os.path.join(scratch, "out")
    try:
        assert main(["totals_by_type", scratch, "--format", "json", "--set", "transaction_type=GAS", "--out", out]) == 0
    finally:
        spark.conf.unset("ledgerline.feed.format")
    assert [r.transaction_count for r in spark.read.parquet(out).collect()] == [2]
    with pytest.raises(ValueError, match="transaction_type"):
        main(["totals_by_type", scratch, "--set", "colour=red"])
