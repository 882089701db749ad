"""Fetching loan pages on executors, offline: file URLs stand in for the loan service."""

from __future__ import annotations

import json
import os

from ledgerline.plans.cleaning import loan_applications, loan_page_quarantine
from ledgerline.sources.http import fetch_pages


def test_fetch_then_parse(spark, scratch):
    # Made-up application objects written as the service's page bodies.
    pages = {
        "page1.json": json.dumps([{"Application_ID": "LP1", "Gender": "Male", "Credit_History": 1}]),
        "page2.json": "[]",
        "page3.json": '[{"Application_ID": "LP3", "Gen',
    }
    urls = []
    for name, body in pages.items():
        path = os.path.join(scratch, name)
        with open(path, "w") as fh:
            fh.write(body)
        urls.append((f"file://{path}",))
    urls.append((f"file://{os.path.join(scratch, 'missing.json')}",))
    fetched = fetch_pages(spark.createDataFrame(urls, "page_url string").repartition(2))
    saved = os.path.join(scratch, "fetched")
    fetched.write.parquet(saved)
    stored = spark.read.parquet(saved)
    rows = {os.path.basename(r.page_url): r for r in stored.collect()}
    assert rows["page1.json"].http_status == 200 and rows["page2.json"].body == "[]"
    assert rows["missing.json"].http_status != 200
    apps = loan_applications(stored).collect()
    assert [(a.application_id, a.gender, a.credit_history) for a in apps] == [("LP1", "Male", 1)]
    reasons = {os.path.basename(r.page_url): r.reason for r in loan_page_quarantine(stored).collect()}
    assert reasons == {"page3.json": "malformed", "missing.json": "status"}
