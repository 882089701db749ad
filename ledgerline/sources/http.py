"""Fetch JSON pages from an HTTP service on the executors.

The URLs are a DataFrame, so pages are fetched in parallel, one task per partition of URLs,
and each reply is kept whole with its status and fetch time. Save the fetched pages once
(``write.parquet``) before parsing them: a retried task or a second action would fetch again.
Parsing and quarantine of the saved pages is ``ledgerline.plans.cleaning``.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's task code by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = "page_url string, fetched_at timestamp, http_status int, body string"


def _fetch(url: str, timeout: float) -> tuple[int | None, str]:
    """Status and body of one GET; a failed connection has no status and the error as body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            status = getattr(reply, "status", None) or 200
            return int(status), reply.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError) as err:
        return None, f"fetch failed: {err}"


def _fetcher(timeout: float):
    def fetch_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url in pdf["page_url"]:
                when = dt.datetime.now(dt.timezone.utc)
                status, body = _fetch(url, timeout)
                out.append((url, when, status, body))
            frame = pd.DataFrame(out, columns=["page_url", "fetched_at", "http_status", "body"])
            yield frame.astype({"http_status": "Int32"})

    return fetch_pages


def fetch_pages(urls: DataFrame, timeout: float = 30.0, parallel: int = 16) -> DataFrame:
    """GET every ``page_url`` of ``urls``, dealt out to ``parallel`` tasks; one row per fetch in the loan-page layout."""
    return urls.select("page_url").repartition(parallel).mapInPandas(_fetcher(timeout), PAGE_SCHEMA)
