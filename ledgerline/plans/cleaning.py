"""Cleaning rules of the four loads, and the current-version snapshots built on them.

The cleaning rules are narrow projections and never shuffle; the snapshots and the loan
page parser keep one row per key with a single shuffle on that key.

Columns a rule does not name pass through untouched, so extra fields in a feed survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import columns as C
from ledgerline.operators.dedup import distinct_transactions, first_per_key, latest_version
from ledgerline.sources.feeds import STRICT_JSON


def clean_branches(raw: DataFrame, pad_zip: bool = False) -> DataFrame:
    """Format the branch phone and turn the ZIP into text, ``'99999'`` when missing.

    ``pad_zip`` restores a leading zero lost by a four-digit ZIP. Works on any subset of the
    raw columns: only the columns present are cleaned.
    """
    cols = set(raw.columns)
    derived = {}
    if "branch_phone" in cols:
        derived["branch_phone"] = C.format_phone("branch_phone")
    if "branch_zip" in cols:
        zip_text = F.col("branch_zip").cast("string")
        if pad_zip:
            zip_text = F.when(F.length(zip_text) < 5, F.lpad(zip_text, 5, "0")).otherwise(zip_text)
        derived["branch_zip"] = F.coalesce(zip_text, F.lit("99999"))
    return raw.withColumns(derived)


def clean_customers(raw: DataFrame, area_code: str = "880", title_last_name: bool = False) -> DataFrame:
    """Normalise name case, merge street and apartment, format the phone, drop the address parts.

    Works on any subset of the raw columns: a cleaned column is derived only when its inputs
    are present.
    """
    cols = set(raw.columns)
    derived = {}
    if "first_name" in cols:
        derived["first_name"] = C.title_case("first_name")
    if "middle_name" in cols:
        derived["middle_name"] = C.lower_case("middle_name")
    if {"street_name", "apt_no"} <= cols:
        derived["full_street_address"] = C.full_address("street_name", "apt_no")
    if "cust_phone" in cols:
        derived["cust_phone"] = C.format_local_phone("cust_phone", area_code)
    if title_last_name and "last_name" in cols:
        derived["last_name"] = C.title_case("last_name")
    return raw.withColumns(derived).drop("street_name", "apt_no")


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Add the ``YYYYMMDD`` key and the calendar date, type amounts as money and date parts as int.

    Works on any subset of the raw columns: a part is derived only when its inputs are present,
    so callers can prune the scan to the columns they need.
    """
    cols = set(raw.columns)
    derived = {}
    if "transaction_value" in cols:
        derived["transaction_value"] = C.money("transaction_value")
    for part in ("year", "month", "day"):
        if part in cols:
            derived[part] = F.col(part).try_cast("int")
    if {"year", "month", "day"} <= cols:
        derived["timeid"] = C.date_key("year", "month", "day")
        derived["transaction_date"] = C.calendar_date("year", "month", "day")
    out = raw.withColumns(derived)
    ordered = [c for c in schemas.TRANSACTION_COLUMNS if c in out.columns]
    return out.select(*ordered, *[c for c in out.columns if c not in ordered])


# Raw customer columns each cleaned customer column is made from.
CUSTOMER_SOURCES = {
    "first_name": ("first_name",),
    "middle_name": ("middle_name",),
    "last_name": ("last_name",),
    "credit_card_no": ("credit_card_no",),
    "cust_city": ("cust_city",),
    "cust_state": ("cust_state",),
    "cust_country": ("cust_country",),
    "cust_zip": ("cust_zip",),
    "cust_phone": ("cust_phone",),
    "cust_email": ("cust_email",),
    "full_street_address": ("street_name", "apt_no"),
}


def _keep(feed: DataFrame, key: str, wanted: set[str]) -> DataFrame:
    keep = [c for c in feed.columns if c in wanted or c in (key, "last_updated")]
    return feed.select(*keep)


def current_branches(branch_feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One cleaned row per branch code: the latest version in the feed.

    With ``columns``, only those branch columns are read, and ties between versions updated at
    the same instant go to the smallest values of those columns.
    """
    if columns is not None:
        branch_feed = _keep(branch_feed, "branch_code", set(columns))
    current = clean_branches(latest_version(branch_feed, "branch_code"))
    return current.select(*[c for c in schemas.BRANCH_COLUMNS if c in current.columns])


def current_customers(customer_feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One cleaned row per SSN: the latest version in the feed.

    With ``columns`` (cleaned column names), only the raw columns they are made from are read,
    and ties between versions updated at the same instant go to the smallest of those values.
    """
    if columns is not None:
        wanted = {raw for c in columns for raw in CUSTOMER_SOURCES.get(c, (c,))}
        customer_feed = _keep(customer_feed, "ssn", wanted)
    current = clean_customers(latest_version(customer_feed, "ssn"))
    return current.select(*[c for c in schemas.CUSTOMER_COLUMNS if c in current.columns])


# --- loan pages -------------------------------------------------------------------------------

def _parsed_body() -> Column:
    """The objects of a body that is one JSON array, and nothing after it; else null.

    Spark's parser ignores what follows the first value. Inside a further array, that is an error or
    one more element.
    """
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    parsed = F.from_json(wrapped, "array<array<map<string,string>>>", STRICT_JSON)
    return F.when(F.size(parsed) == 1, parsed[0])


def page_applications() -> Column:
    """The application objects of a usable fetch; null for any other.

    A fetch is usable if its status is 200 and its body a JSON array whose every element is an object.
    """
    parsed = _parsed_body()
    return F.when((F.col("http_status") == 200) & F.forall(parsed, lambda x: x.isNotNull()), parsed)


def _field(obj: Column, name: str) -> Column:
    """A field of a parsed object, matching the name ignoring case; null when missing."""
    hits = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == name)
    return F.try_element_at(hits, F.lit(1))["value"]


def loan_page_quarantine(pages: DataFrame) -> DataFrame:
    """Fetched pages that cannot be loaded: ``'status'`` for a non-200 reply, else ``'malformed'``."""
    return pages.filter(page_applications().isNull()).select(
        "page_url",
        "fetched_at",
        "http_status",
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("status"))
        .otherwise(F.lit("malformed"))
        .alias("reason"),
    )


def loan_applications(pages: DataFrame) -> DataFrame:
    """One row per application object of each page's earliest usable fetch, values as sent."""
    usable = pages.withColumn("_apps", page_applications()).filter(F.col("_apps").isNotNull())
    first = first_per_key(usable, ["page_url"], [F.col("fetched_at").asc_nulls_last()], ["fetched_at"])
    apps = first.select(F.explode("_apps").alias("_obj"))
    out = []
    for _, name, dtype in schemas.LOAN_FIELDS:
        value = _field(F.col("_obj"), name.lower())
        if dtype.typeName() == "integer":
            number = value.try_cast("double")  # a whole number may be sent as 1.0
            value = F.when(number == F.floor(number), number.try_cast("int"))
        out.append(value.alias(name))
    return apps.select(*out)


def distinct_clean_transactions(raw_txn: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct transactions (earliest delivery per id), cleaned as the transaction load does.

    ``columns`` names the raw columns the caller needs besides ``transaction_id`` and
    ``received_at``; the scan and the de-duplication shuffle then carry only those, and ties
    between deliveries with the same arrival time go to the smallest values of those columns.
    """
    if columns is not None:
        wanted = set(columns)
        keep = [c for c in raw_txn.columns if c in wanted and c not in ("transaction_id", "received_at")]
        raw_txn = raw_txn.select("transaction_id", "received_at", *keep)
    return clean_transactions(distinct_transactions(raw_txn))
