"""Current snapshots of branches and customers, merged from feeds of repeats and versions,
and the ZIP-change requests applied to them.

A merge is a union of the stored snapshot with the newly cleaned feed rows followed by one
latest-per-key pass. The stored row wins a tie, so a row replaces it only when its
``last_updated`` is strictly later, and an older version arriving later never wins. Merging a
feed in several batches therefore gives the same snapshot as one run over all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import columns as C
from ledgerline.operators.dedup import first_per_key
from ledgerline.plans import cleaning
from ledgerline.sources.catalog import publish_table


def merge_latest(stored: DataFrame | None, cleaned_rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Upsert cleaned rows into a stored snapshot by ``key``, keeping the latest ``last_updated``."""
    incoming = cleaned_rows.select(*columns).withColumn("_stored", F.lit(0))
    merged = incoming
    if stored is not None:
        merged = stored.select(*columns).withColumn("_stored", F.lit(1)).unionByName(incoming)
    ranked = merged.withColumn("_updated_at", C.iso_instant("last_updated"))
    order = [F.col("_updated_at").desc_nulls_last(), F.col("_stored").desc()]
    return first_per_key(ranked, [key], order, ["_updated_at", "_stored"]).select(*columns)


def branch_snapshot(raw_branches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge raw branch feed rows into the stored branch snapshot."""
    return merge_latest(stored, cleaning.clean_branches(raw_branches), "branch_code", schemas.BRANCH_COLUMNS)


def customer_snapshot(raw_customers: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge raw customer feed rows into the stored customer snapshot."""
    return merge_latest(stored, cleaning.clean_customers(raw_customers), "ssn", schemas.CUSTOMER_COLUMNS)


def branch_history(raw_branches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every version of each branch with the period in which it was current.

    A version is a branch code and the instant of its ``last_updated``. Versions of the ``stored`` history
    stay, and one that arrives late takes its place between them, so the order of merges doesn't matter.
    """
    cleaned = cleaning.clean_branches(raw_branches).select(*schemas.BRANCH_COLUMNS)
    merged = cleaned.withColumns({"valid_from": C.iso_instant("last_updated"), "_stored": F.lit(0)})
    if stored is not None:
        known = stored.select(*schemas.BRANCH_COLUMNS, "valid_from").withColumn("_stored", F.lit(1))
        merged = known.unionByName(merged)
    versions = first_per_key(merged, ["branch_code", "valid_from"], [F.col("_stored").desc()], ["_stored"])
    later = F.lead("valid_from").over(Window.partitionBy("branch_code").orderBy(F.asc_nulls_first("valid_from")))
    return (
        versions.select(*schemas.BRANCH_COLUMNS, "valid_from")
        .withColumn("valid_to", later)
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def publish_snapshot(spark: SparkSession, name: str, snapshot: DataFrame, root: str) -> DataFrame:
    """Write the snapshot as a new version of table ``name`` and return it read back."""
    return publish_table(spark, name, snapshot, root)


# --- ZIP change requests ----------------------------------------------------------------------


def _request_keys(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates().withColumns(
        {
            "_fn": F.lower(F.trim("first_name")),
            "_zip": C.valid_zip("new_zip"),
        }
    )


def _matches(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """(request, customer) pairs for valid requests: trimmed first names equal ignoring case and
    the SSN's last four digits equal to the typed suffix."""
    people = customers.select(
        "ssn",
        F.lower(F.trim("first_name")).alias("_fn"),
        C.ssn_suffix("ssn").alias("ssn_last4"),
    )
    valid = requests.filter(F.col("_zip").isNotNull()).select("request_id", "requested_at", "_fn", "ssn_last4", "_zip")
    return valid.join(people, ["_fn", "ssn_last4"], "inner")


def _winners(pairs: DataFrame) -> DataFrame:
    """Per customer, the matching request with the latest ``requested_at`` (ties: larger id)."""
    order = [F.col("requested_at").desc_nulls_last(), F.col("request_id").desc()]
    return first_per_key(pairs, ["ssn"], order, ["requested_at", "request_id"]).select("ssn", "request_id", "_zip")


def customer_zip_batch_update(customers: DataFrame, zip_requests: DataFrame) -> DataFrame:
    """Current customers with each one's winning requested ZIP applied; others unchanged."""
    requests = _request_keys(zip_requests)
    winners = _winners(_matches(requests, customers)).select("ssn", F.col("_zip").alias("_new_zip"))
    return (
        customers.join(winners, "ssn", "left")
        .withColumn("cust_zip", F.coalesce(F.col("_new_zip"), F.col("cust_zip")))
        .select(*schemas.CUSTOMER_COLUMNS)
    )


def zip_change_rejects(customers: DataFrame, zip_requests: DataFrame) -> DataFrame:
    """Requests that change no customer: ``bad_zip``, ``no_match`` or ``superseded``."""
    requests = _request_keys(zip_requests)
    pairs = _matches(requests, customers)
    matched = pairs.select("request_id").distinct().withColumn("_matched", F.lit(True))
    won = _winners(pairs).select("request_id").distinct().withColumn("_won", F.lit(True))
    flagged = requests.join(matched, "request_id", "left").join(won, "request_id", "left")
    reason = (
        F.when(F.col("_zip").isNull(), F.lit("bad_zip"))
        .when(F.col("_matched").isNull(), F.lit("no_match"))
        .otherwise(F.lit("superseded"))
    )
    return flagged.filter(F.col("_won").isNull()).select(
        "request_id", "first_name", "ssn_last4", "new_zip", "requested_at", reason.alias("reason")
    )
