"""Snapshot merges, ZIP changes, publishing and CSV round trips on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import requests, snapshots
from ledgerline.plans.cleaning import current_customers
from ledgerline.sources import csv as csv_sink
from ledgerline.sources import feeds
from ledgerline.sources.catalog import TableSpec, check_name, publish_table, publish_tables

CUSTOMER_SCHEMA = (
    "ssn long, first_name string, middle_name string, last_name string, credit_card_no string, street_name string, "
    "apt_no string, cust_city string, cust_state string, cust_country string, cust_zip string, cust_phone long, "
    "cust_email string, last_updated string"
)


def _customer(ssn, first, zip_code, updated, card="4000000000000001"):
    """A made-up customer feed row for the tests."""
    return (ssn, first, None, "Doe", card, "1 Elm Way", None, "Town", "NY", "US", zip_code, 5550123, None, updated)


def test_merge_in_two_runs_equals_one_run(spark, sf001):
    feed = feeds.customer_feed(spark, sf001)
    first, rest = feed.randomSplit([0.4, 0.6], seed=3)
    once = snapshots.customer_snapshot(feed)
    stored = snapshots.customer_snapshot(first)
    twice = snapshots.customer_snapshot(rest, stored=stored)
    assert sorted(once.collect()) == sorted(twice.collect())
    # An older version arriving later never replaces a newer one.
    again = snapshots.customer_snapshot(first, stored=twice)
    assert sorted(again.collect()) == sorted(once.collect())


def test_newer_version_wins_and_ties_keep_stored(spark):
    old = spark.createDataFrame([_customer(1, "ann", "10001", "2020-01-01T00:00:00.000-04:00")], CUSTOMER_SCHEMA)
    new = spark.createDataFrame([_customer(1, "ann", "20002", "2020-01-01T05:00:00.000+00:00")], CUSTOMER_SCHEMA)
    stored = snapshots.customer_snapshot(old)
    # 05:00 UTC is 01:00 at -04:00, one hour after the stored version: it wins.
    assert snapshots.customer_snapshot(new, stored=stored).first().cust_zip == "20002"
    same_instant = spark.createDataFrame([_customer(1, "ann", "30003", "2020-01-01T04:00:00.000+00:00")], CUSTOMER_SCHEMA)
    assert snapshots.customer_snapshot(same_instant, stored=stored).first().cust_zip == "10001"


def test_zip_update_changes_only_matches(spark, scratch):
    rows = [
        _customer(900000012, "mary", "10001", "2020-01-01T00:00:00.000-04:00"),
        _customer(800000012, "MARY", "10002", "2020-01-01T00:00:00.000-04:00"),
        _customer(700000099, "mary", "10003", "2020-01-01T00:00:00.000-04:00"),
        _customer(600000012, None, "10004", "2020-01-01T00:00:00.000-04:00"),
    ]
    customers = current_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA))
    updated = requests.apply_zip_update(customers, "Mary", "0012", " 7001 ")
    zips = {r.ssn: r.cust_zip for r in updated.collect()}
    assert zips == {900000012: "07001", 800000012: "07001", 700000099: "10003", 600000012: "10004"}
    saved = publish_table(spark, "zip_test_customers", updated, os.path.join(scratch, "tables"))
    assert {r.ssn for r in requests.customer_account_lookup(saved, "mary", "0012").collect()} == {900000012, 800000012}
    assert spark.table("zip_test_customers").filter(F.col("cust_zip") == "07001").count() == 2
    with pytest.raises(ValueError):
        requests.apply_zip_update(customers, "Mary", "0012", "N/A")
    # Parameters are values: a quote or OR in them matches nothing.
    assert requests.customer_account_lookup(customers, "x' OR '1'='1", "0012").count() == 0
    assert requests.customers_by_ssn_suffix(customers, "12").count() == 0


def test_failed_publish_keeps_previous_snapshot(spark, scratch):
    root = os.path.join(scratch, "tables")
    good = spark.range(3).withColumnRenamed("id", "x")
    publish_tables(spark, {"pub_a": TableSpec(good), "pub_b": TableSpec(good)}, root)
    failing = spark.range(5).select(F.when(F.col("id") < 10, F.raise_error(F.lit("boom"))).cast("long").alias("x"))
    with pytest.raises(Exception):
        publish_tables(spark, {"pub_a": TableSpec(spark.range(7).withColumnRenamed("id", "x")), "pub_b": TableSpec(failing)}, root)
    assert spark.table("pub_a").count() == 3
    assert spark.table("pub_b").count() == 3


def test_dotted_names_are_rejected():
    with pytest.raises(ValueError):
        check_name("a.b")
    assert check_name("branches") == "branches"


def test_zip_batch_update_laws(spark):
    people = [
        _customer(100000125, "Ann", "10001", "2020-01-01T00:00:00.000-04:00"),
        _customer(200000125, "Bob", "20002", "2020-01-01T00:00:00.000-04:00"),
        _customer(300000777, "Cy", "30003", "2020-01-01T00:00:00.000-04:00"),
    ]
    customers = current_customers(spark.createDataFrame(people, CUSTOMER_SCHEMA))
    t = dt.datetime(2023, 1, 1)
    # Made-up form submissions: a double submit, a later request, bad ZIPs and a stranger.
    reqs = spark.createDataFrame(
        [
            (1, "ann ", "0125", "11111", t),
            (1, "ann ", "0125", "11111", t),
            (2, "ANN", "0125", " 2222", t + dt.timedelta(days=1)),
            (3, "bob", "0125", "12345-6789", t),
            (4, "zed", "0125", "33333", t),
            (5, "cy", "777", "44444", t),
        ],
        "request_id long, first_name string, ssn_last4 string, new_zip string, requested_at timestamp",
    )
    out = {r.ssn: r.cust_zip for r in snapshots.customer_zip_batch_update(customers, reqs).collect()}
    assert out == {100000125: "02222", 200000125: "20002", 300000777: "30003"}
    rejects = {r.request_id: r.reason for r in snapshots.zip_change_rejects(customers, reqs).collect()}
    assert rejects == {1: "superseded", 3: "bad_zip", 4: "no_match", 5: "no_match"}


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up values with separators, quotes, line breaks, edge spaces, nulls and empty strings.
    rows = [
        (1, "a,b", ' "quoted" ', "line\nbreak"),
        (2, "", None, "  both  "),
        (3, None, "", "plain"),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    path = os.path.join(scratch, "csv")
    csv_sink.export_csv(df, path)
    assert csv_sink.round_trip_matches(spark, df, path)
    back = {r.id: (r.a, r.b, r.c) for r in csv_sink.read_csv_text(spark, path, df.columns).collect()}
    assert back == {"1": ("a,b", ' "quoted" ', "line\nbreak"), "2": ("", None, "  both  "), "3": (None, "", "plain")}
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "id,a,b,c"


def test_publishing_ignores_temporary_views_of_the_same_name(spark, sf0001):
    from ledgerline import jobs
    from ledgerline.sources.catalog import register_views

    register_views({"branches": spark.range(1), "transactions": spark.range(1)})
    try:
        loaded = jobs.branch_load(spark, sf0001)
        assert loaded.count() == feeds.branch_feed(spark, sf0001).count()
        again = jobs.branch_load(spark, sf0001)
        assert "branch_phone" in again.columns
    finally:
        spark.catalog.dropTempView("branches")
        spark.catalog.dropTempView("transactions")


def test_republished_partitioned_table_shows_only_the_new_version(spark, scratch):
    root = os.path.join(scratch, "tables")
    old = spark.createDataFrame([(1, 2020, 1), (2, 2020, 2), (3, 2021, 5)], "id long, year int, month int")
    new = spark.createDataFrame([(7, 2020, 1), (8, 2022, 3)], "id long, year int, month int")
    publish_tables(spark, {"part_test": TableSpec(old, ("year", "month"))}, root)
    publish_tables(spark, {"part_test": TableSpec(new, ("year", "month"))}, root)
    assert sorted(r.id for r in spark.table("part_test").collect()) == [7, 8]
    # The first version's files are untouched.
    first = sorted(os.listdir(os.path.join(root, "part_test")))[0]
    assert spark.read.parquet(os.path.join(root, "part_test", first)).count() == 3
