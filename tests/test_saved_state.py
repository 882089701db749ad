"""Saved tables and streams carry on from where the last run left them."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.quantiles import order_statistics
from ledgerline.plans import cleaning
from ledgerline.sources import catalog, feeds
from ledgerline.streaming import jobs as stream_jobs


@pytest.fixture()
def table(spark):
    name = f"saved_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def customer_feed(spark, folder, rows):
    raw = [(ssn, name, f"{ssn}", z, "2022-01-01T00:00:00.000-05:00") for ssn, name, z in rows]
    feed = spark.createDataFrame(raw, "ssn long, first_name string, credit_card_no string, cust_zip string, last_updated string")
    missing = [f for f in feeds.FEED_SCHEMAS["customer_feed"].fields if f.name not in feed.columns]
    feed.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}).write.parquet(f"{folder}/customer_feed.parquet")
    return folder


def test_zip_updates_and_later_feeds_build_on_the_stored_table(spark, scratch, table):
    first = customer_feed(spark, f"{scratch}/1", [(1110001, "Ann", "11111"), (1110002, "Bob", "22222")])
    jobs.customer_snapshot(spark, first, stored=table)
    jobs.customer_zip_update(spark, first, "ann", "0001", "70001", stored=table)
    jobs.customer_zip_update(spark, first, "bob", "0002", "70002", stored=table)
    second = customer_feed(spark, f"{scratch}/2", [(1110003, "Cid", "33333")])
    jobs.customer_snapshot(spark, second, stored=table)
    assert {r.first_name: r.cust_zip for r in spark.table(table).collect()} == {"Ann": "70001", "Bob": "70002", "Cid": "33333"}


def test_a_stream_reads_part_files_and_resumes(spark, sf0001, scratch):
    raw = feeds.card_txn(spark, sf0001).limit(400).cache()
    target = f"{scratch}/in/card_txn.parquet"
    raw.filter("transaction_id % 2 = 0").repartition(3).write.parquet(target)
    state = f"{scratch}/state"
    half = stream_jobs.stream_dedup_transactions(spark, f"{scratch}/in", state).count()
    assert half == raw.filter("transaction_id % 2 = 0").select("transaction_id").distinct().count()
    raw.filter("transaction_id % 2 = 1").repartition(2).write.mode("append").parquet(target)
    assert stream_jobs.stream_dedup_transactions(spark, f"{scratch}/in", state).count() == raw.select("transaction_id").distinct().count()
    batches = [d for d in os.listdir(f"{state}/first_arrivals") if d.startswith("batch_id=")]
    assert len(batches) == 2


def test_all_tables_are_published_or_none(spark, scratch, table, monkeypatch):
    other = f"{table}_b"
    old, new = spark.range(1), spark.range(2).withColumn("more", F.lit(1))
    catalog.publish_tables(spark, {table: catalog.TableSpec(old)}, scratch)
    point = catalog.point_table

    def failing(spark, name, *rest):
        if name == other:
            raise RuntimeError("made up for the test")
        point(spark, name, *rest)

    monkeypatch.setattr(catalog, "point_table", failing)
    with pytest.raises(RuntimeError):
        catalog.publish_tables(spark, {table: catalog.TableSpec(new), other: catalog.TableSpec(new)}, scratch)
    assert spark.table(table).count() == 1 and not spark.catalog.tableExists(other)
    monkeypatch.undo()
    catalog.publish_tables(spark, {table: catalog.TableSpec(new)}, scratch)
    assert spark.table(table).columns == ["id", "more"]


def test_loan_bodies_are_strict_json(spark):
    good = '[{"Application_ID":"A1","Credit_History":1.0,"Gender":"Male"}]'
    # Damaged bodies made up for the test.
    bad = [f"{good} more", f"{good}{good}", f"{good},{good}", good.replace('"', "'"), '[{"Application_ID":NaN}]', "{}", "[1]", "", None]
    pages = spark.createDataFrame([(f"p{i}", 200, b) for i, b in enumerate([good, *bad])], "page_url string, http_status int, body string")
    pages = pages.withColumn("fetched_at", F.timestamp_seconds(F.lit(1)))
    loans = cleaning.loan_applications(pages).collect()
    assert [(r.application_id, r.credit_history) for r in loans] == [("A1", 1)]
    assert {r.page_url for r in cleaning.loan_page_quarantine(pages).collect()} == {f"p{i}" for i in range(1, len(bad) + 1)}


def test_json_feeds_match_keys_ignoring_case_and_refuse_bad_lines(spark, scratch):
    schema = feeds.FEED_SCHEMAS["branch_feed"]
    with open(f"{scratch}/good.json", "w") as f:
        f.write('{"BRANCH_CODE":7,"Branch_Name":"X","BRANCH_ZIP":null,"other":{"a":1}}\n\n{"branch_code":8}\n')
    back = feeds.read_table(spark, f"{scratch}/good.json", schema, "json")
    assert back.schema == schema and {(r.branch_code, r.branch_name) for r in back.collect()} == {(7, "X"), (8, None)}
    for line in ('{"branch_code":"seven"}', "{broken", '{"unknown":1}', "[1]"):  # made up for the test
        with open(f"{scratch}/bad.json", "w") as f:
            f.write(line)
        with pytest.raises(Exception, match="not a record of the feed"):
            feeds.read_table(spark, f"{scratch}/bad.json", schema, "json").select("branch_name").collect()


def test_order_statistics_span_64_bits(spark):
    values = [-(1 << 63), -5, 0, 3, (1 << 63) - 1]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    found = order_statistics(df, {"x": F.col("x")}, {"x": [1, 2, 3, 4, 5]}, {"x": (values[0], values[-1])})
    assert [found["x", r] for r in range(1, 6)] == values


def test_times_with_any_iso_form_count(spark):
    rows = ["2020-01-02T03:04:05-04:00", "2020-01-02T07:04:05Z", "2020-01-02T03:04:05.000-04:00", "2020-01-02", "x", None]
    from ledgerline.functions.columns import iso_instant

    df = spark.createDataFrame([(r,) for r in rows], "t string").select(F.unix_seconds(iso_instant("t")).alias("s"))
    assert [r.s for r in df.collect()] == [1577948645] * 3 + [None] * 3
