"""Partitions replaced one by one, and transactions added to a stored table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from ledgerline import __main__ as command_line
from ledgerline import jobs
from ledgerline.plans.cleaning import distinct_clean_transactions
from ledgerline.plans.refresh import add_transactions
from ledgerline.sources import feeds
from ledgerline.sources.versions import folders, publish_partitions, versions


def name():
    return f"kept_{uuid.uuid4().hex[:8]}"


def test_only_changed_partitions_are_written_and_old_versions_go(spark, scratch):
    table, schema = name(), "id long, year int, month int"

    def publish(*rows):
        publish_partitions(spark, table, spark.createDataFrame(rows, schema), ["year", "month"], scratch, keep=2)
        return folders(spark.table(table), 2)

    first = publish((1, 2021, 1), (2, 2021, 2), (3, 2021, None), (4, None, None))
    second = publish((20, 2021, 2), (21, 2021, 2))
    assert {k for k in first if first[k] != second[k]} == {"year=2021/month=2"}
    assert sorted(r.id for r in spark.table(table).collect()) == [1, 3, 4, 20, 21]
    kept = versions(spark, table)
    assert [sorted(r.id for r in spark.table(v).collect()) for v in kept] == [[1, 2, 3, 4], [1, 3, 4, 20, 21]]
    third = publish((30, 2022, None), (31, 2021, None))
    assert len(versions(spark, table)) == 2
    gone, shared = first["year=2021/month=2"], third["year=2021/month=1"]
    assert not os.path.exists(gone.removeprefix("file:")) and os.path.exists(shared.removeprefix("file:"))
    assert sorted(r.id for r in spark.table(table).where("month is null").collect()) == [4, 30, 31]


def test_the_same_delivery_again_changes_nothing(spark, sf0001, scratch):
    table, raw = name(), feeds.card_txn(spark, sf0001).where("transaction_id % 7 = 0")
    early = F.col("received_at") < "2022-11-01"
    add_transactions(spark, table, distinct_clean_transactions(raw.where(early)), scratch)
    first = folders(spark.table(table), 2)
    late = distinct_clean_transactions(raw.where(~early))
    report = add_transactions(spark, table, late, scratch).collect()
    ids = raw.select("transaction_id").distinct().count()
    assert sum(r.rows_after for r in report) == spark.table(table).count() == ids
    assert all(r.rewritten == (r.rows_after > r.rows_before) for r in report)
    second = folders(spark.table(table), 2)
    changed = {k for k in second if first.get(k) != second[k]}
    assert 0 < len(changed) == sum(r.rewritten for r in report) < len(report)
    assert not any(r.rewritten for r in add_transactions(spark, table, late, scratch).collect())
    assert folders(spark.table(table), 2) == second


def test_runs_without_a_stored_table_replace_none(spark, sf0001, scratch):
    table = "customer_snapshot"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    assert command_line.STORED["customer_snapshot"] == command_line.STORED["customer_zip_update"] == table
    jobs.customer_snapshot(spark, sf0001, stored=table)
    stored = spark.table(table).count()
    jobs.customer_snapshot(spark, sf0001)
    jobs.customer_zip_update(spark, sf0001)
    assert spark.table(table).count() == stored
    spark.sql(f"DROP TABLE {table}")
