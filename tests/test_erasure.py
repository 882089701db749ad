"""People erased from the published tables, their earlier versions and their CSV copies."""

from __future__ import annotations

import glob
import logging

from pyspark.sql import functions as F

from ledgerline.plans import loads
from ledgerline.plans.erasure import erase_people, without_names
from ledgerline.sources import feeds


def test_transactions_lose_the_names_of_erased_people_only(spark):
    customers = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, "c"), (1, "a"), (3, None)], "ssn long, credit_card_no string")
    rows = [(0, 1, "a"), (1, 1, "c"), (2, 2, "a"), (3, None, "a"), (4, None, "b"), (5, None, "c"), (6, None, None), (7, 9, "x"), (8, 1, None), (8, 1, None)]
    txn = spark.createDataFrame(rows, "transaction_id long, cust_ssn long, credit_card_no string")
    people = spark.createDataFrame([(1,), (1,), (7,)], "ssn long")
    found = sorted((tuple(r) for r in without_names(txn, customers, people).collect()), key=str)
    gone = {0, 1, 3, 8}
    assert found == sorted(((i, None, None) if i in gone else (i, ssn, card) for i, ssn, card in rows), key=str)


def test_erased_people_leave_no_files(spark, sf0001, scratch, caplog):
    customers, txn = feeds.customer_feed(spark, sf0001), feeds.card_txn(spark, sf0001)
    people = customers.where("ssn % 3 = 0").select("ssn")
    root, copies = f"{scratch}/tables", {n: f"{scratch}/csv/{n}" for n in ("customers", "transactions")}
    loads.customer_load(spark, customers, root)
    loads.customer_load(spark, customers, root, copies["customers"])
    loads.transaction_load(spark, txn, root, copies["transactions"])
    totals = ["transaction_date", "transaction_type", "branch_code"]

    def by_day():
        counted = spark.table("transactions").groupBy(*totals).agg(F.count("*"), F.sum("transaction_value"))
        return sorted((tuple(r) for r in counted.collect()), key=str)

    before = by_day()
    first = {r.table_name: r for r in erase_people(spark, people, root, copies, f"{scratch}/new").collect()}
    assert by_day() == before
    assert first["customers"].rows_after == customers.where("ssn % 3 != 0").count() < first["customers"].rows_before
    assert first["transactions"].rows_after == first["transactions"].rows_before == txn.count()
    assert first["transactions"].rows_changed >= txn.where("cust_ssn % 3 = 0").count() > 0
    assert spark.table("transactions").where("cust_ssn % 3 = 0").isEmpty()
    for name in copies:
        assert len(glob.glob(f"{root}/{name}/*")) == 1 and not glob.glob(copies[name])
        assert spark.read.option("header", True).csv(f"{scratch}/new/{name}").count() == first[name].rows_after

    assert glob.glob(f"{scratch}/new/transactions/*.csv.gz") and not glob.glob(f"{scratch}/new/transactions/*.csv")

    again = {r.table_name: r for r in erase_people(spark, people, root).collect()}
    for name, row in again.items():
        assert (row.rows_before, row.rows_after, row.rows_changed) == (first[name].rows_after, first[name].rows_after, 0)
        assert (row.ssns_left, row.cards_left) == (first[name].ssns_left, first[name].cards_left)
    assert not caplog.records


def test_files_of_others_stay_and_are_named(spark, sf0001, scratch, caplog):
    loads.customer_load(spark, feeds.customer_feed(spark, sf0001), scratch)
    loads.transaction_load(spark, feeds.card_txn(spark, sf0001), scratch)
    other = f"{scratch}/customers/v1-0123abcd"
    spark.range(1).write.parquet(other)
    with caplog.at_level(logging.WARNING):
        erase_people(spark, spark.createDataFrame([(1,)], "ssn long"), scratch)
    assert glob.glob(other) and other in caplog.text
