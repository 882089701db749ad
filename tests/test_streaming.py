"""Streaming laws: results equal the batch answers whatever the batching, across restarts and
replays, and a closed day never changes afterwards."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import cleaning, requests, rollups
from ledgerline.sources import feeds
from ledgerline.streaming.incremental import TransactionStreamProcessor, late_flag
from ledgerline.streaming.jobs import busy_windows, card_month_rollup, state_totals_rollup, type_totals_rollup
from ledgerline.streaming.sources import transaction_file_stream
from tests.compare import rows_of, same_multiset


def _chunks(spark, data_dir, out, n):
    """Write card_txn as n files in arrival order, each newer than the last."""
    raw = feeds.card_txn(spark, data_dir)
    ordered = raw.withColumn("_bucket", F.ntile(n).over(Window.orderBy("received_at", "transaction_id")))
    paths = []
    for i in range(1, n + 1):
        target = os.path.join(out, f"chunk{i:02d}")
        ordered.filter(F.col("_bucket") == i).drop("_bucket").coalesce(1).write.parquet(target)
        part = next(p for p in os.listdir(target) if p.endswith(".parquet"))
        path = os.path.join(out, f"txn-{i:02d}.parquet")
        shutil.copy(os.path.join(target, part), path)
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
        paths.append(path)
    return paths


def _same(df_a, df_b):
    assert same_multiset(rows_of(df_a.collect()), rows_of(df_b.collect()))


def test_batches_and_restart_give_batch_answers(spark, odd_dir, scratch):
    files = _chunks(spark, odd_dir, os.path.join(scratch, "all"), 6)
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    branches = cleaning.current_branches(feeds.branch_feed(spark, odd_dir))
    proc = TransactionStreamProcessor(
        os.path.join(scratch, "state"),
        rollups=[type_totals_rollup(), card_month_rollup(), state_totals_rollup(branches)],
        keep_cleaned=True,
        daily_lateness_days=4,
        compact_every=2,
    )
    checkpoint = os.path.join(scratch, "ckpt")
    for f in files[:3]:
        shutil.copy(f, source)
        os.utime(os.path.join(source, os.path.basename(f)), (os.path.getmtime(f),) * 2)
    proc.run_available(transaction_file_stream(spark, source, max_files_per_trigger=1), checkpoint)
    for f in files[3:]:
        shutil.copy(f, source)
        os.utime(os.path.join(source, os.path.basename(f)), (os.path.getmtime(f),) * 2)
    proc.run_available(transaction_file_stream(spark, source, max_files_per_trigger=1), checkpoint)
    assert len(set(r.batch_id for r in spark.read.parquet(proc.path("first_arrivals")).select("batch_id").distinct().collect())) == 6

    txn = cleaning.distinct_clean_transactions(feeds.card_txn(spark, odd_dir))
    loaded = proc.table(spark, "transactions")
    assert loaded.count() == loaded.select("transaction_id").distinct().count()
    _same(loaded.select(*txn.columns), txn)
    _same(proc.totals(spark, "type_totals"), rollups.totals_by_type_all(txn))
    _same(proc.totals(spark, "card_month"), rollups.monthly_statements(txn))
    _same(proc.totals(spark, "state_totals"), requests.totals_by_branch_state_all(txn, branches))

    on_time = txn.filter(~late_flag(days=4) & F.col("branch_code").isNotNull())
    daily = on_time.groupBy("transaction_date", "branch_code").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("transaction_value").cast("decimal(28,2)").alias("total_value")
    )
    _same(proc.totals(spark, "daily_branch"), daily)
    late = txn.filter(late_flag(days=4)).select("transaction_id", "transaction_date", "branch_code", "transaction_value", "received_at")
    _same(proc.table(spark, "late"), late)
    # Every distinct transaction with a branch code is either counted on time or listed late.
    counted = proc.totals(spark, "daily_branch").agg(F.sum("transaction_count")).first()[0]
    late_with_branch = proc.table(spark, "late").filter(F.col("branch_code").isNotNull()).count()
    assert counted + late_with_branch == txn.filter(F.col("branch_code").isNotNull()).count()
    # A day recorded as closed equals its final total: it never changed after closing.
    closed = proc.table(spark, "closed_days")
    assert closed.count() == closed.select("transaction_date", "branch_code").distinct().count()
    final = proc.totals(spark, "daily_branch")
    _same(closed, final.join(closed.select("transaction_date", "branch_code"), ["transaction_date", "branch_code"], "left_semi"))


def test_replayed_batch_changes_nothing(spark, sf0001, scratch):
    raw = feeds.card_txn(spark, sf0001)
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    proc = TransactionStreamProcessor(os.path.join(scratch, "state"), rollups=[type_totals_rollup()], compact_every=2)
    proc.process(first, 0)
    proc.process(second, 1)
    before = proc.totals(spark, "type_totals").collect()
    proc.process(second, 1)
    proc.process(second, 1)
    assert sorted(before) == sorted(proc.totals(spark, "type_totals").collect())
    # A delivery arriving again in a later batch produces no second row.
    proc.process(raw, 2)
    arrivals = proc.table(spark, "first_arrivals")
    assert arrivals.count() == raw.select("transaction_id").distinct().count()
    txn = cleaning.distinct_clean_transactions(raw)
    _same(proc.totals(spark, "type_totals"), rollups.totals_by_type_all(txn))


def test_stream_jobs_equal_batch_jobs(spark, sf0001):
    from ledgerline.streaming import jobs as stream_jobs

    _same(stream_jobs.stream_totals_by_type(spark, sf0001), jobs.totals_by_type_all(spark, sf0001))
    _same(stream_jobs.stream_state_totals(spark, sf0001), jobs.totals_by_branch_state_all(spark, sf0001))


def test_lateness_boundary_is_exact(spark):
    import datetime as dt

    from pyspark.sql import Row

    utc = dt.timezone.utc
    rows = [
        Row(transaction_date=dt.date(2022, 1, 1), received_at=dt.datetime(2022, 1, 4, 23, 59, 59, 999999, tzinfo=utc)),
        Row(transaction_date=dt.date(2022, 1, 1), received_at=dt.datetime(2022, 1, 5, 0, 0, 0, tzinfo=utc)),
        Row(transaction_date=None, received_at=dt.datetime(2022, 1, 1, tzinfo=utc)),
    ]
    df = spark.createDataFrame(rows, "transaction_date date, received_at timestamp")
    assert [r[0] for r in df.select(late_flag(days=4)).collect()] == [False, True, True]


def test_batch_failing_midway_is_replayed_exactly(spark, sf0001, scratch):
    raw = feeds.card_txn(spark, sf0001)
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    rollup = type_totals_rollup()
    proc = TransactionStreamProcessor(os.path.join(scratch, "state"), rollups=[rollup])
    proc.process(first, 0)
    original = rollup.prepare

    def crash(df):
        raise RuntimeError("executor lost")

    # The batch writes its first arrivals, then fails before its running totals are updated.
    rollup.prepare = crash
    try:
        proc.process(second, 1)
    except RuntimeError:
        pass
    rollup.prepare = original
    proc.process(second, 1)
    txn = cleaning.distinct_clean_transactions(raw)
    _same(proc.totals(spark, "type_totals"), rollups.totals_by_type_all(txn))
    assert proc.table(spark, "first_arrivals").count() == raw.select("transaction_id").distinct().count()


def test_only_busy_slots_are_copied_into_windows(spark):
    """Windows count all of their slots, also where they begin in an empty one."""
    at = dt.datetime(2022, 1, 1, 12)
    slots = [("a", 0, 2, 1), ("a", 50, 3, None), ("a", 60, 1, 2), ("b", 0, 4, 1), ("b", 60, 4, 1), ("c", 0, 5, None)]
    rows = [(card, at + dt.timedelta(minutes=m), n, value) for card, m, n, value in slots]
    totals = spark.createDataFrame(rows, "credit_card_no string, slot timestamp, transaction_count long, total_value int")
    found = {(r[0], int((r[1] - at).total_seconds() / 60)): (r[2], r[3]) for r in busy_windows(totals, 5).collect()}
    assert found == {("a", 0): (5, 1)} | {("c", -back): (5, None) for back in range(0, 60, 10)}
