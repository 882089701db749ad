"""Exactly-once incremental processing of the transaction stream.

``TransactionStreamProcessor`` runs inside ``foreachBatch``. For micro-batch N it

1. keeps the earliest delivery of each transaction id within the batch,
2. drops ids already written by batches before N (first arrival wins, whatever comes later);
   only earlier rows inside the batch's id range are read, which Parquet statistics prune,
3. writes those first arrivals to ``first_arrivals/batch_id=N`` (and their cleaned form to
   ``transactions/batch_id=N``),
4. folds them into every running total: only the keys the batch touches are re-computed, from
   their values before batch N, and written to ``rollups/<name>/batch_id=N``; the current value
   of a key is its row with the largest batch id. Every ``compact_every`` batches the whole
   state is written instead and marked complete, so reads start at the latest complete batch,
5. for daily branch totals, sends late rows to ``late/batch_id=N`` and records days that can no
   longer change in ``closed_days/batch_id=N``.

Every output of batch N is written by overwriting folders named after N, and only folders of
earlier batches are read, so a batch replayed after a crash or restart produces exactly what
its first attempt would have. Streaming progress lives in the checkpoint folder, so a stopped
query resumes after its last committed batch. Results therefore do not depend on how input is
cut into batches or where the stream stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerline import schemas
from ledgerline.operators.dedup import distinct_transactions, first_per_key
from ledgerline.plans.cleaning import clean_transactions

# How a measure of a touched key combines its value before the batch with the batch's value.
MERGES: dict[str, Callable[[Column, Column], Column]] = {
    "count": lambda old, new: F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0)),
    "sum": lambda old, new: F.when(old.isNull(), new).when(new.isNull(), old).otherwise(old + new),
    "min": lambda old, new: F.least(old, new),
    "max": lambda old, new: F.greatest(old, new),
}

DAY_MICROS = 86_400_000_000


@dataclass
class Rollup:
    """A running total: rows prepared from cleaned first arrivals, grouped by ``keys``.

    ``measures`` maps an output column to (merge kind, aggregate expression over one batch).
    """

    name: str
    keys: Sequence[str]
    measures: dict[str, tuple[str, Column]]
    prepare: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)
    types: dict[str, str] = field(default_factory=dict)


def late_flag(received_at: str = "received_at", date_col: str = "transaction_date", days: int = 4) -> Column:
    """Late: received at or after the transaction date plus ``days`` (00:00 UTC), or no date."""
    deadline = F.unix_date(F.date_add(F.col(date_col), days)).cast("long") * F.lit(DAY_MICROS)
    return F.coalesce(F.unix_micros(F.col(received_at)) >= deadline, F.lit(True))


class TransactionStreamProcessor:
    """foreachBatch handler keeping first arrivals and running totals under ``root``."""

    def __init__(
        self,
        root: str,
        rollups: Sequence[Rollup] = (),
        keep_cleaned: bool = False,
        daily_lateness_days: int | None = None,
        compact_every: int = 16,
    ) -> None:
        self.root = root.rstrip("/")
        self.rollups = list(rollups)
        self.compact_every = compact_every
        self.keep_cleaned = keep_cleaned
        self.lateness = daily_lateness_days
        if daily_lateness_days is not None:
            self.rollups.append(self.daily_branch_rollup())

    # --- layout ---------------------------------------------------------------------------

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    @staticmethod
    def _read(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
        try:
            df = spark.read.parquet(path)
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing written yet
                return None
            raise
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        return df

    @staticmethod
    def _write(df: DataFrame, path: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    # --- the batch step -------------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = distinct_transactions(batch.select(*schemas.RAW_TRANSACTION.fieldNames()))
        lo, hi, latest = batch.agg(
            F.min("transaction_id"), F.max("transaction_id"), F.max(F.unix_micros("received_at"))
        ).first()
        seen = self._read(spark, self.path("first_arrivals"), before=batch_id)
        if seen is not None:
            # Earlier batches are written sorted by id, so Parquet statistics skip every file
            # and row group outside this batch's id range.
            seen_ids = seen.select("transaction_id").filter(F.col("transaction_id").between(lo, hi))
            first = first.join(seen_ids, "transaction_id", "left_anti")
        self._write(first.sortWithinPartitions("transaction_id"), self.path("first_arrivals"), batch_id)
        new = spark.read.parquet(f"{self.path('first_arrivals')}/batch_id={batch_id}")
        cleaned = clean_transactions(new)
        if self.keep_cleaned:
            self._write(cleaned, self.path("transactions"), batch_id)
        if self.lateness is not None:
            late = cleaned.filter(late_flag(days=self.lateness))
            self._write(
                late.select("transaction_id", "transaction_date", "branch_code", "transaction_value", "received_at"),
                self.path("late"),
                batch_id,
            )
            clock = spark.range(1).select(F.timestamp_micros(F.lit(latest).cast("long")).alias("max_received_at"))
            self._write(clock, self.path("clock"), batch_id)
        for rollup in self.rollups:
            self._update(spark, rollup, cleaned, batch_id)
        if self.lateness is not None:
            self._close_days(spark, batch_id)

    def _update(self, spark: SparkSession, rollup: Rollup, cleaned: DataFrame, batch_id: int) -> None:
        keys = list(rollup.keys)
        batch_totals = rollup.prepare(cleaned).groupBy(*keys).agg(
            *[expr.alias(name) for name, (_, expr) in rollup.measures.items()]
        )
        log_path = self.path("rollups", rollup.name)
        log = self._log(spark, rollup.name, before=batch_id)
        if log is None:
            merged = batch_totals
        else:
            touched = self._touched(log, batch_totals, keys, "left_semi")
            before = self.current(touched, keys).select(*keys, *[F.col(m).alias(f"_old_{m}") for m in rollup.measures])
            cond = [batch_totals[k].eqNullSafe(before[k]) for k in keys]
            joined = batch_totals.join(before, cond, "left")
            merged = joined.select(
                *[batch_totals[k] for k in keys],
                *[
                    MERGES[kind](F.col(f"_old_{name}"), batch_totals[name]).alias(name)
                    for name, (kind, _) in rollup.measures.items()
                ],
            )
        compact = log is not None and batch_id % self.compact_every == 0
        if compact:
            # Write the whole state, so later reads can start from this batch.
            untouched = self.current(self._touched(log, batch_totals, keys, "left_anti"), keys)
            merged = merged.unionByName(untouched.select(*keys, *rollup.measures))
        typed = merged.select(
            *keys,
            *[F.col(n).cast(rollup.types[n]) if n in rollup.types else F.col(n) for n in rollup.measures],
        )
        self._write(typed, log_path, batch_id)
        if compact:
            marker = spark.range(1).select(F.lit(batch_id).alias("complete_batch"))
            self._write(marker, self.path("rollups", f"{rollup.name}__complete"), batch_id)

    @staticmethod
    def _touched(log: DataFrame, batch_totals: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        """The rows of a rollup log whose keys a batch touches (``left_semi``) or doesn't (``left_anti``)."""
        touched = batch_totals.select(*[F.col(k).alias(f"_touched_{k}") for k in keys])
        return log.join(touched, [log[k].eqNullSafe(touched[f"_touched_{k}"]) for k in keys], how)

    def _log(self, spark: SparkSession, name: str, before: int | None = None) -> DataFrame | None:
        """A rollup's change log from its latest complete batch on (and before ``before``)."""
        log = self._read(spark, self.path("rollups", name), before=before)
        if log is None:
            return None
        marks = self._read(spark, self.path("rollups", f"{name}__complete"), before=before)
        if marks is not None:
            start = marks.agg(F.max("batch_id")).first()[0]
            if start is not None:
                log = log.filter(F.col("batch_id") >= start)
        return log

    @staticmethod
    def current(log: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Latest value of every key in a rollup log."""
        return first_per_key(log, list(keys), [F.col("batch_id").desc()], ["batch_id"]).drop("batch_id")

    # --- daily branch totals ----------------------------------------------------------------

    def daily_branch_rollup(self) -> Rollup:
        days = self.lateness

        def on_time(df: DataFrame) -> DataFrame:
            return df.filter(~late_flag(days=days) & F.col("branch_code").isNotNull())

        return Rollup(
            "daily_branch",
            ("transaction_date", "branch_code"),
            {
                "transaction_count": ("count", F.count(F.lit(1))),
                "total_value": ("sum", F.sum("transaction_value")),
            },
            on_time,
            {"transaction_count": "long", "total_value": str(schemas.MONEY_SUM.simpleString())},
        )

    def _clock_micros(self, spark: SparkSession, upto: int, inclusive: bool) -> int | None:
        """Latest arrival time (microseconds) seen by batches up to ``upto``: a single scalar."""
        clock = self._read(spark, self.path("clock"))
        if clock is None:
            return None
        cond = F.col("batch_id") <= upto if inclusive else F.col("batch_id") < upto
        return clock.filter(cond).agg(F.max(F.unix_micros("max_received_at"))).first()[0]

    def _close_days(self, spark: SparkSession, batch_id: int) -> None:
        """Record days whose deadline the stream clock passed during this batch."""
        now = self._clock_micros(spark, batch_id, inclusive=True)
        then = self._clock_micros(spark, batch_id, inclusive=False)
        log = self._log(spark, "daily_branch", before=batch_id + 1)
        days = self.current(log, ["transaction_date", "branch_code"])
        deadline = F.unix_date(F.date_add("transaction_date", self.lateness)).cast("long") * F.lit(DAY_MICROS)
        closing = deadline <= F.lit(now) if now is not None else F.lit(False)
        if then is not None:
            closing = closing & (deadline > F.lit(then))
        closed = days.filter(closing).select("transaction_date", "branch_code", "transaction_count", "total_value")
        self._write(closed, self.path("closed_days"), batch_id)

    # --- running and reading ----------------------------------------------------------------

    def start(self, stream: DataFrame, checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", checkpoint or self.path("_checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        """Process everything the source holds now, then stop."""
        query = self.start(stream, checkpoint, available_now=True)
        query.awaitTermination()

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """All rows of a batch-partitioned output, without the batch id."""
        df = self._read(spark, self.path(name))
        if df is None:
            raise FileNotFoundError(self.path(name))
        return df.drop("batch_id")

    def totals(self, spark: SparkSession, rollup_name: str) -> DataFrame:
        """Current value of every key of a running total."""
        rollup = next(r for r in self.rollups if r.name == rollup_name)
        log = self._log(spark, rollup_name)
        if log is None:
            raise FileNotFoundError(self.path("rollups", rollup_name))
        return self.current(log, rollup.keys).select(*rollup.keys, *rollup.measures)
