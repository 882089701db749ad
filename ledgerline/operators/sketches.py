"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles the Greenwald-Khanna
summary behind ``percentile_approx``; both aggregate partially in every task and merge small
sketches, so no group is ever gathered into one place. Heavy hitters use a weighted Misra-Gries
summary: every task keeps at most ``k`` counters, the summaries are merged by key, and the merged
counters are cut back to ``k``. Every counter then underestimates its key's true weight by less
than ``total / (k + 1)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

# Ship this module's task code by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(col: str, bits: int = 12) -> Column:
    """HyperLogLog estimate of the distinct non-null values of ``col``, from ``2 ** bits`` registers.

    The relative standard error is about ``1.04 / 2 ** (bits / 2)``. A group of few values keeps them in a
    short list, so small groups stay small in the shuffle and are counted almost exactly.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(bits)))


def approx_quantiles(col: Column | str, probabilities: Sequence[float], accuracy: int = 10000) -> Column:
    """Values whose ranks are within ``n / accuracy`` of the exact ranks of ``probabilities``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(probabilities), accuracy)


def _misra_gries(counters: pd.Series, k: int) -> pd.Series:
    """Cut a weighted counter set back to at most ``k`` keys, lowering all by the (k+1)-th weight."""
    if len(counters) <= k:
        return counters
    cut = counters.nlargest(k + 1).iloc[-1]
    kept = counters[counters > cut] - cut
    return kept


def _partition_summary(key: str, weight: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            pdf = pdf[pdf[weight] > 0]
            if pdf.empty:
                continue
            total += int(pdf[weight].sum())
            batch = pdf.groupby(key, sort=False)[weight].sum()
            counters = _misra_gries(counters.add(batch, fill_value=0).astype("int64"), k)
        keys = pd.Series(counters.index, dtype="object")
        yield pd.DataFrame(
            {
                "key": pd.concat([keys, pd.Series([None], dtype="object")], ignore_index=True),
                "weight": pd.concat(
                    [pd.Series(counters.values, dtype="int64"), pd.Series([total], dtype="int64")],
                    ignore_index=True,
                ),
                "is_total": [False] * len(counters) + [True],
            }
        )

    return summarise


def heavy_hitters(df: DataFrame, key: str, weight: str, k: int) -> tuple[DataFrame, int]:
    """Misra-Gries summary of positive integer ``weight`` per ``key``.

    Returns the merged counters (``key``, ``estimate``) and the exact total weight. Each estimate
    lies in ``[true - total / (k + 1), true]``. Memory per task is bounded by ``k`` counters plus
    one Arrow batch; the merge handles at most ``k`` counters per task.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(key).cast("string").alias(key), F.col(weight).cast("long").alias(weight))
    summaries = rows.mapInPandas(_partition_summary(key, weight, k), "key string, weight long, is_total boolean")
    summaries = summaries.checkpoint(eager=True)
    total = summaries.filter("is_total").agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    merged = summaries.filter(~F.col("is_total")).groupBy("key").agg(F.sum("weight").alias("weight"))
    ranked = merged.orderBy(F.desc("weight"), F.asc("key")).limit(k + 1)
    cut_row = ranked.agg(F.count(F.lit(1)).alias("n"), F.min("weight").alias("w")).first()
    cut = int(cut_row["w"]) if cut_row["n"] > k else 0
    estimates = merged.select(F.col("key").alias(key), (F.col("weight") - F.lit(cut)).alias("estimate")).filter(
        F.col("estimate") > 0
    )
    return estimates, int(total)
