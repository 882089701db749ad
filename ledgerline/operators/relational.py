"""Filters, updates, aggregates and top-k helpers shared by the requests and reports.

Joins are plain equi-joins: Spark's planner broadcasts a side only when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks that with the
sizes measured at run time; above it the join is a sort-merge join whose skewed partitions
adaptive execution splits. Nothing here forces a broadcast of a table that grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY_SUM


def equals_ignore_case(c: Column | str, value: str) -> Column:
    """Text equality ignoring case; accents and spaces stay significant."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(col) == F.lower(F.lit(value))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows matching ``predicate``; other rows (and null predicates) stay as they are."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()})


def money_total(c: str = "transaction_value", zero_when_empty: bool = False) -> Column:
    """Sum of a money column as ``decimal(28,2)``; null when all null unless ``zero_when_empty``."""
    total = F.sum(F.col(c)).cast(MONEY_SUM)
    if zero_when_empty:
        total = F.coalesce(total, F.lit(0).cast(MONEY_SUM))
    return total


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps its own top k and
    only those reach the final merge, so memory is bounded by k whatever the input size. The
    numbering window then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def share_pct(value_col: str, out_col: str = "share_pct") -> tuple[str, Column]:
    """A row's percentage of the column total over the (already bounded) rows it is applied to."""
    total = F.sum(F.col(value_col)).over(Window.partitionBy())
    return out_col, F.when(total != 0, F.col(value_col).cast("double") / total.cast("double") * 100.0)


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.desc(count_col), F.asc(col))
    )



def first_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first n rows by ``order``; a table has no row order of its own, so one is required."""
    return df.orderBy(*order).limit(n)


def last_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The last n rows by the ascending keys ``order_by``, returned in ascending order."""
    reverse = [F.col(k).desc_nulls_first() for k in order_by]
    return df.orderBy(*reverse).limit(n).orderBy(*[F.col(k).asc_nulls_first() for k in order_by])


def arg_max(df: DataFrame, key: str, value: str) -> DataFrame:
    """The ``key`` with the largest ``value`` and that value; ties go to the smallest key."""
    return df.orderBy(F.desc(value), F.asc(key)).limit(1).select(key, value)
