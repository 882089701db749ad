"""Keep one row per key: the first delivery or the latest version.

Both use ``row_number() = 1`` over a key window. Spark plans that as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so repeats are dropped
map-side and the shuffle on the key moves at most one row per key per input partition.
A key holding many rows is reduced before the exchange, which keeps hot keys cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from ledgerline.functions.columns import iso_instant


def tie_breakers(df: DataFrame, skip: Sequence[str]) -> list[Column]:
    """Every other plain column, ascending with nulls first, to make the chosen row deterministic.

    A task that is retried after an executor loss then picks the same row as its first attempt,
    so stages computed from different attempts always agree.
    """
    complex_types = (ArrayType, MapType, StructType)
    return [
        F.col(f"`{f.name}`").asc_nulls_first()
        for f in df.schema.fields
        if f.name not in skip and not isinstance(f.dataType, complex_types)
    ]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], order_cols: Sequence[str] = ()
) -> DataFrame:
    """One row per ``keys``: the first by ``order``; ties go to the smallest remaining columns."""
    full_order = [*order, *tie_breakers(df, [*keys, *order_cols])]
    w = Window.partitionBy(*keys).orderBy(*full_order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_transactions(raw_txn: DataFrame) -> DataFrame:
    """Per ``transaction_id``, its row with the earliest ``received_at``."""
    return first_per_key(raw_txn, ["transaction_id"], [F.col("received_at").asc_nulls_last()], ["received_at"])


def latest_version(df: DataFrame, key: str, updated_col: str = "last_updated") -> DataFrame:
    """Per ``key``, the row whose ISO-8601 ``updated_col`` is the latest instant."""
    order_col = "_updated_at"
    ranked = df.withColumn(order_col, iso_instant(updated_col))
    return first_per_key(ranked, [key], [F.col(order_col).desc_nulls_last()], [order_col]).drop(order_col)
