"""Relational databases over JDBC: replace tables, verify copies, read in parallel ranges.

Credentials come from the caller in ``properties`` and are never logged or returned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 10000) -> None:
    """Drop, recreate and fill ``table``; each task inserts its own partition in batches."""
    props = {**properties, "batchsize": str(batch_size)}
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read ``table``; with ``column`` and bounds, ``num_partitions`` range queries run in parallel.

    The bounds only decide the stride: the first range also takes values below the lower bound
    and nulls, and the last range takes values above the upper bound, so every row is read once.
    """
    if column is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties),
    )


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same rows (as text, nulls equal) the same number of times."""
    cols = a.columns
    text = [F.col(f"`{c}`").cast("string").alias(c) for c in cols]
    left = a.select(*text).groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    right = b.select(*text).groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    cond = [left[f"`{c}`"].eqNullSafe(right[f"`{c}`"]) for c in cols]
    diff = left.join(right, cond, "full_outer").filter(~F.coalesce(F.col("_na") == F.col("_nb"), F.lit(False)))
    return diff.limit(1).count() == 0


def database_export(
    spark: SparkSession, tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str]
) -> DataFrame:
    """Replace each named table in the database and confirm the copy reads back equal."""
    rows = []
    for name, df in tables.items():
        jdbc_overwrite(df, url, name, properties)
        back = jdbc_scan(spark, url, name, properties).select(*df.columns)
        rows.append((name, df.count(), back.count(), multiset_equal(df, back)))
    return spark.createDataFrame(rows, "table_name string, rows_written long, rows_read_back long, identical boolean")
