"""Publish cleaned tables as catalog tables backed by versioned snapshot folders.

Parquet files cannot be updated in place, so every publish writes a new folder and only then
points the catalog table at it. Readers keep seeing the previous snapshot until the new one is
complete; a failed write leaves the table untouched. Several tables published together are all
written before any is repointed, so a failure publishes none of them. One writer at a time.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.written import remember

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_name(name: str) -> str:
    """Accept a one-part identifier only; dotted or quoted names are rejected."""
    if not _NAME.match(name or ""):
        raise ValueError(f"table, view and database names must be one plain identifier: {name!r}")
    return name


def qualified_name(spark: SparkSession, table: str, database: str | None = None) -> str:
    """``database.table`` (the current database when none is given).

    A qualified name always means the catalog table, even when a temporary view of the same
    one-part name exists in the session.
    """
    check_name(table)
    db = database or spark.catalog.currentDatabase()
    return f"`{db}`.`{table}`"


@dataclass
class TableSpec:
    """A table to publish: its rows and the columns its folder is partitioned by."""

    df: DataFrame
    partition_by: Sequence[str] = field(default_factory=tuple)


def new_version() -> str:
    return f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def write_snapshot(spec: TableSpec, path: str) -> str:
    """Write one snapshot folder; fails if the folder already exists.

    A partitioned table is rebalanced on its partition columns first: adaptive execution then
    splits large partition values and merges small ones into files of the advisory size, instead
    of every input split writing one small file per partition value it holds.
    """
    df = spec.df
    if spec.partition_by:
        df = df.hint("rebalance", *spec.partition_by)
    writer = df.write.mode("errorifexists").format("parquet")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.save(path)
    remember(df.sparkSession, [path])
    return path


def point_table(spark: SparkSession, name: str, path: str, partitioned: bool, database: str | None = None) -> None:
    """Create or repoint catalog table ``name`` at snapshot folder ``path``."""
    qname = qualified_name(spark, name, database)
    exists = spark.catalog.tableExists(f"{database or spark.catalog.currentDatabase()}.{name}")
    if exists and not partitioned and spark.table(qname).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {qname} SET LOCATION '{path}'")
    else:
        # A partitioned table keeps its old partitions registered at their old paths when only
        # its location moves, so it is re-created instead. Both are external tables: dropping
        # one removes catalog entries only, never files. The same goes for a table with new columns.
        if exists:
            spark.sql(f"DROP TABLE {qname}")
        spark.sql(f"CREATE TABLE {qname} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {qname} RECOVER PARTITIONS")
    spark.catalog.refreshTable(qname)


def _described(spark: SparkSession, name: str, database: str | None) -> tuple[str, bool] | None:
    """Where an existing table's files are and whether it is partitioned; None if there is no such table."""
    if not spark.catalog.tableExists(f"{database or spark.catalog.currentDatabase()}.{name}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name(spark, name, database)}").collect()
    told = {r.col_name: r.data_type for r in rows}
    return told["Location"], "# Partition Information" in told


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, TableSpec],
    root: str,
    database: str | None = None,
) -> dict[str, str]:
    """Write every table as a new snapshot under ``root``, then repoint all of them, or none.

    If one can't be repointed, all go back to where they were. Returns the snapshot folder of each table.
    """
    version = new_version()
    base = root.rstrip("/")
    paths = {name: write_snapshot(spec, f"{base}/{check_name(name)}/{version}") for name, spec in tables.items()}
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{check_name(database)}` LOCATION '{base}/{database}.db'")
    before = {name: _described(spark, name, database) for name in paths}
    try:
        for name, path in paths.items():
            point_table(spark, name, path, bool(tables[name].partition_by), database)
    except Exception:
        for name, old in before.items():
            if old:
                point_table(spark, name, *old, database)
            else:
                spark.sql(f"DROP TABLE IF EXISTS {qualified_name(spark, name, database)}")
        raise
    return paths


def publish_table(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    database: str | None = None,
) -> DataFrame:
    """Publish one table and return it as read back from the catalog."""
    publish_tables(spark, {name: TableSpec(df, tuple(partition_by))}, root, database)
    return spark.table(qualified_name(spark, name, database))


def register_views(tables: Mapping[str, DataFrame], global_views: bool = False) -> None:
    """Expose DataFrames to SQL under one-part names."""
    for name, df in tables.items():
        check_name(name)
        if global_views:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
