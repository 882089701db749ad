"""Partitioned tables whose partitions are replaced one by one, with earlier versions kept.

Every version is a catalog table of its own, ``<table>__v<time>``, that lists the folder of each of its
partitions. A new version lists new folders for the partitions that changed and shares all others with the
version before. Once it is complete, the table itself is switched to the same folders.

Files are removed only if this process wrote them. Folders that earlier runs left behind are returned by
``publish_partitions``, for the clean-up rules of the storage.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources.catalog import TableSpec, check_name, new_version, qualified_name, write_snapshot
from ledgerline.sources.written import remember, remove

_NULL = "__HIVE_DEFAULT_PARTITION__"


def folders(table: DataFrame, depth: int) -> dict[str, str]:
    """The folder of each partition, by its name, such as ``year=2022/month=12``."""
    found = {file.rpartition("/")[0] for file in table.inputFiles()}
    return {"/".join(folder.split("/")[-depth:]): folder for folder in found}


def versions(spark: SparkSession, table: str) -> list[str]:
    """The stored versions of a table, oldest first."""
    start = f"{check_name(table)}__v".lower()
    return sorted(t.name for t in spark.catalog.listTables() if not t.isTemporary and t.name.startswith(start))


def _create(spark: SparkSession, name: str, schema: StructType, partition_by: Sequence[str], where: Mapping[str, str], root: str) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE {qualified_name(spark, name)} ({columns}) USING parquet PARTITIONED BY ({by}) LOCATION '{root}/{name}'")
    added = []
    for partition, folder in sorted(where.items()):
        values = [part.split("=", 1) for part in partition.split("/")]
        spec = ", ".join(f"`{column}` = {'null' if value == _NULL else repr(value)}" for column, value in values)
        added.append(f"PARTITION ({spec}) LOCATION '{folder}'")
    if added:
        spark.sql(f"ALTER TABLE {qualified_name(spark, name)} ADD {' '.join(added)}")


def publish_partitions(
    spark: SparkSession, table: str, changed: DataFrame, partition_by: Sequence[str], root: str, keep: int = 2
) -> list[str]:
    """Replace the partitions that ``changed`` has rows of by these rows, and keep the newest ``keep`` versions.

    ``changed`` may read the table itself. Other partitions keep their files. A failed write changes
    nothing. Returns the folders that no version needs any more and that this process didn't write.
    """
    exists = spark.catalog.tableExists(f"{spark.catalog.currentDatabase()}.{check_name(table)}")
    before = folders(spark.table(qualified_name(spark, table)), len(partition_by)) if exists else {}
    path = f"{root.rstrip('/')}/{table}/{new_version()}"
    schema = StructType([f for f in changed.schema if f.name not in partition_by] + [changed.schema[c] for c in partition_by])
    write_snapshot(TableSpec(changed, tuple(partition_by)), path)
    new = folders(spark.read.schema(schema).parquet(path), len(partition_by))
    remember(spark, new.values())

    if exists and not versions(spark, table):  # so that the state before the first replacement can be read, too
        _create(spark, f"{table}__v0", schema, partition_by, before, root)
    version = f"{table}__v{time.time_ns()}".lower()
    for name in (version, f"{table}__next"):
        _create(spark, name, schema, partition_by, before | new, root)
    if exists:
        spark.sql(f"DROP TABLE {qualified_name(spark, table)}")
    spark.sql(f"ALTER TABLE {qualified_name(spark, f'{table}__next')} RENAME TO {qualified_name(spark, table)}")
    return _drop_old(spark, table, len(partition_by), keep)


def _drop_old(spark: SparkSession, table: str, depth: int, keep: int) -> list[str]:
    stored = versions(spark, table)
    old = stored[: -max(1, keep)]
    of = {name: set(folders(spark.table(qualified_name(spark, name)), depth).values()) for name in stored}
    unused = set().union(*[of[name] for name in old]) - set().union(*[of[name] for name in stored if name not in old])
    for name in old:
        spark.sql(f"DROP TABLE {qualified_name(spark, name)}")
    return remove(spark, unused)
