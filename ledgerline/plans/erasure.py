"""People erased from the published tables, while the bank's totals stay as they are."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.loads import CSV_COMPRESSION, TRANSACTION_PARTITIONS
from ledgerline.session import work_path
from ledgerline.sources.catalog import TableSpec, publish_tables, qualified_name
from ledgerline.sources.csv import export_csv
from ledgerline.sources.versions import folders, versions
from ledgerline.sources.written import remember, remove, subfolders

_NAMES = {"customers": "ssn", "transactions": "cust_ssn"}
_SNAPSHOT = re.compile(r"v[0-9]+-[0-9a-f]{8}$")


def without_people(customers: DataFrame, people: DataFrame) -> DataFrame:
    """The customer rows of everyone whose ``ssn`` isn't among ``people``."""
    return customers.join(people.select("ssn"), "ssn", "left_anti").select(*customers.columns)


def cards_of(customers: DataFrame, people: DataFrame) -> DataFrame:
    """The ``credit_card_no`` that ``customers`` knows as cards of ``people`` alone."""
    gone = people.select("ssn", F.lit(True).alias("_gone")).distinct()
    owned = customers.join(gone, "ssn", "left").groupBy("credit_card_no")
    return owned.agg(F.bool_and(F.coalesce("_gone", F.lit(False))).alias("_gone")).where("_gone").select("credit_card_no")


def without_names(transactions: DataFrame, customers: DataFrame, people: DataFrame, work: str | None = None) -> DataFrame:
    """All transactions, with neither SSN nor card number where they belong to one of ``people``.

    A transaction without an SSN belongs to them if ``customers`` knows its card as theirs alone. With a
    folder ``work``, the SSNs and cards to erase are first written there. Their size is then known, and as
    long as they are few, the transactions needn't be shuffled to find them.
    """
    found = {"ssn": people.select("ssn").distinct(), "credit_card_no": cards_of(customers, people)}
    if work:
        for name, keys in found.items():
            keys.write.parquet(f"{work}/{name}")
            found[name] = people.sparkSession.read.parquet(f"{work}/{name}")
    gone, cards = (keys.withColumn("_gone", F.lit(True)) for keys in found.values())
    named = transactions.where("cust_ssn IS NOT NULL").join(gone.withColumnRenamed("ssn", "cust_ssn"), "cust_ssn", "left")
    unnamed = transactions.where("cust_ssn IS NULL").join(cards, "credit_card_no", "left")
    kept = {c: F.when(F.col("_gone").isNull(), F.col(c)).alias(c) for c in ("cust_ssn", "credit_card_no")}
    return named.unionByName(unnamed).select(*[kept.get(c, F.col(c)) for c in transactions.columns])


def _snapshots(spark: SparkSession, table: str, name: str) -> set[str]:
    """The snapshot folders that hold the files of a catalog table."""
    depth = len(TRANSACTION_PARTITIONS) if name == "transactions" else 0
    return {folder.rsplit("/", depth)[0] if depth else folder for folder in folders(spark.table(table), depth).values()}


def _outdated(spark: SparkSession, name: str, before: set[str]) -> set[str]:
    """Every snapshot beside those that a table had ``before``, but for those that a table still shows."""
    used = set()
    for database in spark.catalog.listDatabases():
        if spark.catalog.tableExists(f"{database.name}.{name}"):
            used |= _snapshots(spark, f"`{database.name}`.`{name}`", name)
    kept = {folder.rpartition("/")[2] for folder in used}  # no two snapshots have the same name
    beside = {path for folder in before for path in subfolders(spark, folder.rpartition("/")[0])}
    return {path for path in beside if (found := _SNAPSHOT.search(path)) and found[0] not in kept}


def _rows(table: DataFrame, ssn: str) -> tuple[int, int]:
    """Rows, and rows that name someone."""
    named = F.count_if(F.col(ssn).isNotNull() | F.col("credit_card_no").isNotNull())
    return tuple(table.agg(F.count("*"), named).first())


def _different(table: DataFrame, column: str) -> int:
    """Different values of a column, without null."""
    return table.select(column).where(F.col(column).isNotNull()).distinct().count()


def erase_people(
    spark: SparkSession, people: DataFrame, root: str, copies: Mapping[str, str] | None = None, new_copies: str | None = None
) -> DataFrame:
    """Erase the ``ssn`` of ``people`` from the tables ``customers`` and ``transactions``, and from earlier versions.

    Their customer rows go. Their transactions stay without SSN and card number, so all totals by day, type
    and branch stay, too. Both tables are published together. ``copies`` gives the folder of each table's CSV
    copy; new copies are written into the folder ``new_copies`` instead. Running it again changes nothing.

    Outdated versions and copies are removed if this process wrote them. Any others still hold the erased
    people, and a warning names them, so that the storage's owner can remove them.

    Returns ``table_name, rows_before, rows_after, rows_changed, ssns_left, cards_left`` for both tables.
    """
    tables = {name: spark.table(qualified_name(spark, name)) for name in _NAMES}
    before = {name: _rows(table, _NAMES[name]) for name, table in tables.items()}
    work = work_path(spark, "erasure")
    cleared = without_names(tables["transactions"], tables["customers"], people, work)
    remember(spark, [work])
    stored = {name: _snapshots(spark, qualified_name(spark, name), name) for name in tables}
    publish_tables(
        spark,
        {
            "customers": TableSpec(without_people(tables["customers"], people)),
            "transactions": TableSpec(cleared, TRANSACTION_PARTITIONS),
        },
        root,
    )
    remove(spark, [work])
    report, outdated = [], set((copies or {}).values())
    for name, ssn in _NAMES.items():
        table = spark.table(qualified_name(spark, name))
        after = _rows(table, ssn)
        changed = before[name][1] - after[1] if name == "transactions" else 0
        report.append((name, before[name][0], after[0], changed, _different(table, ssn), _different(table, "credit_card_no")))
        if name in (copies or {}):
            export_csv(table, f"{new_copies}/{name}", CSV_COMPRESSION.get(name, "none"))
        for version in versions(spark, name):
            spark.sql(f"DROP TABLE {qualified_name(spark, version)}")
        outdated |= _outdated(spark, name, stored[name])
    if left := remove(spark, outdated):
        logging.getLogger(__name__).warning("these folders still hold erased people: %s", ", ".join(left))
    columns = "table_name string, rows_before long, rows_after long, rows_changed long, ssns_left long, cards_left long"
    return spark.createDataFrame(report, columns)
