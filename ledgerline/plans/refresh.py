"""Late deliveries brought into the published transaction table, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans.loads import TRANSACTION_PARTITIONS
from ledgerline.session import work_path
from ledgerline.sources.catalog import check_name, qualified_name
from ledgerline.sources.versions import publish_partitions


def add_transactions(spark: SparkSession, table: str, cleaned: DataFrame, root: str, versions: int = 2) -> DataFrame:
    """Add the distinct ``cleaned`` transactions whose id isn't stored yet, rewriting only their months.

    Creates ``table`` if there is none. Returns ``year, month, rows_before, rows_after, rewritten`` for every
    month of the table, where a missing year or month is a value of its own.
    """
    exists = spark.catalog.tableExists(f"{spark.catalog.currentDatabase()}.{check_name(table)}")
    months = list(TRANSACTION_PARTITIONS)
    work = work_path(spark, "transaction_refresh")
    new = cleaned.select(*schemas.TRANSACTION_COLUMNS)
    stored = spark.table(qualified_name(spark, table)).select(*schemas.TRANSACTION_COLUMNS) if exists else new.limit(0)
    new.join(stored.select("transaction_id"), "transaction_id", "left_anti").write.parquet(f"{work}/new")
    new = spark.read.schema(new.schema).parquet(f"{work}/new")

    counts = stored.groupBy(*months).agg(F.count("*").alias("rows_before"), F.lit(0).cast("long").alias("added"))
    added = new.groupBy(*months).agg(F.lit(0).cast("long").alias("rows_before"), F.count("*").alias("added"))
    both = counts.unionByName(added).groupBy(*months).agg(F.sum("rows_before").alias("rows_before"), F.sum("added").alias("added"))
    report = both.select(*months, "rows_before", (F.col("rows_before") + F.col("added")).alias("rows_after"), (F.col("added") > 0).alias("rewritten"))
    report.write.parquet(f"{work}/report")
    report = spark.read.schema(report.schema).parquet(f"{work}/report")

    touched = report.where("rewritten").select(*months).collect()  # one row for each month
    if touched or not exists:
        wanted = F.lit(False)
        for row in touched:
            wanted = wanted | (F.col("year").eqNullSafe(row.year) & F.col("month").eqNullSafe(row.month))
        publish_partitions(spark, table, stored.where(wanted).unionByName(new), months, root, versions)
    return report
