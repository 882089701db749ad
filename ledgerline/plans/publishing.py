"""Publishing the cleaned tables: CSV exports that read back identically, a catalog database, and the dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import cleaning, loans, reports
from ledgerline.plans.loads import load_specs
from ledgerline.sources import csv as csv_sink
from ledgerline.sources.catalog import check_name, publish_table, publish_tables, qualified_name


def table_csv_export(spark: SparkSession, table_name: str, table: DataFrame, folder: str) -> DataFrame:
    """Write ``table`` as CSV into ``folder`` and report rows written and whether it reads back equal."""
    csv_sink.export_csv(table, folder)
    identical = csv_sink.round_trip_matches(spark, table, folder)
    written = csv_sink.read_csv_text(spark, folder, table.columns).count()
    return spark.createDataFrame(
        [(table_name, int(written), bool(identical))], "table_name string, rows_written long, identical boolean"
    )


def warehouse_publish(
    spark: SparkSession,
    database: str,
    raw_branches: DataFrame,
    raw_customers: DataFrame,
    raw_txn: DataFrame,
    pages: DataFrame,
    root: str,
) -> DataFrame:
    """Create ``database`` if missing, publish the four cleaned tables into it and list its tables.

    Tables already in the database stay and are listed with their own row counts.
    """
    check_name(database)
    publish_tables(spark, load_specs(raw_branches, raw_customers, raw_txn, pages), root, database)
    names = sorted(t.name.lower() for t in spark.catalog.listTables(database) if not t.isTemporary)
    counts = [
        spark.table(f"`{database}`.`{name}`").agg(
            F.lit(database).alias("database"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in names
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def _report_rows(
    report: str, rows: DataFrame, order: list[Column], label: str, measure: str, share: str | None = None
) -> DataFrame:
    """A report's rows in the layout of the dashboard table; reports have few rows, one per bar of a chart."""
    return rows.select(
        F.lit(report).alias("report"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col(label).cast("string").alias("label"),
        F.col(measure).cast(schemas.MONEY_SUM).alias("measure"),
        (F.col(share) if share else F.lit(None)).cast("double").alias("share_pct"),
    )


def _rate_rows(report: str, rates: DataFrame, outcomes: tuple[str, str]) -> DataFrame:
    """The two outcomes of a loan rate, in the given order, as rows of the dashboard table."""
    rows = [
        F.struct(
            F.lit(place).alias("position"),
            F.lit(outcome.title()).alias("label"),
            F.col(outcome).cast(schemas.MONEY_SUM).alias("measure"),
            F.col(f"{outcome}_pct").alias("share_pct"),
        )
        for place, outcome in enumerate(outcomes, 1)
    ]
    return rates.select(F.lit(report).alias("report"), F.inline(F.array(*rows)))


#: The transaction columns of each chart, in the order of the table, which decides between deliveries that tie.
_CHARTS = {
    "transaction_type_counts": ("transaction_type",),
    "top_customers": ("cust_ssn", "transaction_value"),
    "top_months": ("transaction_value", "month"),
    "top_branches_by_type": ("branch_code", "transaction_type", "transaction_value"),
}


def chart_totals(deliveries: DataFrame) -> DataFrame:
    """Number and value of the distinct transactions behind every chart, de-duplicated once for all of them.

    Returns ``report``, the columns that its chart groups by (null in the others), ``transaction_count`` and
    ``transaction_value``. Among deliveries that arrived at the same time, each chart takes the one with the
    smallest values of its own columns, as its report does when run by itself.
    """
    arrived = [F.col("received_at").isNull().alias("_late"), F.col("received_at")]
    chosen = deliveries.groupBy("transaction_id").agg(*[F.min(F.struct(*arrived, *own)).alias(name) for name, own in _CHARTS.items()])
    columns = sorted({c for own in _CHARTS.values() for c in own})
    types = {c: schemas.TRANSACTION[c].dataType for c in columns}
    rows = [
        F.struct(F.lit(name).alias("report"), *[(F.col(name)[c] if c in own else F.lit(None).cast(types[c])).alias(c) for c in columns])
        for name, own in _CHARTS.items()
    ]
    keys = ["report", *[c for c in columns if c != "transaction_value"]]
    counted = chosen.select(F.inline(F.array(*rows))).groupBy(*keys)
    return counted.agg(F.count("*").alias("transaction_count"), F.sum("transaction_value").alias("transaction_value"))


def dashboard_refresh(
    spark: SparkSession, raw_customers: DataFrame, raw_txn: DataFrame, pages: DataFrame, root: str, work: str
) -> DataFrame:
    """Publish customers, transactions and loans, then the figures of every chart as table ``dashboard``.

    The figures come from the published tables. Totals of the transactions are written once to the folder
    ``work``, and each report ranks its own.
    """
    publish_tables(spark, load_specs(raw_customers=raw_customers, raw_txn=raw_txn, pages=pages), root)
    customers = cleaning.current_customers(spark.table(qualified_name(spark, "customers")), ["cust_state"])
    loan_rows = spark.table(qualified_name(spark, "loans"))
    chart_totals(spark.table(qualified_name(spark, "transactions"))).write.parquet(f"{work}/totals")
    totals = spark.read.parquet(f"{work}/totals")

    def of(report: str) -> DataFrame:
        return totals.where(F.col("report") == report)

    types = of("transaction_type_counts").where("transaction_type IS NOT NULL")
    states = reports.customers_per_state(customers)
    spenders = reports.top_customers(of("top_customers"))
    months = reports.top_months(of("top_months"))
    branches = reports.top_branches(of("top_branches_by_type"))
    by_count = [F.desc("transaction_count"), F.asc("transaction_type")]
    by_people = [F.desc("customer_count"), F.asc("cust_state")]
    rank = [F.asc("rank")]
    parts = [
        _report_rows("transaction_type_counts", types, by_count, "transaction_type", "transaction_count"),
        _report_rows("customers_per_state", states, by_people, "cust_state", "customer_count"),
        _report_rows("top_customers", spenders, rank, "cust_ssn", "total_value"),
        _report_rows("top_months", months, rank, "month", "total_value"),
        _report_rows("top_branches_by_type", branches, rank, "branch_code", "total_value", "share_pct"),
        _rate_rows("self_employed_approval_rate", loans.self_employed_approval_rate(loan_rows), ("approved", "rejected")),
        _rate_rows("married_male_rejection_rate", loans.married_male_rejection_rate(loan_rows), ("rejected", "approved")),
    ]
    return publish_table(spark, "dashboard", reduce(DataFrame.unionByName, parts).coalesce(1), root)
