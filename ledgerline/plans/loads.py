"""The four loads: raw feed in, cleaned table published (with a CSV copy where asked) out.

Branch and customer loads are narrow projections: each task cleans and writes its own split.
The loan load shuffles once, by page URL, to keep each page's earliest usable fetch. The
transaction load writes its table partitioned by year and month, so month-bounded requests
prune to the folders they need; one rebalancing shuffle sizes those files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import cleaning
from ledgerline.sources import csv as csv_sink
from ledgerline.sources import feeds
from ledgerline.sources.catalog import TableSpec, publish_tables, qualified_name
from ledgerline.sources.http import fetch_pages
from ledgerline.sources.written import remember, remove

TRANSACTION_PARTITIONS = ("year", "month")
#: How the CSV copies of tables are compressed, where it isn't "none". Transactions are by far the largest.
CSV_COMPRESSION = {"transactions": "gzip"}


def _keep_extra(df: DataFrame, declared: list[str]) -> list[str]:
    return declared + [c for c in df.columns if c not in declared]


def branch_table(raw_branches: DataFrame, pad_zip: bool = False) -> DataFrame:
    """Every branch feed row, cleaned; extra feed columns follow the declared ones."""
    cleaned = cleaning.clean_branches(raw_branches, pad_zip=pad_zip)
    return cleaned.select(*_keep_extra(cleaned, schemas.BRANCH_COLUMNS))


def customer_table(raw_customers: DataFrame, area_code: str = "880", title_last_name: bool = False) -> DataFrame:
    """Every customer feed row, cleaned; extra feed columns follow the declared ones."""
    cleaned = cleaning.clean_customers(raw_customers, area_code=area_code, title_last_name=title_last_name)
    return cleaned.select(*_keep_extra(cleaned, schemas.CUSTOMER_COLUMNS))


def transaction_table(raw_txn: DataFrame) -> DataFrame:
    """Every transaction row, cleaned (repeats kept)."""
    return cleaning.clean_transactions(raw_txn)


def loan_table(pages: DataFrame) -> DataFrame:
    """Loan applications of each page's earliest usable fetch, values as sent."""
    return cleaning.loan_applications(pages)


def load_specs(
    raw_branches: DataFrame | None = None,
    raw_customers: DataFrame | None = None,
    raw_txn: DataFrame | None = None,
    pages: DataFrame | None = None,
) -> dict[str, TableSpec]:
    """Publishable specs of the loads whose inputs are given, under their table names."""
    specs: dict[str, TableSpec] = {}
    if raw_branches is not None:
        specs["branches"] = TableSpec(branch_table(raw_branches))
    if raw_customers is not None:
        specs["customers"] = TableSpec(customer_table(raw_customers))
    if raw_txn is not None:
        specs["transactions"] = TableSpec(transaction_table(raw_txn), TRANSACTION_PARTITIONS)
    if pages is not None:
        specs["loans"] = TableSpec(loan_table(pages))
    return specs


def _publish_one(spark: SparkSession, name: str, spec: TableSpec, root: str, csv_dir: str | None) -> DataFrame:
    publish_tables(spark, {name: spec}, root)
    table = spark.table(qualified_name(spark, name))
    if csv_dir:
        ordered = table.select(*spec.df.columns)
        csv_sink.export_csv(ordered, csv_dir, CSV_COMPRESSION.get(name, "none"))
    return table.select(*spec.df.columns)


def branch_load(spark: SparkSession, raw_branches: DataFrame, root: str, csv_dir: str | None = None) -> DataFrame:
    """Clean the branch feed, replace the ``branches`` table, write its CSV copy."""
    return _publish_one(spark, "branches", load_specs(raw_branches=raw_branches)["branches"], root, csv_dir)


def customer_load(spark: SparkSession, raw_customers: DataFrame, root: str, csv_dir: str | None = None) -> DataFrame:
    """Clean the customer feed, replace the ``customers`` table, write its CSV copy."""
    return _publish_one(spark, "customers", load_specs(raw_customers=raw_customers)["customers"], root, csv_dir)


def transaction_load(spark: SparkSession, raw_txn: DataFrame, root: str, csv_dir: str | None = None) -> DataFrame:
    """Clean card transactions, replace the ``transactions`` table (by year and month), CSV copy."""
    return _publish_one(spark, "transactions", load_specs(raw_txn=raw_txn)["transactions"], root, csv_dir)


def loan_load(
    spark: SparkSession,
    pages: DataFrame,
    root: str,
    csv_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Parse fetched loan pages strictly, quarantine unusable ones, replace ``loans``, CSV copy."""
    if quarantine_dir:
        cleaning.loan_page_quarantine(pages).write.parquet(quarantine_dir)
    return _publish_one(spark, "loans", load_specs(pages=pages)["loans"], root, csv_dir)


def full_refresh(
    spark: SparkSession,
    raw_branches: DataFrame,
    raw_customers: DataFrame,
    raw_txn: DataFrame,
    pages: DataFrame,
    root: str,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Run the four loads and publish all four tables together, or none; report rows per table."""
    if quarantine_dir:
        cleaning.loan_page_quarantine(pages).write.parquet(quarantine_dir)
    specs = load_specs(raw_branches, raw_customers, raw_txn, pages)
    publish_tables(spark, specs, root)
    counts = [
        spark.table(qualified_name(spark, name)).select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in specs
    ]
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out


def load_loans_from_urls(spark: SparkSession, urls: DataFrame, pages_dir: str, root: str) -> DataFrame:
    """Fetch loan pages on the executors, save them once, then load them as ``loan_load`` does."""
    fetch_pages(urls).write.mode("errorifexists").parquet(pages_dir)
    return loan_load(spark, spark.read.parquet(pages_dir), root, quarantine_dir=f"{pages_dir}_quarantine")


def ask_by_url(attempts: int) -> Callable[[DataFrame, int], DataFrame]:
    """Fetch pages from their own URLs, up to ``attempts`` times each."""
    return lambda pages, attempt: fetch_pages(pages.filter(F.lit(attempt <= attempts)))


def loan_service_refresh(
    spark: SparkSession, urls: DataFrame, ask: Callable[[DataFrame, int], DataFrame], work: str, root: str
) -> DataFrame:
    """Fetch every ``page_url``, ask again for those without a usable answer, and replace ``loans``.

    ``ask`` takes the pages still wanted and the number of the attempt, from 1, and returns their answers
    in the loan-page layout; a page that it returns no answer for is given up. All pages of an attempt
    are fetched in parallel, and their answers are written once under ``work`` before they are parsed.
    Returns ``page_url, attempts, outcome, applications`` for every page; ``outcome`` is ``loaded`` or
    ``failed``.
    """
    urls = urls.select("page_url").distinct()
    wanted, attempt = urls, 1
    while True:
        ask(wanted, attempt).write.parquet(f"{work}/answers/attempt={attempt}")
        answers = spark.read.schema(schemas.RAW_LOAN_PAGE).parquet(f"{work}/answers/attempt={attempt}")
        if answers.isEmpty():
            break
        wanted = answers.filter(cleaning.page_applications().isNull()).select("page_url")
        attempt += 1
    answers = spark.read.schema(schemas.RAW_LOAN_PAGE).parquet(f"{work}/answers")
    loan_load(spark, answers, root, quarantine_dir=f"{work}/quarantine")
    asked = answers.withColumn("_found", cleaning.page_applications()).groupBy("page_url").agg(
        F.count(F.lit(1)).alias("_attempts"), F.max(F.when(F.col("_found").isNotNull(), F.size("_found"))).alias("_loaded")
    )
    return urls.join(asked, "page_url", "left").select(
        "page_url",
        F.coalesce("_attempts", F.lit(0)).cast("int").alias("attempts"),
        F.when(F.col("_loaded").isNotNull(), "loaded").otherwise("failed").alias("outcome"),
        F.coalesce("_loaded", F.lit(0)).cast("long").alias("applications"),
    )


def json_feed_load(spark: SparkSession, feed_paths: Mapping[str, str], out: str) -> DataFrame:
    """Load feeds from JSON Lines into ``<out>/<feed>.parquet``, with bad lines kept under ``<out>/rejected``.

    ``feed_paths`` gives the files of each feed. The folder ``out`` can then serve as the data folder of all
    jobs. Returns ``feed, lines, loaded_rows, loaded_values, rejected_lines``; values are those not null.

    Each line is parsed once, into a folder that is removed as soon as its rows and bad lines are stored.
    """
    reports = []
    for feed, path in feed_paths.items():
        schema = feeds.FEED_SCHEMAS[feed]
        parsed = f"{out}/parsed/{feed}"
        rows = feeds.json_rows(spark, path, schema)
        rows.select("bad", F.when(F.col("bad"), F.col("line")).alias("line"), "record").write.parquet(parsed)
        remember(spark, [parsed])
        rows = spark.read.parquet(parsed)
        rows.filter("not bad").select("record.*").write.parquet(f"{out}/{feed}.parquet")
        rows.filter("bad").select("line").write.text(f"{out}/rejected/feed={feed}")
        remove(spark, [parsed])
        loaded = spark.read.schema(schema).parquet(f"{out}/{feed}.parquet")
        values = reduce(add, [F.count(c) for c in loaded.columns])
        rejected = spark.read.text(f"{out}/rejected/feed={feed}").agg(F.count("value").alias("rejected_lines"))
        counted = loaded.agg(F.count(F.lit(1)).alias("loaded_rows"), values.alias("loaded_values"))
        lines = spark.read.text(path).filter("trim(value) != ''").agg(F.count("value").alias("lines"))
        reports.append(lines.join(counted).join(rejected).select(F.lit(feed).alias("feed"), "*"))  # one row each
    return reduce(DataFrame.unionByName, reports)
