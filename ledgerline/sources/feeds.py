"""Read the raw feeds with declared schemas.

A declared schema skips the inference pass and fixes the types, so a feed that drifts fails
loudly instead of changing column types downstream. Parquet scans prune columns and take
pushed-down filters; JSON Lines is accepted for feeds delivered as text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import schemas

#: Parser options that accept standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

FEED_SCHEMAS: dict[str, StructType] = {
    "branch_feed": schemas.RAW_BRANCH,
    "customer_feed": schemas.RAW_CUSTOMER,
    "card_txn": schemas.RAW_TRANSACTION,
    "loan_page": schemas.RAW_LOAN_PAGE,
    "zip_change": schemas.RAW_ZIP_CHANGE,
    "loan_submission": schemas.RAW_LOAN_SUBMISSION,
}


def read_table(spark: SparkSession, path: str, schema: StructType | None, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; ``fmt`` is ``parquet`` or ``json`` (JSON Lines).

    ``schema=None`` infers the schema, which costs an extra pass over JSON input; declared
    schemas are the default everywhere in the jobs.
    """
    if fmt == "json" and schema is not None:
        rows = json_rows(spark, path, schema)
        complain = F.raise_error(F.concat(F.lit("not a record of the feed: "), F.col("line")))
        return rows.filter(F.when(F.col("bad"), complain.cast("boolean")).otherwise(True)).select("record.*")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.format(fmt).load(path)


def json_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every line of a JSON Lines feed as ``line``, ``record`` and whether it is ``bad``.

    Keys match the schema's names ignoring case. A line is bad if it isn't a JSON object, has none of
    the names, or holds a value that doesn't fit its column's type; blank lines are left out.
    """
    lines = spark.read.text(path).filter("trim(value) != ''").select(F.col("value").alias("line"))
    # Inside an array, anything after the object is an error or one more element.
    parsed = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    lines = lines.withColumn("parsed", parsed).withColumn("fields", F.when(F.size("parsed") == 1, F.col("parsed")[0]))
    lines = lines.select("line", F.transform(F.map_keys("fields"), F.lower).alias("keys"), F.map_values("fields").alias("texts"))
    texts = {f.name: F.get("texts", (F.array_position("keys", f.name.lower()) - 1).cast("int")) for f in schema.fields}
    values = {f.name: texts[f.name].try_cast(f.dataType) for f in schema.fields}
    misfits = [texts[n].isNotNull() & values[n].isNull() for n in texts]
    known = F.arrays_overlap("keys", F.array(*[F.lit(n.lower()) for n in texts]))
    bad = ~F.coalesce(known, F.lit(False)) | reduce(or_, misfits)
    return lines.select("line", F.struct(*[v.alias(n) for n, v in values.items()]).alias("record"), bad.alias("bad"))


def feed_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of feed ``name`` in a folder holding one ``<name>.parquet`` or ``<name>.json`` per feed."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw feed ``name`` from ``data_dir`` with its declared schema.

    Feeds are Parquet, unless the setting ``ledgerline.feed.format`` says ``json``.
    """
    fmt = spark.conf.get("ledgerline.feed.format", "parquet")
    return read_table(spark, feed_path(data_dir, name, fmt), FEED_SCHEMAS[name], fmt)


def branch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "branch_feed")


def customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "customer_feed")


def card_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "card_txn")


def loan_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "loan_page")


def zip_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "zip_change")


def loan_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "loan_submission")
