"""CSV export that reads back to the same text.

Every column is rendered as text before writing, so the file holds exactly the values a reader
gets back. Fields holding a comma, quote or line break are quoted with doubled quotes, leading
and trailing spaces are kept, a null is an empty unquoted field and an empty string is ``""``.
The write is distributed: each task writes its own part file under the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.written import remember

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# A quoted empty field is read as this marker and turned back into '' (an unquoted one is null).
_EMPTY_MARK = "\u0000empty\u0000"

_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to its text rendering."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def export_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as CSV part files with a header into the new folder ``path``; ``gzip`` compresses them."""
    as_text(df).write.options(**_OPTIONS).csv(path, compression=compression)
    remember(df.sparkSession, [path])


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported folder back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    raw = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    return raw.select(
        *[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in columns]
    )


def round_trip_matches(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """True when the folder at ``path`` reads back as ``df`` rendered as text, as a multiset.

    Both sides are counted per distinct row with nulls compared equal; the check is two
    aggregations and a full outer join, so it never collects rows.
    """
    expected = as_text(df)
    actual = read_csv_text(spark, path, df.columns)
    cols = df.columns
    key = F.xxhash64(*[F.coalesce(F.col(f"`{c}`"), F.lit("\u0000null")) for c in cols])
    e = expected.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n_expected"))
    a = actual.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n_actual"))
    e = e.withColumn("_k", key)
    a = a.withColumn("_k", key)
    cond = [e["_k"] == a["_k"]] + [e[f"`{c}`"].eqNullSafe(a[f"`{c}`"]) for c in cols]
    joined = e.join(a, cond, "full_outer")
    mismatches = joined.filter(
        ~F.coalesce(F.col("_n_expected") == F.col("_n_actual"), F.lit(False))
    ).limit(1)
    return mismatches.count() == 0
