"""Allow and block rules for URLs, matched by joins on short hash prefixes.

A URL stands for many expressions: each suffix of its host followed by each leading folder of its
path. Rules and expressions meet on the first bytes of their SHA-256 digest, the full digest
confirms the match, and the longest rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that the join compares first.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(like: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as ``(verdict, host, path)`` as a DataFrame with these columns."""
    return like.sparkSession.createDataFrame(list(rules), "verdict string, host string, path string")


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """The rule that decides each URL, and its verdict.

    ``rules`` has ``verdict, host, path``. A rule fits its host and all subdomains, if the URL's path
    starts with the rule's. The longest rule wins; of equally long ones, the one with the longer host,
    then a block. Returns ``id_col, host, path, rule, verdict``, one row per row of ``pages``; a URL that
    no rule fits has a null rule and the ``default`` verdict. A null URL, or one without ``://``, has an
    empty host and path. Repeated rows and null ids stay; empty tables are fine; rules with a null field
    are ignored; other columns are ignored.
    """
    listed = rules.select("verdict", F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
    listed = listed.dropna().withColumn("digest", F.sha2(F.concat("rule_host", _folder(F.col("rule_path"))), 256))
    listed = listed.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)).distinct()
    # No rule has more labels or folders than these, so longer expressions can match nothing.
    labels, folders = listed.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)),
        F.coalesce(F.max(F.size(F.split("rule_path", "/"))), F.lit(0)),
    ).first()

    urls = pages.select(pages[id_col], host_of(pages[url_col]).alias("host"), path_of(pages[url_col]).alias("path"))
    parts = F.split("host", r"\.")
    steps = F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.greatest(F.lit(labels), F.lit(1)))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.greatest(F.lit(folders), F.lit(0)))),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))),
    )
    expressions = (
        urls.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("digest_of", F.explode(F.transform(prefixes, lambda p: F.sha2(F.concat(F.col("suffix"), p), 256))))
    )
    fits = expressions.join(
        listed,
        (F.substring("digest_of", 1, PREFIX_DIGITS) == F.col("prefix"))
        & (F.col("digest_of") == F.col("digest"))
        & F.col("path").startswith(F.col("rule_path")),
    )
    order = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("verdict") == "block").alias("block"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("verdict").alias("verdict"),
    )
    decided = fits.groupBy("host", "path").agg(F.max(order).alias("best"))
    return urls.join(decided, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
