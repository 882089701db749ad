"""Transactions matched with what they belong to: the branch as it was on their day, or the purchase a refund pays back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BRANCH_DETAILS = ("branch_name", "branch_street", "branch_city", "branch_state", "branch_zip", "branch_phone")


def with_branch_of_day(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Every transaction with the version of its branch that was current when its day began (UTC).

    ``history`` has branch versions with ``valid_from`` and ``valid_to``, as ``snapshots.branch_history`` gives
    them. Their periods don't overlap, so no transaction is doubled. The branch columns are null where no
    version was current. A day of a branch is looked up once, so a busy branch costs no more than others.
    """
    midnight = F.timestamp_micros(F.unix_date("transaction_date").cast("long") * 86_400_000_000)
    keys = ["branch_code", "transaction_date"]
    days = transactions.where("branch_code is not null and transaction_date is not null").select(*keys).distinct()
    known = history.select(F.col("branch_code").alias("_code"), "valid_from", "valid_to", *BRANCH_DETAILS)
    current = (F.col("valid_from") <= midnight) & (F.col("valid_to").isNull() | (F.col("valid_to") > midnight))
    found = days.join(known, (F.col("branch_code") == F.col("_code")) & current).select(*keys, "valid_from", *BRANCH_DETAILS)
    return transactions.select("transaction_id", *keys).join(found, keys, "left").select("transaction_id", *keys, "valid_from", *BRANCH_DETAILS)


def match_refunds(transactions: DataFrame, days: int = 90) -> DataFrame:
    """Each refund with the purchase it pays back: same card and amount, at most ``days`` days before.

    Refunds choose in order of their date, then id, and each takes the latest purchase that is left (of
    several on a day, the one with the largest id). This pairs them as brackets pair: purchases open, refunds
    close. The running number of open purchases gives each pair its level, and on one level a refund
    follows its purchase. A refund whose latest purchase is too old finds only older ones below it.

    Refunds have a negative amount, purchases a positive one. Returns ``refund_id, credit_card_no,
    refund_value, refund_date, purchase_id, purchase_date``; the last two are null for refunds without a purchase.
    """
    value = F.col("transaction_value")
    rows = transactions.where(value != 0).select(
        "transaction_id", "credit_card_no", value.alias("value"), F.col("transaction_date").alias("date"), F.abs(value).alias("_amount")
    )
    is_refund = F.col("value") < 0
    same = ["credit_card_no", "_amount"]
    in_order = Window.partitionBy(*same).orderBy("date", is_refund, "transaction_id")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    opened = (
        rows.where("date is not null")
        .withColumn("_balance", F.sum(F.when(is_refund, -1).otherwise(1)).over(upto))
        .withColumn("_lowest", F.least(F.lit(0), F.min("_balance").over(upto)))
        .withColumn("_finds", F.col("_balance") >= F.coalesce(F.lag("_lowest").over(in_order), F.lit(0)))
        .withColumn("_level", F.col("_balance") - F.col("_lowest") + F.when(is_refund, 1).otherwise(0))
    )
    on_level = Window.partitionBy(*same, "_lowest", "_level", "_finds").orderBy("date", is_refund, "transaction_id")
    before = F.lag(F.struct("transaction_id", "date")).over(on_level)
    paired = opened.withColumn("_purchase", before).where(is_refund)
    fits = F.col("_finds") & (F.date_diff("date", F.col("_purchase.date")) <= days)
    undated = rows.where(is_refund & F.col("date").isNull())
    refund = [F.col("transaction_id").alias("refund_id"), "credit_card_no", F.col("value").alias("refund_value"), F.col("date").alias("refund_date")]
    return paired.select(
        *refund, F.when(fits, F.col("_purchase.transaction_id")).alias("purchase_id"), F.when(fits, F.col("_purchase.date")).alias("purchase_date")
    ).unionByName(undated.select(*refund, F.lit(None).cast("long").alias("purchase_id"), F.lit(None).cast("date").alias("purchase_date")))
