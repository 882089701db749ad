"""Quick looks at a load: the first transactions by number."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.plans.cleaning import distinct_clean_transactions


def transaction_preview(raw_txn: DataFrame, n: int = 5) -> DataFrame:
    """The n distinct transactions with the smallest ids, cleaned, in id order.

    Each task keeps its own n smallest ids, and only the deliveries of the final n are de-duplicated.
    """
    ids = raw_txn.select("transaction_id").distinct().orderBy("transaction_id").limit(n)
    subset = raw_txn.join(ids, "transaction_id", "left_semi")
    return distinct_clean_transactions(subset).orderBy("transaction_id")
