"""Segments of cards with similar spending, found by k-means over how often and how much they spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Starting points tried; the segments with the least squared distance win.
STARTS = 6
_FEATURES = ("x", "y")


def card_segments(transactions: DataFrame, work: str, k: int = 4) -> DataFrame:
    """Every card with its number of transactions, mean spend and segment, from 1 to ``k``.

    Mean spend counts refunds as transactions without spend. Both measures are compared as logarithms,
    scaled to deviation 1. With fewer than ``k`` different cards there are fewer segments; without any
    card the result is empty. The measures are written once to the folder ``work``, since each pass of
    the clustering reads them.
    """
    # Imported here so that loading the package does not load Spark ML.
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = transactions.sparkSession
    spent = F.coalesce(F.sum(F.when(F.col("transaction_value") > 0, F.col("transaction_value"))), F.lit(0)).cast("double")
    transactions.groupBy("credit_card_no").agg(
        F.count(F.lit(1)).alias("transaction_count"), (spent / F.count(F.lit(1))).alias("avg_spend")
    ).write.parquet(f"{work}/cards")
    cards = spark.read.parquet(f"{work}/cards")

    logs = dict(zip(_FEATURES, (F.log1p("transaction_count"), F.log1p("avg_spend")), strict=True))
    spread = cards.agg(*[f(c) for c in logs.values() for f in (F.mean, F.stddev_pop)]).first()
    if spread[0] is None:
        return cards.withColumn("segment", F.lit(1))
    scaled = {
        name: (value - F.lit(mean)) / F.lit(deviation) if deviation > 1e-12 else F.lit(0.0)
        for (name, value), mean, deviation in zip(logs.items(), spread[::2], spread[1::2], strict=True)
    }
    placed = cards.withColumn("features", array_to_vector(F.array(*scaled.values())))
    # Cards in the same place count as one point with their number as its weight.
    points = placed.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    points.write.parquet(f"{work}/points")
    points = spark.read.parquet(f"{work}/points").persist()
    try:
        if points.limit(k + 1).count() <= k:  # each point is a segment
            numbered = points.select("features", F.row_number().over(Window.orderBy("weight")).alias("segment"))
            return placed.join(numbered, "features").select(*cards.columns, "segment")
        # Random starts are different points, so that no segment starts out empty.
        fits = [
            KMeans(k=k, seed=seed, weightCol="weight", initMode="random", maxIter=200, tol=1e-3).fit(points)
            for seed in range(1, STARTS + 1)
        ]
    finally:
        points.unpersist()
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return best.transform(placed).select(*cards.columns, (F.col("prediction") + 1).alias("segment"))
