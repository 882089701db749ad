"""Cards that will probably go unused, learned from cards that went unused before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Earlier periods of three months that the model learns from: one year, so that each season counts.
PERIODS = 4
#: Days of history that describe a card.
HISTORY = 730
_FEATURES = ("rate", "recent", "idle", "often")


def _described(days: DataFrame, cutoff: dt.date, periods: range) -> DataFrame:
    """Each card as it stood at the cutoff and that many periods before, with whether it lapsed after that."""
    dates = F.array(*[F.add_months(F.lit(cutoff), -3 * p) for p in periods])
    rows = days.select("*", F.explode(dates).alias("at"))
    age = F.datediff("at", "transaction_date")
    before, since = age.between(1, HISTORY), F.col("first_day")
    later = (age <= 0) & (F.col("transaction_date") < F.add_months("at", 3))
    counted = (
        rows.groupBy("credit_card_no", "at")
        .agg(
            F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).alias("used"),
            F.coalesce(F.sum(F.when(age.between(1, 91), F.col("n"))), F.lit(0)).alias("lately"),
            F.min(F.when(age > 0, age)).alias("unused_days"),
            F.min(since).alias("first_day"),
            (F.count_if(later) == 0).alias("lapsed"),
        )
        .where("unused_days IS NOT NULL")
    )
    history = F.least(F.datediff("at", "first_day"), F.lit(HISTORY))
    expected = F.col("used") * 91 / history
    # In quarter steps, so that the number of different cards to learn from is bounded.
    steps = [F.log2(expected + 0.1), F.log2(F.col("lately") + 1.0), F.log2(F.col("unused_days") * 1.0), F.least(expected, F.lit(20.0))]
    return counted.select("credit_card_no", "lapsed", *[(F.round(s * 4) / 4).alias(f) for s, f in zip(steps, _FEATURES, strict=True)])


def card_lapse_model(transactions: DataFrame, customers: DataFrame, work: str, cutoff: str = "2022-10-01") -> DataFrame:
    """The chance that each known card goes unused for three months from ``cutoff``, and whether it did.

    Returns ``credit_card_no, p_lapsed, lapsed`` for the cards of ``customers`` that were used before the
    cutoff. The model learns from what the cards did in the periods before it; later transactions only
    decide ``lapsed``. If all cards did the same in those periods, or there are none, every card gets the
    share of lapsed ones, counted with one more of each kind. Days of use are written once to ``work``.
    """
    # Imported here so that loading the package does not load Spark ML.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    spark, end = transactions.sparkSession, dt.date.fromisoformat(cutoff)
    cards = customers.select("credit_card_no").distinct()
    dated = transactions.where("transaction_date IS NOT NULL").groupBy("credit_card_no", "transaction_date").agg(F.count("*").alias("n"))
    dated.join(cards, "credit_card_no", "left_semi").write.parquet(f"{work}/days")
    days = spark.read.parquet(f"{work}/days")
    days = days.withColumn("first_day", F.lit(days.where(F.col("transaction_date") < F.lit(end)).agg(F.min("transaction_date")).first()[0]).cast("date"))

    vector = array_to_vector(F.array(*_FEATURES)).alias("features")
    past = _described(days.where(F.col("transaction_date") < F.lit(end)), end, range(1, PERIODS + 1))
    alike = past.groupBy(*_FEATURES, F.col("lapsed").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    # One sorted partition of bounded size: the same cards then give the same model, whatever else changes.
    alike.repartition(1).sortWithinPartitions(*_FEATURES, "label").write.parquet(f"{work}/alike")
    points = spark.read.parquet(f"{work}/alike").coalesce(1)
    seen = {r.label: r.weight for r in points.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}  # two rows
    now = _described(days, end, range(1))
    if len(seen) < 2:
        share = (seen.get(1.0, 0) + 1) / (sum(seen.values()) + 2)
        return now.select("credit_card_no", F.lit(share).alias("p_lapsed"), "lapsed")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=200).fit(points.select(vector, "label", "weight"))
    scored = model.transform(now.select("credit_card_no", "lapsed", vector))
    return scored.select("credit_card_no", vector_to_array("probability")[1].alias("p_lapsed"), "lapsed")
