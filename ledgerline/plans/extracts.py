"""Tables for analysts, with tokens in place of social security and card numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.tokens import tokenizer
from ledgerline.sources.catalog import TableSpec, publish_tables, qualified_name

TRANSACTIONS, CUSTOMERS = "analyst_transactions", "analyst_customers"


def analyst_extract(
    spark: SparkSession, transactions: DataFrame, customers: DataFrame, secret: str, root: str
) -> DataFrame:
    """Publish both tables together and return the transactions.

    Takes distinct cleaned transactions and current customers. The tables join on ``card_token`` and
    ``holder_token``. Of customers, only the state is kept besides.
    """
    card, holder = tokenizer(secret, "card"), tokenizer(secret, "holder")
    tokens = {
        "credit_card_no": card(F.col("credit_card_no")).alias("card_token"),
        "cust_ssn": holder(F.col("cust_ssn")).alias("holder_token"),
    }
    masked = transactions.select(*[tokens.get(c, F.col(c)) for c in schemas.TRANSACTION_COLUMNS])
    people = customers.select(
        holder(F.col("ssn")).alias("holder_token"), card(F.col("credit_card_no")).alias("card_token"), "cust_state"
    )
    publish_tables(spark, {TRANSACTIONS: TableSpec(masked), CUSTOMERS: TableSpec(people)}, root)
    return spark.table(qualified_name(spark, TRANSACTIONS))
