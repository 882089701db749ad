"""SQL text with bound parameters over registered views.

Values are passed as named parameter markers (``:name``) and bound by Spark's parser, never
pasted into the text, so a quote or ``OR`` in a value matches literally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Transaction count and value of the branches of one state (views: transactions, branches).
TOTALS_BY_BRANCH_STATE_SQL = """
SELECT upper(:state) AS branch_state,
       count(*) AS transaction_count,
       CAST(sum(t.transaction_value) AS DECIMAL(28,2)) AS total_value
FROM transactions t JOIN branches b ON t.branch_code = b.branch_code
WHERE lower(b.branch_state) = lower(:state)
GROUP BY 1
"""

# A customer's account details by first name and SSN suffix (view: customers).
CUSTOMER_ACCOUNT_SQL = """
SELECT * FROM customers
WHERE lower(first_name) = lower(:first_name)
  AND right(CAST(ssn AS STRING), 4) = :ssn_last4
  AND :ssn_last4 RLIKE '^[0-9]{4}$'
"""


def parameterized_sql(spark: SparkSession, text: str, args: Mapping[str, object]) -> DataFrame:
    """Run ``text`` with its ``:name`` markers bound to ``args``."""
    return spark.sql(text, args=dict(args))
