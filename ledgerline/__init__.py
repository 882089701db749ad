"""ledgerline: card-banking ETL, requests and reports as Spark DataFrame jobs.

Raw branch, customer, card-transaction, loan-page and ZIP-change feeds are cleaned into typed
tables, published to a catalog, CSV or a database, and queried by account requests and reports.
Every function maps DataFrames to DataFrames; I/O lives in ``ledgerline.sources``.
"""

__version__ = "0.1.0"
