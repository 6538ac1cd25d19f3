"""Sales-ledger analytics on Spark.

Loads landed ledger files, cleans and types them, computes sales, profit,
margin and daily summaries, checks data quality, publishes Parquet tables,
maintains a typed staging table, and evaluates metric alarms and log
retention. Every operator is a plain function from DataFrame to DataFrame
built on the public DataFrame, SQL and Structured Streaming APIs.
"""

from ledgerworks.sources.ledger import LEDGER_FIELDS

__all__ = ["LEDGER_FIELDS"]
