"""Landing ledger files in the raw folder as CSV with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerworks.sources.ledger import LEDGER_FIELDS, current_lines, read_ledger_csv


def land_raw_ledger(lines: DataFrame, raw_dir: str) -> None:
    """Write each file name's latest landing as CSV under ``raw_dir``.

    Files are split by ``source_file``; a file name that lands again replaces
    only its own folder (dynamic partition overwrite), and landing the same
    input twice gives the same folder. Nulls are written as empty fields and
    empty texts as quoted empty fields, padding is kept, so the files read
    back exactly.
    """
    latest = current_lines(lines).select(*LEDGER_FIELDS, "source_file")
    (latest.hint("rebalance", "source_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .partitionBy("source_file")
     .csv(raw_dir))


def read_raw_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw folder read back: 17 text fields plus ``source_file``."""
    return read_ledger_csv(spark, raw_dir).select(*LEDGER_FIELDS, "source_file")
