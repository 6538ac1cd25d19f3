"""Continuously maintained totals and summaries over streamed ledger and log data.

Each query keeps its progress and aggregation state in its checkpoint, so a
stopped query resumes without repeating or losing input. Repeats are removed
with streaming deduplication, whose state holds every distinct key seen; a
large deployment should use the RocksDB state store provider. After each
micro-batch the complete result is written as a new version of a catalog
table, so readers always see one whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerworks.functions.parse import utc_day
from ledgerworks.operators import aggregates as agg
from ledgerworks.operators import cleaning, typed
from ledgerworks.sinks.parquet import replace_table_files
from ledgerworks.sources.ledger import LEDGER_FIELDS


def publish_complete(stream: DataFrame, table: str, root: str, checkpoint: str) -> StreamingQuery:
    """Run a complete-mode aggregation, publishing each result as a table version."""
    spark = stream.sparkSession

    def publish(result: DataFrame, batch_id: int) -> None:
        replace_table_files(spark, result, table, root)

    return (
        stream.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def segment_totals_stream(lines: DataFrame) -> DataFrame:
    """Segment totals of streamed lines, repeats removed across the whole stream.

    The state keeps a digest of each distinct line instead of its texts. Fields
    are named in what is digested and nulls left out, so only equal lines agree.
    """
    digest = F.sha2(F.to_json(F.struct(*LEDGER_FIELDS)), 256)
    clean = cleaning.drop_incomplete(lines).select("country", "segment", "product", "sales", "profit", digest.alias("digest"))
    return agg.segment_totals(clean.dropDuplicates(["digest"]))


def daily_summary_stream(lines: DataFrame, decl: list[typed.StagingColumn]) -> tuple[DataFrame, DataFrame]:
    """The daily summary by date and product of loading lines, and the failing lines."""
    converted = typed.with_staging_conversion(lines, decl)
    summary = agg.daily_summary(typed.staged_rows(converted, decl))
    rejected = typed.rejected_rows(converted).select(
        "file_id", "id", "failed_columns", *[c for c in LEDGER_FIELDS if c != "id"]
    )
    return summary, rejected


def append_files(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet folder with the exactly-once file sink."""
    return (
        stream.writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def log_level_counts_stream(records: DataFrame) -> DataFrame:
    """Distinct records per log group, UTC day and level."""
    return (
        records.dropDuplicates(["record_id"])
        .groupBy("log_group", utc_day("ts").alias("day"), "level")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {exc}")
