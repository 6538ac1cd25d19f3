"""Incremental ingestion of landed ledger files with Structured Streaming.

Landed files are read as a file stream with a fixed schema; the checkpoint
records which files were processed, so a stopped job resumes where it left
off. Each file name is taken at its first landing only: every micro-batch
keeps, per file name, its earliest landing in the batch and drops names
already ingested by earlier batches. Batch output is written to a folder
named by the batch id and skipped when that folder is already complete, so
a batch replayed after a failure neither doubles nor loses lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerworks.session import broadcast_if_small, path_exists
from ledgerworks.sources.ledger import LEDGER_FIELDS, landing_per_file

BATCH_COLUMN = "batch_id"


def batch_written(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether the folder of ``batch_id`` under ``root`` holds a completed write."""
    return path_exists(spark, f"{root}/{BATCH_COLUMN}={batch_id}/_SUCCESS")


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder unless already complete."""
    if not batch_written(df.sparkSession, root, batch_id):
        df.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")


def ensure_table(spark: SparkSession, root: str, schema: StructType) -> None:
    """Create a batch-partitioned table folder, with an empty first batch, if absent."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{BATCH_COLUMN}=-1")


def read_batches(spark: SparkSession, root: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """Rows of all written batches, or of those before ``before``."""
    full = StructType(schema.fields + [StructField(BATCH_COLUMN, LongType())])
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    return df if before is None else df.where(F.col(BATCH_COLUMN) < before)


# Batches after which the file names taken so far are written together.
NAMES_PER_SNAPSHOT = 20

NAMES_SCHEMA = StructType([StructField("source_file", StringType()),
                           StructField("file_id", LongType())])


def taken_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """File names taken in all batches before ``batch_id``.

    Every NAMES_PER_SNAPSHOT batches the names so far are written as one
    snapshot, so a batch opens that and the few batches since, however many
    there were before.
    """
    start = batch_id - batch_id % NAMES_PER_SNAPSHOT
    parts = [f"{root}/{BATCH_COLUMN}={b}" for b in range(start, batch_id)]
    if start:
        snapshot = f"{root}_snapshots/{start}"
        if not path_exists(spark, f"{snapshot}/_SUCCESS"):
            earlier = taken_before(spark, root, start - 1).unionByName(spark.read.schema(NAMES_SCHEMA).parquet(f"{root}/{BATCH_COLUMN}={start - 1}"))
            earlier.write.mode("overwrite").parquet(snapshot)
        parts.append(snapshot)
    return spark.read.schema(NAMES_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], NAMES_SCHEMA)


def first_landings_of_batch(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Per file name in the batch, its earliest landing, unless the name was seen."""
    firsts = landing_per_file(batch, latest=False)
    return firsts.join(seen.select("source_file"), "source_file", "left_anti")


def ingest_stream(spark: SparkSession, landing_dir: str, schema: StructType, table_root: str,
                  names_root: str, checkpoint: str):
    """Start the ingestion query over ``landing_dir``; process what is there, then stop.

    ``table_root`` receives the 17 ledger fields and ``file_id`` of every new
    line; ``names_root`` records which landing each file name was taken from.
    """
    ensure_table(spark, table_root, line_schema(schema))
    ensure_table(spark, names_root, NAMES_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = taken_before(spark, names_root, batch_id)
        new = first_landings_of_batch(batch, seen)
        write_batch_once(new, names_root, batch_id)
        # A landing may arrive in several batches: all that were taken so far count.
        accepted = taken_before(spark, names_root, batch_id + 1).select("file_id")
        lines = batch.join(broadcast_if_small(accepted), "file_id", "left_semi")
        write_batch_once(lines.select(*LEDGER_FIELDS, "file_id"), table_root, batch_id)

    return (
        spark.readStream.schema(schema).parquet(landing_dir)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def line_schema(schema: StructType) -> StructType:
    """The refined table's columns: the 17 ledger fields and ``file_id``."""
    return StructType([schema[c] for c in LEDGER_FIELDS] + [schema["file_id"]])


def read_ingested(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """The refined table: every ingested line, without the batch column."""
    return read_batches(spark, table_root, line_schema(schema)).drop(BATCH_COLUMN)


def stream_ingested(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """The refined table as a file stream: each ingested batch once, in batch order."""
    full = StructType(line_schema(schema).fields + [StructField(BATCH_COLUMN, LongType())])
    return (spark.readStream.schema(full).option("basePath", table_root).parquet(table_root)
            .drop(BATCH_COLUMN))
