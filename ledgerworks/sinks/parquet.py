"""Parquet sinks and catalog tables whose files are switched, never edited.

A table is rewritten by writing a complete new version of its files beside
the old ones, checking the row count, and then pointing the catalog table at
the new folder. Readers see the old files or the new ones, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite",
                      aggregated: bool = False) -> None:
    """Parquet split into folders by ``keys``, in that order.

    For row-level data the rebalance hint lets adaptive execution split a key
    that holds a large share of the rows over several writers. An aggregate
    has few rows per key but possibly thousands of folders; it is spread over
    as many writer tasks as the cluster has cores (an explicit count, which
    adaptive execution keeps) so folders are written in parallel, each by one
    task.
    """
    if aggregated:
        n = df.sparkSession.sparkContext.defaultParallelism
        df = df.repartition(n, *keys)
    else:
        df = df.hint("rebalance", *keys)
    df.write.mode(mode).partitionBy(*keys).option("compression", "snappy").parquet(path)


def write_single_file(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One Snappy Parquet file, for small results such as an aggregate.

    ``repartition(1)`` keeps the stages before it parallel; only the final
    write runs in one task.
    """
    df.repartition(1).write.mode(mode).option("compression", "snappy").parquet(path)


def table_location(spark: SparkSession, table: str) -> str | None:
    """Current storage folder of a catalog table, or None when it does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location")
    first = rows.first()
    return first["data_type"] if first else None


def write_version(df: DataFrame, root: str) -> tuple[str, int]:
    """Write ``df`` as a new version folder below ``root``; return it and its row count.

    The count is gathered while writing, then checked against the files.
    """
    path = f"{root.rstrip('/')}/v_{uuid.uuid4().hex}"
    obs = Observation("version_rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    written = obs.get["rows"]
    stored = df.sparkSession.read.parquet(path).count()
    if stored != written:
        raise RuntimeError(f"version at {path} holds {stored} rows, expected {written}")
    return path, written


def point_table_at(spark: SparkSession, table: str, path: str) -> None:
    """Create ``table`` over ``path`` or switch its location to ``path``."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")


def replace_table_files(spark: SparkSession, df: DataFrame, table: str, root: str) -> DataFrame:
    """Rewrite ``table`` with the rows of ``df`` as a new version under ``root``."""
    path, _ = write_version(df, root)
    point_table_at(spark, table, path)
    return spark.table(table)
