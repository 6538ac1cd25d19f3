"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# A broadcast side is sent whole to every executor; above this many rows the
# join falls back to a shuffle join (with adaptive skew handling).
DEFAULT_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and job outputs.

    This is the folder named in ``spark.checkpoint.dir`` or given to
    ``setCheckpointDir``; when a session names none, job outputs go below the
    session's warehouse folder, which is where its catalog tables live anyway.
    Files written there survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerworks_work"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of ``name``."""
    return f"{shared_dir(spark)}/ledgerworks/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so later uses do not recompute it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """List the folders of files read within in a few tasks per core, unless the session sets a number.

    Spark starts a task for each of up to 10,000 folders, which takes far longer
    than looking into them.
    """
    if spark.conf.get(LISTING_CONF, None) is not None:
        yield
        return
    spark.conf.set(LISTING_CONF, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_CONF)


def fresh_table_name(prefix: str) -> str:
    """A catalog table name no other run of the same session uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``.

    The count is an action over an already-reduced frame (landings, rules,
    policies); larger frames are joined by shuffle instead.
    """
    n = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return F.broadcast(df) if n <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it.

    This is a metadata lookup on the driver: no job runs and no error is
    logged when the path is missing.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
