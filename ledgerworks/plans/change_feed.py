"""The daily summary as a feed of changes: what each landing added and took away.

A landing adds its own lines and takes away those of the landing it replaces.
Publishing reads only the lines of landings that are new to the feed and of
those they replace; what was published stays as it is. Summed up, the feed gives
the daily summary, so copies of it can be kept right without being rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.operators import typed
from ledgerworks.plans.staging import declaration
from ledgerworks.session import broadcast_if_small, fresh_path, path_exists, stored
from ledgerworks.sources.ledger import read_table


def landing_order(lines: DataFrame) -> DataFrame:
    """``file_id, landed_at, replaces``: each landing and the one of its file name before it."""
    order = Window.partitionBy("source_file").orderBy("landed_at", "file_id")
    landings = lines.select("source_file", "landed_at", "file_id").distinct()
    return landings.select("file_id", "landed_at", F.lag("file_id").over(order).alias("replaces"))


def summary_changes(lines: DataFrame, decl: list[typed.StagingColumn], landings: DataFrame) -> DataFrame:
    """Signed rows of the given ``landings(file_id, landed_at, replaces)``.

    Only lines that load into staging count. Dates and products whose count and
    amount stay the same give no row.
    """
    added = landings.select("file_id", F.col("file_id").alias("_by"), F.col("landed_at").alias("_at"), F.lit(1).alias("_sign"))
    taken = landings.where("replaces is not null").select(F.col("replaces").alias("file_id"), F.col("file_id").alias("_by"), F.col("landed_at").alias("_at"), F.lit(-1).alias("_sign"))
    touched = lines.join(broadcast_if_small(added.unionByName(taken)), "file_id")
    loaded = typed.with_staging_conversion(touched, decl).where(F.size("failed_columns") == 0)
    changes = loaded.groupBy(
        F.col("_by").alias("file_id"), F.col("_at").alias("landed_at"), F.col("_staged_date").alias("transaction_date"), F.col("product").alias("category")
    ).agg(
        F.sum("_sign").alias("count_change"),
        F.coalesce(F.sum(F.col("_staged_sales") * F.col("_sign")), F.lit(0)).cast("decimal(22,2)").alias("amount_change"),
    )
    return changes.where((F.col("count_change") != 0) | (F.col("amount_change") != 0))


def publish_changes(spark: SparkSession, lines: DataFrame, decl: list[typed.StagingColumn], feed: str) -> DataFrame:
    """Append the changes of all landings that the feed at ``feed`` does not know yet; returns the feed.

    ``feed/landings`` lists the landings taken so far. It is written last: a run
    that breaks off before is repeated, and changes that it had already written
    are not written again.
    """
    known, changes = f"{feed}/landings", f"{feed}/changes"
    landings = landing_order(lines)
    for done in (known, changes):
        if path_exists(spark, f"{done}/_SUCCESS"):
            landings = landings.join(spark.read.parquet(done).select("file_id").distinct(), "file_id", "left_anti")
    landings = stored(landings, "new_landings")
    summary_changes(lines, decl, landings).write.mode("append").parquet(changes)
    landings.write.mode("append").parquet(known)
    return spark.read.parquet(changes)


def summary_of(changes: DataFrame) -> DataFrame:
    """The daily summary that a feed adds up to; null amounts count as 0 and groups without lines are gone."""
    return changes.groupBy("transaction_date", "category").agg(
        F.sum("count_change").alias("transaction_count"), F.sum("amount_change").cast("decimal(22,2)").alias("total_amount")
    ).where("transaction_count != 0")


def daily_summary_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each landing of the ledger changed in the daily summary."""
    return publish_changes(spark, read_table(spark, base_dir, "ledger_lines"), declaration(spark, base_dir), fresh_path(spark, "change_feed"))
