"""Metric series reports: hourly profiles, daily growth and spike episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.functions.parse import period_start, utc_day
from ledgerworks.operators.alarms import distinct_samples
from ledgerworks.session import broadcast_if_small, stored

DAY_SECONDS = 86_400


def metric_values(samples: DataFrame, namespace: str, metric_name: str) -> DataFrame:
    """Distinct, non-null samples of one metric."""
    return distinct_samples(
        samples.where((F.col("namespace") == namespace) & (F.col("metric_name") == metric_name))
    ).where(F.col("value").isNotNull())


def hourly_profile(values: DataFrame) -> DataFrame:
    """Sample count, mean, min and max per resource and UTC hour."""
    return (
        values.groupBy("resource", period_start("ts", F.lit(3600)).alias("hour"))
        .agg(F.count("value").alias("samples"), F.avg("value").alias("avg_value"),
             F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )


def daily_growth(values: DataFrame) -> DataFrame:
    """Largest value per series and UTC day, and its change from the day before.

    The day before counts only when it is the calendar day just before, so a
    day without values leaves the next day's previous value null. The window
    runs over the daily maxima, one row per series and day.
    """
    daily = values.groupBy("resource", "storage_type", utc_day("ts").alias("day")).agg(
        F.max("value").alias("max_bytes")
    )
    w = Window.partitionBy("resource", "storage_type").orderBy("day")
    prev = F.when(F.date_add(F.lag("day").over(w), 1) == F.col("day"),
                  F.lag("max_bytes").over(w))
    return daily.withColumn("previous_max_bytes", prev).select(
        "resource", "storage_type", "day", "max_bytes", "previous_max_bytes",
        (F.col("max_bytes") - F.col("previous_max_bytes")).alias("growth_bytes"),
    )


def spike_episodes(values: DataFrame, threshold: float = 80.0, max_gap_seconds: int = 300,
                   chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Maximal runs of consecutive samples above ``threshold`` per resource.

    Neighbours in a run are at most ``max_gap_seconds`` apart; a sample at or
    below the threshold, or a longer gap, ends the run.

    A window over a whole resource would put a hot resource in one task, so
    the ordered scan is split into time chunks per resource. Windows run
    within a chunk; each chunk's first sample learns its predecessor from the
    previous chunk's last sample, and episode numbers are offset by the
    starts counted in earlier chunks. Both corrections come from a per-chunk
    summary that has one row per resource and chunk. It is written once, so that
    checking its size does not repeat the work, and broadcast when small.
    """
    series = ["resource"]
    order = [F.col("ts"), F.col("sample_id")]
    s = values.select(
        "resource", "ts", "sample_id", "value",
        (F.col("value") > threshold).alias("high"),
        F.floor(F.unix_seconds("ts") / chunk_seconds).alias("chunk"),
    )
    in_chunk = Window.partitionBy(*series, "chunk").orderBy(*order)
    s = s.withColumns({
        "prev_ts": F.lag("ts").over(in_chunk),
        "prev_high": F.lag("high").over(in_chunk),
        "is_last": F.lead("ts").over(in_chunk).isNull(),
    })

    chunk_last = s.where("is_last").select(*series, "chunk", "ts", "high")
    chunk_order = Window.partitionBy(*series).orderBy("chunk")
    carried = chunk_last.select(
        *series, "chunk",
        F.lag("ts").over(chunk_order).alias("carry_ts"),
        F.lag("high").over(chunk_order).alias("carry_high"),
    )
    s = s.join(broadcast_if_small(stored(carried, "chunk_ends")), [*series, "chunk"], "left").withColumns({
        "prev_ts": F.coalesce("prev_ts", "carry_ts"),
        "prev_high": F.coalesce("prev_high", "carry_high"),
    })
    gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
    continues = F.coalesce(
        F.col("prev_high") & (gap <= F.lit(max_gap_seconds * 1_000_000)), F.lit(False)
    )
    s = s.withColumn("start", (F.col("high") & ~continues).cast("int"))

    s = s.withColumn("local_starts", F.sum("start").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chunk_starts = s.groupBy(*series, "chunk").agg(F.sum("start").alias("n_starts"))
    offsets = chunk_starts.select(
        *series, "chunk",
        F.coalesce(F.sum("n_starts").over(
            chunk_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
    )
    s = s.join(broadcast_if_small(stored(offsets, "chunk_offsets")), [*series, "chunk"], "left").withColumn(
        "episode", F.col("offset") + F.col("local_starts")
    )
    return (
        s.where("high")
        .groupBy(*series, "episode")
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
             F.count(F.lit(1)).alias("samples"), F.max("value").alias("peak"))
        .drop("episode")
    )
