"""Log records: retention by group policy and run, level and error summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.parse import period_start, seconds_between
from ledgerworks.session import broadcast_if_small


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per ``record_id``, with the given columns or else all.

    Repeated deliveries of a record are whole-row copies, so a hash
    ``distinct`` (combined map-side) keeps one of each.
    """
    return (records.select("record_id", *columns) if columns else records).distinct()


def with_policy(records: DataFrame, policies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Attach each record's retention and whether it has expired as of ``as_of``.

    Group names match exactly (case and trailing slash count). A record expires
    when it has a policy and its time is before ``as_of`` minus the retention
    in whole days; a record exactly at the cut-off stays.
    """
    p = broadcast_if_small(
        policies.select(F.col("log_group").alias("_policy_group"), "retention_days"), 100_000
    )
    joined = records.join(p, records["log_group"] == p["_policy_group"], "left").drop("_policy_group")
    cutoff = F.lit(as_of) - F.make_dt_interval(days=F.col("retention_days"))
    return joined.withColumn(
        "expired", F.coalesce(F.col("ts") < cutoff, F.lit(False))
    )


def retained(records: DataFrame, policies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The records a retention run keeps, columns unchanged."""
    return with_policy(records, policies, as_of).where(~F.col("expired")).select(*records.columns)


def expired(records: DataFrame, policies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The records a retention run removes, columns unchanged."""
    return with_policy(records, policies, as_of).where(F.col("expired")).select(*records.columns)


def retention_preview(records: DataFrame, policies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per log group: retention, kept and expired counts, oldest kept time."""
    return (
        with_policy(records, policies, as_of)
        .groupBy("log_group")
        .agg(
            F.first("retention_days", ignorenulls=True).alias("retention_days"),
            F.count_if(~F.col("expired")).alias("kept"),
            F.count_if(F.col("expired")).alias("expired"),
            F.min(F.when(~F.col("expired"), F.col("ts"))).alias("oldest_kept_ts"),
        )
    )


def retention_savings(records: DataFrame, policies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per log group: stored message bytes the retention run frees and keeps.

    Every stored row counts, repeated deliveries included, because the run
    deletes rows, not distinct records. Bytes are the UTF-8 length of the
    message text; ``freed_share`` is freed bytes over all bytes of the group.
    """
    size = F.octet_length(F.col("message")).cast("long")
    out = (
        with_policy(records, policies, as_of)
        .groupBy("log_group")
        .agg(
            F.first("retention_days", ignorenulls=True).alias("retention_days"),
            F.count_if(F.col("expired")).alias("expired_rows"),
            F.coalesce(F.sum(F.when(F.col("expired"), size)), F.lit(0)).alias("freed_bytes"),
            F.coalesce(F.sum(F.when(~F.col("expired"), size)), F.lit(0)).alias("kept_bytes"),
        )
    )
    total = F.col("freed_bytes") + F.col("kept_bytes")
    return out.withColumn(
        "freed_share", F.when(total > 0, F.round(F.col("freed_bytes") / total, 4)).cast("double")
    )


def _level_is(level: str) -> Column:
    return F.upper(F.trim(F.col("level"))) == level


def error_signature(message: Column) -> Column:
    """First line of a message, trimmed, with each run of ASCII digits as ``#``."""
    first_line = F.substring_index(message, "\n", 1)
    return F.regexp_replace(F.trim(first_line), "[0-9]+", "#")


def error_signatures(records: DataFrame) -> DataFrame:
    """Recurring error messages per group, by digit-free first-line signature."""
    return (
        distinct_records(records)
        .where(_level_is("ERROR"))
        .groupBy("log_group", error_signature(F.col("message")).alias("signature"))
        .agg(F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"),
             F.max("ts").alias("last_ts"))
    )


def run_summary(records: DataFrame) -> DataFrame:
    """Per job run (group and stream name): first and last time, warnings, errors."""
    return (
        distinct_records(records, "log_group", "stream_name", "ts", "level")
        .where(F.col("stream_name").isNotNull())
        .groupBy("log_group", "stream_name")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
             F.count(F.lit(1)).alias("records"),
             F.count_if(_level_is("WARN")).alias("warnings"),
             F.count_if(_level_is("ERROR")).alias("errors"))
    )


def level_counts(records: DataFrame) -> DataFrame:
    """Records per group, UTC hour of event time and level."""
    return (
        distinct_records(records, "log_group", "ts", "level")
        .groupBy("log_group", period_start("ts", F.lit(3600)).alias("hour"), "level")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def ingestion_anomalies(records: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Records ingested before their event time, or more than ``late_seconds`` after."""
    lag = seconds_between("ingested_at", "ts")
    return (
        distinct_records(records, "log_group", "ts", "ingested_at")
        .withColumn("lag_seconds", lag)
        .withColumn("kind", F.when(F.col("lag_seconds") < 0, "skew")
                    .when(F.col("lag_seconds") > late_seconds, "late"))
        .where(F.col("kind").isNotNull())
        .select("record_id", "log_group", "ts", "ingested_at", "lag_seconds", "kind")
    )


def ingestion_lag_percentiles(records: DataFrame) -> DataFrame:
    """Approximate median, 95th and 99th percentile of ingestion lag per group."""
    q = F.percentile_approx(seconds_between("ingested_at", "ts"), [0.5, 0.95, 0.99], 10000)
    return (
        distinct_records(records, "log_group", "ts", "ingested_at")
        .groupBy("log_group")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("log_group", "records", F.col("q")[0].alias("p50"),
                F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


FINAL_STATES = ["SUCCEEDED", "FAILED", "STOPPED", "TIMEOUT"]
STATE_REPORT = r"\AJob run (\S+) state: (\S+)\z"


def run_outcomes(records: DataFrame) -> DataFrame:
    """First report, final state and due notification of each job run.

    Only the first report of a final state counts. Repeated deliveries change
    neither minimum, so they need not be removed.
    """
    reports = records.where(F.col("message").rlike(STATE_REPORT)).select(
        F.regexp_extract("message", STATE_REPORT, 1).alias("run_id"), "ts", "record_id",
        F.regexp_extract("message", STATE_REPORT, 2).alias("state"),
    )
    final = F.when(F.col("state").isin(FINAL_STATES), F.struct("ts", "record_id", "state"))
    runs = reports.groupBy("run_id").agg(F.min("ts").alias("first_report_ts"), F.min(final).alias("final"))
    return runs.select(
        "run_id", "first_report_ts", F.col("final.state").alias("final_state"), F.col("final.ts").alias("finished_at"),
        F.when(F.col("final.state") == "SUCCEEDED", "success").when(F.col("final").isNotNull(), "failure").alias("notification"),
    )
