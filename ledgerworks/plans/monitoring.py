"""Monitoring reports and jobs: metric alarms, metric profiles and log retention.

Each function takes ``(spark, base_dir)``; ``base_dir`` holds the Parquet
tables ``metric_samples``, ``alarm_rules``, ``log_records`` and
``retention_policies``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.parse import utc_day
from ledgerworks.operators import alarms, logs, metrics
from ledgerworks.session import fresh_path, fresh_table_name
from ledgerworks.sinks.parquet import point_table_at, replace_table_files
from ledgerworks.sources.ledger import read_table

# Point in time the retention reports are computed as of.
RETENTION_AS_OF = dt.datetime(2024, 3, 20, 0, 0, 0, tzinfo=dt.timezone.utc)

CPU = ("compute", "cpu_utilization")
STORAGE = ("storage", "bucket_size_bytes")


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_samples")


def _rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "alarm_rules")


def _states(spark: SparkSession, base_dir: str) -> DataFrame:
    return alarms.alarm_states(_samples(spark, base_dir), _rules(spark, base_dir))


def alarm_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistic and state of each non-empty period, for every rule and series."""
    return _states(spark, base_dir).select(
        "alarm_name", "resource", "storage_type", "period_start", "value", "state"
    )


def alarm_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods entering ALARM, and OK where the rule sends OK, for every rule."""
    return alarms.transitions(_states(spark, base_dir)).select(
        "alarm_name", "resource", "storage_type", "period_start", "state", "value"
    )


def alarm_error_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each alarm raised, the errors logged while it built up."""
    raised = alarms.transitions(_states(spark, base_dir)).where(F.col("state") == alarms.ALARM)
    return alarms.error_context(raised, read_table(spark, base_dir, "log_records")).select(
        "alarm_name", "resource", "storage_type", "period_start", "build_up_start", "errors", "runs", "first_error_ts"
    )


def alarm_rule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms of every rule at 50 to 150 percent of its threshold and 1 to 5 evaluation periods."""
    return alarms.backtest(_samples(spark, base_dir), _rules(spark, base_dir), list(range(50, 151, 10)), 5)


def metric_period_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample count, mean, min and max per rule, series and non-empty period."""
    tagged = alarms.rule_samples(_samples(spark, base_dir), _rules(spark, base_dir))
    return alarms.period_statistics(tagged).select(
        "alarm_name", "resource", "storage_type", "period_start", "samples",
        "mean_value", "min_value", "max_value",
    )


def insufficient_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of empty periods inside each rule's series."""
    tagged = alarms.rule_samples(_samples(spark, base_dir), _rules(spark, base_dir))
    return alarms.empty_period_runs(alarms.period_statistics(tagged))


def late_metric_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples received at or after the end of the period they belong to."""
    tagged = alarms.rule_samples(_samples(spark, base_dir), _rules(spark, base_dir),
                                 keep_null_values=True)
    end = F.timestamp_seconds((F.col("period_idx") + 1) * F.col("period_seconds"))
    lateness = (F.unix_micros("received_at") - F.unix_micros(end)) / F.lit(1_000_000.0)
    return (
        tagged.withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") >= 0)
        .select("alarm_name", "sample_id", "resource", "ts", "received_at", "lateness_seconds")
    )


def _cpu_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rules(spark, base_dir).where(
        (F.col("namespace") == CPU[0]) & (F.col("metric_name") == CPU[1])
    )


def cpu_instance_daily_alarm_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instance and UTC day, periods spent in each alarm state."""
    states = alarms.alarm_states(_samples(spark, base_dir), _cpu_rule(spark, base_dir))
    counts = states.groupBy("resource", utc_day("period_start").alias("day")).agg(
        F.count_if(F.col("state") == alarms.ALARM).alias("alarm_periods"),
        F.count_if(F.col("state") == alarms.OK).alias("ok_periods"),
        F.count_if(F.col("state") == alarms.INSUFFICIENT).alias("insufficient_periods"),
    )
    total = F.col("alarm_periods") + F.col("ok_periods") + F.col("insufficient_periods")
    return counts.withColumn("alarm_share", F.col("alarm_periods") / total)


def cpu_alarm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU above 80 percent on average for two 300-second periods: ALARM and OK transitions."""
    rule = alarms.AlarmRule("cpu_high_5min", CPU[0], CPU[1], "Average", 300, 2, 80.0,
                            "GreaterThanThreshold", sends_ok=True)
    states = alarms.alarm_states(_samples(spark, base_dir), rule.as_frame(spark))
    return alarms.transitions(states).select("resource", "period_start", "state", "value")


def storage_alarm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily maximum bucket size above 1,000,000,000 bytes: transitions into ALARM."""
    rule = alarms.AlarmRule("bucket_size_daily", STORAGE[0], STORAGE[1], "Maximum", 86_400, 1,
                            1_000_000_000.0, "GreaterThanThreshold", sends_ok=False)
    states = alarms.alarm_states(_samples(spark, base_dir), rule.as_frame(spark))
    return alarms.transitions(states).select(
        "resource", "storage_type", "period_start", "state", "value"
    )


def hourly_cpu_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU samples, mean, min and max per instance and UTC hour."""
    return metrics.hourly_profile(metrics.metric_values(_samples(spark, base_dir), *CPU))


def cpu_spike_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes of CPU above 80 percent: consecutive high samples at most 300 s apart."""
    return metrics.spike_episodes(metrics.metric_values(_samples(spark, base_dir), *CPU)).select(
        "resource", "start_ts", "end_ts", "samples", "peak"
    )


def bucket_daily_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest bucket size per day and its change from the day before."""
    return metrics.daily_growth(metrics.metric_values(_samples(spark, base_dir), *STORAGE))


def approx_active_instances_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct resources and exact samples per namespace and UTC day."""
    return (
        _samples(spark, base_dir)
        .groupBy("namespace", utc_day("ts").alias("day"))
        .agg(F.approx_count_distinct("resource", 0.02).cast("double").alias("resources"),
             F.count(F.lit(1)).alias("samples"))
    )


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_records")


def _policies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "retention_policies")


def run_log_retention(spark: SparkSession, table: str, policies: DataFrame,
                      as_of: dt.datetime, root: str) -> DataFrame:
    """Rewrite the catalog log table without records expired as of ``as_of``.

    The kept records are written as a new version under ``root``; the table
    is switched to it once the row count is verified.
    """
    kept = logs.retained(spark.table(table), policies, as_of)
    return replace_table_files(spark, kept, table, root)


def log_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log records kept after expiring each group's old records as of 2024-03-20."""
    root = fresh_path(spark, "log_records")
    table = fresh_table_name("log_records")
    point_table_at(spark, table, f"{base_dir.rstrip('/')}/log_records.parquet")
    return run_log_retention(spark, table, _policies(spark, base_dir), RETENTION_AS_OF, root)


def log_retention_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log group, records kept and expired as of 2024-03-20."""
    return logs.retention_preview(_records(spark, base_dir), _policies(spark, base_dir),
                                  RETENTION_AS_OF)


def retention_storage_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log group, message bytes the retention job frees as of 2024-03-20."""
    return logs.retention_savings(_records(spark, base_dir), _policies(spark, base_dir),
                                  RETENTION_AS_OF)


def expired_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the retention job removes as of 2024-03-20."""
    return logs.expired(_records(spark, base_dir), _policies(spark, base_dir), RETENTION_AS_OF)


def log_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per log group, UTC hour and level."""
    return logs.level_counts(_records(spark, base_dir))


def error_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring error messages per group by digit-free signature."""
    return logs.error_signatures(_records(spark, base_dir))


def job_run_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job run in the logs: time span, records, warnings and errors."""
    return logs.run_summary(_records(spark, base_dir))


def log_ingestion_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records ingested before their event time or over an hour after it."""
    return logs.ingestion_anomalies(_records(spark, base_dir))


def approx_ingestion_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate ingestion lag percentiles per log group."""
    return logs.ingestion_lag_percentiles(_records(spark, base_dir))


def job_run_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each job run ended and which notification is due, by its state reports in the logs."""
    return logs.run_outcomes(_records(spark, base_dir))
