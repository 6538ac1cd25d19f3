"""Threshold alarms over metric series, evaluated per fixed period.

A rule names a metric (namespace, metric name), a statistic, a period length,
a number of evaluation periods ``n``, a threshold and a comparison. Samples
are grouped into epoch-aligned, half-open periods per series (resource,
storage type). A non-empty period's state is:

* ``INSUFFICIENT_DATA`` if it or any of the ``n - 1`` periods before is empty,
* ``ALARM`` if all ``n`` breach the threshold,
* ``OK`` otherwise.

A transition is a period whose state differs from the period just before,
an empty previous period counting as ``INSUFFICIENT_DATA``.

Rather than a window over each series (one task per series, however hot),
every period statistic is copied forward to the ``n`` periods it influences
and regrouped; the states of a period and of the one before it fall out of
one shuffle aggregation that combines map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.parse import period_index
from ledgerworks.operators.logs import distinct_records
from ledgerworks.session import broadcast_if_small

SERIES = ["resource", "storage_type"]
RULE_COLUMNS = ["alarm_name", "statistic", "period_seconds", "evaluation_periods",
                "threshold", "comparison", "sends_ok"]

ALARM, OK, INSUFFICIENT = "ALARM", "OK", "INSUFFICIENT_DATA"


@dataclass(frozen=True)
class AlarmRule:
    """One alarm definition, as held in an alarm rules table."""

    alarm_name: str
    namespace: str
    metric_name: str
    statistic: str
    period_seconds: int
    evaluation_periods: int
    threshold: float
    comparison: str = "GreaterThanThreshold"
    sends_ok: bool = True

    def as_frame(self, spark: SparkSession) -> DataFrame:
        schema = ("alarm_name string, namespace string, metric_name string, statistic string, "
                  "period_seconds int, evaluation_periods int, threshold double, "
                  "comparison string, sends_ok boolean")
        return spark.createDataFrame([tuple(self.__dict__.values())], schema)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per delivered sample.

    Re-deliveries of a sample are exact copies of the whole row, so a whole-row
    ``distinct`` keeps one per ``sample_id``; it runs as a hash aggregate
    combined map-side, where keeping the other columns of a key-only
    deduplication would need a sort of all samples.
    """
    return samples.distinct()


def rule_samples(samples: DataFrame, rules: DataFrame, keep_null_values: bool = False) -> DataFrame:
    """Samples of each rule's metric, tagged with the rule and the period index."""
    s = distinct_samples(samples)
    if not keep_null_values:
        s = s.where(F.col("value").isNotNull())
    r = broadcast_if_small(rules.select("namespace", "metric_name", *RULE_COLUMNS), 10_000)
    return (
        s.join(r, ["namespace", "metric_name"])
        .withColumn("period_idx", period_index("ts", "period_seconds"))
    )


def _statistic(stat: Column) -> Column:
    return (
        F.when(stat == "Average", F.col("mean_value"))
        .when(stat == "Maximum", F.col("max_value"))
        .when(stat == "Minimum", F.col("min_value"))
        .when(stat == "Sum", F.col("sum_value"))
        .when(stat == "SampleCount", F.col("samples").cast("double"))
    )


def _breaches(value: Column, threshold: Column, comparison: Column) -> Column:
    return (
        F.when(comparison == "GreaterThanThreshold", value > threshold)
        .when(comparison == "GreaterThanOrEqualToThreshold", value >= threshold)
        .when(comparison == "LessThanThreshold", value < threshold)
        .when(comparison == "LessThanOrEqualToThreshold", value <= threshold)
    )


def period_statistics(tagged: DataFrame) -> DataFrame:
    """Count, mean, min, max and the rule's statistic per rule, series and period."""
    stats = tagged.groupBy("alarm_name", *SERIES, "period_idx", *RULE_COLUMNS[1:]).agg(
        F.count("value").alias("samples"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
    )
    return stats.withColumns({
        "period_start": F.timestamp_seconds(F.col("period_idx") * F.col("period_seconds")),
        "value": _statistic(F.col("statistic")),
    }).withColumn("breach", _breaches(F.col("value"), F.col("threshold"), F.col("comparison")))


def period_states(stats: DataFrame) -> DataFrame:
    """State of each non-empty period and of the period just before it."""
    n = F.col("evaluation_periods")
    spread = stats.select(
        "alarm_name", *SERIES, *RULE_COLUMNS[1:], "period_idx", "value", "breach",
        F.explode(F.sequence(F.lit(0), n)).alias("j"),
    ).withColumn("target", F.col("period_idx") + F.col("j"))
    j, breach = F.col("j"), F.col("breach")
    cur = j < n
    prev = (j >= 1) & (j <= n)
    grouped = spread.groupBy("alarm_name", *SERIES, "target", *RULE_COLUMNS[1:]).agg(
        F.max(F.when(j == 0, F.col("value"))).alias("value"),
        F.max((j == 0).cast("int")).alias("present"),
        F.count_if(cur).alias("cur_n"),
        F.count_if(cur & breach).alias("cur_breach"),
        F.max((j == 1).cast("int")).alias("prev_present"),
        F.count_if(prev).alias("prev_n"),
        F.count_if(prev & breach).alias("prev_breach"),
    ).where(F.col("present") == 1)

    def state(count: Column, breaches: Column) -> Column:
        return (F.when(count < n, F.lit(INSUFFICIENT))
                .when(breaches == n, F.lit(ALARM)).otherwise(F.lit(OK)))

    return grouped.select(
        "alarm_name", *SERIES, F.col("target").alias("period_idx"), *RULE_COLUMNS[1:],
        F.timestamp_seconds(F.col("target") * F.col("period_seconds")).alias("period_start"),
        "value",
        state(F.col("cur_n"), F.col("cur_breach")).alias("state"),
        F.when(F.col("prev_present") == 0, F.lit(INSUFFICIENT))
        .otherwise(state(F.col("prev_n"), F.col("prev_breach"))).alias("previous_state"),
    )


def alarm_states(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Statistic and state of every non-empty period of every rule and series."""
    return period_states(period_statistics(rule_samples(samples, rules)))


def transitions(states: DataFrame) -> DataFrame:
    """Periods entering ALARM, and entering OK where the rule sends OK."""
    s = F.col("state")
    return states.where(
        ((s == ALARM) | ((s == OK) & F.col("sends_ok"))) & (s != F.col("previous_state"))
    )


def backtest(samples: DataFrame, rules: DataFrame, percents: list[int], most_periods: int) -> DataFrame:
    """Alarms that each rule would have raised with other thresholds and evaluation periods.

    Every rule is tried with each of ``percents`` of its threshold and with 1
    to ``most_periods`` evaluation periods; a period breaches when its statistic
    lies above the threshold tried. The lowest of the last ``n`` values decides
    that for all thresholds at once, so periods are copied forward once for all
    settings, as for the alarm states.
    """
    stats = period_statistics(rule_samples(samples, rules))
    spread = stats.select(
        "alarm_name", *SERIES, "threshold", "value", "period_idx", F.explode(F.sequence(F.lit(0), F.lit(most_periods))).alias("j")
    )
    past = spread.groupBy("alarm_name", *SERIES, "threshold", (F.col("period_idx") + F.col("j")).alias("period_idx")).agg(
        *[F.max(F.when(F.col("j") == j, F.col("value"))).alias(f"v{j}") for j in range(most_periods + 1)]
    )

    def lowest(first: int, n: int) -> Column:
        values = F.array(*[F.col(f"v{j}") for j in range(first, first + n)])
        return F.when(F.forall(values, lambda v: v.isNotNull()), F.array_min(values))

    tried = F.array(*[
        F.struct(F.lit(n).alias("evaluation_periods"), lowest(0, n).alias("now"), lowest(1, n).alias("before"))
        for n in range(1, most_periods + 1)
    ])
    percent = F.explode(F.array(*[F.lit(p) for p in percents])).alias("threshold_percent")
    # The rule's own threshold is taken as it is, without rounding.
    limit = F.when(F.col("threshold_percent") == 100, F.col("threshold")).otherwise(F.col("threshold") * F.col("threshold_percent") / 100)
    setting = ["alarm_name", "threshold_percent", "evaluation_periods"]
    in_alarm = past.select("alarm_name", "resource", "threshold", F.inline(tried)).where("now is not null").select("*", percent).where(F.col("now") > limit)
    per_resource = in_alarm.groupBy(*setting, "resource").agg(
        F.count_if(~F.coalesce(F.col("before") > limit, F.lit(False))).alias("alarms"), F.count(F.lit(1)).alias("alarm_periods")
    )
    found = per_resource.groupBy(*setting).agg(
        F.sum("alarms").alias("alarms"), F.sum("alarm_periods").alias("alarm_periods"), F.count("resource").alias("resources")
    )
    settings = rules.select("alarm_name", percent).select("*", F.explode(F.sequence(F.lit(1), F.lit(most_periods))).alias("evaluation_periods"))
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("alarms", "alarm_periods", "resources")}
    return settings.join(found, setting, "left").withColumns(counts)


def empty_period_runs(stats: DataFrame) -> DataFrame:
    """Runs of empty periods between a series' first and last non-empty period.

    The window runs over period statistics, whose size per series is bounded
    by the time span over the period length, not by the number of samples.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("alarm_name", *SERIES).orderBy("period_idx")
    p = F.col("period_seconds")
    return (
        stats.withColumn("prev_idx", F.lag("period_idx").over(w))
        .where(F.col("period_idx") - F.col("prev_idx") > 1)
        .select(
            "alarm_name", *SERIES,
            F.timestamp_seconds((F.col("prev_idx") + 1) * p).alias("gap_start"),
            F.timestamp_seconds(F.col("period_idx") * p).alias("gap_end"),
            (F.col("period_idx") - F.col("prev_idx") - 1).alias("empty_periods"),
        )
    )


def error_context(raised: DataFrame, records: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """What was logged as an error while each of the ``raised`` alarms built up.

    An alarm builds up from the start of its first breaching period to the end
    of its last. Alarms of many series share these spans, so errors are looked
    up once per span. Spans and errors meet in time buckets, and an alarm
    without errors stays with a count of 0.
    """
    n, p = F.col("evaluation_periods"), F.col("period_seconds")
    first, end = (F.col("period_idx") - n + 1) * p, (F.col("period_idx") + 1) * p
    raised = raised.withColumns({"_from": first.cast("long"), "_to": end.cast("long")})
    width = F.lit(bucket_seconds)
    spans = raised.select("_from", "_to").distinct().withColumn(
        "bucket", F.explode(F.sequence(F.floor(F.col("_from") / width), F.floor((F.col("_to") - 1) / width)))
    )
    errors = distinct_records(records.where(F.upper(F.trim("level")) == "ERROR"), "ts", "stream_name").withColumn(
        "bucket", period_index("ts", width)
    )
    at = F.unix_micros("ts")
    within = (at >= F.col("_from") * 1_000_000) & (at < F.col("_to") * 1_000_000)
    found = errors.join(broadcast_if_small(spans), "bucket").where(within).groupBy("_from", "_to").agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("stream_name").alias("runs"), F.min("ts").alias("first_error_ts")
    )
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("errors", "runs")}
    return raised.join(found, ["_from", "_to"], "left").withColumns(counts | {"build_up_start": F.timestamp_seconds("_from")})
