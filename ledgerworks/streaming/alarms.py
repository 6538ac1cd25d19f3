"""Alarm transitions computed continuously over arriving metric samples.

Samples arrive in order of receipt. A sample counts only if it arrives
within the lateness limit of its measurement time; so once the newest
counted measurement is at ``T``, no period ending at or before ``T - limit``
can still change, and its transition is final.

Every series keeps the statistics of its latest periods as one state value. A
timer at the end of the first undecided period fires when the watermark passes
it: all periods that have ended by then are decided together, and changes of the
alarm's state are appended to the transitions. Periods are dropped once no later
one depends on them, so a series that stops reporting leaves nothing behind.
State is read and written once per series and batch, however many periods
arrive at once after a stop. Samples are summed up per period where they are
read, so a busy instance sends few rows to the task that keeps its state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from ledgerworks.functions.parse import period_index
from ledgerworks.operators.alarms import ALARM, INSUFFICIENT, OK, RULE_COLUMNS, SERIES
from ledgerworks.session import broadcast_if_small

TRANSITIONS_SCHEMA = StructType([
    StructField("alarm_name", StringType()), StructField("resource", StringType()),
    StructField("storage_type", StringType()), StructField("period_start", TimestampType()),
    StructField("state", StringType()), StructField("value", DoubleType()),
])

TRANSITION_COLUMNS = ["alarm_name", "resource", "storage_type", "period_start", "state", "value"]
STATE_KEYS = ["alarm_name", *SERIES, *RULE_COLUMNS[1:]]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def counted(samples: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Samples received no later than ``lateness`` after their measurement time."""
    limit = int(lateness.total_seconds() * 1_000_000)
    return samples.where(F.unix_micros("received_at") - F.unix_micros("ts") <= limit)


def summed_up(samples: DataFrame) -> DataFrame:
    """Count, sum, minimum and maximum of the samples of each series and period that a task reads together."""
    keys = [*STATE_KEYS, "period_idx"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(keys).aggregate([("value", f) for f in ("count", "sum", "min", "max")])
            names = [*keys, "value_count", "value_sum", "value_min", "value_max"]
            yield from sums.select(names).rename_columns([*keys, "samples", "total", "least", "most"]).to_batches()

    types = StructType([samples.schema[k] for k in keys]).add("samples", "long").add("total", "double").add("least", "double").add("most", "double")
    return samples.mapInArrow(run, types)


def series_alarms() -> StatefulProcessor:
    """The state of one rule's series; built here so that it is sent to the workers by value."""
    keys, alarm, ok, insufficient = STATE_KEYS, ALARM, OK, INSUFFICIENT
    columns = TRANSITION_COLUMNS
    sums = {"samples": "sum", "total": "sum", "least": "min", "most": "max"}
    compare = {
        "GreaterThanThreshold": np.greater, "GreaterThanOrEqualToThreshold": np.greater_equal,
        "LessThanThreshold": np.less, "LessThanOrEqualToThreshold": np.less_equal,
    }

    class SeriesAlarms(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.kept = handle.getValueState("periods", "decided long, idx array<long>, samples array<long>, total array<double>, least array<double>, most array<double>")

        def load(self) -> tuple[int | None, pd.DataFrame]:
            """The index before which all periods are decided, and the periods kept, in order."""
            decided, *values = self.kept.get() if self.kept.exists() else (None, [], [], [], [], [])
            return decided, pd.DataFrame(dict(zip(("period_idx", *sums), values, strict=True)))

        def store(self, rule: dict, decided: int | None, periods: pd.DataFrame) -> None:
            """Keep ``periods`` until the first undecided one ends or, without one, until no later one depends on them."""
            if periods.empty:
                self.kept.clear()
                return
            self.kept.update((decided, *(periods[c].tolist() for c in ("period_idx", *sums))))
            idx = periods["period_idx"]
            due = idx if decided is None else idx[idx >= decided]
            end = due.iloc[0] + 1 if len(due) else idx.iloc[-1] + rule["evaluation_periods"] + 1
            self.handle.registerTimer(int(end) * rule["period_seconds"] * 1000)

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            decided, periods = self.load()
            for batch in rows:
                new = batch[["period_idx", *sums]]
                both = new if periods.empty else pd.concat([periods, new])
                periods = both.groupby("period_idx", as_index=False).agg(sums)
            self.store(dict(zip(keys, key, strict=True)), decided, periods)
            return iter(())

        def states(self, rule: dict, periods: pd.DataFrame) -> pd.DataFrame:
            """Each period's statistic, its alarm state and that of the period before it."""
            value = {
                "Average": periods["total"] / periods["samples"], "Maximum": periods["most"], "Minimum": periods["least"],
                "Sum": periods["total"], "SampleCount": periods["samples"].astype(float),
            }[rule["statistic"]]
            needed, idx = rule["evaluation_periods"], periods["period_idx"]
            breaches = pd.Series(compare[rule["comparison"]](value, rule["threshold"]), dtype=float)
            state = pd.Series(np.where(breaches.rolling(needed).sum() == needed, alarm, ok))
            state = state.where(idx - idx.shift(needed - 1) == needed - 1, insufficient)
            return pd.DataFrame({"idx": idx, "value": value, "state": state, "before": state.shift().where(idx.diff() == 1, insufficient)})

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            rule = dict(zip(keys, key, strict=True))
            decided, periods = self.load()
            if periods.empty:
                return
            ended = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs()) // 1000 // rule["period_seconds"]
            found = self.states(rule, periods)
            due = (found["idx"] < ended) & (True if decided is None else found["idx"] >= decided)
            told = (found["state"] == alarm) | ((found["state"] == ok) & rule["sends_ok"])
            found = found[due & told & (found["state"] != found["before"])]
            self.store(rule, ended, periods[periods["period_idx"] >= ended - rule["evaluation_periods"]])
            if len(found):
                start = pd.to_datetime(found["idx"] * rule["period_seconds"], unit="s", utc=True)
                series = dict(zip(columns[:3], key[:3], strict=True))
                yield pd.DataFrame({**series, "period_start": start, "state": found["state"], "value": found["value"]}, columns=columns)

        def close(self) -> None:
            pass

    return SeriesAlarms()


def transitions_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                       rules: DataFrame, root: str, checkpoint: str,
                       lateness: dt.timedelta = dt.timedelta(minutes=10)) -> StreamingQuery:
    """Start the transitions query; process what has arrived, then stop.

    Final transitions are appended to the files below ``root``. The query keeps
    its state in RocksDB, which it asks for while it starts.
    """
    seconds = int(lateness.total_seconds())
    rule = broadcast_if_small(rules.select("namespace", "metric_name", *RULE_COLUMNS), 10_000)
    samples = (
        counted(spark.readStream.schema(schema).parquet(landing_dir), lateness)
        .withWatermark("ts", f"{seconds} seconds").dropDuplicates(["sample_id", "ts"])
        .where(F.col("value").isNotNull()).join(rule, ["namespace", "metric_name"])
        .select(*STATE_KEYS, period_index("ts", "period_seconds").alias("period_idx"), "value")
    )
    found = summed_up(samples).groupBy(*STATE_KEYS).transformWithStateInPandas(
        series_alarms(), TRANSITIONS_SCHEMA, "Append", "EventTime"
    )
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return (
            found.writeStream.format("parquet").outputMode("append").option("path", f"{root}/transitions")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(STATE_STORE, store)


def read_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Every transition emitted so far."""
    return spark.read.schema(TRANSITIONS_SCHEMA).parquet(f"{root}/transitions").select(*TRANSITION_COLUMNS)
