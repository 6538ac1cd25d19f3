"""Sinks, jobs, streams and alarms on hand-built rows; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from ledgerworks.operators import alarms, metrics
from ledgerworks.sinks.raw import land_raw_ledger, read_raw_ledger
from ledgerworks.sources.ledger import LEDGER_FIELDS
from ledgerworks.operators import logs
from ledgerworks.streaming import aggregates as sagg
from ledgerworks.streaming import ingest

UTC = dt.timezone.utc
LINE_DDL = ", ".join(f"{f} string" for f in LEDGER_FIELDS) + \
    ", file_id long, source_file string, landed_at timestamp"


def _lines(spark, rows):
    """rows: (file_id, source_file, landed_at, overrides dict)."""
    out = []
    for file_id, name, at, over in rows:
        d = {f: f"{f}-v" for f in LEDGER_FIELDS}
        d.update({"sales": "10.00", "profit": "2", "date": "03-09-2021", "units_sold": "1"})
        d.update(over)
        out.append(tuple(d[f] for f in LEDGER_FIELDS) + (file_id, name, at))
    return spark.createDataFrame(out, LINE_DDL)


def _scratch():
    return tempfile.mkdtemp(prefix="lw-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_raw_landing_round_trip_keeps_nulls_empties_and_padding(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    df = _lines(spark, [(1, "raw/a.csv", t, {"id": "A", "segment": None}),
                        (1, "raw/a.csv", t, {"id": "B", "segment": ""}),
                        (1, "raw/a.csv", t, {"id": "C", "segment": "  padded "}),
                        (1, "raw/a.csv", t, {"id": "D", "sales": "1,234.50"})])
    raw = _scratch() + "/raw"
    land_raw_ledger(df, raw)
    land_raw_ledger(df, raw)
    got = {r.id: r.segment for r in read_raw_ledger(spark, raw).collect()}
    assert got == {"A": None, "B": "", "C": "  padded ", "D": "segment-v"}
    assert read_raw_ledger(spark, raw).where("id = 'D'").first().sales == "1,234.50"


def test_newer_landing_replaces_only_its_file(spark):
    t0, t1 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    raw = _scratch() + "/raw"
    land_raw_ledger(_lines(spark, [(1, "a.csv", t0, {"id": "old"}),
                                   (2, "b.csv", t0, {"id": "other"})]), raw)
    land_raw_ledger(_lines(spark, [(3, "a.csv", t1, {"id": "new"})]), raw)
    assert sorted(r.id for r in read_raw_ledger(spark, raw).collect()) == ["new", "other"]


def test_incremental_ingest_takes_each_name_once_across_restarts(spark):
    t0, t1, t2 = (dt.datetime(2024, m, 1, tzinfo=UTC) for m in (1, 2, 3))
    root = _scratch()
    landing = f"{root}/landing"
    schema = _lines(spark, []).schema

    def run():
        sagg.run_to_end(ingest.ingest_stream(spark, landing, schema, f"{root}/t", f"{root}/n",
                                             f"{root}/ck"))
        return sorted((r.id, r.file_id) for r in ingest.read_ingested(spark, f"{root}/t", schema).collect())

    _lines(spark, [(1, "a.csv", t0, {"id": "a1"}), (1, "a.csv", t0, {"id": "a1"})]) \
        .write.mode("append").parquet(landing)
    assert run() == [("a1", 1), ("a1", 1)]
    assert run() == [("a1", 1), ("a1", 1)]
    _lines(spark, [(2, "b.csv", t1, {"id": "b1"})]).write.mode("append").parquet(landing)
    assert run() == [("a1", 1), ("a1", 1), ("b1", 2)]
    _lines(spark, [(3, "a.csv", t2, {"id": "a2"})]).write.mode("append").parquet(landing)
    assert run() == [("a1", 1), ("a1", 1), ("b1", 2)]


def test_incremental_ingest_keeps_a_landing_split_over_batches(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    root = _scratch()
    schema = _lines(spark, []).schema
    for line in ("first", "rest"):
        _lines(spark, [(1, "a.csv", t0, {"id": line})]).write.mode("append").parquet(f"{root}/landing")
        sagg.run_to_end(ingest.ingest_stream(spark, f"{root}/landing", schema, f"{root}/t", f"{root}/n", f"{root}/ck"))
    assert sorted(r.id for r in ingest.read_ingested(spark, f"{root}/t", schema).collect()) == ["first", "rest"]


def test_log_reports_do_not_read_messages(spark, small):
    records = spark.read.parquet(f"{small}/log_records.parquet")
    for report in (logs.run_summary, logs.level_counts, logs.ingestion_anomalies, logs.ingestion_lag_percentiles):
        plan = report(records)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "message" not in plan


def _samples(spark, rows):
    return spark.createDataFrame(
        [(i, "compute", "cpu_utilization", r, None, ts, v, ts) for i, (r, ts, v) in enumerate(rows)],
        "sample_id long, namespace string, metric_name string, resource string, "
        "storage_type string, ts timestamp, value double, received_at timestamp")


def test_alarm_needs_all_periods_strictly_above_and_no_gap(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    at = [base + dt.timedelta(minutes=5 * k) for k in range(6)]
    rows = [("i1", at[0], 90.0), ("i1", at[1], 80.0), ("i1", at[2], 95.0),
            ("i1", at[4], 95.0), ("i1", at[5], 95.0)]
    rule = alarms.AlarmRule("cpu", "compute", "cpu_utilization", "Average", 300, 2, 80.0)
    states = {r.period_start.replace(tzinfo=None): r.state for r in
              alarms.alarm_states(_samples(spark, rows), rule.as_frame(spark)).collect()}
    p = [a.replace(tzinfo=None) for a in at]
    assert states == {p[0]: "INSUFFICIENT_DATA", p[1]: "OK", p[2]: "OK",
                      p[4]: "INSUFFICIENT_DATA", p[5]: "ALARM"}


def test_spike_episodes_match_a_plain_scan(spark):
    base = dt.datetime(2024, 1, 1, 23, 50, tzinfo=UTC)
    values = [85, 90, 70, 95, 96, 97, 81, 82, 10, 99]
    gaps = [0, 100, 100, 100, 300, 301, 200, 200, 50, 50]
    rows, t = [], base
    for v, g in zip(values, gaps):
        t = t + dt.timedelta(seconds=g)
        rows.append(("i1", t, float(v)))
    got = sorted((r.start_ts, r.samples, r.peak) for r in
                 metrics.spike_episodes(_samples(spark, rows), chunk_seconds=600).collect())
    expected, run = [], None
    prev = None
    for r, ts, v in rows:
        cont = run is not None and v > 80 and prev is not None and prev[1] > 80 \
            and (ts - prev[0]).total_seconds() <= 300
        if v > 80 and not cont:
            run = [ts, 0, 0.0]
            expected.append(run)
        if v > 80:
            run[1] += 1
            run[2] = max(run[2], v)
        else:
            run = None
        prev = (ts, v)
    assert [(a.replace(tzinfo=None), b, c) for a, b, c in got] == \
        [(a.replace(tzinfo=None), b, c) for a, b, c in expected]


def test_a_batch_write_is_skipped_once_complete(spark):
    root = tempfile.mkdtemp(prefix="ledgerworks-batches-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    assert not ingest.batch_written(spark, root, 0)
    ingest.write_batch_once(first, root, 0)
    assert ingest.batch_written(spark, root, 0)
    # A replayed batch with other rows must leave the completed folder as it is.
    ingest.write_batch_once(spark.createDataFrame([(3, "c")], "n int, s string"), root, 0)
    assert sorted(r.n for r in spark.read.parquet(f"{root}/batch_id=0").collect()) == [1, 2]
    assert not ingest.batch_written(spark, root, 1)
