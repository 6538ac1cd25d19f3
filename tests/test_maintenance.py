"""The change feed, statistics over time, file layout, staging statistics and expiring alarm state."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from ledgerworks.operators.alarms import AlarmRule
from ledgerworks.plans import statistics
from ledgerworks.plans.staging_sql import DAILY_SUMMARY_CHANGE_FEED_SQL
from ledgerworks.sources.ledger import LEDGER_FIELDS, read_table
from ledgerworks.streaming import alarms, ingest
from oracle import duck_connection


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_statistics_of_each_month(spark, tables):
    con = duck_connection(tables)
    found = {(r.month, r.column_name): r for r in statistics.ledger_statistics_history(spark, tables).collect()}
    months = con.sql("SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS m FROM ledger_lines ORDER BY m").fetchall()
    assert len(found) == len(months) * len(LEDGER_FIELDS)
    for (month,) in [months[0], months[len(months) // 2], months[-1]]:
        end = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        con.execute(f"""CREATE OR REPLACE TEMP TABLE held AS SELECT l.* FROM ledger_lines l WHERE file_id IN (
            SELECT file_id FROM (SELECT DISTINCT source_file, landed_at, file_id FROM ledger_lines WHERE landed_at < TIMESTAMPTZ '{end} 00:00:00+00')
            QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, file_id DESC) = 1)""")
        for c in LEDGER_FIELDS:
            r = found[month, c]
            ((rows, nulls, distinct),) = con.sql(f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM held").fetchall()
            assert (r.rows, r.nulls) == (rows, nulls) and r.distinct_count == pytest.approx(distinct, rel=0.1, abs=0.5)
            if c not in statistics.AMOUNTS:
                assert r.median is None
                continue
            value = f"TRY_CAST(trim({c}) AS DOUBLE)"
            ((below, above),) = con.sql(f"SELECT avg(CAST({value} <= {r.median} AS INT)), avg(CAST({value} >= {r.median} AS INT)) FROM held WHERE regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?')").fetchall()
            assert below >= 0.47 and above >= 0.47


def test_statistics_are_stored_once_per_landing(spark, tables, tmp_path):
    lines, path = read_table(spark, tables, "ledger_lines"), f"{tmp_path}/statistics"
    first = statistics.store_landing_statistics(spark, lines.where("landed_at < timestamp '2024-06-01'"), path)
    months = first.count(), sorted(map(tuple, statistics.statistics_by_month(first).collect()), key=str)
    everything = statistics.store_landing_statistics(spark, lines, path)
    assert everything.count() == lines.select("file_id").distinct().count() > months[0]
    later = statistics.statistics_by_month(everything).where("month < date '2024-06-01'").collect()
    assert [r[:4] for r in sorted(map(tuple, later), key=str)] == [r[:4] for r in months[1]]


def test_alarm_state_survives_restarts_and_expires(spark, tmp_path):
    """Samples made up for the test: one series alarms and falls silent, another goes on."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    schema = "sample_id long, namespace string, metric_name string, resource string, storage_type string, ts timestamp, value double, received_at timestamp"
    rules = AlarmRule("high", "compute", "cpu", "Average", 300, 2, 80.0).as_frame(spark)

    def arrive(rows):
        made = [(i, "compute", "cpu", r, None, start + dt.timedelta(minutes=m), v, start + dt.timedelta(minutes=m + late)) for i, r, m, v, late in rows]
        samples = spark.createDataFrame([*made, made[0]], schema)
        samples.write.mode("append").parquet(f"{tmp_path}/landing")
        alarms.transitions_stream(spark, f"{tmp_path}/landing", samples.schema, rules, str(tmp_path), f"{tmp_path}/checkpoint").awaitTermination()
        return sorted((r.resource, r.period_start.minute + 60 * r.period_start.hour, r.state) for r in alarms.read_transitions(spark, str(tmp_path)).collect())

    assert arrive([(1, "a", 0, 90.0, 0), (2, "a", 6, 95.0, 0)]) == []
    assert arrive([(3, "a", 8, 70.0, 9), (4, "a", 7, 0.0, 11), (5, "b", 30, 10.0, 0)]) == [("a", 5, "ALARM")]
    assert arrive([(6, "b", 35, 10.0, 0), (7, "b", 90, 10.0, 0)]) == [("a", 5, "ALARM"), ("b", 35, "OK")]
    kept = spark.read.format("statestore").option("path", f"{tmp_path}/checkpoint").option("operatorId", 0).option("stateVarName", "periods").load()
    assert {r.key["resource"] for r in kept.select("key").collect()} == {"b"}


def test_names_of_many_batches_are_read_from_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "NAMES_PER_SNAPSHOT", 3)
    root = f"{tmp_path}/names"
    for batch in range(8):
        ingest.write_batch_once(spark.createDataFrame([(f"f{batch}.csv", batch)], ingest.NAMES_SCHEMA), root, batch)
        seen = ingest.taken_before(spark, root, batch + 1)
        assert sorted(r.file_id for r in seen.collect()) == list(range(batch + 1))
        assert len({f.rsplit("/", 1)[0] for f in seen.inputFiles()}) <= 3
