"""Hand-built tables for the landing-month totals, landing choice and retention savings.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerworks.plans import ledger_reports as lr
from ledgerworks.plans import monitoring as mon
from ledgerworks.sources.ledger import LEDGER_FIELDS, landing_per_file

UTC = dt.timezone.utc
LINE_SCHEMA = (", ".join(f"{f} string" for f in LEDGER_FIELDS)
               + ", file_id bigint, source_file string, landed_at timestamp")


def _lines(spark, rows):
    base = {f: None for f in LEDGER_FIELDS}
    base.update({"id": "T1", "segment": "Consumer", "country": "France", "product": "Chairs",
                 "sales": "10", "profit": "1"})
    out = []
    for fields, file_id, name, landed in rows:
        d = dict(base)
        d.update(fields)
        out.append(tuple(d[f] for f in LEDGER_FIELDS) + (file_id, name, landed))
    return spark.createDataFrame(out, LINE_SCHEMA)


def test_landing_choice_breaks_time_ties_by_file_id(spark):
    t1, t2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    lines = _lines(spark, [
        ({}, 5, "c.csv", t1), ({}, 6, "c.csv", t1), ({}, 6, "c.csv", t1),
        ({}, 4, "d.csv", t2), ({}, 9, "d.csv", t1),
    ])
    latest = {r.source_file: r.file_id for r in landing_per_file(lines, latest=True).collect()}
    first = {r.source_file: r.file_id for r in landing_per_file(lines, latest=False).collect()}
    assert latest == {"c.csv": 6, "d.csv": 4}
    assert first == {"c.csv": 5, "d.csv": 9}


def test_landing_month_totals_follow_replacements_and_earliest_copies(spark):
    jan = dt.datetime(2024, 1, 10, 8, tzinfo=UTC)
    feb = dt.datetime(2024, 2, 1, 0, 0, 1, tzinfo=UTC)
    mar = dt.datetime(2024, 3, 5, tzinfo=UTC)
    l1 = {"id": "L1", "sales": "10", "profit": "1"}
    rows = [
        # a.csv lands in January and is replaced in March: L2 is no longer current.
        (l1, 1, "a.csv", jan), ({"id": "L2", "sales": "5"}, 1, "a.csv", jan),
        (l1, 3, "a.csv", mar), ({"id": "L3", "sales": "7", "profit": "1"}, 3, "a.csv", mar),
        # b.csv lands in February with a copy of L1, a line without profit and
        # one without sales.
        (l1, 2, "b.csv", feb),
        ({"id": "L4", "product": "Tables", "sales": "2", "profit": None}, 2, "b.csv", feb),
        ({"id": "L5", "sales": None}, 2, "b.csv", feb),
    ]
    base = tempfile.mkdtemp(prefix="ledgerworks-months-")
    _lines(spark, rows).write.parquet(f"{base}/ledger_lines.parquet")
    got = sorted(
        (r.landing_month, r.Product, r.MonthSales, r.MonthProfit, r.TotalSales, r.TotalProfit)
        for r in lr.segment_totals_by_landing_month(spark, base).collect()
    )
    D = Decimal
    assert got == [
        (dt.date(2024, 2, 1), "Chairs", D("10.00"), D("1.00"), D("10.00"), D("1.00")),
        (dt.date(2024, 2, 1), "Tables", D("2.00"), None, D("2.00"), None),
        (dt.date(2024, 3, 1), "Chairs", D("7.00"), D("1.00"), D("17.00"), D("2.00")),
    ]


def test_last_landing_month_totals_equal_segment_totals(spark, small):
    months = lr.segment_totals_by_landing_month(spark, small)
    keys = ["Country", "Segment", "Product"]
    last = (months.groupBy(*keys).agg(F.max_by(F.struct("TotalSales", "TotalProfit"),
                                                "landing_month").alias("t"))
            .select(*keys, "t.TotalSales", "t.TotalProfit"))
    totals = lr.segment_totals(spark, small)
    assert last.exceptAll(totals).count() == 0
    assert totals.exceptAll(last).count() == 0


def test_retention_savings_count_every_stored_copy_in_bytes(spark):
    as_of = mon.RETENTION_AS_OF
    old = as_of - dt.timedelta(days=20)
    cutoff = as_of - dt.timedelta(days=14)
    records = spark.createDataFrame(
        [
            (1, "/app", "s", old, old, "INFO", "abc"),
            (1, "/app", "s", old, old, "INFO", "abc"),   # a repeated delivery, also stored
            (2, "/app", "s", old, old, "ERROR", "éé"),  # two characters, four bytes
            (3, "/app", "s", cutoff, cutoff, "INFO", "kept"),  # exactly at the cut-off
            (4, "/other", "s", old, old, "INFO", "no policy"),
        ],
        "record_id bigint, log_group string, stream_name string, ts timestamp, "
        "ingested_at timestamp, level string, message string",
    )
    policies = spark.createDataFrame([("/app", 14), ("/unused", 30)],
                                     "log_group string, retention_days int")
    base = tempfile.mkdtemp(prefix="ledgerworks-savings-")
    records.write.parquet(f"{base}/log_records.parquet")
    policies.write.parquet(f"{base}/retention_policies.parquet")
    got = {r.log_group: (r.retention_days, r.expired_rows, r.freed_bytes, r.kept_bytes,
                         r.freed_share)
           for r in mon.retention_storage_savings(spark, base).collect()}
    assert got == {
        "/app": (14, 3, 10, 4, round(10 / 14, 4)),
        "/other": (None, 0, 0, 9, 0.0),
    }
