"""Header forms, empty-text keys, published results and UTC days; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerworks.operators import aggregates as agg
from ledgerworks.operators import logs, metrics
from ledgerworks.sources.ledger import LEDGER_FIELDS, read_ledger_csv


def ledger(spark, *rows):
    """Ledger lines of (country, segment, product, sales)."""
    filled = [{f: "1" for f in LEDGER_FIELDS} | dict(zip(("country", "segment", "product", "sales"), r)) for r in rows]
    return spark.createDataFrame([tuple(d[f] for f in LEDGER_FIELDS) for d in filled], ", ".join(f"{f} string" for f in LEDGER_FIELDS))


def test_files_with_different_headers_are_matched_by_name(spark, tmp_path):
    files = {
        "a b.csv": "ID,Country,Units Sold\nA1,Chad,5\nA2,,6\n",
        "b%20.csv": "units_sold,id,country\n7,B1,Peru\n",
        "c.csv": "Id,UNITS SOLD\nC1,8\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    found = read_ledger_csv(spark, str(tmp_path)).select("id", "country", "units_sold").collect()
    assert sorted(map(tuple, found)) == [("A1", "Chad", "5"), ("A2", None, "6"), ("B1", "Peru", "7"), ("C1", None, "8")]
    (tmp_path / "d.csv").write_text("no,header\n")
    with pytest.raises(ValueError, match="no ledger header"):
        read_ledger_csv(spark, str(tmp_path))


def test_colliding_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID,Units Sold,units_sold\nA1,1,2\n")
    with pytest.raises(ValueError, match="collide"):
        read_ledger_csv(spark, str(tmp_path))


def test_days_and_hours_are_utc_in_any_session(spark):
    at = dt.datetime(2024, 1, 1, 23, 40, tzinfo=dt.timezone.utc)
    values = spark.createDataFrame([("a", "s", at, 1.0)], "resource string, storage_type string, ts timestamp, value double")
    records = spark.createDataFrame([(1, "g", at, "INFO")], "record_id long, log_group string, ts timestamp, level string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hour = F.unix_seconds("hour") % 86_400
        assert metrics.daily_growth(values).first().day == dt.date(2024, 1, 1)
        assert metrics.hourly_profile(values).select(hour).first()[0] == 23 * 3600
        assert logs.level_counts(records).select(hour).first()[0] == 23 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
