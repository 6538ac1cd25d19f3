"""Hand-built rows for the cleaning, parsing and aggregation rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerworks.functions.parse import (
    parse_amount, parse_day_first_date, parse_integer, row_margin,
)
from ledgerworks.operators import aggregates as agg
from ledgerworks.operators import cleaning, ledger_checks
from ledgerworks.sources.ledger import LEDGER_FIELDS, current_lines


def _line(spark, rows):
    """Ledger lines with defaults for fields a test does not set."""
    base = {f: None for f in LEDGER_FIELDS}
    base.update({"id": "T1", "segment": "Consumer", "country": "France", "product": "Chairs",
                 "discount_band": "None", "sales": "10", "profit": "1"})
    out = []
    for r in rows:
        d = dict(base)
        d.update(r)
        out.append(tuple(d[f] for f in LEDGER_FIELDS))
    return spark.createDataFrame(out, ", ".join(f"{f} string" for f in LEDGER_FIELDS))


def test_amounts_round_half_up_and_reject_other_text(spark):
    df = spark.createDataFrame(
        [("1.005",), ("-1.005",), (" 12 ",), ("N/A",), ("1,234.50",), ("$12",), ("1.",),
         ("123456789.00",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_amount("s", 12)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("12.00"), None, None, None, None,
                   Decimal("123456789.00"), None]
    narrow = [r[0] for r in df.select(parse_amount("s", 10)).collect()]
    assert narrow[7] is None


def test_integers_and_dates(spark):
    df = spark.createDataFrame(
        [("03-09-2021", "7"), ("03/09/2021", "-2"), ("31-02-2021", "1.5"), ("3-9-2021", "99999999999"),
         ("2021-09-03", " 4 "), (None, None)], "d string, i string")
    rows = df.select(parse_day_first_date("d").alias("d"), parse_integer("i").alias("i")).collect()
    assert [r.d for r in rows] == [dt.date(2021, 9, 3), dt.date(2021, 9, 3), None, None, None, None]
    assert [r.i for r in rows] == [7, -2, None, None, 4, None]


def test_margin_ties_round_away_from_zero_and_zero_sales_is_null(spark):
    df = spark.createDataFrame([(Decimal("0.01"), Decimal("200.00")), (Decimal("-0.01"), Decimal("200.00")),
                                (Decimal("5.00"), Decimal("0.00"))], "p decimal(12,2), s decimal(12,2)")
    got = [r[0] for r in df.select(row_margin("p", "s")).collect()]
    assert got == [Decimal("0.0001"), Decimal("-0.0001"), None]


def test_lowercase_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "Sales int, SALES int")
    with pytest.raises(ValueError):
        cleaning.lowercase_columns(df)


def test_drop_ignores_missing_and_rename_requires_column(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert cleaning.drop_fields(df, ["month name"]).columns == ["a"]
    with pytest.raises(ValueError):
        cleaning.rename_field(df, "b", "c")


def test_incomplete_lines_and_nan_sales_are_dropped(spark):
    df = _line(spark, [{"id": "a", "segment": None}, {"id": "b", "country": None},
                       {"id": "c", "product": None}, {"id": "d", "sales": None},
                       {"id": "e", "sales": "NaN"}, {"id": "f", "profit": None},
                       {"id": "g", "country": " "}])
    kept = sorted(r.id for r in cleaning.drop_incomplete(df).collect())
    assert kept == ["f", "g"]
    missing = {r.id: list(r.missing_columns) for r in
               ledger_checks.missing_required(df.withColumn("file_id", F.lit(1))).collect()}
    assert missing == {"a": ["segment"], "b": ["country"], "c": ["product"], "d": ["sales"],
                       "e": ["sales"]}


def test_profit_filter_keeps_only_strictly_positive(spark):
    df = _line(spark, [{"id": "a", "profit": "-0.01"}, {"id": "b", "profit": "0"},
                       {"id": "c", "profit": "0.01"}, {"id": "d", "profit": None}])
    assert [r.id for r in cleaning.keep_profitable(df).collect()] == ["c"]


def test_repeat_removal_is_on_whole_lines_not_ids(spark):
    df = _line(spark, [{"discount_band": "Low"}, {"discount_band": "High"}, {"discount_band": "Low"}])
    assert cleaning.drop_duplicate_rows(df).count() == 2


def test_empty_input_gives_no_groups_and_one_global_row(spark):
    df = spark.createDataFrame([], "k string, v decimal(12,2)")
    assert agg.aggregate_by_spec(df, ["k"], [("v", "sum")]).count() == 0
    rows = agg.aggregate_by_spec(df, [], [("v", "sum"), ("v", "avg")]).collect()
    assert len(rows) == 1 and rows[0]["sum_v"] is None and rows[0]["avg_v"] is None


def test_mean_margin_is_plain_mean_of_row_margins(spark):
    df = _line(spark, [{"id": "a", "profit": "1", "sales": "10"},
                       {"id": "b", "profit": "90", "sales": "100"}])
    row = agg.profitable_segment_totals(df).first()
    assert row["AvgProfitMargin"] == pytest.approx(0.5)


def test_current_lines_take_latest_landing_ties_to_larger_id(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    rows = [("a.csv", 1, t0, "x"), ("a.csv", 2, t1, "y"), ("a.csv", 2, t1, "y"),
            ("b.csv", 3, t1, "z"), ("b.csv", 4, t1, "w")]
    df = spark.createDataFrame(rows, "source_file string, file_id long, landed_at timestamp, id string")
    got = sorted((r.source_file, r.file_id, r.id) for r in current_lines(df).collect())
    assert got == [("a.csv", 2, "y"), ("a.csv", 2, "y"), ("b.csv", 4, "w")]
