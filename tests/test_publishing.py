"""Line audit, standard names, warehouse files, expected sales and alarm backtests on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerworks.operators import alarms
from ledgerworks.plans import ledger_reports as lr
from ledgerworks.plans import publishing
from ledgerworks.sources.ledger import LEDGER_FIELDS, read_table

SCHEMA = ", ".join(f"{f} string" for f in LEDGER_FIELDS) + ", file_id long, source_file string, landed_at timestamp"


def landed(spark, *rows: dict):
    """Ledger lines with these fields; others are ``x``, sales 1 and the landing the first of January."""
    base = dict.fromkeys(LEDGER_FIELDS, "x") | {"sales": "1", "file_id": 1, "landed_at": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)}
    filled = [base | r for r in rows]
    filled = [{"source_file": f"f{r['file_id']}.csv"} | r for r in filled]
    return spark.createDataFrame([tuple(r[n] for n in [*LEDGER_FIELDS, "file_id", "source_file", "landed_at"]) for r in filled], SCHEMA)


def month(number: int) -> dt.datetime:
    return dt.datetime(2024, number, 5, tzinfo=dt.timezone.utc)


def test_every_landed_line_has_one_outcome(spark):
    lines = landed(
        spark,
        {"file_id": 1, "source_file": "a.csv", "sales": "9"},
        {"file_id": 2, "source_file": "a.csv", "landed_at": month(2), "sales": "5"},
        {"file_id": 2, "source_file": "a.csv", "landed_at": month(2), "sales": "5"},
        {"file_id": 2, "source_file": "a.csv", "landed_at": month(2), "sales": "n/a"},
        {"file_id": 3, "landed_at": month(3), "sales": "5"},
        {"file_id": 3, "landed_at": month(3), "sales": "7", "country": None},
        {"file_id": 4, "landed_at": month(2), "sales": "12345678901234.5"},
    )
    found = {(r.file_id, r.outcome): (r.lines, None if r.sales is None else float(r.sales)) for r in publishing.line_outcomes(lines).collect()}
    assert found == {
        (1, "replaced"): (1, 9.0), (2, "counted"): (1, 5.0), (2, "repeat"): (1, 5.0), (2, "incomplete"): (1, None),
        (3, "repeat"): (1, 5.0), (3, "incomplete"): (1, 7.0), (4, "counted"): (1, 12345678901234.5),
    }


def test_names_get_their_most_frequent_spelling_and_keep_it(spark):
    written = ["Côte d'Ivoire", "Côte d'Ivoire", "CÔTE  D'IVOIRE ", "Côte d'Ivoire", "Cote d'Ivoire", None, " ", "", "chad", "Chad"]
    lines = landed(spark, *[{"id": str(i), "country": c} for i, c in enumerate(written)])
    once = publishing.with_standard_names(lines, publishing.standard_spellings(lines))
    found = {int(r.id): r.country for r in once.collect()}
    assert [found[i] for i in range(len(written))] == ["Côte d'Ivoire"] * 4 + ["Cote d'Ivoire", None, "", "", "Chad", "Chad"]
    assert publishing.standard_spellings(once).where("written <> standard").count() == 0


def test_recent_months_are_raised_by_the_growth_of_earlier_ones(spark, tmp_path):
    def sold(file: int, landing: int, date: str, sales: str) -> dict:
        return {"file_id": file, "landed_at": month(landing), "date": date, "sales": sales, "id": f"{file}{date}"}

    landed(
        spark, sold(1, 1, "02-01-2024", "100"), sold(2, 2, "03-01-2024", "50"), sold(2, 2, "01-02-2024", "200"),
        sold(3, 3, "04/01/2024", "30"), sold(3, 3, "01-02-2024", "100"), sold(3, 3, "01-03-2024", "10"), sold(3, 3, "40-03-2024", "999"),
    ).write.parquet(f"{tmp_path}/ledger_lines.parquet")
    found = {r.month.month: (float(r.received_sales), r.expected_sales) for r in lr.expected_month_sales(spark, str(tmp_path)).collect()}
    # After one month sales grew from 300 to 450, after two from 150 to 180.
    assert found == {1: (180.0, 180.0), 2: (300.0, pytest.approx(360)), 3: (10.0, pytest.approx(18))}


def test_no_landings_expect_no_sales(spark, tmp_path):
    landed(spark, {}).where("false").write.parquet(f"{tmp_path}/ledger_lines.parquet")
    assert lr.expected_month_sales(spark, str(tmp_path)).collect() == []


def test_backtest_counts_runs_and_agrees_with_the_alarms_raised(spark, small):
    rules, samples = read_table(spark, small, "alarm_rules"), read_table(spark, small, "metric_samples")
    tried = alarms.backtest(samples, rules, [50, 100], 3)
    assert tried.count() == rules.count() * 6
    own = tried.where("threshold_percent = 100").join(rules.select("alarm_name", "evaluation_periods"), ["alarm_name", "evaluation_periods"])
    raised = alarms.transitions(alarms.alarm_states(samples, rules)).where("state = 'ALARM'").groupBy("alarm_name").count()
    expected = {r["alarm_name"]: r["count"] for r in raised.collect()}
    assert expected and {r.alarm_name: r.alarms for r in own.collect() if r.alarms} == expected

    rule = alarms.AlarmRule("high", "n", "m", "Average", 60, 2, 10.0).as_frame(spark)
    values = [11, 12, 13, 4, 11, None, 20, 6]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    made = spark.createDataFrame(
        [(str(i), "n", "m", "r", None, start + dt.timedelta(minutes=i), None if v is None else float(v)) for i, v in enumerate(values)],
        "sample_id string, namespace string, metric_name string, resource string, storage_type string, ts timestamp, value double",
    )
    found = {(r.threshold_percent, r.evaluation_periods): (r.alarms, r.alarm_periods, r.resources) for r in alarms.backtest(made, rule, [50, 100, 300], 2).collect()}
    assert found == {(50, 1): (3, 6, 1), (50, 2): (2, 3, 1), (100, 1): (3, 5, 1), (100, 2): (1, 2, 1), (300, 1): (0, 0, 0), (300, 2): (0, 0, 0)}
