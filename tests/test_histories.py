"""Mixed headers, versions, column types, alarm context and quality history on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerworks.operators import alarms, column_types, quality
from ledgerworks.plans import refresh
from ledgerworks.plans import ledger_reports as lr
from ledgerworks.plans.monitoring import alarm_error_context
from ledgerworks.sources.ledger import EXPECTED_HEADER, LEDGER_FIELDS, read_ledger_csv

LINES = ", ".join(f"{f} string" for f in LEDGER_FIELDS) + ", file_id long, source_file string, landed_at timestamp"


def day(month: int, number: int = 1, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, number, hour, tzinfo=dt.timezone.utc)


def base(spark, folder, rows: list[dict]) -> str:
    """A table folder whose ledger_lines hold these rows; fields not named are ``x``."""
    filled = [dict.fromkeys(LEDGER_FIELDS, "x") | {"source_file": f"f{r['file_id']}.csv"} | r for r in rows]
    names = [*LEDGER_FIELDS, "file_id", "source_file", "landed_at"]
    spark.createDataFrame([tuple(r[n] for n in names) for r in filled], LINES).write.parquet(f"{folder}/ledger_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("line", ["A1", "A1,5,6"])
def test_a_line_of_another_width_is_an_error(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"ID,Units Sold\nA0,1\n{line}\n")
    with pytest.raises(Exception, match="other fields than the header"):
        read_ledger_csv(spark, str(tmp_path)).collect()


def test_versions_follow_changes_only(spark, tmp_path):
    sales = [
        (1, 1, "A", "1"), (2, 2, "A", "1"), (3, 3, "B", "9"), (4, 4, "A", "2"), (5, 5, "A", "1"),  # back to earlier values
        (6, 6, "A", "7"), (6, 6, "A", None), (6, 6, "A", "7"),  # the smallest line counts, null first
    ]
    folder = base(spark, tmp_path, [{"file_id": f, "landed_at": day(m), "id": i, "sales": s} for f, m, i, s in sales])
    rows = lr.ledger_version_history(spark, folder).orderBy("id", "version").collect()
    found = [(r.id, r.version, r.sales, r.file_id, r.valid_from.month, r.valid_to and r.valid_to.month) for r in rows]
    assert found == [
        ("A", 1, "1", 1, 1, 4), ("A", 2, "2", 4, 4, 5), ("A", 3, "1", 5, 5, 6), ("A", 4, None, 6, 6, None), ("B", 1, "9", 3, 3, None),
    ]


def test_types_widen_as_files_land_and_are_registered(spark, tmp_path):
    values = [  # (file, month, units_sold, sales, date)
        (2, 2, "7.5", "1", "01-02-2021"), (1, 1, "7", None, "31-12-2020"), (3, 3, "99999999999", "", "28-02-2021"), (4, 4, "-1", "5", None), (5, 4, "n/a", "5", "01-01-2021"),
    ]
    folder = base(spark, tmp_path, [{"file_id": f, "landed_at": day(m), "units_sold": u, "sales": s, "date": d} for f, m, u, s, d in values])
    before = {t.name for t in spark.catalog.listTables()}
    rows = refresh.registered_type_history(spark, folder).where(F.col("column_name").isin("units_sold", "sales", "date")).collect()
    assert sorted((r.column_name, r.file_id, r.old_type, r.new_type) for r in rows) == [
        ("date", 1, None, "date"), ("sales", 2, None, "int"), ("sales", 3, "int", "string"),
        ("units_sold", 1, None, "int"), ("units_sold", 2, "int", "double"), ("units_sold", 5, "double", "string"),
    ]
    (table,) = {t.name for t in spark.catalog.listTables()} - before
    registered = spark.table(table)
    assert (dict(registered.dtypes)["date"], dict(registered.dtypes)["sales"]) == ("date", "string")
    assert {r.date for r in registered.select("date").collect()} == {dt.date(2021, 2, 1), dt.date(2020, 12, 31), dt.date(2021, 2, 28), None, dt.date(2021, 1, 1)}


def test_another_type_recreates_the_registered_table(spark, tmp_path):
    (tmp_path / "source_file=a.csv").mkdir()
    (tmp_path / "source_file=a.csv" / "part.csv").write_text(",".join(EXPECTED_HEADER) + "\n" + ",".join("5" * 17) + "\n")
    numbers = dict.fromkeys(LEDGER_FIELDS, "int")
    for types in (numbers, numbers | {"sales": "double"}):
        table = refresh.register_landed_table(spark, "recreated_ledger", str(tmp_path), types)
        assert dict(table.dtypes) == types | {"source_file": "string"}
        assert table.first().sales == 5


@pytest.mark.parametrize("text,kind", [("1\n", "string"), ("", "string"), (" 1", "string"), ("-0", "int"), ("2147483648", "double"), ("30-02-2021", "string"), ("1e5", "string"), (None, None)])
def test_type_of_a_single_text(spark, text, kind):
    row = spark.createDataFrame([(text,)], "v string").select(column_types.type_of(column_types.ruled_out("v")))
    assert row.first()[0] == kind


def test_errors_are_counted_while_an_alarm_builds_up(spark, tmp_path):
    def at(minute, second=0):
        return day(1) + dt.timedelta(minutes=minute, seconds=second)

    samples = [(i, "compute", "cpu", r, None, at(m), v, at(m)) for i, (r, m, v) in enumerate([("a", 0, 1.0), ("a", 5, 99.0), ("a", 10, 99.0), ("b", 60, 99.0), ("b", 65, 99.0)])]
    spark.createDataFrame(samples, "sample_id long, namespace string, metric_name string, resource string, storage_type string, ts timestamp, value double, received_at timestamp").write.parquet(f"{tmp_path}/metric_samples.parquet")
    rule = alarms.AlarmRule("cpu_high", "compute", "cpu", "Average", 300, 2, 80.0)
    rule.as_frame(spark).write.parquet(f"{tmp_path}/alarm_rules.parquet")
    logs = [(1, "g", "run1", at(4, 59), " error "), (2, "g", "run1", at(5), "Error"), (2, "g", "run1", at(5), "Error"), (3, "h", None, at(14, 59), "ERROR"), (4, "g", "run2", at(15), "ERROR"), (5, "g", "run3", at(7), "WARN")]
    records = spark.createDataFrame(logs, "record_id long, log_group string, stream_name string, ts timestamp, level string")
    records.withColumns({"message": F.lit("m"), "ingested_at": F.col("ts")}).write.parquet(f"{tmp_path}/log_records.parquet")
    context = alarm_error_context(spark, str(tmp_path))
    found = {r.resource: (r.build_up_start, r.errors, r.runs, r.first_error_ts) for r in context.collect()}
    local = {r: (at(m).replace(tzinfo=None), e, n, t and t.replace(tzinfo=None)) for r, m, e, n, t in [("a", 5, 2, 1, at(5)), ("b", 60, 0, 0, None)]}
    assert found == local
    plan = context._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
