"""Row-bag comparison of a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np

TABLES = [
    "ledger_lines", "landed_files", "metric_samples", "alarm_rules", "log_records",
    "retention_policies", "staging_columns",
]


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        f = float(v)
        return float(f"{f:.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [next(i for i, n in enumerate(names) if n.lower() == c.lower()) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def diff_bags(left, right, limit=5):
    """Rows only in left and only in right, at most ``limit`` of each."""
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def compare(df, con, sql, columns=None):
    """Return (ok, message) comparing a Spark frame with the SQL's rows."""
    columns = columns or df.columns
    left = spark_rows(df, columns)
    right = duck_rows(con, sql, columns)
    only_s, only_d = diff_bags(left, right)
    ok = not only_s and not only_d
    msg = f"spark={len(left)} duckdb={len(right)}"
    if not ok:
        msg += f"\n only spark: {only_s}\n only duckdb: {only_d}"
    return ok, msg
