"""Reports with approximate or structural results, checked against plain computations."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pandas as pd
import pytest

from oracle import duck_connection
from ledgerworks.plans import ledger_reports as lr
from ledgerworks.plans import monitoring as mon
from ledgerworks.plans import ledger_reports_sql as lsql
from ledgerworks.sources.ledger import EXPECTED_HEADER


@pytest.fixture(scope="module")
def duck(small):
    return duck_connection(small)


def test_approx_distinct_ids_within_ten_percent(spark, small, duck):
    exact = dict(duck.sql(f"WITH {lsql.CURRENT} SELECT coalesce(country, '<null>'), "
                          "count(DISTINCT id) FROM current GROUP BY 1").fetchall())
    for r in lr.approx_distinct_ids_by_country(spark, small).collect():
        e = exact[r.country if r.country is not None else "<null>"]
        assert abs(r.distinct_ids - e) <= 0.1 * e


def test_approx_active_instances_within_five_percent(spark, small, duck):
    exact = {(a, b): c for a, b, c in duck.sql(
        "SELECT namespace, CAST(ts AS DATE), count(DISTINCT resource) FROM metric_samples "
        "GROUP BY ALL").fetchall()}
    for r in mon.approx_active_instances_per_day(spark, small).collect():
        e = exact[(r.namespace, r.day)]
        assert abs(r.resources - e) <= 0.05 * e


def test_lag_percentiles_are_observed_lags_near_their_rank(spark, small, duck):
    lags = duck.sql(
        "SELECT log_group, list(lag ORDER BY lag) FROM (SELECT log_group, "
        "(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS lag FROM log_records "
        "QUALIFY row_number() OVER (PARTITION BY record_id) = 1) GROUP BY 1").fetchall()
    lags = dict(lags)
    for r in mon.approx_ingestion_lag_percentiles(spark, small).collect():
        values = lags[r.log_group]
        n = len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_schema_drift_matches_a_plain_comparison(spark, small, duck):
    def key(s):
        return s.replace("_", " ").lower()

    expected = {}
    for file_id, header in duck.sql("SELECT file_id, header_line FROM landed_files").fetchall():
        names = [n.strip() for n in header.split(",")]
        if names == EXPECTED_HEADER:
            continue
        missing = [e for e in EXPECTED_HEADER if all(key(n) != key(e) for n in names)]
        extra = [n for n in names if all(key(e) != key(n) for e in EXPECTED_HEADER)]
        respelled = any(key(n) == key(e) and n != e for n in names for e in EXPECTED_HEADER)
        collision = any(sum(key(n) == key(e) for n in names) > 1 for e in EXPECTED_HEADER)
        expected[file_id] = (missing, extra, respelled, collision)
    got = {r.file_id: (list(r.missing_columns), list(r.extra_columns), r.respelled, r.collision)
           for r in lr.schema_drift_report(spark, small).collect()}
    assert got == expected


def test_price_outliers_match_pandas_medians(spark, small, duck):
    clean = duck.sql(f"WITH {lsql.CLEAN} SELECT id, product, "
                     f"{lsql.amount('sale_price', 20)} AS p FROM clean").df()
    med = clean.dropna(subset=["p"]).groupby("product", dropna=False)["p"].apply(
        lambda s: (Decimal(str(s.astype(float).median()))).quantize(Decimal("0.001")))
    n = 0
    for _, row in clean.dropna(subset=["p"]).iterrows():
        m = med[row["product"]]
        if abs(Decimal(row["p"]) - m) > m * Decimal("0.5"):
            n += 1
    assert lr.product_price_outliers(spark, small).count() == n


def test_country_canonical_form_ignores_case_padding_and_normal_form():
    forms = pd.Series(["Côte d'Ivoire", unicodedata.normalize("NFD", "Côte d'Ivoire"),
                       "  CÔTE   D'IVOIRE ", None])
    got = lr.canonical_name_udf().func(forms).tolist()
    assert got[0] == got[1] == got[2] == "côte d'ivoire" and got[3] is None


def test_margin_quantiles_count_exact_margins(spark, small, duck):
    exact = dict(duck.sql(f"""WITH {lsql.CLEAN} SELECT segment, count(*) FROM clean
        WHERE {lsql.amount('profit')} IS NOT NULL AND {lsql.amount('sales')} <> 0
        GROUP BY segment""").fetchall())
    got = {r.segment: r.margins for r in lr.approx_margin_quantiles(spark, small).collect()}
    assert got == exact
