"""Amounts beyond the usual width stay in the totals, and totals never lose digits silently."""

from __future__ import annotations

import statistics
from decimal import Decimal

import numpy as np
import pytest

from ledgerworks.operators import aggregates, cleaning
from ledgerworks.operators.medians import exact_medians
from ledgerworks.plans import ledger_reports as lr
from ledgerworks.sources.ledger import LEDGER_FIELDS


def ledger(spark, amounts):
    """Lines made up for the test that differ in id, sales and profit only."""
    rows = [{f: "x" for f in LEDGER_FIELDS} | {"id": str(i), "sales": s, "profit": p} for i, (s, p) in enumerate(amounts)]
    return spark.createDataFrame([[r[f] for f in LEDGER_FIELDS] for r in rows], ", ".join(f"{f} string" for f in LEDGER_FIELDS))


def test_wide_amounts_are_totalled(spark):
    lines = ledger(spark, [("12345678901.00", "98765432109.50"), ("1.00", "0.50"), ("$12", "1"), (None, "1")])
    clean = cleaning.clean_ledger(lines)
    assert clean.count() == 2
    total = aggregates.segment_totals(clean).first()
    assert total["TotalSales"] == Decimal("12345678902.00")
    assert total["TotalProfit"] == Decimal("98765432110.00")
    best = aggregates.profitable_segment_totals(cleaning.keep_profitable(clean)).first()
    assert best["TotalSales"] == Decimal("12345678902.00")
    assert best["AvgProfitMargin"] == pytest.approx((8.0 + 0.5) / 2)


def test_a_total_that_does_not_fit_is_an_error(spark):
    lines = ledger(spark, [("99999999999999999999.00", "1"), ("99999999999999999999.00", "1")])
    with pytest.raises(Exception, match="does not fit"):
        aggregates.segment_totals(lines).collect()


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    """A ledger whose first line sells for 13 digits; made up for the test."""
    sold = "12345678901.25"
    fields = dict.fromkeys(LEDGER_FIELDS, "1") | {"country": "Chad", "segment": "Consumer", "product": "Desk", "discount_band": "Low", "date": "01-02-2021"}
    rows = [fields | {"id": "A", "sales": sold, "profit": sold, "gross_sales": sold, "discounts": sold, "sale_price": sold}, fields | {"id": "B"}]
    names = ", ".join(f"{f} string" for f in LEDGER_FIELDS)
    lines = spark.createDataFrame([tuple(r[f] for f in LEDGER_FIELDS) for r in rows], names)
    folder = str(tmp_path_factory.mktemp("wide"))
    lines.selectExpr("*", "1L AS file_id", "'a.csv' AS source_file", "timestamp '2024-03-01' AS landed_at").write.parquet(f"{folder}/ledger_lines.parquet")
    return folder


TOTAL = Decimal("12345678902.25")


def test_line_reports_read_wide_amounts(spark, wide):
    assert lr.incomplete_ledger_rows(spark, wide).count() == 0
    assert lr.loss_making_rows(spark, wide).count() == 0
    assert {r.margin for r in lr.profit_margin_rows(spark, wide).collect()} == {Decimal("1.0000")}
    assert lr.avg_profit_margin_by_segment(spark, wide).first().AvgProfitMargin == 1.0
    assert lr.approx_margin_quantiles(spark, wide).first().margins == 2
    assert lr.product_totals_reconciliation(spark, wide).first().difference == 0
    outliers = {r.id: (r.sale_price, r.median_price) for r in lr.product_price_outliers(spark, wide).collect()}
    median = Decimal("6172839451.125")
    assert outliers == {"A": (Decimal("12345678901.25"), median), "B": (Decimal(1), median)}


def test_exact_medians_of_groups(spark):
    rng = np.random.default_rng(2)
    groups = {"even": rng.normal(0, 50, 1000), "odd": rng.lognormal(5, 4, 999), "one": [7], "equal": [3] * 50, "two": [-1, 4]}
    rows = [(k, Decimal(f"{v:.2f}")) for k, values in groups.items() for v in values] + [("one", None), ("none", None), (None, Decimal(1))]
    found = dict(exact_medians(spark.createDataFrame(rows, "k string, v decimal(28,2)"), "k", "v").collect())
    expected = {k: statistics.median([v for g, v in rows if g == k and v is not None]) for k in groups}
    assert found == expected
