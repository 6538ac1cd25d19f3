"""Line-level checks on the ledger: missing fields, broken identities, bad months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.parse import (
    MONTH_NAMES, is_amount, parse_amount, parse_day_first_date, parse_integer,
)

# Wide enough for any amount the ledger can carry; identities are exact.
WIDE = 20


def _names_where(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds, in the given order."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs])
    return F.filter(arr, lambda x: x.isNotNull())


def missing_required(lines: DataFrame) -> DataFrame:
    """Lines lacking segment, country, product or a readable sales amount."""
    missing = _names_where([
        ("segment", F.col("segment").isNull()),
        ("country", F.col("country").isNull()),
        ("product", F.col("product").isNull()),
        ("sales", ~is_amount("sales")),
    ])
    return (
        lines.select("file_id", "id", missing.alias("missing_columns"))
        .where(F.size("missing_columns") > 0)
    )


def identity_violations(lines: DataFrame) -> DataFrame:
    """Lines whose precomputed amounts break the ledger identities, to the cent.

    gross = units x sale price, sales = gross - discounts,
    cogs = units x manufacturing price, profit = sales - cogs. An identity is
    checked only when all its values read.
    """
    t = F.trim(F.col("units_sold"))
    units = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("decimal(20,0)"))
    a = {n: parse_amount(n, WIDE) for n in
         ["sale_price", "manufacturing_price", "gross_sales", "discounts", "sales", "cogs", "profit"]}
    failed = _names_where([
        ("gross_sales", a["gross_sales"] != units * a["sale_price"]),
        ("sales", a["sales"] != a["gross_sales"] - a["discounts"]),
        ("cogs", a["cogs"] != units * a["manufacturing_price"]),
        ("profit", a["profit"] != a["sales"] - a["cogs"]),
    ])
    return lines.select("file_id", "id", failed.alias("failed")).where(F.size("failed") > 0)


def month_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose month number, month name or year disagree with their date.

    Lines whose date does not read are left out; a null or unreadable calendar
    field disagrees.
    """
    d = parse_day_first_date("date")
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    mismatched = _names_where([
        ("month_number", F.coalesce(parse_integer("month_number") != F.month(d), F.lit(True))),
        ("month_name", F.coalesce(F.col("month_name") != F.element_at(names, F.month(d)), F.lit(True))),
        ("year", F.coalesce(parse_integer("year") != F.year(d), F.lit(True))),
    ])
    return (
        lines.select("file_id", "id", d.alias("date"), mismatched.alias("mismatched"))
        .where(F.col("date").isNotNull() & (F.size("mismatched") > 0))
    )
