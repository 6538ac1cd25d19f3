"""Column-name handling, row cleaning and repeat removal for ledger frames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.parse import is_amount, ledger_amount
from ledgerworks.sources.ledger import LEDGER_FIELDS

# Fields whose absence makes a ledger line unusable for the totals.
REQUIRED_FIELDS = ["segment", "country", "product", "sales"]

# Fields the jobs drop before aggregating; the staging table has none of them.
CALENDAR_AND_BAND_FIELDS = ["month_number", "month_name", "discount_band"]


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping spaces and order.

    Raises when two names become equal, since the result would be ambiguous.
    """
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for orig, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {orig!r} collide when lower-cased")
        seen[low] = orig
    return df.toDF(*lowered)


def drop_fields(df: DataFrame, names: Iterable[str] = CALENDAR_AND_BAND_FIELDS) -> DataFrame:
    """Remove the named columns; names that are absent are ignored."""
    present = {c.lower(): c for c in df.columns}
    return df.drop(*[present[n.lower()] for n in names if n.lower() in present])


def rename_field(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column, raising when it does not exist."""
    if old not in df.columns:
        raise ValueError(f"no column {old!r} to rename; columns are {df.columns}")
    return df.withColumnRenamed(old, new)


def is_complete(sales: str = "sales") -> Column:
    """Whether a line has segment, country, product and a readable sales amount; blank text counts as present."""
    return F.col("segment").isNotNull() & F.col("country").isNotNull() & F.col("product").isNotNull() & is_amount(sales)


def drop_incomplete(df: DataFrame, sales: str = "sales") -> DataFrame:
    """Drop lines lacking segment, country or product, or a readable sales amount.

    Blank text counts as present; only nulls are missing. A null profit alone
    keeps the line.
    """
    return df.where(is_complete(sales))


def drop_duplicate_rows(df: DataFrame, fields: list[str] = LEDGER_FIELDS) -> DataFrame:
    """One line of each set equal on all ``fields`` as text, nulls equal.

    This is not a removal by id: different lines sharing an id all stay.
    Repeats are combined map-side before the shuffle on the full line.
    """
    return df.select(*fields).distinct()


def clean_ledger(current: DataFrame) -> DataFrame:
    """The segment job's cleaning: incomplete lines dropped, exact repeats removed."""
    return drop_duplicate_rows(drop_incomplete(current))


def keep_profitable(df: DataFrame, profit: str = "profit") -> DataFrame:
    """Keep lines whose profit is strictly above zero; zero, losses and nulls go."""
    return df.where(ledger_amount(profit) > 0)


def with_amounts(df: DataFrame, names: Iterable[str] = ("sales", "profit")) -> DataFrame:
    """Replace text amount columns by their decimal readings, of any width."""
    return df.withColumns({n: ledger_amount(n) for n in names})
