"""Column expressions that read ledger text into typed values.

Every reader is lenient: text that does not have the expected form becomes
null rather than failing the job. The strict loader builds on the same
expressions and treats a null produced from non-null text as a failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Optional minus, digits, optionally a point followed by digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Optional minus and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Day-first dates with two-digit day and month and a four-digit year.
DASH_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
SLASH_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# Full English month names, January to December.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Trimmed decimal text rounded half up to ``scale`` places.

    Null when the text is not an optional minus, digits and an optional
    fraction, or when the rounded value needs more than ``precision`` digits.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(DecimalType(precision, scale)))


def is_amount(c: str | Column) -> Column:
    """Whether the trimmed text is an optional minus, digits and an optional fraction, of any width."""
    return F.coalesce(F.trim(_col(c)).rlike(AMOUNT_PATTERN), F.lit(False))


def ledger_amount(c: str | Column) -> Column:
    """An amount of any width that totals can hold, to two places; null only for other text.

    An amount of more than 26 whole digits is an error rather than a gap.
    """
    read = F.trim(_col(c)).try_cast(DecimalType(28, 2))
    return F.when(is_amount(c), F.coalesce(read, F.raise_error(F.lit("amount too wide for totals")).cast(DecimalType(28, 2))))


def ledger_total(c: str | Column) -> Column:
    """Sum of a text amount column as ``decimal(22,2)``; a total that does not fit is an error."""
    return fitting_total(F.sum(ledger_amount(c)))


def fitting_total(total: Column) -> Column:
    """A total as ``decimal(22,2)``; one that does not fit is an error."""
    fitted = total.try_cast(DecimalType(22, 2))
    too_wide = F.raise_error(F.lit("total does not fit decimal(22,2)")).cast(DecimalType(22, 2))
    return F.when(total.isNull() | fitted.isNotNull(), fitted).otherwise(too_wide)


def parse_integer(c: str | Column) -> Column:
    """Trimmed optional-minus digits as a 32-bit integer, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_units(c: str | Column) -> Column:
    """Trimmed digits as a whole number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("long"))


def rounded_quotient(num: Column, den: Column) -> Column:
    """``num / den`` as a whole number, ties away from zero, decided exactly; null for zero ``den``."""
    whole = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.when(den != 0, F.abs(den) * 2))
    return F.when((num < 0) != (den < 0), -whole).otherwise(whole)


def parse_day_first_date(c: str | Column) -> Column:
    """``dd-MM-yyyy`` or ``dd/MM/yyyy`` text as a date; null unless a real day."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(DASH_DATE_PATTERN), F.try_to_date(t, "dd-MM-yyyy"))
        .when(t.rlike(SLASH_DATE_PATTERN), F.try_to_date(t, "dd/MM/yyyy"))
    )


def row_margin(profit: str | Column, sales: str | Column, places: int = 4) -> Column:
    """Profit over sales, rounded half away from zero; null for zero sales.

    Both inputs are decimals, so the quotient is exact before rounding.
    """
    p, s = _col(profit), _col(sales)
    return F.when(s != 0, F.round(p / s, places))


def ledger_margin(profit: str, sales: str) -> Column:
    """Row margin of two text amounts of any width.

    Amounts of ordinary width divide with the most places before rounding.
    """
    ordinary = row_margin(parse_amount(profit), parse_amount(sales))
    return F.coalesce(ordinary, row_margin(ledger_amount(profit), ledger_amount(sales)))


def round_ratio(num: Column, den: Column, places: int = 4) -> Column:
    """``num / den`` rounded half up to ``places``, as a double; null on zero."""
    return F.when(den != 0, F.round(num / den, places)).cast("double")


def period_start(ts: str | Column, period_seconds: str | Column) -> Column:
    """Start of the epoch-aligned, half-open period of ``period_seconds`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = _col(period_seconds).cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def period_index(ts: str | Column, period_seconds: str | Column) -> Column:
    """Number of whole periods between the epoch and the period holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = _col(period_seconds).cast("long") * F.lit(1_000_000)
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def utc_day(ts: str | Column) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(period_index(ts, F.lit(86_400)).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, microseconds kept as a fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
