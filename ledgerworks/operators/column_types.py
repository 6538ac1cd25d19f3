"""Column types of landed text, as values that merge.

What a set of texts rules out is kept as bits: that there is a value at all,
and that some value is no whole number, no decimal number or no date. Two sets
together rule out what either does, so types of files, months or whole tables
are merged by a bitwise or, in any order, and a type can only widen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.functions.parse import AMOUNT_PATTERN, DASH_DATE_PATTERN, INTEGER_PATTERN
from ledgerworks.sources.ledger import LEDGER_FIELDS

HAS_VALUE, NOT_INT, NOT_DOUBLE, NOT_DATE = 1, 2, 4, 8


def ruled_out(name: str) -> Column:
    """Bits of what one text rules out; a null text rules out nothing."""
    text = F.col(name)
    is_int = text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull()
    is_date = text.rlike(DASH_DATE_PATTERN) & F.try_to_date(text, "dd-MM-yyyy").isNotNull()
    number = F.when(is_int, HAS_VALUE | NOT_DATE).when(text.rlike(AMOUNT_PATTERN), HAS_VALUE | NOT_INT | NOT_DATE)
    other = F.when(is_date, HAS_VALUE | NOT_INT | NOT_DOUBLE).otherwise(HAS_VALUE | NOT_INT | NOT_DOUBLE | NOT_DATE)
    return F.when(text.isNull(), 0).otherwise(F.coalesce(number, other))


def merged(names: list[str] = LEDGER_FIELDS) -> list[Column]:
    """One aggregate per column that merges the bits of its texts."""
    return [F.coalesce(F.bit_or(ruled_out(c)), F.lit(0)).alias(c) for c in names]


def type_of(bits: Column) -> Column:
    """The narrowest of int, double, date and string that is not ruled out; null without any value."""
    return (
        F.when(bits == 0, F.lit(None).cast("string"))
        .when(bits.bitwiseAND(NOT_INT) == 0, "int").when(bits.bitwiseAND(NOT_DOUBLE) == 0, "double")
        .when(bits.bitwiseAND(NOT_DATE) == 0, "date").otherwise("string")
    )


def per_column(row: DataFrame, names: list[str] = LEDGER_FIELDS) -> DataFrame:
    """``position, column_name, bits`` from one column of bits per ledger field; other columns are kept."""
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("bits")) for i, c in enumerate(names, start=1)])
    return row.select(*[c for c in row.columns if c not in names], F.inline(pairs))


def type_history(lines: DataFrame) -> DataFrame:
    """Landings after which a column has another type than before.

    ``file_id, landed_at, column_name, old_type, new_type``; landings count in
    the order of ``landed_at``, then ``file_id``. A type changes only where a
    bit appears for the first time, so of all landings only the first with
    each bit are put in order, at most four per column.
    """
    landings = per_column(lines.groupBy("landed_at", "file_id").agg(*merged()))
    bit = F.explode(F.array(*[F.lit(b) for b in (HAS_VALUE, NOT_INT, NOT_DOUBLE, NOT_DATE)]))
    set_bits = landings.withColumn("bit", bit).where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    firsts = set_bits.groupBy("column_name", "bit").agg(F.min(F.struct("landed_at", "file_id")).alias("landing"))
    events = firsts.groupBy("column_name", "landing").agg(F.bit_or("bit").alias("bits"))
    order = Window.partitionBy("column_name").orderBy("landing")
    so_far = events.withColumn("new_type", type_of(F.bit_or("bits").over(order)))
    changes = so_far.withColumn("old_type", F.lag("new_type").over(order)).where(~F.col("new_type").eqNullSafe(F.col("old_type")))
    return changes.select("landing.file_id", "landing.landed_at", "column_name", "old_type", "new_type")
