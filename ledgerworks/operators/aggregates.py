"""Grouped and global aggregates over typed ledger frames.

Sums stay decimal (a ``decimal(12,2)`` sums to ``decimal(22,2)``), so totals do
not depend on the order rows are added in. Means are the decimal sum taken as
a double over the count of non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.parse import ledger_amount, ledger_margin, ledger_total


def mean_of(c: str | Column) -> Column:
    """Sum as a double over the non-null count; null when there is none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col)


def aggregate_expr(column: str, function: str) -> Column:
    """One aggregate by name over one column, named ``function_column``.

    ``avg`` is the decimal sum as a double over the non-null count; any other
    name is looked up among Spark's built-in aggregate functions.
    """
    if function == "avg":
        expr = mean_of(column)
    else:
        expr = F.call_function(function, F.col(column))
    return expr.alias(f"{function}_{column}")


def aggregate_by_spec(df: DataFrame, keys: Sequence[str],
                      aggregates: Sequence[tuple[str, str]]) -> DataFrame:
    """Group by ``keys`` and apply ``(column, function)`` pairs in order.

    A list, not a mapping, so one column may be aggregated twice. With no keys
    the whole frame reduces to exactly one row, even when it is empty.
    """
    exprs = [aggregate_expr(c, f) for c, f in aggregates]
    if not keys:
        return df.agg(*exprs)
    return df.groupBy(*keys).agg(*exprs)


def segment_totals(clean: DataFrame) -> DataFrame:
    """Total sales and profit per country, segment and product."""
    return (
        clean.groupBy(
            F.col("country").alias("Country"),
            F.col("segment").alias("Segment"),
            F.col("product").alias("Product"),
        )
        .agg(
            ledger_total("sales").alias("TotalSales"),
            ledger_total("profit").alias("TotalProfit"),
        )
    )


def profitable_segment_totals(profitable: DataFrame) -> DataFrame:
    """Segment totals plus the plain mean of the rounded row margins."""
    return (
        profitable.groupBy(
            F.col("country").alias("Country"),
            F.col("segment").alias("Segment"),
            F.col("product").alias("Product"),
        )
        .agg(
            ledger_total("sales").alias("TotalSales"),
            ledger_total("profit").alias("TotalProfit"),
            mean_of(ledger_margin("profit", "sales")).alias("AvgProfitMargin"),
        )
    )


def product_profit_summary(df: DataFrame) -> DataFrame:
    """Sales total, profit total and mean profit per country and product."""
    profit = ledger_amount("profit")
    return (
        df.groupBy("country", "product")
        .agg(
            ledger_total("sales").alias("total_sales"),
            ledger_total("profit").alias("sum_profit"),
            mean_of(profit).alias("avg_profit"),
        )
    )


def grand_totals(df: DataFrame) -> DataFrame:
    """The product summary with no keys: one row even for empty input."""
    profit = ledger_amount("profit")
    return df.agg(
        ledger_total("sales").alias("total_sales"),
        ledger_total("profit").alias("sum_profit"),
        mean_of(profit).alias("avg_profit"),
        F.count(F.lit(1)).alias("lines"),
    )


def daily_summary(staged: DataFrame, date: str = "date", category: str = "product",
                  amount: str = "sales") -> DataFrame:
    """Line count and amount total per date and category of typed rows.

    Null dates and categories form their own groups; repeats are counted.
    """
    return (
        staged.groupBy(F.col(date).alias("transaction_date"), F.col(category).alias("category"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum(F.col(amount)).alias("total_amount"),
        )
    )


def rollup_totals(clean: DataFrame) -> DataFrame:
    """Totals per country, segment and product with every rollup level.

    ``level`` is the number of keys set (3 to 0). Lines are totalled once, and
    the subtotals add up those totals; ``grouping_id`` distinguishes a
    rolled-up key from a null key.
    """
    totals = clean.groupBy("country", "segment", "product").agg(
        F.count(F.lit(1)).alias("lines"), ledger_total("sales").alias("sales"), ledger_total("profit").alias("profit")
    )
    return (
        totals.rollup("country", "segment", "product")
        .agg(
            F.grouping_id().alias("gid"),
            F.sum("lines").alias("lines"),
            F.sum("sales").cast("decimal(22,2)").alias("total_sales"),
            F.sum("profit").cast("decimal(22,2)").alias("total_profit"),
        )
        .select(
            (F.lit(3) - F.bit_count("gid")).cast("int").alias("level"),
            "country", "segment", "product", "lines", "total_sales", "total_profit",
        )
    )
