"""Column statistics of the ledger over time, merged from sketches of each landing.

Each landing's rows, nulls, distinct values and amounts are summed up once, the
latter two as sketches. A month's statistics merge the sketches of the landings
in force when it ended, so neither a new month nor a new landing makes earlier
lines be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.parse import ledger_amount, utc_day
from ledgerworks.session import broadcast_if_small, fresh_path, path_exists
from ledgerworks.sources.ledger import LEDGER_FIELDS, months_in_force, read_table

AMOUNTS = ["manufacturing_price", "sale_price", "gross_sales", "discounts", "sales", "cogs", "profit"]
# 2^12 registers: distinct counts are off by about 1.6 percent.
DISTINCT_SIZE = 12


def store_landing_statistics(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Append one row of statistics for each landing that ``path`` does not hold yet; returns all rows."""
    if path_exists(spark, f"{path}/_SUCCESS"):
        lines = lines.join(broadcast_if_small(spark.read.parquet(path).select("file_id")), "file_id", "left_anti")
    texts = [a for c in LEDGER_FIELDS for a in (F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"), F.hll_sketch_agg(c, DISTINCT_SIZE).alias(f"{c}_distinct"))]
    amounts = [F.kll_sketch_agg_double(ledger_amount(c).cast("double")).alias(f"{c}_amounts") for c in AMOUNTS]
    statistics = lines.groupBy("source_file", "landed_at", "file_id").agg(F.count(F.lit(1)).alias("rows"), *texts, *amounts)
    statistics.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def statistics_by_month(landings: DataFrame) -> DataFrame:
    """``month, column_name, rows, nulls, distinct_count, median`` at the end of each month with landings.

    Landings in force over the same months are merged before they are spread
    over these months, whose number the calendar bounds.
    """
    sums = [F.sum("rows").alias("rows"), *[F.sum(f"{c}_nulls").alias(f"{c}_nulls") for c in LEDGER_FIELDS]]
    merged = [F.hll_union_agg(f"{c}_distinct").alias(f"{c}_distinct") for c in LEDGER_FIELDS]
    merged += [F.kll_merge_agg_double(f"{c}_amounts").alias(f"{c}_amounts") for c in AMOUNTS]
    months = landings.select(F.trunc(utc_day("landed_at"), "month").alias("month")).distinct()
    spans = landings.join(broadcast_if_small(months_in_force(landings)), "file_id").groupBy("from_month", "before_month").agg(*sums, *merged)
    listed = F.broadcast(months.agg(F.collect_set("month").alias("months")))  # one row
    within = F.filter("months", lambda m: (m >= F.col("from_month")) & F.coalesce(m < F.col("before_month"), F.lit(True)))
    each = spans.join(listed).withColumn("month", F.explode(within)).groupBy("month").agg(*sums, *merged)

    def median(c: str):
        sketch = F.col(f"{c}_amounts")
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))

    columns = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col("rows"), F.col(f"{c}_nulls").alias("nulls"),
            F.hll_sketch_estimate(f"{c}_distinct").cast("double").alias("distinct_count"),
            (median(c) if c in AMOUNTS else F.lit(None)).cast("double").alias("median"),
        )
        for c in LEDGER_FIELDS
    ])
    return each.select("month", F.inline(columns))


def ledger_statistics_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column statistics of the ledger as it stood after each month."""
    lines = read_table(spark, base_dir, "ledger_lines")
    return statistics_by_month(store_landing_statistics(spark, lines, fresh_path(spark, "landing_statistics")))
