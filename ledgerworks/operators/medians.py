"""Exact medians per group without gathering a group's values in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.session import broadcast_if_small, stored

# Ranges per factor e; a range spans about a five-hundredth of its values' size.
RANGES_PER_E = 500


def value_range(value: Column) -> Column:
    """Number of the range that holds ``value``; larger values never have a smaller number."""
    size = F.log1p(F.abs(value).cast("double"))
    return F.floor(F.signum(value.cast("double")) * size * RANGES_PER_E)


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median`` of a decimal column; the mean of the two middle values for an even count.

    Equal values are counted first. One pass over the counts of value ranges
    finds the range in which each middle rank lies, a second one puts only that
    range's values in order, so a group of any size is spread over many tasks.
    Null values do not count; rows without a key have no median.
    """
    counted = rows.select(F.col(key).alias("key"), F.col(value).alias("value")).dropna().groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.withColumn("range", value_range(F.col("value"))), "value_counts")
    by_range = Window.partitionBy("key").orderBy("range")
    ranges = counted.groupBy("key", "range").agg(F.sum("n").alias("n")).withColumns({
        "upto": F.sum("n").over(by_range), "all": F.sum("n").over(Window.partitionBy("key")),
    })
    low, high = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    before = F.col("upto") - F.col("n")
    middle = ranges.where((F.col("upto") >= low) & (before < high)).select("key", "range", before.alias("before"), low.alias("low"), high.alias("high"))
    by_value = Window.partitionBy("key", "range").orderBy("value")
    placed = counted.join(broadcast_if_small(middle), ["key", "range"]).withColumn("upto", F.col("before") + F.sum("n").over(by_value))
    holds = [(F.col("upto") >= F.col(rank)) & (F.col("upto") - F.col("n") < F.col(rank)) for rank in ("low", "high")]
    pairs = placed.groupBy("key").agg(*[F.max(F.when(h, F.col("value"))).alias(c) for h, c in zip(holds, ("a", "b"), strict=True)])
    return pairs.select(F.col("key").alias(key), ((F.col("a") + F.col("b")) / 2).alias("median"))
