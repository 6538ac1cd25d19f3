"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Large-star and small-star steps in turn hook each node to the smallest
    neighbour it knows, until every component is a star around its smallest
    node. A hub's neighbours are never gathered: each step needs a minimum per
    node and a join, which Spark splits when one hub holds many edges. Every
    round is written to the shared checkpoint folder. Self-loops only name
    their node; an empty frame has no components.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = pairs.checkpoint()
    state = None
    while True:
        both = pairs.select("u", "v").union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v >= u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        parent = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(parent, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.u", "e.v")
        pairs = small.distinct().checkpoint()
        now = tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == state:
            return pairs.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
        state = now
