"""Embedding near-duplicates by NN-descent.

Vectors start with neighbours from a few random groupings. In each round every
vector introduces its neighbours to each other, and each keeps the nearest,
until hardly any list changes. A sample of vectors is compared with all others;
while the lists lack too many of the links found so, more groupings are added.

Neighbours above the threshold connect vectors into components. A list full of
such neighbours is saturated and may hide links. Vectors with such lists are
searched again for neighbours outside their component, until no link joins two
components. Then each component is compared as a whole, in blocks, which gives
all links of its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.graph import components
from ledgerworks.session import fresh_path, shared_dir

NEIGHBOURS = 12
GROUPINGS = 6
GROUP_VECTORS = 500
LEAST_ROUNDS = 2
# Share of new links in a round at which the lists count as settled.
SETTLED = 0.01
AUDITED_VECTORS = 1_000
RECALL = 0.99
BLOCK_VECTORS = 2_000
LINKS = "a long, b long, cosine double"


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one as bytes, and a mark equal for equal directions; null where a vector cannot link."""
    for batch in batches:
        units = []
        for vector in batch.column("embedding").to_pylist():
            values = np.array(vector if vector and None not in vector else [np.nan], np.float64)
            top = np.abs(values).max()
            usable = np.isfinite(top) and top > 0
            units.append((values / top / np.linalg.norm(values / top)).tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary())], ["node", "unit"])


def _matrix(units: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones are told apart from longer ones by their own coordinates."""
    rows = [np.frombuffer(u, np.float64) for u in units]
    sizes = sorted({len(r) for r in rows})
    if len(sizes) == 1:
        return np.stack(rows)
    start = dict(zip(sizes, np.cumsum([0, *sizes[:-1]]), strict=True))
    out = np.zeros((len(rows), sum(sizes)))
    for i, r in enumerate(rows):
        out[i, start[len(r)] : start[len(r)] + len(r)] = r
    return out


def _nearest(nodes: np.ndarray, vectors: np.ndarray, apart: np.ndarray, keep: int) -> pd.DataFrame:
    """The ``keep`` nearest others of each vector, of those with another number in ``apart``."""
    if len(nodes) < 2:
        return pd.DataFrame({"a": [], "b": [], "cosine": []}).astype({"a": "int64", "b": "int64"})
    cosines = vectors @ vectors.T
    cosines[apart[:, None] == apart] = -2
    keep = min(keep, len(nodes) - 1)
    best = np.argpartition(-cosines, keep - 1, axis=1)[:, :keep]
    rows = np.repeat(np.arange(len(nodes)), keep)
    found = pd.DataFrame({"a": nodes[rows], "b": nodes[best.ravel()], "cosine": cosines[rows, best.ravel()]})
    return found[found["cosine"] > -2]


def _group_nearest(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("node")
    return _nearest(rows["node"].to_numpy(), _matrix(rows["unit"]), rows["apart"].to_numpy(), NEIGHBOURS)


def _keep_nearest(links: DataFrame) -> DataFrame:
    """The best NEIGHBOURS links of each vector; equal cosines go by id."""
    best = links.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).groupBy("a").agg(F.slice(F.sort_array(F.collect_list(F.struct("cosine", "b")), asc=False), 1, NEIGHBOURS).alias("l"))
    return best.select("a", F.explode("l").alias("l")).select("a", "l.b", "l.cosine")


def _grouped_neighbours(vectors: DataFrame, total: int, draw: int) -> DataFrame:
    """Nearest neighbours within GROUPINGS random groupings; each ``draw`` has its own."""
    bits = max(int(np.ceil(np.log2(max(total, 1) / GROUP_VECTORS))), 0)

    def group(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            codes = np.zeros((len(rows), GROUPINGS), np.int64)
            lengths = rows["unit"].map(len)
            for size in lengths.unique():
                here = np.flatnonzero(lengths == size)
                planes = np.random.default_rng([size, draw]).normal(size=(size // 8, GROUPINGS * bits))
                signs = (_matrix(rows["unit"].iloc[here]) @ planes > 0).reshape(len(here), GROUPINGS, bits)
                codes[here] = signs @ (1 << np.arange(bits)) if bits else 0
            yield pd.concat([rows.assign(grouping=draw * GROUPINGS + g, code=codes[:, g]) for g in range(GROUPINGS)])

    placed = vectors.mapInPandas(group, "grouping int, code long, node long, unit binary, apart long")
    # Unevenly filled groups are divided at random into parts of bounded size.
    counts = placed.groupBy("grouping", "code").agg(F.count(F.lit(1)).alias("size"))
    parts = F.ceil(F.col("size") / (2 * GROUP_VECTORS))
    even = placed.join(counts, ["grouping", "code"]).withColumn("part", F.pmod(F.xxhash64("node", "grouping"), parts))
    return even.groupBy("grouping", "code", "part").applyInPandas(_group_nearest, LINKS)


def _settle(graph: DataFrame, vectors: DataFrame, threshold: float, inner: DataFrame | None) -> DataFrame:
    """Let neighbours introduce each other until hardly any link at or above the threshold is new."""
    rounds = 0
    while True:
        # Each vector introduces its neighbours; those that many chose introduce a random share of them.
        back = graph.select(F.col("b").alias("a"), F.col("a").alias("b"))
        chosen = back.groupBy("a").agg(F.count(F.lit(1)).alias("times"))
        some = back.join(chosen, "a").where(F.pmod(F.xxhash64("a", "b", F.lit(rounds)), F.col("times")) < NEIGHBOURS)
        met = graph.select("a", "b").union(some.select("a", "b")).union(vectors.select(F.col("node").alias("a"), F.col("node").alias("b")))
        if inner is not None:
            met = met.union(inner.select("a", "b"))
        local = met.distinct().join(vectors.withColumnRenamed("node", "b"), "b").select("a", F.col("b").alias("node"), "unit", "apart")
        found = local.groupBy("a").applyInPandas(_group_nearest, LINKS)
        better = _keep_nearest(graph.union(found)).checkpoint()
        known = graph.select("a", "b", F.lit(1).alias("known"))
        links, old = better.where(F.col("cosine") >= threshold).join(known, ["a", "b"], "left").agg(F.count(F.lit(1)), F.count("known")).first()
        graph, rounds = better, rounds + 1
        if rounds >= LEAST_ROUNDS and links - old <= SETTLED * links:
            return graph


def _audit(vectors: DataFrame, threshold: float) -> DataFrame:
    """``a, near``: how many links a list should hold, for a sample of vectors compared with all."""
    asked = vectors.orderBy(F.xxhash64("node"), "node").limit(AUDITED_VECTORS).toPandas()
    shared = vectors.sparkSession.sparkContext.broadcast(asked)
    least = threshold + 1e-9  # a cosine on the threshold may round to either side

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = shared.value
        for rows in parts:
            for i in range(0, len(rows), BLOCK_VECTORS):
                some = rows.iloc[i : i + BLOCK_VECTORS]
                both = _matrix(pd.concat([asked["unit"], some["unit"]]))
                close = both[: len(asked)] @ both[len(asked) :].T >= least
                close &= asked["apart"].to_numpy()[:, None] != some["apart"].to_numpy()
                yield pd.DataFrame({"a": asked["node"], "near": close.sum(1)}).query("near > 0")

    counts = vectors.mapInPandas(run, "a long, near long").groupBy("a").agg(F.sum("near").alias("near"))
    return counts.select("a", F.least("near", F.lit(NEIGHBOURS)).alias("near")).checkpoint()


def neighbour_graph(vectors: DataFrame, threshold: float, inner: DataFrame | None = None) -> DataFrame:
    """Approximate nearest neighbours ``a, b, cosine`` of ``vectors(node, unit, apart)``.

    Only vectors with different ``apart`` become neighbours. Links ``inner(a, b)``
    between others help to find them. Of the links at or above the threshold
    that the lists of audited vectors can hold, at least RECALL are found.
    """
    total = vectors.count()
    expected = _audit(vectors, threshold)
    wanted = expected.agg(F.sum("near")).first()[0] or 0
    graph, draw = None, 0
    while True:
        found = _grouped_neighbours(vectors, total, draw)
        graph = _settle(_keep_nearest(found if graph is None else graph.union(found)).checkpoint(), vectors, threshold, inner)
        listed = graph.where(F.col("cosine") >= threshold).join(F.broadcast(expected), "a").groupBy("a").agg(F.least(F.count(F.lit(1)), F.max("near")).alias("listed"))
        if (listed.agg(F.sum("listed")).first()[0] or 0) >= RECALL * wanted:
            return graph
        draw += 1


def linked_groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """``node, component`` of the vectors ``(node, unit)`` that link with another one."""
    close = F.col("cosine") >= threshold
    links = neighbour_graph(vectors.select("node", "unit", F.col("node").alias("apart")), threshold).where(close).select("a", "b")
    groups = components(links)
    # A link is missing from both lists only when both are full of closer vectors.
    full = links.groupBy("a").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= NEIGHBOURS).select("a").checkpoint()
    inner = links.join(full, "a", "left_semi")
    while True:
        dense = vectors.join(full.withColumnRenamed("a", "node"), "node").join(groups, "node").select("node", "unit", F.col("component").alias("apart")).checkpoint()
        if dense.select("apart").distinct().count() < 2:
            return groups
        between = neighbour_graph(dense, threshold, inner).where(close).select("a", "b")
        if between.isEmpty():
            return groups
        links = links.union(between)
        groups = components(links)


def _count_links(threshold: float):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "links": []}).astype("int64")
        both = _matrix(pd.concat([left["unit"], right["unit"]]))
        close = both[: len(left)] @ both[len(left) :].T >= threshold
        return pd.DataFrame({"node": left["node"], "links": close @ right["copies"].to_numpy()})

    return run


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for ``embeddings(vec_id, embedding)``.

    Vectors link when their cosine is at least ``threshold``. Null and zero
    vectors and those with null or non-finite components link with nothing.
    Equal vectors are searched for once and counted as often as they occur;
    vectors of different lengths never link.
    """
    spark = embeddings.sparkSession
    shared_dir(spark)
    path = fresh_path(spark, "vectors")
    embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_unit_vectors, "node long, unit binary").write.parquet(path)
    every = spark.read.parquet(path).withColumn("mark", F.sha2("unit", 256))
    equal = every.where(F.col("unit").isNotNull()).groupBy("mark").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("copies"))
    vectors = every.join(equal, (every["node"] == equal["first"]) & (every["mark"] == equal["mark"])).select("node", "unit", "copies").dropDuplicates(["node"]).checkpoint()

    groups = linked_groups(vectors.select("node", "unit"), threshold).withColumnRenamed("component", "group").checkpoint()
    members = vectors.join(groups, "node")
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    members = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = members.select("group", "block", "node", "unit", every_block.alias("against"))
    right = members.select("group", F.col("block").alias("against"), "node", "unit", "copies", every_block.alias("block"))
    right = right.toDF(*right.columns)  # its own columns, so that Spark can tell the two sides apart
    keys = ["group", "block", "against"]
    counted = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_count_links(threshold), "node long, links long")
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))

    known = equal.join(groups.withColumnRenamed("node", "first"), "first", "left").join(links.withColumnRenamed("node", "first"), "first", "left")
    found = every.join(known, "mark", "left")
    component = F.coalesce("group", "first", "node")
    return found.select(
        F.col("node").alias("vec_id"), F.coalesce(F.col("links") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("node") == component).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate vectors of the embeddings table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
