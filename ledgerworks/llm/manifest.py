"""Merkle manifest of a data set, with a proof for every row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of the data set's tree. Every node carries the interval of leaf ranks that it
covers. Nodes are dealt to blocks by level and interval, so a join within a
block attaches the ancestors of its nodes, and a node's siblings are what
remains of its parent's interval without its own. A block spans BAND_LEVELS
levels; trees of any size are climbed and descended block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.session import broadcast_if_small, stored

FAN_OUT = 2
BAND_LEVELS = 12

NODES = "tree long, size long, level int, lo long, hi long, hash string"
PATHS = "tree long, lo long, left array<string>, right array<string>"
PROOFS = "row long, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of the values in order, each as its byte count, a colon and its text; ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``rank`` from 0 in this order; no task sees more than its share of the rows."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(sorted_rows.withColumn("place", F.monotonically_increasing_id()), "ranked_rows")
    # The upper bits of a place number the task that wrote it, the lower 33 bits the row within it.
    placed = placed.withColumns({"task": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)})
    counts = placed.groupBy("task").agg(F.count(F.lit(1)).alias("rows"))
    before = counts.select("task", (F.sum("rows").over(Window.orderBy("task")) - F.col("rows")).alias("before"))
    return placed.join(F.broadcast(before), "task").withColumn("rank", F.col("before") + F.col("place")).drop("task", "place", "before")


def _climb(lowest: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Nodes of the next BAND_LEVELS levels above the nodes of one block."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("lo")
        tree, size, first = (int(rows[c].iloc[0]) for c in ("tree", "size", "lo"))
        hashes, found = rows["hash"].tolist(), []
        for level in range(lowest + 1, lowest + BAND_LEVELS + 1):
            if size <= FAN_OUT ** (level - 1):
                break
            hashes = [_hash("".join(hashes[i : i + FAN_OUT])) for i in range(0, len(hashes), FAN_OUT)]
            starts = range(first, first + len(hashes) * FAN_OUT**level, FAN_OUT**level)
            found += [(tree, size, level, lo, min(lo + FAN_OUT**level, size), h) for lo, h in zip(starts, hashes, strict=True)]
        return pd.DataFrame(found, columns=["tree", "size", "level", "lo", "hi", "hash"])

    return run


def _bands(leaves: DataFrame) -> int:
    """How many bands of levels the largest tree has."""
    largest = leaves.agg(F.max("size")).first()[0] or 1
    bands = 1
    while FAN_OUT ** (BAND_LEVELS * bands) < largest:
        bands += 1
    return bands


def _block(band: int) -> Column:
    return F.floor(F.col("lo") / F.lit(FAN_OUT ** (BAND_LEVELS * (band + 1)))).alias("block")


def build_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves(tree, size, level, lo, hi, hash)``, leaves included.

    A tree's ``size`` is its number of leaves, numbered by ``lo`` from 0. While
    several nodes remain, every FAN_OUT consecutive ones become the hash of
    their hashes; the last run may be shorter.
    """
    nodes = below = leaves
    for band in range(_bands(leaves)):
        several = below.where((F.col("level") == band * BAND_LEVELS) & (F.col("size") > FAN_OUT ** (band * BAND_LEVELS)))
        below = stored(several.groupBy("tree", _block(band)).applyInPandas(_climb(band * BAND_LEVELS), NODES), "manifest_nodes")
        nodes = nodes.unionByName(below)
    return nodes


def roots(nodes: DataFrame) -> DataFrame:
    """``tree, hash`` of each tree's root, the node that covers all its leaves."""
    covering = nodes.where((F.col("lo") == 0) & (F.col("hi") == F.col("size")))
    return covering.groupBy("tree").agg(F.max_by("hash", "level").alias("hash"))


def _siblings(rows: pd.DataFrame, lowest: int) -> list[list[tuple[str, str]]]:
    """Per level of a block, what stands left and right of each node within its parent's interval."""
    size, steps = int(rows["size"].iloc[0]), []
    for level in range(lowest, lowest + BAND_LEVELS):
        if size <= FAN_OUT**level:
            break
        hashes = rows.loc[rows["level"] == level].sort_values("lo")["hash"].tolist()
        parents = [i - i % FAN_OUT for i in range(len(hashes))]
        steps.append([("".join(hashes[p:i]), "".join(hashes[i + 1 : p + FAN_OUT])) for i, p in enumerate(parents)])
    return steps


def _own_steps(steps: list[list[tuple[str, str]]], i: int) -> Iterable[tuple[str, str]]:
    for level in steps:
        yield level[i]
        i //= FAN_OUT


def _paths(lowest: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Siblings on the way to the root, for each node of a block's lowest level."""

    def run(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        steps = _siblings(nodes, lowest)
        base = nodes.loc[nodes["level"] == lowest].sort_values("lo")
        found = []
        for i, (tree, lo) in enumerate(zip(base["tree"], base["lo"], strict=True)):
            own = list(_own_steps(steps, i))
            found.append((tree, lo, [s[0] for s in own] + list(above["left"].iloc[0]), [s[1] for s in own] + list(above["right"].iloc[0])))
        return pd.DataFrame(found, columns=["tree", "lo", "left", "right"])

    return run


def _proofs(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Digest of each leaf's proof, and the root that its claimed digest leads to."""
    steps = _siblings(nodes, 0)
    base = nodes.loc[nodes["level"] == 0].sort_values("lo")
    rest = list(zip(above["left"].iloc[0], above["right"].iloc[0], strict=True))
    found = []
    for i, (row, claimed) in enumerate(zip(base["row"], base["claimed"], strict=True)):
        folded, siblings = claimed, []
        for left, right in [*_own_steps(steps, i), *rest]:
            folded = _hash(left + folded + right)
            siblings.append(left + right)
        found.append((row, _hash("".join(siblings)), folded))
    found = pd.DataFrame(found, columns=["row", "proof_sha256", "folded_root"])
    return found.assign(subroot=above["subroot"].iloc[0], root=above["root"].iloc[0])


def _descend(nodes: DataFrame, tops: DataFrame, last: Callable, schema: str) -> DataFrame:
    """Pass the paths of the trees' roots, ``tops(tree, size, left, right, ...)``, down to the leaves."""
    passed = [c for c in tops.columns if c not in ("tree", "size", "left", "right")]
    below = None
    for band in reversed(range(_bands(tops))):
        lowest, width = band * BAND_LEVELS, FAN_OUT ** (BAND_LEVELS * (band + 1))
        ending = tops.where((F.col("size") <= width) & (F.col("size") > (FAN_OUT**lowest if band else 0)))
        above = ending.select("tree", F.lit(0).cast("long").alias("lo"), "left", "right")
        if below is not None:
            above = above.unionByName(below)
        if passed and not band:
            above = above.join(broadcast_if_small(tops.select("tree", *passed)), "tree")
        here = nodes.where(F.col("level").between(lowest, lowest + BAND_LEVELS - 1))
        if band:
            here = here.where(F.col("size") > FAN_OUT**lowest)
        above = above.toDF(*above.columns)  # its own columns, so that Spark can tell the two sides apart
        sides = here.groupBy("tree", _block(band)).cogroup(above.groupBy("tree", _block(band)))
        if not band:
            return sides.applyInPandas(last, schema)
        below = stored(sides.applyInPandas(_paths(lowest), PATHS), "manifest_paths")
    raise AssertionError("a tree has at least one band")


def verify_rows(rows: DataFrame) -> DataFrame:
    """Prove each of ``rows(key, part, digest, claimed)`` against the manifest of all of them.

    The manifest is built over ``digest``: one tree per ``part`` with its rows
    by ``key``, and one over the parts' roots in the order of ``part``; nulls
    come first and form a part of their own. ``claimed`` is the digest of the
    row as someone else holds it. Returns ``key, leaf, subroot, root,
    proof_sha256`` (of all siblings up to the root), ``folded_root`` (from
    ``claimed`` and those siblings) and ``verified``. Repeated rows are leaves
    of their own; no rows give no proofs.
    """
    rows = stored(rows.select("key", "part", "digest", "claimed", F.monotonically_increasing_id().alias("row")), "manifest_rows")
    # The row number tells repeated rows apart, so that many of them still spread over tasks.
    rows = ranked(rows, "part", "key", "digest", "row")
    trees = stored(rows.groupBy("part").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size")), "manifest_trees")
    trees_of = broadcast_if_small(trees.withColumnRenamed("part", "of"))
    placed = rows.join(trees_of, F.col("part").eqNullSafe(F.col("of"))).withColumn("lo", F.col("rank") - F.col("tree"))
    placed = stored(placed.select("tree", "size", F.lit(0).alias("level"), "lo", (F.col("lo") + 1).alias("hi"), F.col("digest").alias("hash"), "row", "key", "claimed"), "manifest_leaves")
    leaf_columns = ["tree", "size", "level", "lo", "hi", "hash"]
    nodes = build_nodes(placed.select(*leaf_columns))

    subroots = ranked(trees.join(roots(nodes), "tree").select("tree", "size", "hash"), "tree")
    parts = subroots.count()
    top = build_nodes(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(parts).cast("long").alias("size"), F.lit(0).alias("level"), F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), "hash"))
    nothing = F.array().cast("array<string>")
    start = roots(top).select("tree", F.lit(parts).cast("long").alias("size"), nothing.alias("left"), nothing.alias("right"))
    paths = _descend(top, start, _paths(0), PATHS).select(F.col("lo").alias("rank"), "left", "right")
    root = F.broadcast(roots(top).select(F.col("hash").alias("root")))  # one row
    tops = stored(subroots.withColumnRenamed("hash", "subroot").join(paths, "rank").drop("rank").join(root), "manifest_tops")

    inner = nodes.where("level > 0").withColumns({"row": F.lit(None).cast("long"), "claimed": F.lit(None).cast("string")})
    proofs = _descend(placed.drop("key").unionByName(inner), tops, _proofs, PROOFS)
    found = placed.select("row", "key", F.col("hash").alias("leaf")).join(proofs, "row")
    return found.select("key", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
