"""Hard negatives by angular triangle filtering.

Every vector stores its angles to a few reference directions. For an anchor at
angle ``a`` and a vector at angle ``b`` to the same reference, the angle between
the two lies between ``|a - b|`` and ``a + b`` (or ``2 pi - a - b``, if less).
The cosines of these limits, multiplied by both lengths, bound the score. In
each block, vectors with like angles stand together in short windows whose
bounds are taken at once; only windows that can still hold a wanted score are
scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.session import stored

SCALE = 256
REFERENCES = 16
BLOCK_VECTORS = 8_192
BLOCK_ANCHORS = 4_096
WINDOW_VECTORS = 64
# Angles are off by less than this after rounding.
ANGLE_SLACK = 1e-6
# Longer vectors could have scores beyond 64 bits.
LONGEST = float(1 << 31)
# Scores below this leave room for a position in the same 64-bit key.
ORDINARY = float(1 << 47)

VECTORS = "row long, vec_id long, label long, ints binary, angles binary"
FOUND = "anchor long, positive long, row long, vec_id long, score long"


def _directions(sample: list[np.ndarray], size: int) -> np.ndarray:
    """Unit reference directions for vectors of ``size`` components."""
    rows = np.array([np.resize(v, size) for v in sample] + [np.ones(size)])
    lengths = np.linalg.norm(rows, axis=1)
    return rows[lengths > 0] / lengths[lengths > 0, None]


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)
    return np.arccos(np.clip(vectors @ directions.T / lengths[:, None], -1, 1))


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Whole-number vectors with their angles, for rows that take part.

    Components become ``floor(256 * x)``. The references are REFERENCES of the
    vectors, chosen by a hash of their ids; they affect the work, not the result.
    """
    usable = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").dropna()
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).toPandas()["embedding"]
    finite = [np.nan_to_num(np.array(v, np.float64), posinf=0, neginf=0) for v in sample if len(v)]
    shared = embeddings.sparkSession.sparkContext.broadcast(finite)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            ints, angles = [], []
            for vector in batch.column("embedding").to_pylist():
                values = np.array(vector if vector and None not in vector else [np.nan], np.float64)
                values = np.floor(SCALE * values)
                if np.linalg.norm(values) < LONGEST:  # false for components that are not numbers
                    size = len(values)
                    if size not in directions:
                        directions[size] = _directions(shared.value, size)
                    ints.append(values.astype(np.int32).tobytes())
                    angles.append(_angles(values[None], directions[size])[0].tobytes())
                else:
                    ints.append(None)
                    angles.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("vec_id"), batch.column("label"), pa.array(ints, pa.binary()), pa.array(angles, pa.binary())],
                ["row", "vec_id", "label", "ints", "angles"],
            )

    numbered = usable.withColumn("row", F.monotonically_increasing_id())
    return stored(numbered.mapInArrow(run, VECTORS).where("ints is not null"), "whole_number_vectors")


def _rows(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _windows(labels: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts like vectors together, and where each window of it starts; a window has one label."""
    nearest = angles.argmin(axis=1)
    order = np.lexsort([angles.min(axis=1), nearest, labels])
    change = np.flatnonzero(np.diff(labels[order])) + 1
    edges = np.concatenate([[0], change, [len(order)]])
    return order, np.concatenate([np.arange(a, b, WINDOW_VECTORS) for a, b in zip(edges[:-1], edges[1:], strict=True)])


def score_bounds(anchors: np.ndarray, length: np.ndarray, angles: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any vector of each window.

    ``anchors`` and ``angles`` are angles to the references, ``length`` and
    ``lengths`` the lengths of anchors and vectors.
    """
    low, high = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
    near = np.zeros((len(anchors), len(starts)))
    far = np.full((len(anchors), len(starts)), np.pi)
    for j in range(angles.shape[1]):
        a = anchors[:, j, None]
        near = np.maximum(near, np.maximum(low[:, j] - a, a - high[:, j]))
        # a + b grows with b up to pi and then turns back.
        reach = np.where((a + low[:, j] <= np.pi) & (a + high[:, j] >= np.pi), np.pi, np.maximum(np.pi - np.abs(np.pi - a - low[:, j]), np.pi - np.abs(np.pi - a - high[:, j])))
        far = np.minimum(far, reach)
    least, most = np.cos(np.minimum(far + ANGLE_SLACK, np.pi)), np.cos(np.maximum(near - ANGLE_SLACK, 0))
    short, long = np.minimum.reduceat(lengths, starts), np.maximum.reduceat(lengths, starts)
    bounds = [length[:, None] * np.where(c * s > 0, long, short) * c for c, s in ((least, -1), (most, 1))]
    slack = 1e-9 * length[:, None] * long + 0.5
    return bounds[0] - slack, bounds[1] + slack


def _best(keep: int, same_label: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``keep`` best vectors of a block for each request, equal scores by id.

    A request is an anchor with the least and greatest score wanted.
    """

    def run(requests: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({c: pd.Series(dtype="int64") for c in ("anchor", "positive", "row", "vec_id", "score")})
        if not len(requests) or not len(vectors):
            return nothing
        anchors = requests.drop_duplicates("anchor").sort_values("anchor")
        which = np.searchsorted(anchors["anchor"], requests["anchor"])
        angles, labels = _rows(vectors["angles"], np.float64), vectors["label"].to_numpy()
        order, starts = _windows(labels, angles)
        vectors = vectors.iloc[order]
        labels, angles = labels[order], angles[order]
        ints, own = _rows(vectors["ints"], np.int32).astype(np.float64), _rows(anchors["ints"], np.int32).astype(np.float64)
        lengths, length = np.linalg.norm(ints, axis=1), np.linalg.norm(own, axis=1)
        least, most = score_bounds(_rows(anchors["angles"], np.float64), length, angles, lengths, starts)
        # A key orders by score, then by id; ordinary scores fit in one number with the position.
        span, kind, none = len(vectors), np.int64, -(1 << 62)
        if lengths.max() * length.max() >= ORDINARY:
            ints, own, kind, none = ints.astype(np.int64), own.astype(np.int64), object, -(1 << 100)
        position = np.empty(span, np.int64)
        by_id = np.lexsort([vectors["row"], vectors["vec_id"]])
        position[by_id] = span - 1 - np.arange(span)
        best = np.full((len(requests), keep), none, kind)
        low, high = requests["low"].to_numpy(), requests["high"].to_numpy()
        anchor_label, anchor_row = requests["label"].to_numpy(), requests["anchor"].to_numpy()
        ends = np.append(starts[1:], span)
        for w in np.argsort(-most.max(axis=0), kind="stable"):
            a, b = starts[w], ends[w]
            floor = np.maximum(low, best.min(axis=1) // span)
            wanted = (most[which, w] >= floor) & (least[which, w] <= high) & ((anchor_label == labels[a]) == same_label)
            asked = np.flatnonzero(wanted)
            if not len(asked):
                continue
            used, back = np.unique(which[asked], return_inverse=True)
            scores = (own[used] @ ints[a:b].T).astype(np.int64)[back]
            fits = (scores >= low[asked, None]) & (scores <= high[asked, None]) & (anchor_row[asked, None] != vectors["row"].to_numpy()[a:b])
            keys = np.where(fits, scores.astype(kind) * span + position[a:b], none)
            both = np.concatenate([best[asked], keys], axis=1)
            best[asked] = np.partition(both, both.shape[1] - keep, axis=1)[:, -keep:]
        request, place = np.nonzero(best > none)
        keys = best[request, place]
        chosen = vectors.iloc[by_id[(span - 1 - keys % span).astype(np.int64)]]
        return pd.DataFrame({
            "anchor": anchor_row[request], "positive": requests["positive"].to_numpy()[request],
            "row": chosen["row"].to_numpy(), "vec_id": chosen["vec_id"].to_numpy(), "score": (keys // span).astype(np.int64),
        })

    return run


def _search(requests: DataFrame, vectors: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The best vectors for ``requests(anchor, positive, label, ints, angles, low, high)``, ranked from 1.

    Every block of requests meets every block of vectors of the same size.
    """

    def dealt(rows: DataFrame, key: str, own: str, other: str, own_blocks: int, other_blocks: int) -> DataFrame:
        return rows.withColumns({
            "size": F.octet_length("ints"), own: F.pmod(F.xxhash64(key), F.lit(own_blocks)),
            other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))),
        })

    blocks = vectors.count() // BLOCK_VECTORS + 1
    asking = requests.select("anchor").distinct().count() // BLOCK_ANCHORS + 1
    left = dealt(requests, "anchor", "asking", "block", asking, blocks).groupBy("size", "asking", "block")
    right = dealt(vectors.toDF(*vectors.columns), "row", "block", "asking", blocks, asking).groupBy("size", "asking", "block")
    found = left.cogroup(right).applyInPandas(_best(keep, same_label), FOUND)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Other-label vectors that score almost like an anchor's positives.

    Anchors are the rows of ``embeddings(vec_id, embedding, label)`` whose id is
    divisible by ``every``. Scores are products of the whole-number vectors;
    higher ones come first, equal ones by id. An anchor's positives are its best
    ``positives`` others of its label. For each of them, the best ``negatives``
    of another label are returned whose score lies within ``percent`` of the
    positive's: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows with a null id, label or vector, with null or non-finite components,
    without components, or too long for 64-bit scores take no part. Vectors of
    different sizes have no score. Repeated rows count one by one.
    """
    vectors = prepare_vectors(embeddings)
    anchors = vectors.where(F.col("vec_id") % every == 0).select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), "label", "ints", "angles")
    widest = (1 << 63) - 1
    ask_all = anchors.select("anchor", F.lit(0).cast("long").alias("positive"), "label", "ints", "angles", F.lit(-widest).alias("low"), F.lit(widest).alias("high"))
    close = _search(ask_all, vectors, positives, same_label=True)
    close = stored(close.select("anchor", F.col("row").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    low, high = percent
    score = F.col("positive_score").cast("decimal(24,0)")
    within = close.withColumns({"low": F.ceil(score * low / 100).cast("long"), "high": F.floor(score * high / 100).cast("long")}).where("low <= high")
    asked = within.join(anchors, "anchor").select("anchor", "positive", "label", "ints", "angles", "low", "high")
    found = _search(asked, vectors, negatives, same_label=False)
    named = found.join(close, ["anchor", "positive"]).join(anchors.select("anchor", "anchor_id"), "anchor")
    return named.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
