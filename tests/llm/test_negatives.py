"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerworks.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def all_pairs(rows: list[tuple], every: int = 100) -> list[tuple]:
    usable = [(i, v, y) for i, v, y, *_ in rows if None not in (i, v, y) and None not in v and v and all(map(math.isfinite, v))]
    whole = [[math.floor(256 * float(np.float32(x))) for x in v] for _, v, _ in usable]
    found = []
    for a, (anchor, _, label) in enumerate(usable):
        if anchor % every:
            continue
        scores = [(-sum(x * y for x, y in zip(whole[a], w, strict=True)), usable[b][0], b) for b, w in enumerate(whole) if b != a and len(w) == len(whole[a])]
        scores.sort()
        for p, positive, _ in [s for s in scores if usable[s[2]][2] == label][:5]:
            fitting = [s for s in scores if usable[s[2]][2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found += [(anchor, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fitting[:10], start=1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    made = [(i, (centres[i % 6] + rng.normal(size=8) * 0.7).tolist(), int(rng.integers(4)), 0) for i in range(1500)]
    made += [(i, made[i % 700][1], i % 4, 0) for i in range(1500, 1900)]  # many equal scores
    odd = [(2000, None, 1, 0), (2100, [0.1] * 8, None, 0), (2200, [float("nan")] * 8, 1, 0), (2300, [float("inf")] + [0.0] * 7, 1, 0), (2400, [None] + [1.0] * 7, 1, 0),
           (2500, [], 1, 0), (2600, [0.0] * 8, 1, 0), (2700, [1.0, 2.0], 1, 0), (2701, [1.0, 2.5], 1, 0), (2702, [1.0, 1.0], 2, 0), (None, [1.0] * 8, 1, 0)]
    return made + odd + [made[100], made[100], made[3]]


@pytest.mark.parametrize("block", [300, 8192])
def test_same_as_all_pairs(spark, monkeypatch, rows, block):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == all_pairs(rows)


def test_long_vectors_and_no_rows(spark):
    long = [(i, [2e6 + 1000.0 * i, -1e5 * (i % 7), 500.0 * i], i % 3, 0) for i in range(120)]
    found = negatives.hard_negatives(spark.createDataFrame(long, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == all_pairs(long)
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(5)
    anchors, vectors = rng.integers(-300, 300, (20, 6)).astype(float), rng.integers(-300, 300, (256, 6)).astype(float)
    directions = negatives._directions(list(rng.normal(size=(5, 6))), 6)
    starts = np.arange(0, 256, 16)
    least, most = negatives.score_bounds(negatives._angles(anchors, directions), np.linalg.norm(anchors, axis=1), negatives._angles(vectors, directions), np.linalg.norm(vectors, axis=1), starts)
    scores = anchors @ vectors.T
    assert (np.maximum.reduceat(scores, starts, axis=1) <= most).all() and (np.minimum.reduceat(scores, starts, axis=1) >= least).all()
