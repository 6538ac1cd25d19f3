"""N-gram groups and near-duplicate vectors against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerworks.llm import vectors
from ledgerworks.llm.graph import components
from ledgerworks.llm.ngrams import ngram_groups
from ledgerworks.llm.vectors import near_duplicates


def groups(nodes, links) -> dict[int, int]:
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1)))


def edited_copies(count: int, edits: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    texts = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(edits + 1)):
            words[rng.randrange(len(words))] = f"e{rng.randrange(10_000)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 2_000), (5, 80, 2_000), (3, 90, 15)])
def test_ngram_groups_equal_brute_force(spark, size, percent, block):
    texts = [*edited_copies(60, 8, 1), *edited_copies(40, 5, 2), "a b", "A  b", "a", None, "", "one two three", "One two THREE", "two one three"]
    docs = dict(enumerate(texts, start=10))
    sets = {i: shingles(t, size) for i, t in docs.items()}
    links = [(a, b) for a, b in combinations(docs, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = groups(docs, links)
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_groups(rows, size, percent, block).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in docs}
    assert len(set(expected.values())) < len(docs) - 30  # the texts do form groups


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 60)] + [(500, 500)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {found[n] for n in range(100, 141)} == {100}
    assert {found[n] for n in range(1, 60)} == {1}


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(900, 16))
    near = base[:200] + rng.normal(size=(200, 16)) * 0.1
    crowd = base[0] + rng.normal(size=(80, 16)) * 0.15
    values = np.concatenate([base, near, crowd, base[5:8] * 3.0]).astype(np.float32)
    bad = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(5_000 + i, v) for i, v in enumerate(bad)]
    unit = values.astype(float) / np.linalg.norm(values.astype(float), axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    expected = groups([r[0] for r in rows], zip(*np.nonzero(close), strict=True))
    found = {r["vec_id"]: r for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(rows)
    assert all(found[5_000 + i]["n_links"] == 0 and found[5_000 + i]["kept"] for i in range(len(bad)))
    right = sum(found[i]["n_links"] == close[i].sum() and found[i]["component_id"] == expected[i] for i in range(len(values)))
    assert right >= 0.99 * len(values)
    assert sum(r["n_links"] for r in found.values()) <= close.sum()


def test_links_between_dense_groups(spark):
    rng = np.random.default_rng(4)
    centres = np.zeros((2, 32))
    centres[0, 0], centres[1, :2] = 1, (0.94, np.sqrt(1 - 0.94**2))
    values = np.repeat(centres, 20, axis=0) + rng.normal(size=(40, 32)) * 0.01
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    assert (unit @ unit.T).min() >= 0.9
    found = near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(39, 0)}


def test_groupings_are_added_until_links_are_found(spark, monkeypatch):
    monkeypatch.setattr(vectors, "GROUPINGS", 1)
    monkeypatch.setattr(vectors, "GROUP_VECTORS", 20)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(1_000, 64))
    values = np.concatenate([base, base + rng.normal(size=base.shape) * 0.4])
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum() - len(unit)
    found = near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>"))
    assert links > 1_000
    assert found.agg({"n_links": "sum"}).first()[0] >= 0.97 * links
