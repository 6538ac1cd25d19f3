"""The Merkle manifest against one built row by row."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest

from ledgerworks.llm import manifest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree over these leaves, and each leaf's siblings from the bottom up."""
    members, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i, leaves in enumerate(members):
            for leaf in leaves:
                proofs[leaf].append("".join(nodes[j] for j in (i - i % 2, i - i % 2 + 1) if j != i and j < len(nodes)))
        nodes = [h("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    """``key, leaf, subroot, root, proof_sha256`` of rows ``(key, part, digest)``."""

    def by_part(row: tuple) -> tuple:
        return row[1] is not None, (row[1] or "").encode()

    parts = [sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for _, g in groupby(sorted(rows, key=by_part), by_part)]
    trees = [climb([r[2] for r in part]) for part in parts]
    root, above = climb([subroot for subroot, _ in trees])
    return [
        (r[0], r[2], subroot, root, h("".join(own + over)))
        for part, (subroot, proofs), over in zip(parts, trees, above, strict=True)
        for r, own in zip(part, proofs, strict=True)
    ]


def order(row: tuple) -> tuple:
    return tuple(str(v) for v in row)


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_one_built_row_by_row(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BAND_LEVELS", levels)
    parts = {"de": 37, "en": 64, "ée": 1, None: 5, "": 2, "zz": 17}
    rows = [(i * 7 % 1000, part, h(f"{part}{i}")) for part, n in parts.items() for i in range(n)]
    rows += [(None, "de", h("no key")), (7, "de", h("de1")), (7, "de", h("de1"))]
    claimed = [(*r, h("other") if i % 5 == 0 else r[2]) for i, r in enumerate(rows)]
    found = manifest.verify_rows(spark.createDataFrame(claimed, "key long, part string, digest string, claimed string")).collect()
    assert sorted([tuple(r)[:5] for r in found], key=order) == sorted(expected(rows), key=order)
    assert sum(not r["verified"] for r in found) == sum(i % 5 == 0 for i in range(len(rows)))
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)


def test_single_row_and_no_rows(spark):
    schema = "key long, part string, digest string, claimed string"
    (only,) = manifest.verify_rows(spark.createDataFrame([(1, None, h("a"), h("a"))], schema)).collect()
    assert only["root"] == only["subroot"] == only["leaf"] == h("a") and only["verified"]
    assert only["proof_sha256"] == h("")
    assert manifest.verify_rows(spark.createDataFrame([], schema)).count() == 0


def test_row_digest_counts_bytes(spark):
    rows = spark.createDataFrame([(5, None, "é"), (-12, "", "a")], "n long, empty string, text string")
    found = [r[0] for r in rows.select(manifest.row_digest("n", "empty", "text")).collect()]
    assert found == [h("1:5-2:é"), h("3:-120:1:a")]
