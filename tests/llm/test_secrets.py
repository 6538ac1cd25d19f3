"""Secret scans against plain pattern searches, and held-out accuracy. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from ledgerworks.llm import secrets
from ledgerworks.llm.secrets import KINDS, MarkovModels, evidence, made_strings, scan_secrets, train_models

WORDS = "the order service reads customer account names from every ledger table and writes monthly summary reports for finance teams".split()
FORMS = [
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"AKIA[A-Z0-9]+", 16),
    ("hex", r"[0-9a-f]+", 32),
]


def identifiers(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    made = []
    for _ in range(n):
        some = draw.choices(WORDS, k=4)
        made.append(draw.choice(["_".join(some), "-".join(some), "".join(w.title() for w in some), "_".join(some).upper()]))
    return made


@pytest.fixture(scope="module")
def models(spark) -> MarkovModels:
    plain = [("ordinary", t) for t in [*WORDS, *identifiers(2_000, 1)]]
    return train_models(spark.createDataFrame(plain + made_strings(500), "label string, text string"))


def known(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, (_, pattern, least) in enumerate(FORMS):
        for m in re.finditer(pattern, text):
            if len(m.group(m.lastindex or 0)) >= least:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_known_forms_as_patterns_find_them(spark, models):
    draw = random.Random(4)
    parts = ["token", "ToKen", "toſen", "api_key", "APIKEY", "passwd", "secret", '"', "'", " ", "=", ":", "é", "😀", "\n", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "short", "longer-value.x"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(3_000))]
    texts += ["password:token:abcdefghij", "ä" * 70_000 + 'token = "' + "0a" * 20 + '"', "x" * 400_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in r["spans"]] for r in scan_secrets(docs, models).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[1] < 3] == known(text or ""), text
        assert found[i] == sorted(found[i])
    assert scan_secrets(docs.limit(0), models).count() == 0


def test_held_out_strings_are_told_apart(models):
    random_ones = [t for label, t in made_strings(300, seed=5) if label != "ordinary" and len(t) >= 20]
    found = sum(evidence(models, t.encode()) >= 40 for t in random_ones) / len(random_ones)
    wrong = sum(evidence(models, t.encode()) >= 40 for t in identifiers(2_000, 9)) / 2_000
    assert found > 0.98 and wrong < 0.001


def test_random_strings_are_added_to_known_forms(spark, models):
    text = "Key: é q7RfZk2LxW9vTn4bYc8Hs1Jm and token = q7RfZk2LxW9vTn4bYc8Hs1Jm but monthly_summary_reports_table " + "=" * 80 + "ab" * 40
    (row,) = scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), models).collect()
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in row["spans"] if s["kind"] != "hex"] == [
        ("random", "q7RfZk2LxW9vTn4bYc8Hs1Jm"), ("assign", "token = q7RfZk2LxW9vTn4bYc8Hs1Jm"),
    ]


def test_without_samples_only_known_forms(spark):
    nothing = train_models(spark.createDataFrame([], "label string, text string"))
    assert secrets.secret_spans(b"q7RfZk2LxW9vTn4bYc8Hs1Jm", nothing, 40.0) == []


def test_documents_of_the_table(spark, small):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    for r in secrets.document_secrets(spark, small).collect():
        spans = known(docs[r["doc_id"]])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert r["base_sha256"] == sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()
