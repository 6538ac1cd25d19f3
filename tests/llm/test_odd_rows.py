"""Every corpus operator on nulls, empty and very long texts, repeats, clashing columns and empty tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from ledgerworks.llm import language, licenses, ngrams, packing, pieces, quality, rules, urls, vectors, warc

LONG = "the quick brown fox jumps over lazy dogs again " * 30_000
TEXTS = [None, "", " \n\t ", "word", "123 456", "eins zwei drei vier fünf", "eins zwei drei vier fünf", LONG, "x" * 300_000, "中文 текст 😀"]
# Names that the operators use for columns of their own.
CLASHING = "doc_id long, text string, lang string, score double, node long, bucket int, component_id long, item long, cluster long"


def tokens(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 else "de", 0.5, 1, 2, 3, 4, 5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], CLASHING)


def machine():
    return quality.fit_machine([b"good text here", b"### ###"], np.array([1.0, 0.0]), passes=2)


def trees():
    return language.build_trees({"de": [b"eins zwei drei"], "en": [b"one two three"]})


PER_DOCUMENT = {
    "languages": lambda d: language.identify_languages(d, trees()),
    "quality": lambda d: quality.score_quality(d, machine()),
    "ngrams": lambda d: ngrams.ngram_groups(d),
    "pieces": lambda d: pieces.encode_pieces(d, tokens("piece_bpe_32k.model")),
    "rules": lambda d: rules.apply_rules(d, tokens("piece_bpe_32k.model")),
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(odd, name):
    found = PER_DOCUMENT[name](odd).collect()
    assert sorted(r["doc_id"] for r in found) == sorted([*range(len(TEXTS)), 5])
    assert PER_DOCUMENT[name](odd.limit(0)).count() == 0


def test_texts_without_letters_have_no_language(odd):
    found = {r["doc_id"]: r for r in language.identify_languages(odd, trees()).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {0, 1, 2, 4}
    assert found[5]["lang_pred"] == "de"
    nothing = language.identify_languages(odd, language.train_languages(odd.limit(0))).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_filters_keep_all_columns(odd):
    kept = language.keep_identified(odd, trees())
    assert kept.schema == odd.schema
    assert kept.count() == len(TEXTS) + 1 - 4
    assert quality.keep_quality(odd, machine(), threshold=0.0).count() == odd.count()


def test_quality_without_labels(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality.score_quality(odd, quality.train_quality(odd, labels)).collect()
    assert all(0 <= r["score"] <= 1 for r in found)


def test_licenses_of_odd_rows(odd):
    assert licenses.scan_licenses(odd).count() == 0
    assert licenses.scan_licenses(odd.limit(0)).count() == 0


def test_packing_odd_rows(odd):
    found = packing.pack_documents(odd, tokens("word_bpe_49k.json")).toPandas()
    assert (found["doc_id"] == 5).sum() == 2
    assert found.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_TOKENS
    assert found[found["doc_id"] < 3]["length"].tolist() == [1, 1, 1]
    assert packing.pack_documents(odd.limit(0), tokens("word_bpe_49k.json")).count() == 0


def test_rows_without_an_id(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (8, "a b c d")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["component_id"]) for r in ngrams.ngram_groups(docs).collect()) == [(7, 7), (8, 7)]
    pages = spark.createDataFrame([(None, "http://a.org", "x"), (3, "http://a.org", "x")], "page_id long, url string, html string")
    assert [r["page_id"] for r in warc.archive_pages(pages, f"file://{tmp_path}/ids").collect()] == [3]


def test_empty_pages_and_vectors(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert urls.filter_urls(pages).count() == 0
    assert warc.archive_pages(pages, f"file://{tmp_path}/empty").count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
