"""Text operators against plain computations, public libraries and held-out texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerworks.llm import language, licenses, packing, pieces, quality, rules


def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


def test_held_out_languages(spark, small):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    held = [r for r in language.document_languages(spark, small).collect() if r["held_out"]]
    assert held
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.95 * len(held)


def test_garbled_texts_are_left_out(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("text is not null")
    draw = random.Random(3)
    garbled = [(-i, " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60))) for i in range(1, 30)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(garbled, "doc_id long, text string"))
    kept = {r["doc_id"] for r in language.keep_identified(rows, language.train_languages(docs)).collect()}
    assert min(kept) >= 0 and len(kept) >= 0.99 * docs.count()


def test_code_lengths_follow_the_counts():
    trees = language.build_trees({"a": [b"ab ab ac"]})
    # After the space: a. After "a": b twice and c once, two kinds, so b costs log2(5 / 2) bits.
    bits = language.word_code_lengths(trees, [b"ab"])[0, 0]
    assert np.isclose(bits, np.log2(4 / 3) + np.log2(5 / 2))


def test_held_out_quality(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in quality.quality_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in truth]
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in held) >= 0.95 * len(held)


def test_machine_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    size = quality.BUCKETS + len(quality.STRUCTURE)
    machine = quality.FactorisationMachine(0.1, rng.normal(0, 0.1, size), rng.normal(0, 0.3, (size, 3)), np.zeros(9), np.ones(9))
    table = quality.WordTable(quality._describe)
    text, bucket, value, structure = quality._features(table, [b"one two two three"])
    x = np.zeros(size)
    x[bucket] = value
    x[quality.BUCKETS :] = np.clip(structure[0], -4, 4) / 3
    on = np.flatnonzero(x)
    pairs = sum(machine.factors[i] @ machine.factors[j] * x[i] * x[j] for i in on for j in on if i < j)
    expected = 1 / (1 + np.exp(-(machine.bias + machine.linear @ x + pairs)))
    assert np.isclose(quality.machine_scores(machine, table, [b"one two two three"])[0], expected, atol=1e-5)


def test_segmentation_is_as_good_as_the_librarys():
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = 1  # read the same pieces as a unigram model
    for piece in model.pieces:
        piece.score = pieces.rank_score(piece.score)
    data = model.SerializeToString()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=data), pieces.PieceCodec(data, unigram=True)
    for text in ["Hello world, this is text", "a  b   c ", " x", "中文😀 text\n\nnew", "$$$ ***", "naïve Straße", "   "]:
        ids = [int(i) for unit in codec.split(text.encode()) for i in codec.describe([unit])[0].values]
        assert np.isclose(sum(map(library.get_score, ids)), sum(map(library.get_score, library.encode(text))), atol=1e-3)
        assert codec.decode(np.array(ids)).values.tobytes().decode() == f" {text}"


def test_all_texts_survive_encoding(spark, data_root):
    found = pieces.encode_pieces(documents(spark, data_root), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    assert found.where("not round_trip").count() == 0


def test_packed_pieces_hold_the_tokenizers_ids(spark, data_root):
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    extra = spark.createDataFrame([(-1, "It's a-b, İstanbul. Σας! ß... 中文。 '' x'. 12.5"), (-2, None), (-3, "word. " * 9_000)], "doc_id long, text string")
    docs = documents(spark, data_root).select("doc_id", "text").union(extra)
    found = packing.pack_documents(docs, file).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        own = found[found["doc_id"] == row["doc_id"]].sort_values("piece")
        cuts = [ids[i : i + 4096] for i in range(0, len(ids), 4096)]
        assert own["ids_crc32"].tolist() == [zlib.crc32(c.tobytes()) for c in cuts]
        assert own["start"].tolist() == [4096 * i for i in range(len(cuts))]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
    assert found["sequence_id"].nunique() <= 1.01 * found["length"].sum() / 4096 + 1


def test_evolution_improves_on_best_fit():
    rng = random.Random(5)
    lengths = [n for _ in range(60) for n in (lambda a, b: (a, b, 100 - a - b))(rng.randint(20, 45), rng.randint(20, 45))]
    plain = packing.best_fit([], list(range(len(lengths))), lengths, 100)
    best = packing.evolve(lengths, 100, [], 200, seed=1)
    assert sorted(i for b in best for i in b) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in b) for b in best) <= 100
    assert 60 <= len(best) <= len(plain)


def test_rule_counts_equal_a_plain_count(spark):
    texts = ["a b c d e f g h\na b c d e f g h\n\n x# $y\n \n", "one " * 25, "é€ <a|b>", None, "w " * 7, " ".join(map(str, range(40)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rules.apply_rules(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        words = text.split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.split()]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["kept"] == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_garbled_texts_are_rejected(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = [(truth[r["doc_id"]], r["kept"]) for r in rules.text_quality(spark, folder).collect() if r["doc_id"] in truth and not r["base_failed"]]
    assert np.mean([kept for good, kept in judged if good]) >= 0.98
    assert np.mean([kept for good, kept in judged if not good]) <= 0.5


def test_small_classes_borrow_the_bands_of_others(spark):
    rng = random.Random(2)
    words = "the house of his old friend was near a small river and they often walked there in summer with some other people".split()
    texts = [("en", " ".join(rng.choices(words, k=40))) for _ in range(80)]
    # Deliberately corrupted text, made up for this test: alone in its language, and alone in its length.
    texts += [("xx", " ".join(f"q{i}$$$%%%&&&\u0e5b" for i in range(40))), ("en", " ".join(f"q{i}$$$%%%&&&\u0e5b" for i in range(900)))]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    found = {r["doc_id"]: r["kept"] for r in rules.apply_rules(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").collect()}
    assert not found[80] and not found[81]
    assert sum(found.values()) >= 78


def test_license_notices(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    mit = licenses.TEMPLATES["MIT"][1]
    texts = {1: f"{filler} Released under the MIT License. {filler}", 2: f"{filler} {mit} {filler}", 3: f"{mit.replace('charge', 'cost')} {filler}", 4: filler, 5: "the MIT License"}
    found = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"], r["first_word"]) for r in found} == {(1, "MIT", 300), (2, "MIT", 300)}


def test_license_versions_and_headers(spark):
    filler = " ".join(f"word{i}" for i in range(60))
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.", "GPL-3.0": gnu.format("", 3), "AGPL-3.0": gnu.format("Affero ", 3),
        "LGPL-2.1": gnu.format("Lesser ", "2.1"), "none": "This work is licensed under the GNU General Public License, version 1.",
    }
    docs = spark.createDataFrame([(name, f"{filler} {text} {filler}") for name, text in texts.items()], "doc_id string, text string")
    assert sorted((r["doc_id"], r["license"]) for r in licenses.scan_licenses(docs).collect()) == sorted((n, n) for n in texts if n != "none")


def test_like_licenses_are_told_apart(spark):
    two, three = licenses.TEMPLATES["BSD-2-Clause"][0], licenses.TEMPLATES["BSD-3-Clause"][0]
    texts = {
        "BSD-2-Clause": f"Copyright 2020 {two} THIS SOFTWARE IS PROVIDED AS IS", "BSD-3-Clause": three.replace("the copyright holder nor", "Example Labs nor"),
        "BSD": licenses.BSD_OPENING, "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted((n, n) for n in texts)


def test_bands_miss_nothing_that_a_full_comparison_finds(monkeypatch):
    draw = random.Random(8)
    texts = []
    for notice in sum(licenses.TEMPLATES.values(), []) * 3:
        words = notice.split()
        for _ in range(len(words) // 25):
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join([f"w{draw.randrange(900)}" for _ in range(draw.randrange(90))] + words + ["end"] * draw.randrange(9)))

    def found(index):
        for text in texts:
            words = licenses._hash_words(text.encode().split())[0]
            yield index.scan(words, np.flatnonzero(np.isin(licenses.shingle_hashes(words), index.known)))

    index = licenses.TemplateIndex(licenses.TEMPLATES)
    with_bands = list(found(index))
    index.table = {(0, 0): list(range(len(index.names)))}  # every window meets every template
    monkeypatch.setattr(index, "signature", lambda window: [0])
    assert with_bands == list(found(index))
    assert sum(map(len, with_bands)) > 0.8 * len(texts)


def test_bands_reach_their_probability():
    for similarity in (0.3, 0.5, 0.8):
        assert (1 - similarity**2) ** licenses.bands_for(similarity) <= licenses.MISSED


def test_pipeline_drops_copies_and_packs_the_rest(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = corpus_pipeline.run(spark, small).toPandas()
    kept = set(found["doc_id"])
    assert 0.5 * docs.count() < len(kept) < docs.count()
    repeated = docs.groupBy("text").agg({"doc_id": "max", "*": "count"}).where("`count(1)` > 1").collect()
    assert repeated and not kept & {r["max(doc_id)"] for r in repeated}


def test_only_near_copies_are_dropped(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(0, 5, first), (1, 2, first), (2, 2, second), (3, None, third), (4, None, first), (5, None, None)]
    docs = spark.createDataFrame(rows, "row_key long, doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {tuple(r) for r in kept} == {(2, first), (2, second), (None, third), (None, None)}
    assert len(kept) == 4
