"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, counted once and then frozen. The
bytes of a word are predicted from up to ``ORDER`` preceding bytes of the same
word (a space stands before its first byte). A context that has not been
followed by the byte yields an escape, and the next shorter context is asked;
below the empty context all bytes are equally likely. The sum of these code
lengths is what an arithmetic coder with that language's tree would need, and
the language with the shortest code wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.words import WordTable, in_fold, sums, text_chunks

ORDER = 4
# A byte of a text in a known language costs less than this many times what is typical.
STRANGE = 4.0
# So many bytes at full cost are added to each language's own, so that little text does not make others strange.
UNKNOWN_BYTES = 1_000
# Shorter texts, such as names and numbers, say too little about their language.
LEAST_WORDS = 10
UNDETERMINED = "und"


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics of all languages.

    ``grams[k]`` holds the sorted keys of byte sequences of length k + 1 and
    their counts per language; ``contexts[k]`` the keys of contexts of length k
    with their totals and numbers of different followers. ``typical`` is what a
    byte of each language's own texts costs on average.
    """

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    typical: np.ndarray


def _windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of each word: the byte with ORDER bytes before it as one number, how many of these lie in the word, and the word's start."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    data = np.frombuffer(b" ".join([b"", *words]), np.uint8).astype(np.uint64)  # a space before each word
    place = np.arange(starts[-1]) + np.repeat(np.arange(1, len(words) + 1), lengths)
    inside = np.minimum(np.arange(starts[-1]) - np.repeat(starts[:-1], lengths) + 1, ORDER)
    key = data[place]
    for k in range(1, ORDER + 1):
        key = key | np.where(inside >= k, data[np.maximum(place - k, 0)] << np.uint64(8 * k), np.uint64(0))
    return key, inside, starts


def _tail(keys: np.ndarray, size: int) -> np.ndarray:
    return keys & np.uint64((1 << (8 * size)) - 1)


def build_trees(texts_by_language: dict[str, list[bytes]]) -> ContextTrees:
    """Count the context trees of each language from its texts."""
    languages = sorted(texts_by_language)
    if not languages:
        return ContextTrees([], [], [], np.zeros(0))
    found: list[list[tuple[np.ndarray, np.ndarray]]] = []
    counted = [Counter(w for t in texts_by_language[language] for w in t.split()) for language in languages]
    for counts in counted:
        words = list(counts)
        key, inside, starts = _windows(words)
        times = np.repeat(np.fromiter(counts.values(), np.int64, len(words)), np.diff(starts))
        own = []
        for k in range(ORDER + 1):
            fits = inside >= k
            keys, where = np.unique(_tail(key[fits], k + 1), return_inverse=True)
            own.append((keys, np.bincount(where, times[fits], len(keys))))
        found.append(own)
    grams, contexts = [], []
    for k in range(ORDER + 1):
        keys = np.unique(np.concatenate([own[k][0] for own in found]))
        counts = np.zeros((len(keys), len(languages)))
        for i, own in enumerate(found):
            counts[np.searchsorted(keys, own[k][0]), i] = own[k][1]
        grams.append((keys, counts))
        above, first = np.unique(keys >> np.uint64(8), return_index=True)
        contexts.append((above, np.add.reduceat(counts, first), np.add.reduceat((counts > 0).astype(float), first)))
    trees = ContextTrees(languages, grams, contexts, np.zeros(len(languages)))
    for i, counts in enumerate(counted):
        words, times = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
        # A few words at a time, since each byte takes several numbers per language.
        bits = sum(word_code_lengths(trees, words[a : a + 5_000])[:, i] @ times[a : a + 5_000] for a in range(0, len(words), 5_000))
        size = np.fromiter(map(len, words), np.int64, len(words)) @ times
        trees.typical[i] = (bits + 8 * UNKNOWN_BYTES) / (size + UNKNOWN_BYTES)
    return trees


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def word_code_lengths(trees: ContextTrees, words: list[bytes]) -> np.ndarray:
    """Bits that each word costs under each language's tree."""
    key, inside, starts = _windows(words)
    # Equal windows cost the same; the length in front tells contexts that differ in it apart.
    unique, where = np.unique(key | (inside.astype(np.uint64) << np.uint64(8 * ORDER + 8)), return_inverse=True)
    size = (unique >> np.uint64(8 * ORDER + 8)).astype(np.int64)
    bits = np.zeros((len(unique), len(trees.languages)))
    coded = np.zeros(bits.shape, bool)
    for k in range(ORDER, -1, -1):
        if not len(trees.grams[k][0]):
            continue  # no word was that long
        gram, seen = _find(trees.grams[k][0], _tail(unique, k + 1))
        above, known = _find(trees.contexts[k][0], _tail(unique >> np.uint64(8), k))
        times = np.where(seen[:, None], trees.grams[k][1][gram], 0)
        total = np.where(known[:, None], trees.contexts[k][1][above], 0)
        kinds = np.where(known[:, None], trees.contexts[k][2][above], 0)
        asked = (size >= k)[:, None] & ~coded & (total > 0)
        hit = asked & (times > 0)
        bits += np.where(asked, np.log2(np.maximum(total + kinds, 1)) - np.log2(np.where(hit, times, np.maximum(kinds, 1))), 0)
        coded |= hit
    bits += np.where(coded, 0, 8)
    return sums(bits[where], starts)


def _has_letter(word: bytes) -> bool:
    return word.isalpha() or any(map(str.isalpha, word.decode("utf-8", "replace")))


def language_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language outside the held-out fold.

    The share taken of a language follows from its count, and a hash of the id
    decides, so no language's rows are gathered or sorted in one place.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~in_fold(F.col("doc_id")))
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    chosen = known.select("doc_id", "lang").join(shares, "lang").where(drawn < F.col("share")).select("doc_id").distinct()
    return known.join(F.broadcast(chosen), "doc_id").select("lang", "text")


def train_languages(docs: DataFrame, per_language: int = 1_000) -> ContextTrees:
    """Build the trees from a bounded sample of each language's documents."""
    texts: dict[str, list[bytes]] = {}
    for row in language_sample(docs, per_language).toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return build_trees({k: v for k, v in texts.items() if any(t.split() for t in v)})


def _predictor(fields: dict):
    """Names and scores of the languages of a chunk of texts, and which are in none of them, for use in a task."""
    trees = ContextTrees(**fields)
    names = np.array([*trees.languages, UNDETERMINED], object)

    def describe(words: list[bytes]) -> tuple[np.ndarray, ...]:
        letters = np.fromiter(map(_has_letter, words), bool, len(words))
        bits = word_code_lengths(trees, words) if trees.languages else np.zeros((len(words), 0))
        return letters, bits, np.fromiter(map(len, words), np.int64, len(words))

    table = WordTable(describe)

    def predict(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slots, starts = table.look_up([t.split() for t in texts])
        best, score, strange = np.full(len(texts), len(trees.languages)), np.zeros(len(texts)), np.zeros(len(texts), bool)
        if len(slots) and trees.languages:
            bits = sums(table[1][slots], starts)
            lettered = sums(table[0][slots], starts) > 0
            mean = (bits - bits.min(1, keepdims=True)) / np.maximum(np.diff(starts), 1)[:, None]
            best = np.where(lettered, bits.argmin(1), best)
            score = np.where(lettered, 1 / np.exp2(-mean).sum(1), 0.0)
            per_byte = bits / np.maximum(sums(table[2][slots], starts), 1)[:, None]
            strange = (np.diff(starts) >= LEAST_WORDS) & (per_byte > STRANGE * trees.typical).all(1)
        return names[best], score, strange

    return predict


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Each document's ``doc_id``, ``lang_pred`` and ``score``.

    The score is the probability of the language given the mean code length of
    a word, all languages being equally likely beforehand. A null text, a text
    without letters, and any text when no language was learned yield ``und``
    with score 0. Of languages with equal code lengths the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(trees))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = _predictor(shared.value)
        for batch in batches:
            for part, texts in text_chunks(batch):
                names, score, _ = predict(texts)
                ids = batch.column("doc_id")[part.start : part.stop]
                yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language can be told.

    Texts without letters are left out, and so are those of LEAST_WORDS words or
    more that are far too costly to code in every language, such as garbled text
    and languages never learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(trees))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = _predictor(shared.value)
        for batch in batches:
            for part, texts in text_chunks(batch):
                names, _, strange = predict(texts)
                yield batch.slice(part.start, len(texts)).filter(pa.array((names != UNDETERMINED) & ~strange))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = identify_languages(docs, train_languages(docs))
    return found.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
