"""Quality classifier: a factorisation machine over words, structure and size.

A text's features are its hashed lower-cased words (counts scaled to unit
length) and a few figures on its structure. The score is

    sigmoid(b + sum_i w_i x_i + 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2))

where the pairwise part is the sum over all pairs of features of
``<v_i, v_j> x_i x_j``, obtained in time linear in the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.words import WordTable, in_fold, owners, sums, text_chunks

BUCKETS = 1 << 13
SIGNS = frozenset("#*$%&|<>!{}[]=_~^\\".encode())
STRUCTURE = (
    "log_words", "word_length", "upper_share", "digit_share", "sign_share", "distinct_share", "repeat_share",
    "stop_share", "line_words",
)


@dataclass(frozen=True)
class FactorisationMachine:
    """Weights of a fitted machine; the last rows belong to the structure features."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray


def _describe(words: list[bytes]) -> tuple[np.ndarray, ...]:
    bucket = np.fromiter((zlib.crc32(w.lower()) % BUCKETS for w in words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
    kinds = np.stack([
        (data & 0xC0) != 0x80,
        (data >= 65) & (data <= 90),
        (data >= 48) & (data <= 57),
        np.isin(data, np.frombuffer(bytes(SIGNS), np.uint8)),
        (data == 46) | (data == 44),
    ], axis=1)
    return bucket, sums(kinds, starts).astype(np.float32)


def _features(table: WordTable, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of each hashed word, and the structure figures."""
    slots, starts = table.look_up([t.split() for t in texts])
    n = np.diff(starts)
    who = owners(starts)
    if len(slots):
        chars = sums(table[1][slots], starts)
        keys, counts = np.unique(who * BUCKETS + table[0][slots], return_counts=True)
        same = np.zeros(len(slots), bool)
        same[1:] = (slots[1:] == slots[:-1]) & (who[1:] == who[:-1])
        repeats = sums(same, starts)
    else:
        chars, keys, counts, repeats = np.zeros((len(texts), 5)), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts))
    text, bucket = keys // BUCKETS, keys % BUCKETS
    norm = np.sqrt(np.bincount(text, counts.astype(float) ** 2, len(texts)))
    value = counts / norm[text]
    words, letters = np.maximum(n, 1), np.maximum(chars[:, 0], 1)
    lines = np.fromiter((t.count(b"\n") + 1 for t in texts), float, len(texts))
    structure = np.column_stack([
        np.log1p(n), chars[:, 0] / words, chars[:, 1] / letters, chars[:, 2] / letters, chars[:, 3] / letters,
        np.bincount(text, minlength=len(texts)) / words, repeats / words, chars[:, 4] / words, np.log1p(n / lines),
    ])
    return text, bucket, value, structure


def fit_machine(texts: list[bytes], labels: np.ndarray, factors: int = 8, passes: int = 12, rate: float = 0.02, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Fit by Adam on minibatches of the logistic loss.

    Without labelled texts the machine scores every text 0.5; with labels of
    one kind only it learns that kind's constant score.
    """
    size = BUCKETS + len(STRUCTURE)
    rng = np.random.default_rng(seed)
    table = WordTable(_describe)
    rows = [_features(table, texts[i : i + 256]) for i in range(0, len(texts), 256)]
    structure = np.concatenate([r[3] for r in rows]) if rows else np.zeros((1, len(STRUCTURE)))
    centre, spread = structure.mean(0), structure.std(0) + 1e-3
    weights = [np.zeros(1), np.zeros(size), rng.normal(0, 0.02, (size, factors))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            text, bucket, value, figures = rows[k]
            y = labels[k * 256 : k * 256 + len(figures)]
            x = np.zeros((len(figures), size))
            x[text, bucket] = value
            x[:, BUCKETS:] = np.clip((figures - centre) / spread, -4, 4) / 3
            b, w, v = weights
            inner, square = x @ v, x * x
            z = b[0] + x @ w + 0.5 * ((inner**2).sum(1) - (square @ (v * v)).sum(1))
            g = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
            grads = [np.array([g.sum()]), x.T @ g + decay * w, x.T @ (g[:, None] * inner) - (square.T @ g)[:, None] * v + decay * v]
            step += 1
            for w_, g_, m_, s_ in zip(weights, grads, first, second, strict=True):
                m_ += 0.1 * (g_ - m_)
                s_ += 0.001 * (g_ * g_ - s_)
                w_ -= rate * (m_ / (1 - 0.9**step)) / (np.sqrt(s_ / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(weights[0][0]), weights[1].astype(np.float32), weights[2].astype(np.float32), centre, spread)


def machine_scores(machine: FactorisationMachine, table: WordTable, texts: list[bytes]) -> np.ndarray:
    """Probability of label 1 for each text, by the sum-of-squares identity."""
    text, bucket, value, structure = _features(table, texts)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
    figures = np.clip((structure - machine.centre) / machine.spread, -4, 4) / 3
    part = machine.factors[bucket] * value[:, None].astype(np.float32)
    tail = machine.factors[BUCKETS:]
    inner = sums(part, bounds) + figures @ tail
    squares = sums((part * part).sum(1), bounds) + (figures**2 @ tail**2).sum(1)
    linear = sums(machine.linear[bucket] * value, bounds) + figures @ machine.linear[BUCKETS:]
    z = machine.bias + linear + 0.5 * ((inner**2).sum(1) - squares)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` labelled texts outside the held-out fold, chosen by a hash of the id."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id")))
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000) -> FactorisationMachine:
    """Fit the machine on a bounded sample of labelled documents.

    ``max_labelled`` bounds the rows brought to the driver and thereby the
    cost of training, whatever the size of the corpus.
    """
    rows = sorted(((r["text"] or "").encode(), r["label"]) for r in labelled_sample(docs, labels, max_labelled).toLocalIterator())
    return fit_machine([text for text, _ in rows], np.array([label for _, label in rows], float))


def score_quality(docs: DataFrame, machine: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """Each document's ``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored; a null text scores like an empty one. Repeated
    rows get equal scores, other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(machine))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, table = FactorisationMachine(**shared.value), WordTable(_describe)
        for batch in batches:
            for part, texts in text_chunks(batch):
                score = machine_scores(machine, table, texts)
                ids = batch.column("doc_id")[part.start : part.stop]
                yield pa.RecordBatch.from_arrays([ids, pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def keep_quality(docs: DataFrame, machine: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(machine))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, table = FactorisationMachine(**shared.value), WordTable(_describe)
        for batch in batches:
            for part, texts in text_chunks(batch):
                good = machine_scores(machine, table, texts) >= threshold
                yield batch.slice(part.start, len(texts)).filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    The classifier learns from labelled documents outside the held-out fold.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = score_quality(docs, train_quality(docs, labels))
    return scored.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), "score", "predicted")
