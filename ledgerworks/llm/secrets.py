"""Secret scans: known forms, and strings that look random.

Known forms are found by patterns. Other long strings are judged by character
Markov models, one of ordinary identifiers and one for each kind of random
string. A string's evidence is the log-likelihood ratio of its best random
model to the ordinary one, summed over its different pairs of neighbouring
characters, so that a repeated pattern is no evidence of randomness.
"""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.words import text_chunks

# Known forms.
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGNED_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

# Strings that the models judge, and what they are made of.
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_-]{16,}={0,2}")
ALPHABET = string.ascii_letters + string.digits + "+/_-="
# Alphabets of keys as they are usually written.
RANDOM_ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper": string.ascii_uppercase + string.digits,
    "lower": string.ascii_lowercase + string.digits,
    "letters": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}
# Sequences that are written often and are no secrets.
SEQUENCES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
ORDINARY = "ordinary"
SMOOTHING = 0.5


@dataclass(frozen=True)
class MarkovModels:
    """``ratios[k, a, b]``: evidence that ``b`` after ``a`` comes from random kind ``k``; sorted kinds."""

    ratios: np.ndarray


def _codes(text: bytes) -> np.ndarray:
    table = np.full(256, -1)
    table[list(ALPHABET.encode())] = np.arange(len(ALPHABET))
    return table[np.frombuffer(text, np.uint8)]


def made_strings(each: int = 2_000, seed: int = 11) -> list[tuple[str, str]]:
    """``(label, text)`` samples of random strings, as many of each alphabet, and of common sequences."""
    draw = random.Random(seed)
    plain = [(ORDINARY, s) for s in SEQUENCES for _ in range(each // 5)]
    return plain + [(kind, "".join(draw.choices(letters, k=draw.randint(16, 64)))) for kind, letters in RANDOM_ALPHABETS.items() for _ in range(each)]


def ordinary_strings(docs: DataFrame, max_texts: int = 4_000) -> DataFrame:
    """``label, text``: words of a corpus and identifiers made of them, without known secrets.

    At most ``max_texts`` documents are read, chosen by a hash of their ids.
    """
    chosen = docs.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch):
                found = set()
                for text in texts:
                    words = re.findall(rb"[A-Za-z0-9+/_=-]+", HEX.sub(b" ", ACCESS_KEY.sub(b" ", ASSIGNED.sub(b" ", text))))
                    found.update(words)
                    for i in range(0, len(words) - 2, 30):
                        some = words[i : i + 3]
                        found.update((b"_".join(some).lower(), b"-".join(some).lower(), b"_".join(some).upper(), b"".join(w.title() for w in some), b"/".join(some)))
                yield pa.RecordBatch.from_pydict({"label": [ORDINARY] * len(found), "text": [w.decode() for w in found]})

    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(run, "label string, text string")


def train_models(samples: DataFrame) -> MarkovModels:
    """Fit one model per label of ``samples(label, text)``.

    The label ``ordinary`` marks harmless strings, every other one a kind of
    secret. Pairs of neighbouring characters are counted where the samples are,
    so only one count per label and pair is gathered. Characters outside
    ALPHABET are left out; without samples nothing is judged a secret.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for label, text in zip(*(batch.column(c).to_pylist() for c in ("label", "text")), strict=True):
                texts[label].append(text or "")
            for label, some in texts.items():
                codes = _codes("\n".join(some).encode())
                inside = (codes[:-1] >= 0) & (codes[1:] >= 0)
                pairs, counts = np.unique((codes[:-1] * len(ALPHABET) + codes[1:])[inside], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(pairs), pa.string()), pa.array(pairs, pa.int32()), pa.array(counts, pa.int64())], ["label", "pair", "n"])

    rows = samples.where("label is not null").mapInArrow(run, "label string, pair int, n long").groupBy("label", "pair").agg(F.sum("n")).collect()
    labels = sorted({r["label"] for r in rows} - {ORDINARY})
    size = len(ALPHABET)
    counts = np.zeros((len(labels) + 1, size * size))
    for label, pair, n in rows:
        counts[labels.index(label) if label != ORDINARY else -1, pair] = n
    counts = counts.reshape(-1, size, size)
    if not labels or not counts[-1].any():
        return MarkovModels(np.zeros((1, size, size)))
    # Rare pairs lean on how common the second character is in that kind of string.
    common = (counts.sum(axis=1) + SMOOTHING) / (counts.sum(axis=(1, 2)) + SMOOTHING * size)[:, None]
    weight = SMOOTHING * size
    chances = np.log((counts + weight * common[:, None]) / (counts.sum(axis=2) + weight)[:, :, None])
    return MarkovModels(chances[:-1] - chances[-1])


def evidence(models: MarkovModels, text: bytes) -> float:
    """Log-likelihood ratio of random to ordinary over the different neighbouring pairs of ``text``."""
    codes = _codes(text)
    pairs = np.unique(codes[:-1] * len(ALPHABET) + codes[1:])
    return float(models.ratios.reshape(len(models.ratios), -1)[:, pairs].sum(axis=1).max()) if len(pairs) else 0.0


def _known(text: bytes) -> Iterable[tuple[int, int, int]]:
    """Byte spans ``(start, kind, end)`` of known forms, leftmost and without overlap in each kind."""
    small = text.lower()
    for m in ASSIGNED.finditer(text) if any(name in small for name in ASSIGNED_NAMES) else ():
        if m.end(1) - m.start(1) >= 8:
            yield m.start(), 0, m.end()
    for m in ACCESS_KEY.finditer(text):
        if m.end() - m.start() >= 16:
            yield m.start(), 1, m.end()
    for m in HEX.finditer(text):
        yield m.start(), 2, m.end()


def secret_spans(text: bytes, models: MarkovModels, least_evidence: float) -> list[tuple[int, int, int]]:
    """All spans ``(start, kind, end)`` in characters, by start and kind.

    Random strings that touch a known form are left to it.
    """
    spans = sorted(_known(text))
    known, i, covered = [(a, b) for a, _, b in spans], 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(known) and known[i][0] < m.end():
            covered = max(covered, known[i][1])
            i += 1
        if covered <= m.start() and evidence(models, m.group()) >= least_evidence:
            spans.append((m.start(), 3, m.end()))
    if spans and not text.isascii():
        place = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
        spans = [(int(place[a]) - 1, kind, int(place[b - 1])) for a, kind, b in spans]
    return sorted(spans)


def scan_secrets(docs: DataFrame, models: MarkovModels, least_evidence: float = 40.0) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``; spans are ``kind, start, end`` in characters.

    Whole texts are scanned; null and empty ones have no spans. Repeated rows
    are scanned alike, other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models.ratios)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = MarkovModels(shared.value)
        for batch in batches:
            for part, texts in text_chunks(batch):
                found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t, models, least_evidence)] for t in texts]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part.start : part.stop], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans as text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    samples = ordinary_strings(docs).unionByName(spark.createDataFrame(made_strings(), "label string, text string"))
    found = scan_secrets(docs, train_models(samples))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.col("spans")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    known = F.filter("spans", lambda s: s["kind"] != KINDS[3])
    return found.select("doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
