"""Quality rules: plain counts, and how well a public vocabulary fits a text.

A vocabulary made from ordinary text spends few tokens on such text. Garbled
text needs more of them, falls back to bytes, or repeats a few. Bands for
characters per token, the share of byte tokens and token entropy follow from
the corpus itself, per language and text length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.words import Ragged, WordTable, in_fold, owners, sums, text_chunks
from ledgerworks.session import broadcast_if_small, fresh_path, stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
# Share of the texts labelled good that the bands may reject, and how many such texts it takes to tell it.
GOOD_LOST = 0.005
LEAST_GOOD = 1_000
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repeated_words(slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the words covered by windows of WINDOW words that occur twice or more in it."""
    covered = np.zeros(len(slots) + 1, np.int64)
    if len(slots) >= WINDOW:
        who = owners(starts)
        at = np.flatnonzero(who[: len(slots) - WINDOW + 1] == who[WINDOW - 1 :])
        windows = np.zeros(len(slots) - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + slots[k : k + len(windows)].astype(np.uint64) + np.uint64(1)
            windows ^= windows >> np.uint64(29)
        _, where, times = np.unique(windows[at] ^ (who[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_inverse=True, return_counts=True)
        twice = at[times[where] > 1]
        covered[twice] += 1
        covered[twice + WINDOW] -= 1
    return sums((np.cumsum(covered)[:-1] > 0), starts)


def _entropy(tokens: np.ndarray, who: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Bits per token of each text's own token distribution."""
    keys, counts = np.unique(who * size + tokens, return_counts=True)
    total = np.bincount(who, minlength=texts)
    weighted = np.bincount(keys // size, counts * np.log2(counts), texts)
    return np.where(total > 0, np.log2(np.maximum(total, 1)) - weighted / np.maximum(total, 1), 0.0)


def measure_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the counts and the vocabulary measures of every whole text.

    A null text has no words; its measures are 0. The vocabulary file is read
    here and sent along, so executors need not see it.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        size = model.get_piece_size()
        is_byte = np.array([model.is_byte(i) for i in range(size)])

        def describe(words: list[bytes]) -> tuple[np.ndarray | Ragged, ...]:
            data = np.frombuffer(b"".join(words), np.uint8)
            starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
            kinds = np.stack([(data & 0xC0) != 0x80, np.isin(data, np.frombuffer(SYMBOLS, np.uint8))], axis=1)
            found = model.encode([w.decode() for w in words], num_threads=1)
            counts = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for some in found for i in some), np.int32, counts.sum())
            return sums(kinds, starts), Ragged(ids, counts)

        table = WordTable(describe)
        for batch in batches:
            for part, texts in text_chunks(batch):
                slots, starts = table.look_up([t.split() for t in texts])
                tokens = table.gather(1, slots)
                ends = np.concatenate([[0], np.cumsum(tokens.counts)])[starts]
                plain = sums(table[0][slots], starts) if len(slots) else np.zeros((len(texts), 2), np.int64)
                total = np.maximum(np.diff(ends), 1)
                columns = [
                    np.diff(starts), plain[:, 0], plain[:, 1], np.fromiter(map(_duplicate_lines, texts), np.int64, len(texts)), repeated_words(slots, starts),
                    plain[:, 0] / total, sums(is_byte[tokens.values], ends) / total, _entropy(tokens.values.astype(np.int64), owners(ends), len(texts), size),
                ]
                ids = batch.column("doc_id")[part.start : part.stop]
                group = batch.column("lang")[part.start : part.stop]
                yield pa.RecordBatch.from_arrays([ids, group, *map(pa.array, columns)], ["doc_id", "lang", *COUNTS, *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", "lang string", *(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)])
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    return docs.select("doc_id", "text", language.alias("lang")).mapInArrow(run, schema)


def _with_distance(measured: DataFrame, least_texts: int) -> DataFrame:
    """Add ``distance``: how many interquartile ranges a text lies outside the quartiles of its class, by its worst measure.

    The class is that of the text's language and length. One of fewer than
    ``least_texts`` texts borrows the quartiles of its language, or else those
    of all texts; without so many texts at all the distance is 0.
    """
    quartiles = F.struct(*(F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in MEASURES))
    levels = measured.where("not base_failed").rollup("lang", "length").agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("texts"), quartiles.alias("band"))
    levels = stored(levels.where(F.col("texts") >= least_texts), "bands")
    placed = measured
    for level, keys in enumerate((["lang", "length"], ["lang"])):
        bands = levels.where(F.col("level") == level).select(*keys, F.col("band").alias(f"band_{level}"))
        placed = placed.join(broadcast_if_small(bands), keys, "left")
    placed = placed.join(F.broadcast(levels.where("level = 3").select(F.col("band").alias("band_3"))), how="left")
    placed = placed.withColumn("band", F.coalesce("band_0", "band_1", "band_3"))
    distances = []
    for m in MEASURES:
        low, high = F.col("band")[m][0], F.col("band")[m][1]
        distances.append(F.greatest(low - F.col(m), F.col(m) - high) / F.greatest(high - low, 0.02 * F.abs(high), F.lit(0.002)))
    return placed.withColumn("distance", F.greatest(*distances, F.lit(0.0)))


def learned_width(measured: DataFrame, labels: DataFrame) -> float | None:
    """The distance that all but GOOD_LOST of the texts labelled good keep within; none with fewer than LEAST_GOOD of them.

    Texts of the held-out fold take no part. The share lost of a few texts would
    be decided by the oddest one.
    """
    good = labels.where((F.col("quality") == 1) & ~in_fold(F.col("doc_id"))).select("doc_id").distinct()
    texts, width = measured.where("not base_failed").join(good, "doc_id", "left_semi").agg(F.count(F.lit(1)), F.percentile_approx("distance", 1 - GOOD_LOST, 10_000)).first()
    return width if texts >= LEAST_GOOD else None


def apply_rules(docs: DataFrame, model_file: str, labels: DataFrame | None = None, width: float = 2.5, least_texts: int = 50) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words or with more than 30 %
    of its words in repeated windows. The others are kept unless a measure lies
    too many interquartile ranges outside the quartiles of the texts of the same
    language (null is one) and length; small classes use those of more texts.
    How many follows from ``labels(doc_id, quality)``; without enough texts
    labelled good it is ``width``.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "rules")
    measure_texts(docs, model_file).write.parquet(path)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = spark.read.parquet(path).withColumns({"base_failed": failed, "length": F.floor(F.log2(F.col("n_words") + 1)), "lang": F.coalesce("lang", F.lit(""))})
    placed = _with_distance(measured, least_texts)
    learned = learned_width(placed, labels) if labels is not None else None
    kept = ~F.col("base_failed") & (F.col("distance") <= (width if learned is None else learned))
    return placed.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), *MEASURES)


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and verdicts for the documents table, by its labels and ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return apply_rules(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", labels)
