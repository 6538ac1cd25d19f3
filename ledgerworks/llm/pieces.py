"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of a vocabulary. It reads a text once; at each
position its output links name the pieces ending there, and each of them
offers a better way to that position, so the best segmentation is known when
the text ends (Viterbi). Characters without a piece become byte pieces.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ledgerworks.llm.words import Ragged, WordTable, take_rows, text_chunks

SPACE = "▁"
UNITS = re.compile(rb" *[^ ]+| +$")


def rank_score(score: float) -> float:
    """Log-probability of a piece known by its merge rank: frequencies fall off with the rank."""
    return -math.log(2 - score)


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece model file.

    A unigram model's scores are used as they are; those of a merge-based
    model are ranks and go through ``rank_score``.
    """

    def __init__(self, model: bytes, unigram: bool = False):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.pieces = [source.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if source.is_byte(i)}
        usable = [i for i in range(size) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in usable):
            raise ValueError("pieces that reach over a space are not supported")
        scores = {i: source.get_score(i) if unigram else rank_score(source.get_score(i)) for i in usable}
        self.unknown = min(scores.values()) - 10
        self.automaton = ahocorasick.Automaton()
        for i in usable:
            self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), i, scores[i]))
        self.automaton.make_automaton()
        self.single = {self.pieces[i] for i in usable if len(self.pieces[i]) == 1}
        text = [bytes([int(p[3:5], 16)]) if source.is_byte(i) else b"" if source.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        self.lengths = np.fromiter(map(len, text), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(text), np.uint8)

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation of a text whose spaces are marked."""
        best, back = [0.0] + [-math.inf] * len(text), [(0, -1)] * (len(text) + 1)
        gaps = iter([i for i, c in enumerate(text) if c not in self.single] if not self.single.issuperset(text) else [])
        gap = next(gaps, len(text))
        for last, (length, piece, score) in self.automaton.iter(text):
            while gap <= last:  # no piece is the character alone
                best[gap + 1], back[gap + 1] = max((best[gap] + self.unknown, (gap, -1)), (best[gap + 1], back[gap + 1]))
                gap = next(gaps, len(text))
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], back[last + 1] = total, (last + 1 - length, piece)
        while gap < len(text):
            best[gap + 1], back[gap + 1] = max((best[gap] + self.unknown, (gap, -1)), (best[gap + 1], back[gap + 1]))
            gap = next(gaps, len(text))
        ids: list[int] = []
        end = len(text)
        while end:
            start, piece = back[end]
            ids.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[start:end].encode())])
            end = start
        return ids[::-1]

    @staticmethod
    def split(text: bytes) -> list[bytes]:
        """Stretches that no piece reaches across, without the space before each."""
        if not text:
            return []
        return [u[1:] for u in UNITS.findall(b" " + text)] if b"  " in text or text[:1] == b" " or text[-1:] == b" " else text.split(b" ")

    def describe(self, units: list[bytes]) -> tuple[Ragged]:
        """Ids of stretches, for a ``WordTable``."""
        found = [self.segment(SPACE + u.decode().replace(" ", SPACE)) for u in units]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return (Ragged(np.fromiter((i for some in found for i in some), np.int32, counts.sum()), counts),)

    def decode(self, ids: np.ndarray) -> Ragged:
        """Bytes of the pieces in a row; a text starts with one space too many."""
        return take_rows(self.bytes, self.starts[ids], self.lengths[ids])


def encode_pieces(docs: DataFrame, model_file: str, unigram: bool = False) -> DataFrame:
    """``doc_id, ids, round_trip`` for every whole text.

    ``round_trip`` says whether decoding the ids gives back the text's bytes,
    which fails only where a text holds the mark that stands for spaces. A null
    or empty text has no ids.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value, unigram)
        table = WordTable(codec.describe)
        for batch in batches:
            for part, texts in text_chunks(batch):
                slots, starts = table.look_up([codec.split(t) for t in texts])
                found = table.gather(0, slots)
                ends = np.concatenate([[0], np.cumsum(found.counts)])[starts]
                text = codec.decode(found.values)
                places = np.concatenate([[0], np.cumsum(text.counts)])[ends].tolist()
                whole = text.values.tobytes()
                same = [whole[a + 1 : b] == t for a, b, t in zip(places[:-1], places[1:], texts, strict=True)]
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part.start : part.stop], ids, pa.array(same, pa.bool_())], ["doc_id", "ids", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, round_trip boolean")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table as ids of ``$TOKENIZER_DIR/piece_bpe_32k.model``, each text decoded again."""
    return encode_pieces(spark.read.parquet(f"{base_dir}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
