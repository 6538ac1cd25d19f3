"""Best-fit packing of tokenised documents into training sequences.

A grouping genetic algorithm packs blocks of documents. A solution is a list
of sequences; crossover copies whole well-filled sequences from one parent into
the other, drops the other's sequences that repeat their documents, and
best-fits the displaced documents into the room left. Every block evolves on
several islands, separate tasks that start from different solutions and pass
their best on to the next island between epochs.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerworks.llm.words import Ragged, WordTable, text_chunks
from ledgerworks.session import shared_dir

SEQUENCE_TOKENS = 4096
BLOCK_PIECES = 6_000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 25
POPULATION = 6

Bins = list[list[int]]


def best_fit(bins: Bins, items: list[int], lengths: list[int], size: int) -> Bins:
    """Put each item, longest first, into the fullest bin with room for it; open bins as needed."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when some bin has room r
    for i, content in enumerate(bins):
        room = size - sum(map(lengths.__getitem__, content))
        by_room.setdefault(room, []).append(i)
        rooms |= 1 << room
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            here = by_room[room]
            i = here.pop()
            if not here:
                rooms ^= 1 << room
            bins[i].append(item)
        else:
            room, i = size, len(bins)
            bins.append([item])
        by_room.setdefault(room - length, []).append(i)
        rooms |= 1 << (room - length)
    return bins


def crossover(giver: Bins, taker: Bins, lengths: list[int], size: int, rng: random.Random) -> Bins:
    """Copy about a third of the giver's sequences, well-filled ones first, into the taker."""
    ranked = sorted(giver, key=lambda b: (size - sum(map(lengths.__getitem__, b))) * (0.5 + rng.random()))
    copied = [list(b) for b in ranked[: max(1, len(giver) * rng.randint(20, 50) // 100)]]
    inside = {i for b in copied for i in b}
    kept, displaced = [], []
    for b in taker:
        if inside.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in inside]
    return best_fit(copied + kept, displaced, lengths, size)


def _fitness(bins: Bins, lengths: list[int], size: int) -> tuple[int, float]:
    """Fewer sequences first, then more uneven filling, which leaves room in one place."""
    return -len(bins), sum((sum(map(lengths.__getitem__, b)) / size) ** 2 for b in bins)


def evolve(lengths: list[int], size: int, start: list[Bins], generations: int, seed: int) -> Bins:
    """The best packing found; ends early when no packing can be smaller."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // size)
    everything = list(range(len(lengths)))
    population = [*start, best_fit([], everything, lengths, size)]
    best = max(population, key=lambda p: _fitness(p, lengths, size))
    while len(best) > least and len(population) < POPULATION:
        some = rng.sample(everything, len(everything) // 2)
        chosen = set(some)
        half = best_fit([], some, lengths, size)
        population.append(best_fit(half, [i for i in everything if i not in chosen], lengths, size))
    ranked = sorted(((_fitness(p, lengths, size), i, p) for i, p in enumerate(population)), reverse=True)
    for generation in range(generations):
        if len(ranked[0][2]) <= least:
            break
        giver, taker = rng.sample(ranked[: POPULATION // 2 + 1], 2)
        child = crossover(giver[2], taker[2], lengths, size, rng)
        ranked = sorted([*ranked[: POPULATION - 1], (_fitness(child, lengths, size), POPULATION + generation, child)], reverse=True)
    return ranked[0][2]


# Signs set apart from the letter before them when white space follows.
CLOSING_SIGN = re.compile(rb"(?:(?<=[a-z])|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]))([.,])(?=\s)")


# Words encoded in one call, which bounds the memory its result takes.
ENCODED_AT_ONCE = 1_000

# Lower-case Latin letters: normalisation leaves such a word as it is, and it stays in one part.
PLAIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\xa0-\xb6\xb8-\xbf])+")


def split_words(text: bytes) -> list[bytes]:
    """Parts of a text that are encoded independently; special tokens are matched before lower-casing."""
    return text.split() if b"<|" in text else CLOSING_SIGN.sub(rb" \1", text.lower()).split()


def word_encoder(definition: str):
    """Function giving the token ids of single words, for a ``WordTable``.

    Plain words go straight to the vocabulary's merges, in the letters that
    stand for their bytes there; the others take all steps of the tokenizer.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    merge = tokenizer.model.tokenize
    letters = {byte: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(byte))[0][0][-1] for byte in range(0xE0, 0x100)}
    as_letters = {byte - 0x40: letter for byte, letter in letters.items()}

    def describe(words: list[bytes]) -> tuple[Ragged]:
        values, counts = [], []
        for a in range(0, len(words), ENCODED_AT_ONCE):
            some = words[a : a + ENCODED_AT_ONCE]
            found = [[t.id for t in merge(w.decode("latin-1").translate(as_letters))] if PLAIN_WORD.fullmatch(w) else None for w in some]
            others = [i for i, ids in enumerate(found) if ids is None]
            for i, e in zip(others, tokenizer.encode_batch_fast([some[i].decode() for i in others], add_special_tokens=False), strict=True):
                found[i] = e.ids
            values.append(np.fromiter(chain.from_iterable(found), np.uint32))
            counts += map(len, found)
        return (Ragged(np.concatenate(values), np.array(counts, np.int64)),)

    return describe


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for the pieces of every document.

    A document is its ids followed by ``end_id``; a null text is empty. Only
    documents longer than ``size`` are cut. The vocabulary must be in
    lower case and its tokenizer drop white space and part letters from signs,
    so that each distinct word is encoded once. The file is read here and sent along, so executors need not see it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(word_encoder(shared.value))
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for part, texts in text_chunks(batch):
                slots, starts = table.look_up([split_words(t) for t in texts])
                found = table.gather(0, slots)
                ids = found.values.astype("<u4").tobytes()
                ends = 4 * np.concatenate([[0], np.cumsum(found.counts)])[starts]
                rows = []
                for doc_id, a, b in zip(batch.column("doc_id")[part.start : part.stop].to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    own = ids[a:b] + end
                    for at in range(0, len(own), 4 * size):
                        piece = own[at : at + 4 * size]
                        rows.append((doc_id, at // (4 * size), at // 4, len(piece) // 4, zlib.crc32(piece)))
                columns = list(zip(*rows, strict=True))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    Pieces are dealt to blocks by number, so blocks stay equally large however
    often rows repeat. Sequences hold their pieces without gaps.
    """
    shared_dir(pieces.sparkSession)
    numbered = pieces.withColumn("item", F.monotonically_increasing_id()).checkpoint()
    blocks = numbered.count() // block_pieces + 1
    own = "block int, island int, item long, length long, bin int"

    def epoch(number: int):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            block, island = (int(k) for k in key)
            elites = []
            items = np.sort(rows["item"].unique())
            lengths = rows.drop_duplicates("item").sort_values("item")["length"].tolist()
            for _, elite in rows[rows["bin"] >= 0].groupby("source"):
                bins: Bins = [[] for _ in range(int(elite["bin"].max()) + 1)]
                for i, b in zip(np.searchsorted(items, elite["item"]).tolist(), elite["bin"].tolist(), strict=True):
                    bins[b].append(i)
                elites.append(bins)
            best = evolve(lengths, size, elites, GENERATIONS, seed=block * 1_000 + island * 10 + number)
            where = np.empty(len(items), np.int32)
            for b, content in enumerate(best):
                where[content] = b
            return pd.DataFrame({"block": block, "island": island, "item": items, "length": lengths, "bin": where})

        return run

    state = numbered.select((F.col("item") % blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("target"), F.lit(0).alias("source"), "item", "length", F.lit(-1).alias("bin"))
    for number in range(epochs):
        found = state.groupBy("block", "target").applyInPandas(epoch(number), own)
        state = found.withColumn("target", F.explode(F.array_distinct(F.array("island", (F.col("island") + 1) % islands)))).withColumnRenamed("island", "source")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        used = rows.groupby("island")["bin"].max()
        best = rows[rows["island"] == used.idxmin()].sort_values(["bin", "item"])
        offset = best.groupby("bin")["length"].cumsum() - best["length"]
        return pd.DataFrame({"item": best["item"], "sequence_id": best["block"].astype("int64") * (1 << 32) + best["bin"], "offset": offset})

    placed = found.groupBy("block").applyInPandas(choose, "item long, sequence_id long, offset long")
    return numbered.join(placed, "item").drop("item")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into few sequences of at most ``size`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. An empty table gives no rows; columns other than ``doc_id`` and
    ``text`` are not read.
    """
    return pack_pieces(tokenised_pieces(docs, tokenizer_file, size=size), size)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the documents table for the vocabulary in ``$TOKENIZER_DIR/word_bpe_49k.json``."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
