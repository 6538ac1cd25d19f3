"""Words of whole texts as arrays of numbers, for work inside tasks.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than space
and the ASCII controls from tab to carriage return, which is what
``bytes.split()`` yields. Natural text repeats its words, so whatever depends
on a word alone is computed once per distinct word and looked up afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are worked on in chunks of about this many bytes, which bounds the
# arrays of a task; a longer text forms a chunk of its own.
CHUNK_BYTES = 4_000_000

# Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def in_fold(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the held-out fold (crc32 of its id as text)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[slice, list[bytes]]]:
    """Slices of a batch with their texts as bytes; a null text is empty."""
    values = [v or b"" for v in batch.column(column).cast(pa.binary()).to_pylist()]
    start = size = 0
    for i, value in enumerate(values):
        if size and size + len(value) > CHUNK_BYTES:
            yield slice(start, i), values[start:i]
            start, size = i, 0
        size += len(value)
    if start < len(values):
        yield slice(start, len(values)), values[start:]


class Ragged(NamedTuple):
    """Several values per word: all of them in a row, and how many each word has."""

    values: np.ndarray
    counts: np.ndarray


def take_rows(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> Ragged:
    """The stretches of ``values`` with these starts and lengths, one after another."""
    shift = starts - (np.cumsum(counts) - counts)
    return Ragged(values[np.repeat(shift, counts) + np.arange(counts.sum())], counts)


def _append(column: np.ndarray | None, used: int, values: np.ndarray) -> np.ndarray:
    """``column`` with ``values`` written behind its first ``used`` entries, grown by doubling."""
    end = used + len(values)
    if column is None or end > len(column):
        grown = np.empty((max(2 * end, 1024), *values.shape[1:]), values.dtype)
        if column is not None:
            grown[:used] = column[:used]
        column = grown
    column[used:end] = values
    return column


class WordTable:
    """Numbers words and keeps what ``describe`` tells of each.

    ``describe`` takes a list of new words and returns a tuple of columns:
    arrays with one row per word, or ``Ragged``.
    """

    def __init__(self, describe: Callable[[list[bytes]], tuple[np.ndarray | Ragged, ...]], limit: int = REMEMBERED_WORDS):
        self._describe = describe
        self._limit = limit
        self._clear()

    def _clear(self) -> None:
        self._slots: defaultdict[bytes, int] = defaultdict()
        self._slots.default_factory = self._slots.__len__
        self._known = 0
        self._columns: dict[int, np.ndarray] = {}
        self._pools: dict[int, tuple[np.ndarray, int]] = {}

    def look_up(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Slots of all words in a row, and where each text's words start (with the end)."""
        if self._known > self._limit:
            self._clear()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.concatenate([[0], np.cumsum(counts)])
        slots = np.fromiter(map(self._slots.__getitem__, chain.from_iterable(texts)), np.int64, starts[-1])
        self._describe_new()
        return slots, starts

    def _describe_new(self) -> None:
        known, total = self._known, len(self._slots)
        if total == known:
            return
        new = list(islice(reversed(self._slots), total - known))[::-1]
        for i, column in enumerate(self._describe(new)):
            if isinstance(column, Ragged):
                pool, used = self._pools.get(i, (None, 0))
                self._pools[i] = _append(pool, used, column.values), used + len(column.values)
                ends = np.cumsum(column.counts)
                column = np.stack([used + ends - column.counts, column.counts], axis=1)
            self._columns[i] = _append(self._columns.get(i), known, column)
        self._known = total

    def __getitem__(self, column: int) -> np.ndarray:
        return self._columns[column]

    def gather(self, column: int, slots: np.ndarray) -> Ragged:
        """All values of the given words in a row, from a ragged column."""
        if not len(slots):
            return Ragged(np.zeros(0, np.int64), np.zeros(0, np.int64))
        starts, counts = self._columns[column][slots].T
        return take_rows(self._pools[column][0], starts, counts)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; zero for a text without words."""
    kind = np.int64 if values.dtype.kind in "iub" else np.float64
    out = np.zeros((len(starts) - 1, *values.shape[1:]), kind)
    filled = starts[:-1] < starts[1:]
    if filled.any():
        out[filled] = np.add.reduceat(values, starts[:-1][filled], axis=0, dtype=kind)
    return out


def owners(starts: np.ndarray) -> np.ndarray:
    """For each word, the number of its text within the chunk."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
