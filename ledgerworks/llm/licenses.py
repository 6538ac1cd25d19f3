"""License scan: find license notices inside documents, even when reworded a little.

Overlapping windows of a text are looked up by the bands of their MinHash
signatures among signatures of the license templates. Enough bands are used
that a window holding a notice almost surely shares one. The retrieved
template is then compared exactly: the share of its 5-word shingles that the
window contains decides, and its version numbers must all be there.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ledgerworks.llm.words import WordTable, owners, text_chunks

SHINGLE = 5
CONTAINED = 0.8
BAND_ROWS = 2
MISSED = 1e-4

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_TWO_CLAUSES = BSD_OPENING + " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."

# License notices as they stand in published works, and what license texts start
# with, by SPDX identifier. BSD stands for the opening that its licenses share.
TEMPLATES = {
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", "Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "BSD": [BSD_OPENING],
    "BSD-2-Clause": [BSD_TWO_CLAUSES],
    "BSD-3-Clause": [BSD_TWO_CLAUSES + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "This work is licensed under the GNU General Public License, version 2.", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
EDGES = re.compile(rb"^[^a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff]+$")


def bands_for(similarity: float, rows: int = BAND_ROWS, missed: float = MISSED) -> int:
    """Bands needed so that sets of this Jaccard similarity share none with probability ``missed`` at most."""
    return math.ceil(math.log(missed) / math.log(1 - similarity**rows))


def _hash_words(words: list[bytes]) -> tuple[np.ndarray]:
    """Hashes of the words without case and surrounding signs."""
    return (np.fromiter((xxhash.xxh3_64_intdigest(EDGES.sub(b"", w.lower())) for w in words), np.uint64, len(words)),)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the SHINGLE words from each place on; empty when there are fewer."""
    size = max(len(words) - SHINGLE + 1, 0)
    found = np.zeros(size, np.uint64)
    for k in range(SHINGLE):
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k : k + size]
    return found


class TemplateIndex:
    """MinHash bands and shingle sets of all templates.

    A window is a quarter longer than its template and starts so often that
    some window holds the whole notice. The number of bands follows from the
    template for which such a window is least similar to a notice that contains
    just enough of it.
    """

    def __init__(self, templates: dict[str, list[str]]):
        rng = np.random.default_rng(11)
        sizes = [len(text.split()) for texts in templates.values() for text in texts]
        self.bands = bands_for(min(map(self._least_similarity, sizes), default=1.0))
        self.seeds = rng.integers(1, 1 << 63, self.bands * BAND_ROWS, np.uint64) | np.uint64(1)
        self.names: list[str] = []
        self.sets: list[np.ndarray] = []
        self.sizes: list[int] = []
        self.versions: list[np.ndarray] = []
        self.table: dict[tuple[int, int], list[int]] = {}
        for name, texts in sorted(templates.items()):
            for text in texts:
                words = _hash_words(text.encode().split())[0]
                if len(words) < SHINGLE:
                    raise ValueError(f"template of fewer than {SHINGLE} words: {text}")
                for band in enumerate(self.signature(shingle_hashes(words))):
                    self.table.setdefault(band, []).append(len(self.names))
                self.names.append(name)
                self.sets.append(np.unique(shingle_hashes(words)))
                self.sizes.append(len(words))
                self.versions.append(words[[any(map(str.isdigit, w)) for w in text.split()]])
        self.known = np.unique(np.concatenate(self.sets))
        self.lengths = sorted({-(-5 * n // 4) for n in self.sizes})

    @staticmethod
    def _least_similarity(words: int) -> float:
        own, window = words - SHINGLE + 1, -(-5 * words // 4) - SHINGLE + 1
        common = math.ceil(CONTAINED * own)
        return min(common / (own + window - common), 0.99)

    def signature(self, shingles: np.ndarray) -> list[int]:
        """One number per band."""
        mixed = shingles[None, :] * self.seeds[:, None]
        lowest = (mixed ^ (mixed >> np.uint64(32))).min(1).reshape(self.bands, BAND_ROWS)
        return (lowest[:, 0] * np.uint64(31) + lowest[:, 1]).tolist()

    def scan(self, words: np.ndarray, hits: np.ndarray) -> list[tuple[str, int, int, float]]:
        """``license, first word, words, contained`` of the notices around the places ``hits``.

        Windows without a single shingle of any template cannot hold a notice
        and are passed over. Of overlapping finds the one with most shingles of
        its template stays, then the most complete, then the first by name; so
        the words that only one of two like licenses has tell them apart.
        """
        found = {}
        for length in self.lengths:
            step = max(length // 5, 1)
            starts = {s for h in hits.tolist() for s in range(max(0, (h - length + SHINGLE) // step * step), h + 1, step)}
            for start in sorted(starts):
                window = shingle_hashes(words[start : start + length])
                if not len(window):
                    continue
                for template in {t for band in enumerate(self.signature(window)) for t in self.table.get(band, ())}:
                    inside = np.flatnonzero(np.isin(window, self.sets[template]))
                    matched = len(np.unique(window[inside]))
                    share = matched / len(self.sets[template])
                    if share >= CONTAINED:
                        first, end = start + int(inside[0]), start + int(inside[-1]) + SHINGLE
                        # A differing number ends the common shingles up to SHINGLE words early.
                        if np.isin(self.versions[template], words[max(first - SHINGLE, 0) : end + SHINGLE]).all():
                            key = self.names[template], first, end - first
                            found[key] = max(found.get(key, (0, 0)), (matched, share))
        kept: list[tuple[str, int, int, float]] = []
        for (name, first, size), (_, share) in sorted(found.items(), key=lambda f: (-f[1][0], -f[1][1], f[0])):
            if all(first + size <= k[1] or k[1] + k[2] <= first for k in kept):
                kept.append((name, first, size, share))
        return sorted(kept, key=lambda k: k[1])


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """One row per notice: ``doc_id, license, first_word, n_words, contained``.

    Whole texts are scanned. Null, empty and notice-free texts give no rows;
    repeated rows give repeated finds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, table = TemplateIndex(templates), WordTable(_hash_words)
        for batch in batches:
            for part, texts in text_chunks(batch):
                slots, starts = table.look_up([t.split() for t in texts])
                if not len(slots):
                    continue
                words, who = table[0][slots], owners(starts)
                hits = np.flatnonzero(np.isin(shingle_hashes(words), index.known, kind="sort"))
                hits = hits[who[hits] == who[hits + SHINGLE - 1]]
                ids = batch.column("doc_id")[part.start : part.stop].to_pylist()
                rows = []
                for text in np.unique(who[hits]):
                    a, b = starts[text], starts[text + 1]
                    rows += [(ids[text], *found) for found in index.scan(words[a:b], hits[who[hits] == text] - a)]
                if rows:
                    columns = zip(*rows, strict=True)
                    kinds = (batch.schema.field("doc_id").type, pa.string(), pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "license", "first_word", "n_words", "contained"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, first_word long, n_words long, contained double")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in the documents table."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
