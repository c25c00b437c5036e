"""Finding licence notices in documents by banded MinHash over sliding windows.

Every template is cut into five-word shingles; a shorter one is a single shingle, and
documents are cut into shingles of its length too. A window as long as the template
slides over each document, in steps of an eighth of its length; MinHash bands of
the window's shingles look up templates, and what they retrieve is verified: the
passage must contain at least 80% of the template's shingles. The number of bands
follows from the similarity that such a passage guarantees and the share of
passages that may be missed.

A window that shares no shingle with any template can't agree in a band, so only
windows around shared shingles are hashed. That changes no result.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
CONTAINMENT = 0.8
ROWS = 2
#: Share of true passages that the bands may miss.
MISSED = 1e-4

#: Widely used licence notices: name and text.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
    "except in compliance with the License. You may obtain a copy of the License at",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-text": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "All-rights-reserved": "All rights reserved.",
}

_WORDS = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores."""
    return [w.lower() for w in _WORDS.findall(text or "")]


_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 2**64) for i in range(SHINGLE)], np.uint64)


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates as a table (license, text)."""
    return spark.createDataFrame(list(NOTICES.items()), "license string, text string")


def bands_needed(similarity: float, rows: int = ROWS, missed: float = MISSED) -> int:
    """Bands of `rows` hashes after which a pair of this similarity is missed with at most this probability."""
    return math.ceil(math.log(missed) / math.log(1 - similarity**rows))


def word_codes(words: list[str]) -> np.ndarray:
    return np.fromiter((crc32(w.encode()) for w in words), np.uint64, len(words))


def shingles(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash per run of `length` words; fewer words make none."""
    if not 0 < length <= len(codes):
        return codes[:0]
    return sum(codes[i:len(codes) - length + 1 + i] * _POWERS[i] for i in range(length))


class Templates:
    """MinHash bands of the templates, and the search for them in a text.

    A passage with 80% of a template's shingles, seen through a window of the
    template's length that is off by half a step, has at least the similarity
    below with it.
    """

    SIMILARITY = (CONTAINMENT - 1 / 16) / (2 - CONTAINMENT + 1 / 16)

    def __init__(self, rows: list[tuple[str, str]]):
        self.bands = bands_needed(self.SIMILARITY)
        random = np.random.default_rng(7)
        self.factors = random.integers(0, 2**63, self.bands * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.texts, self.index = [], {}
        known, sizes = defaultdict(list), defaultdict(set)
        for name, text in rows:
            codes = word_codes(_words(text))
            length = min(SHINGLE, len(codes))
            found = np.unique(shingles(codes, length))
            if not len(found):
                continue
            for key in self._keys(found):
                self.index.setdefault((length, len(found), *key), set()).add(len(self.texts))
            self.texts.append((name, found))
            known[length].append(found)
            sizes[length].add(len(found))
        #: By length of shingle: all shingles of templates, and how many a template has.
        self.lengths = {n: (np.unique(np.concatenate(known[n])), sorted(sizes[n])) for n in sorted(known)}

    def _keys(self, window: np.ndarray) -> list[tuple]:
        least = (window[:, None] * self.factors).min(axis=0).reshape(self.bands, ROWS)
        return [(band, *values) for band, values in enumerate(least.tolist())]

    def find(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """(license, first character, end, containment) of each passage, in order of place."""
        codes, passages = word_codes(_words(text)), {}
        for length, (known, sizes) in self.lengths.items():
            found = shingles(codes, length)
            if not len(found):
                continue
            near = known[np.minimum(np.searchsorted(known, found), len(known) - 1)]
            shared = np.flatnonzero(near == found)
            if not len(shared):
                continue
            for size in sizes:
                step = max(1, size // 8)
                margin = step if size > 1 else 0
                first = (shared[:, None] // step - np.arange(size // step + 1)) * step
                starts = np.unique(np.maximum(first, 0))
                for start in starts.tolist():
                    keys = self._keys(found[start:start + size])
                    retrieved = set().union(*(self.index.get((length, size, *key), ()) for key in keys))
                    for i in retrieved:
                        low = max(0, start - margin)
                        inside = np.flatnonzero(np.isin(found[low:start + size + margin], self.texts[i][1])) + low
                        share = len(np.unique(found[inside])) / size
                        if share >= CONTAINMENT:
                            passages[i, int(inside[0])] = (share, int(inside[-1]) + length)
        spans = [m.span() for m in _WORDS.finditer(text)] if passages else []
        result, covered = [], {}
        for (i, start), (share, end) in sorted(passages.items(), key=lambda p: (-p[1][0], p[0][1], p[0][0])):
            if all(end <= a or start >= b for a, b in covered.get(i, ())):
                covered.setdefault(i, []).append((start, end))
                last = min(end, len(spans)) - 1
                result.append((self.texts[i][0], spans[min(start, last)][0], spans[last][1], share))
        return sorted(result, key=lambda r: (r[1], r[0]))


def find_licenses(
    docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, license, start, end, containment, passage) per notice found; start and end count characters.

    templates (license, text) is a reference table, held by every task.
    Documents without a notice, null and empty texts give no rows; a notice that
    occurs several times gives as many rows.
    """
    search = Templates([tuple(r) for r in templates.select("license", "text").collect()])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            hits = [(i, *hit) for i, text in enumerate(texts) for hit in search.find(text)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([h[0] for h in hits], pa.int64())),
                pa.array([h[1] for h in hits], pa.string()), pa.array([h[2] for h in hits], pa.int64()),
                pa.array([h[3] for h in hits], pa.int64()), pa.array([h[4] for h in hits], pa.float64()),
                pa.array([texts[h[0]][h[2]:h[3]] for h in hits], pa.string()),
            ], names=["id", "license", "start", "end", "containment", "passage"])

    schema = "id long, license string, start long, end long, containment double, passage string"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(scan, schema).withColumnRenamed("id", id_col)
