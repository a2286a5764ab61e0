"""Finds licence notices in texts.

Texts are read as five-word shingles without punctuation. Overlapping windows of shingles get
MinHash values, and a window that shares any of them with a stretch of a template is a candidate.
With eight values, a window half of whose shingles match is missed once in 256 times. Candidates
are verified by the exact share of the template's shingles near that place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.words import blocks, mix, shingles

SHINGLE = 5
HASHES = 8
#: Window lengths in shingles; a template uses the longest that fits into it.
WINDOWS = (16, 4, 1)
_FILTER_BITS = 20

#: Standard notices by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free "
                "Software Foundation, either version 3 of the License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0"),
]


def _minima(hashes: np.ndarray, length: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of windows and the HASHES minima of each; the last window may be shorter."""
    starts = np.arange(0, len(hashes), step)
    out = []
    for i in range(HASHES):
        values = mix(hashes, 100 + i) if length > 1 or i == 0 else out[0]
        least = np.minimum.reduceat(values, starts) if step > 1 else values
        reach = 1
        while reach < -(-length // step):  # doubles the steps that each minimum covers
            grow = min(reach, -(-length // step) - reach)
            least = np.minimum(least, np.concatenate(
                [least[grow:], np.full(min(grow, len(least)), ~np.uint64(0))])[:len(least)])
            reach += grow
        out.append(least)
    return starts, np.stack(out)


class TemplateIndex:
    """MinHash values of every window of every template, for each window length."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.templates: list[tuple[str, np.ndarray]] = []
        found = {w: ([], []) for w in WINDOWS}
        for block in blocks(pa.array([t or "" for _, t in templates], pa.large_string()), True):
            for r in range(block.rows):
                words = block.hashes[block.splits[r]:block.splits[r + 1]]
                own = shingles(words, SHINGLE)
                if not len(own):
                    continue
                window = next(w for w in WINDOWS if w <= len(own))
                _, minima = _minima(own, window, 1)
                minima = minima[:, :len(own) - window + 1].ravel()
                found[window][0].append(minima)
                found[window][1].append(np.full(len(minima), len(self.templates)))
                self.templates.append((templates[block.first_row + r][0], np.unique(own)))
        self.windows = {}
        for window, (values, owners) in found.items():
            if values:
                values, owners = np.concatenate(values), np.concatenate(owners)
                order = np.argsort(values, kind="stable")
                known = np.zeros(1 << _FILTER_BITS, dtype=bool)
                known[(values >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
                self.windows[window] = values[order], owners[order], known

    def candidates(self, own: np.ndarray) -> np.ndarray:
        """Distinct (template, shingle position) of windows that share a MinHash value."""
        out = [np.zeros((0, 2), dtype=np.int64)]
        for window, (values, owners, known) in self.windows.items():
            starts, minima = _minima(own, window, max(1, window // 4))
            for row in minima if window > 1 else minima[:1]:
                hit = np.flatnonzero(known[(row >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
                low = np.searchsorted(values, row[hit], "left")
                high = np.searchsorted(values, row[hit], "right")
                for at, a, b in zip(starts[hit], low, high):
                    if a < b:
                        owner = np.unique(owners[a:b])
                        out.append(np.stack([owner, np.full(len(owner), at)], axis=1))
        return np.unique(np.concatenate(out), axis=0)


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  containment: float = 0.8) -> DataFrame:
    """Licence notices that texts hold, wholly or nearly.

    Takes docs (doc_id long, text; other columns are ignored) and templates (name, text), by
    default TEMPLATES; they travel to every task, so they should be thousands at most. A notice is
    found where a stretch of text, up to twice the template's length, holds at least `containment`
    of its shingles. Returns doc_id, licence, containment, begin_word and end_word (end excluded;
    words are runs of letters and digits), one row per document and licence: the best match, and
    of equals the first. Case and punctuation do not count. Templates under five words, and null,
    empty and shorter texts, match nothing.
    """
    index = TemplateIndex(TEMPLATES if templates is None else templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, best = batch.column(0).to_pylist(), {}
            for block in blocks(batch.column(1), True):
                own = shingles(block.hashes, SHINGLE)
                if not len(own):
                    continue
                for t, at in index.candidates(own).tolist():
                    name, wanted = index.templates[t]
                    # A window can begin in the text before the one with the notice.
                    rows = np.searchsorted(block.splits, [at, at + max(WINDOWS)], "right") - 1
                    for row in range(rows[0], min(rows[1], block.rows - 1) + 1):
                        low = max(block.splits[row], at - len(wanted))
                        high = min(block.splits[row + 1] - SHINGLE + 1,
                                   at + max(WINDOWS) + len(wanted))
                        if high <= low:
                            continue
                        there = np.flatnonzero(np.isin(own[low:high], wanted))
                        share = len(np.unique(own[low:high][there])) / len(wanted)
                        if share < containment:
                            continue
                        begin = int(low - block.splits[row])
                        match = (-share, begin + int(there[0]), begin + int(there[-1]) + SHINGLE)
                        key = (ids[block.first_row + row], name)
                        best[key] = min(best.get(key, match), match)
            rows = [(d, n, -s, b, e) for (d, n), (s, b, e) in best.items()]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                ["doc_id", "licence", "containment", "begin_word", "end_word"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, licence string, containment double, begin_word int, end_word int")
