"""Finds periodic runs: stretches of a text that repeat the same words over and over.

A run repeats its period at least four times, so shifted by one period it overlaps itself in three
periods or more. For each octave of periods, word sequences as long as the octave's longest period
are indexed. Such a sequence fits into the overlap, and inside a run its next occurrence is exactly
one period on. Those pairs of occurrences are the seeds. Each is extended along its diagonal, the
places where a word equals the one a period later, as far as words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.words import mix

#: A run has at least this many words and this many periods.
MIN_LENGTH = 6
MIN_REPEATS = 4
#: Length of the shortest indexed sequences: what a run of one-word periods shares with itself.
SHORTEST_SEED = MIN_LENGTH - 1
#: Texts are searched together up to this many words, so that short ones cost little each.
BATCH_WORDS = 1 << 17

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, lag) of sequences that occur again `lag` words on, for one octave of lags at a time."""
    size, shortest_lag = SHORTEST_SEED, 1
    hashes = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for i in range(size):
        hashes = mix(hashes ^ words[i:i + len(hashes)].astype(np.uint64), i)
    places = np.arange(len(hashes))
    while len(places):
        order = np.argsort(hashes[places], kind="stable")
        key, at = hashes[places][order], places[order]
        same = key[1:] == key[:-1]
        lag = np.diff(at)
        found = same & (lag >= shortest_lag) & (lag <= size)
        yield at[:-1][found], lag[found]
        # A longer sequence occurs twice only where its first words do.
        again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        places = np.sort(at[again])
        places = places[places < len(hashes) - size]
        hashes = mix(hashes[:-size] * np.uint64(3) ^ hashes[size:], size) if len(places) else hashes
        shortest_lag, size = size + 1, 2 * size


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many first items of two arrays agree."""
    done, step = 0, 64
    while done < len(left):
        differ = np.flatnonzero(left[done:done + step] != right[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return len(left)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in an array of word numbers, in that order."""
    runs = []
    for places, lags in _seeds(words):
        covered: dict[int, int] = {}  # for each lag, how far its diagonal is known
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        # Within a run each place is a seed; the first of a row of them stands for the rest.
        head = np.ones(len(places), dtype=bool)
        head[1:] = (np.diff(places) != 1) | (np.diff(lags) != 0)
        for place, lag in zip(places[head].tolist(), lags[head].tolist()):
            if place < covered.get(lag, 0):
                continue
            ahead = _agreeing(words[place:len(words) - lag], words[place + lag:])
            back = _agreeing(words[:place][::-1], words[lag:place + lag][::-1])
            covered[lag] = place + ahead
            length = back + ahead + lag
            if length >= max(MIN_LENGTH, MIN_REPEATS * lag):
                runs.append((place - back, length, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _batches(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of successive texts, up to BATCH_WORDS together unless one text has more."""
    batch, size = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if batch and size + len(words) > BATCH_WORDS:
            yield batch
            batch, size = [], 0
        batch.append(words)
        size += len(words)
    if batch:
        yield batch


def _search(texts: list[str | None]) -> Iterator[tuple[int, list[dict], str]]:
    """Number of words, runs and shortened text of each text."""
    for batch in _batches(texts):
        numbers: dict[bytes, int] = {}
        row = []
        starts = []
        for i, words in enumerate(batch):
            starts.append(len(row))
            row.extend([numbers.setdefault(word, len(numbers)) for word in words])
            row.append(-1 - i)  # a mark of its own ends each text, so no run reaches across
        found: list[list] = [[] for _ in batch]
        for start, length, period in find_runs(np.array(row, dtype=np.int64)):
            i = int(np.searchsorted(starts, start, side="right")) - 1
            found[i].append((start - starts[i], length, period))
        for words, runs in zip(batch, found):
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            text = b" ".join(w for w, k in zip(words, kept.tolist()) if k) if runs else b" ".join(words)
            yield (len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs],
                   text.decode())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text, and the text with each run cut down to its first period.

    A run is a stretch of successive words with smallest period p, of at least MIN_LENGTH words and
    MIN_REPEATS periods, which no neighbouring word continues. Words are separated by ASCII white
    space and compared exactly. Returns one row per row of `docs`: doc_id, n_words, runs (start as a
    word number from 0, length and period, by start, then period) and collapsed, the words that are
    left, joined by one space. Null texts count as empty ones; ids may be null or repeated; other
    columns of `docs` are left out. Each text is searched whole, within one task.
    """
    schema = pa.schema([("n_words", pa.int64()), ("runs", _RUNS), ("collapsed", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(_search(batch.column("text").to_pylist()))
            columns = [pa.array([r[i] for r in results], field.type)
                       for i, field in enumerate(schema)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             ["doc_id", *schema.names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words long, "
                "runs array<struct<start: long, length: long, period: long>>, collapsed string")
