"""Finds benchmark passages inside documents, edited copies included.

Both sides are read as words. From a word, a random walk steps through the text: at each step the
current word's own hash bit decides whether to move on. Two texts that differ by a few inserted,
dropped or changed words soon walk in step again, so edit distance becomes the number of steps at
which they show different words. Sampling a few of those steps gives bucket keys; several walks
and samples are tried, so an edited passage meets its item in at least one bucket. Every
meeting is then checked by the exact word edit distance over a window as long as the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import blocks, mix

#: Shortest benchmark item that counts as evidence, in words.
MIN_WORDS = 5
WALKS = 4
SAMPLES = 3        # bucket tables per walk
#: Steps per walk and steps sampled from them, for items of at least so many words.
DEPTHS = ((15, 11, 5), (MIN_WORDS, 5, 3))
#: Characters of benchmark text searched in one pass over the documents.
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 20

MATCH_SCHEMA = ("doc_id long, item_id long, distance int, similarity double, "
                "begin_word int, end_word int")


def _walk_keys(hashes: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys of a walk from each start, one row per table; and the last word each reads."""
    _, steps, sampled = DEPTHS[depth]
    rng = np.random.default_rng(7 + depth)
    keys, last = [], starts
    for walk in range(WALKS):
        # Two steps apart at least, so that a key rarely reads one word twice.
        chosen = [set(np.sort(rng.choice(steps - sampled + 1, sampled, replace=False))
                      + np.arange(sampled)) for _ in range(SAMPLES)]
        bits = mix(hashes, 11 + walk)
        at = starts.copy()
        tables = [np.full(len(starts), 1 + walk * SAMPLES + t, dtype=np.uint64)
                  for t in range(SAMPLES)]
        for step in range(steps):
            word = bits[at]
            for t in range(SAMPLES):
                if step in chosen[t]:
                    tables[t] = (tables[t] ^ word) * np.uint64(0x9FB21C651E98DF25)
                    tables[t] ^= tables[t] >> np.uint64(32)
            if step < steps - 1:
                at += (word >> np.uint64(2 * step)) & np.uint64(3) != 0
        last = np.maximum(last, at)
        keys += tables
    return np.stack(keys), last


@dataclass
class Index:
    """Bucket keys of every start inside every item, and the items' words."""

    items: list[tuple[int, np.ndarray]]
    keys: list[np.ndarray]        # sorted, per depth
    item: list[np.ndarray]
    offset: list[np.ndarray]
    known: list[np.ndarray]       # quick test on the leading key bits


def build_index(rows: list[tuple[int, str | None]]) -> Index:
    items = []
    for block in blocks(pa.array([text for _, text in rows], pa.large_string())):
        for r in range(block.rows):
            words = block.hashes[block.splits[r]:block.splits[r + 1]]
            if len(words) >= MIN_WORDS:
                items.append((rows[block.first_row + r][0], words))
    index = Index(items, [], [], [], [])
    for depth, (least, _, _) in enumerate(DEPTHS):
        keys, item, offset = [], [], []
        most = DEPTHS[depth - 1][0] if depth else 1 << 62
        for i, (_, words) in enumerate(items):
            if not least <= len(words) < most:
                continue
            padded = np.concatenate([words, np.zeros(64, dtype=np.uint64)])
            found, last = _walk_keys(padded, np.arange(len(words)), depth)
            inside = last < len(words)
            inside[0] = True
            keys.append(found[:, inside].ravel())
            offset.append(np.tile(np.flatnonzero(inside), len(found)))
            item.append(np.full(len(keys[-1]), i))
        if keys:
            flat = np.concatenate(keys)
            order = np.argsort(flat, kind="stable")
            known = np.zeros(1 << _FILTER_BITS, dtype=bool)
            known[(flat >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
            index.keys.append(flat[order])
            index.item.append(np.concatenate(item)[order])
            index.offset.append(np.concatenate(offset)[order])
        else:
            known = np.zeros(0, dtype=bool)
            index.keys.append(np.zeros(0, dtype=np.uint64))
            index.item.append(np.zeros(0, dtype=np.int64))
            index.offset.append(np.zeros(0, dtype=np.int64))
        index.known.append(known)
    return index


def edit_match(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """(distance, begin, end) of the run in `text` nearest to `item`; None if above `most` edits."""
    shared = np.isin(item, text).sum()
    if len(item) - shared > most:  # each word that the text lacks costs an edit
        return None
    columns = np.arange(len(text) + 1)
    cost = np.zeros(len(text) + 1, dtype=np.int64)   # the run may begin anywhere
    begin = columns.copy()
    for i, word in enumerate(item, 1):
        step = np.concatenate([[i], np.minimum(cost[1:] + 1, cost[:-1] + (text != word))])
        source = np.concatenate([[0], np.where(cost[:-1] + (text != word) <= cost[1:] + 1,
                                               begin[:-1], begin[1:])])
        # Words only in the text: carry the cheapest cell to the right, one edit a word.
        slack = step - columns
        floor = np.minimum.accumulate(slack)
        origin = np.maximum.accumulate(np.where(slack == floor, columns, 0))
        cost, begin = floor + columns, source[origin]
        if cost.min() > most:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def _candidates(hashes: np.ndarray, splits: np.ndarray, index: Index) -> np.ndarray:
    """Distinct (row, item, word at which the item would begin) of bucket meetings."""
    starts = np.arange(len(hashes))    # an edited passage may meet its item from one word only
    padded = np.concatenate([hashes, np.zeros(64, dtype=np.uint64)])
    out = [np.zeros((0, 3), dtype=np.int64)]
    for depth in range(len(DEPTHS)):
        sorted_keys = index.keys[depth]
        if not len(sorted_keys) or not len(starts):
            continue
        keys, _ = _walk_keys(padded, starts, depth)
        for table in keys:
            hit = np.flatnonzero(index.known[depth][(table >> np.uint64(64 - _FILTER_BITS))
                                                    .astype(np.int64)])
            low = np.searchsorted(sorted_keys, table[hit], "left")
            count = np.searchsorted(sorted_keys, table[hit], "right") - low
            hit, low, count = (x[count > 0] for x in (hit, low, count))
            if not len(hit):
                continue
            start = np.repeat(starts[hit], count)
            entry = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
            entry += np.arange(len(entry))
            row = np.searchsorted(splits, start, "right") - 1
            out.append(np.stack([row, index.item[depth][entry],
                                 start - index.offset[depth][entry]], axis=1))
    return np.unique(np.concatenate(out), axis=0)


def _search(index: Index, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0).to_pylist(), []
            for block in blocks(batch.column(1)):
                best: dict[tuple[int, int], tuple] = {}
                seen_to: dict[tuple[int, int], int] = {}
                for row, i, start in _candidates(block.hashes, block.splits, index).tolist():
                    item_id, words = index.items[i]
                    most = int((1 - similarity) * len(words) + 1e-9)
                    # Nearby meetings of one item see the same window.
                    if start <= seen_to.get((row, i), -1 << 60):
                        continue
                    low = max(start - most, int(block.splits[row]))
                    high = min(start + len(words) + 2 * most + 1, int(block.splits[row + 1]))
                    seen_to[row, i] = start + most // 2
                    found = edit_match(words, block.hashes[low:high], most)
                    if found and found[0] < best.get((row, i), (1 << 60,))[0]:
                        base = low - int(block.splits[row])
                        best[row, i] = (found[0], 1 - found[0] / len(words),
                                        base + found[1], base + found[2])
                out += [(ids[block.first_row + row], index.items[i][0], *match)
                        for (row, i), match in best.items()]
            columns = list(zip(*out)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "item_id", "distance", "similarity", "begin_word", "end_word"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Benchmark items that documents hold, wholly and with few edits.

    Takes docs (doc_id long, text) and benchmark (item_id long, text); other columns are ignored.
    An item is found where a run of the document's words is within (1 - similarity) edits per
    item word. Returns its best match per document and item: doc_id, item_id, distance,
    similarity, begin_word, end_word (positions in the document, end excluded). Case of A-Z does
    not count. Null and empty texts match nothing; nor do items under five words, which any text
    may hold by chance. Repeated items are each reported. Empty tables give no rows.

    The benchmark is searched in blocks of about `block_chars` characters, each in one pass over
    the documents, so what a task holds does not grow with it.
    """
    sized = benchmark.select("item_id", "text").where("text is not null")
    chars = sized.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = -(-chars // block_chars)
    out = docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    for b in range(count):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == b).collect()
        index = build_index([(r.item_id, r.text) for r in sorted(rows, key=lambda r: r.item_id)])
        if index.items:
            found = docs.select("doc_id", "text").mapInArrow(_search(index, similarity),
                                                             MATCH_SCHEMA)
            out = found if b == 0 else out.union(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark, similarity).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")
