"""Words of whole Arrow text columns as NumPy arrays of hashes, without a Python loop per word.

A word is a run of bytes other than the six ASCII white-space characters, with A-Z lower-cased.
Texts are handled in blocks of about one megabyte, so memory stays flat however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space and all other ASCII characters that are neither letters nor digits.
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Block:
    """Consecutive rows of a column: row r holds words splits[r] to splits[r + 1]."""

    first_row: int
    data: np.ndarray      # bytes of the rows, A-Z lower-cased
    raw: np.ndarray       # the same bytes as they are
    text_at: np.ndarray   # byte offset of each row, and the end
    begin: np.ndarray     # byte range of each word
    end: np.ndarray
    hashes: np.ndarray    # uint64 of each word
    splits: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.splits) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.splits))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE**i and its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for factor in (_BASE, inverse):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spreads uint64 values evenly; another seed gives an independent function."""
    out = values ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each byte range, in pieces that end between words."""
    hashes = np.empty(len(begin), dtype=np.uint64)
    word = 0
    while word < len(begin):
        start = begin[word]
        stop_word = max(word + 1, int(np.searchsorted(end, start + BLOCK_BYTES, side="right")))
        size = int(end[stop_word - 1] - start)
        up, down = _powers(max(BLOCK_BYTES, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, dtype=np.uint64)
        piece = data[start:start + size].astype(np.uint64)
        piece += np.uint64(1)
        np.cumsum(piece * up[:size], out=sums[1:])
        b, e = begin[word:stop_word] - start, end[word:stop_word] - start
        hashes[word:stop_word] = (sums[e] - sums[b]) * down[b]
        word = stop_word
    return mix(hashes)


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8), at


def blocks(column: pa.Array, marks_split: bool = False) -> Iterator[Block]:
    """The words of a text column, in blocks of whole rows.

    With `marks_split`, punctuation separates words as white space does.
    """
    data, at = _buffers(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(at, at[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        raw = data[at[row]:at[stop]]
        text_at = at[row:stop + 1] - at[row]
        solid = ~(_MARKS if marks_split else _SPACE)[raw]
        # A word begins after white space or at the start of a row, and ends likewise.
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[text_at] = True
        before = np.concatenate([[False], solid])
        after = np.concatenate([solid, [False]])
        begin = np.flatnonzero(after & (~before | edge))
        end = np.flatnonzero(before & (~after | edge))
        lowered = _LOWER[raw]
        yield Block(row, lowered, raw, text_at, begin, end, _hash_spans(lowered, begin, end),
                    np.searchsorted(begin, text_at))
        row = stop


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` successive words; the caller drops runs across rows."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i:i + count]
    return mix(out)
