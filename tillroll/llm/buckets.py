"""Walks key-sorted rows inside a task, bucket by bucket, holding one bucket at most."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Columns = dict[str, np.ndarray]


def whole_buckets(batches: Iterator[pa.RecordBatch], key: str,
                  limit: int) -> Iterator[tuple[Columns, Columns]]:
    """Splits rows sorted by `key` into (rows of buckets up to `limit` rows, rows of larger ones).

    A bucket of the first kind always comes whole. One of the second kind may come in parts, so
    memory stays bounded however many rows share a key.
    """
    held: Columns | None = None
    crowded_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        if held is not None:
            rows = {n: np.concatenate([held[n], v]) for n, v in rows.items()}
        keys = rows[key]
        edge = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        large = np.diff(edge) > limit
        if crowded_key is not None and keys[0] == crowded_key:
            large[0] = True
        # The last bucket may go on in the next batch.
        open_end = not large[-1]
        crowded_key = None if open_end else keys[-1]
        large = np.repeat(large, np.diff(edge))
        done = np.ones(len(keys), dtype=bool)
        if open_end:
            done[edge[-2]:] = False
            held = {n: v[edge[-2]:] for n, v in rows.items()}
        else:
            held = None
        yield ({n: v[done & ~large] for n, v in rows.items()},
               {n: v[done & large] for n, v in rows.items()})
    if held is not None:
        yield held, {n: v[:0] for n, v in held.items()}


def pairs_within(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of rows with equal keys; rows of one key stand together."""
    left = np.arange(len(keys) - 1)
    step = 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if len(left):
            yield left, left + step
        step += 1
