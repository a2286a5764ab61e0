"""Approximate nearest neighbours along several Hilbert curves.

Each curve orders the vectors by a random projection, shifted and quantised to a grid, so vectors
close to each other tend to stand near each other on some curve. A curve is cut into windows of
equal size; a query meets its own window and those beside it, and the best of all curves are
ranked by their exact inner product. How many windows to either side it takes is measured on some
queries whose true neighbours are looked up first. Tables of every size are searched in this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import mix

CURVES = 8
WINDOW = 4096      # vectors
DIMENSIONS = 8     # of a projection
BITS = 4           # per projected dimension
#: Vectors, drawn by hash, that the grids' centre and width are measured on.
FIT_ROWS = 10_000
#: Queries, drawn by hash, whose true neighbours set how far along the curves to look, and the
#: share of those neighbours that must be within reach.
PROBES = 200
RECALL = 0.95
#: Queries that one window compares at once.
QUERIES = 50_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell (row of `bits`-bit coordinates) along the Hilbert curve."""
    axes = cells.astype(np.int64).T.copy()
    # Undo the turns and flips of the nested quadrants, from the largest to the smallest.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    # The rest is a Gray code over the interleaved bits.
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turn
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((axis >> level) & 1)
    return index


class Curves:
    """Random projections with shifted grids, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, longest: float, curves: int, seed: int):
        rng = np.random.default_rng(seed)
        self.longest = longest
        lifted = self._lift(sample)
        size = lifted.shape[1]
        used = min(DIMENSIONS, size)
        self.axes = np.stack([np.linalg.qr(rng.normal(size=(size, size)))[0][:, :used]
                              for _ in range(curves)])
        placed = np.einsum("nd,cdk->cnk", lifted, self.axes)
        self.centre = placed.mean(axis=1, keepdims=True)
        self.width = np.maximum(placed.std(axis=1, keepdims=True), 1e-12) * 6.5 / (1 << BITS)
        self.shift = rng.uniform(-0.5, 0.5, size=(curves, 1, used))

    def _lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """One more coordinate, with which the largest inner product is the nearest direction."""
        norm = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            return np.hstack([vectors / norm, np.zeros_like(norm)])
        scaled = norm / self.longest
        return np.hstack([vectors / self.longest, np.sqrt(np.maximum(1 - scaled ** 2, 0))])

    def keys(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Sort key of each vector on each curve.

        A hash of the vector spreads those that share a cell and keeps equal ones together.
        """
        placed = np.einsum("nd,cdk->cnk", self._lift(vectors, query), self.axes)
        cells = np.clip((placed - self.centre) / self.width + self.shift + (1 << BITS) / 2,
                        0, (1 << BITS) - 1).astype(np.int64)
        bits = np.ascontiguousarray(vectors + 0.0).view(np.uint64)
        tie = np.bitwise_xor.reduce(mix(bits + np.arange(bits.shape[1], dtype=np.uint64)),
                                    axis=1) >> np.uint64(48)
        return np.stack([(hilbert_index(c, BITS) << 16) | tie.astype(np.int64) for c in cells])


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def usable_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """(vec_id, embedding) of vectors with finite components, not all zero, of one length.

    Without a `length` it is the one that most of them have.
    """
    good = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
                   "and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"))
    if length is None:
        usual = (good.groupBy(F.size("embedding").alias("n")).count()
                 .orderBy(F.desc("count"), "n").first())
        length = usual.n if usual else 0
    return good.where(F.size("embedding") == length)


def _best(count: int):
    """Finds the nearest vectors for the queries of one window."""

    def run(window: pa.Table) -> pa.Table:
        asks = window["is_query"].to_numpy()
        order = np.argsort(window["vec_id"].to_numpy(), kind="stable")
        ids, vectors = window["vec_id"].to_numpy()[order], _matrix(window["embedding"])[order]
        asks = asks[order]
        rows, held = vectors[~asks], ids[~asks]
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start in range(0, int(asks.sum()) if len(rows) else 0, 256):
            some, names = vectors[asks][start:start + 256], ids[asks][start:start + 256]
            scores = some @ rows.T
            scores[names[:, None] == held] = -np.inf
            keep = min(count, len(held))
            least = np.partition(scores, len(held) - keep, axis=1)[:, len(held) - keep]
            for i, name in enumerate(names):
                # Equal vectors can differ in the last bit here, so near ties are all rescored.
                near = np.flatnonzero((scores[i] >= least[i] - 1e-9 * (1 + abs(least[i])))
                                      & (scores[i] > -np.inf)) if least[i] > -np.inf \
                    else np.flatnonzero(scores[i] > -np.inf)
                exact = (rows[near] * some[i]).sum(axis=1)
                top = np.lexsort((held[near], -exact))[:count]
                out.append((np.full(len(top), name), held[near][top], exact[top]))
        query, found, score = (np.concatenate(x) for x in zip(*out))
        return pa.table({"query_id": query, "vec_id": found, "score": score})

    return run


def _reach(held: DataFrame, asked: DataFrame, count: int, windows_of) -> int:
    """Windows to either side that hold RECALL of the true neighbours of some queries."""
    probes = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toArrow()
    if not len(probes):
        return 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = [pa.table({"is_query": np.full(len(ids), query), "vec_id": ids,
                                   "embedding": _matrix(column).tolist()})
                         for query, ids, column in (
                             (True, probes["vec_id"].to_numpy(), probes["embedding"]),
                             (False, batch.column(0).to_numpy(), batch.column(1)))]
                yield from _best(count)(pa.concat_tables(sides).combine_chunks()).to_batches()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = (held.mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .join(held, "vec_id").select("query_id", "embedding").toArrow())
    if not len(near):
        return 1
    ids = probes["vec_id"].to_numpy()
    order = np.argsort(ids)
    query = order[np.searchsorted(ids[order], near["query_id"].to_numpy())]
    apart = np.abs(windows_of(_matrix(probes["embedding"]), True)[:, query]
                   - windows_of(_matrix(near["embedding"]), False)).min(axis=0)
    return max(1, int(np.quantile(apart, RECALL, method="higher")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20,
                       curves: int = CURVES, window: int = WINDOW, seed: int = 5) -> DataFrame:
    """The `count` vectors with the largest inner product for each query, its own id excepted.

    Both tables hold vec_id (long, unique) and embedding (array of numbers); other columns are
    ignored. Returns query_id, rank (from 1), vec_id and score (double), nearest first and equal
    scores by vec_id. Those that are null, zero, of another length than most vectors, or that hold null
    or non-finite components take no part. Empty tables give no rows.

    `window` is the number of vectors in a window. A query looks as far along the curves as it takes
    to meet about RECALL of the true neighbours: a few windows where vectors form clusters, however
    many there are, and a fixed share of them where vectors have no structure, so work then grows
    with vectors times queries.
    """
    # Of equal vectors only the smallest ids can be among the nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    held = (usable_vectors(vectors).withColumn("copy", F.row_number().over(copies))
            .where(F.col("copy") <= count + 1).select("vec_id", "embedding").checkpoint())
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest = held.agg(F.count("*"), F.max(norm)).first()
    spark = vectors.sparkSession
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).toArrow()
    fitted = _matrix(sample["embedding"])
    asked = usable_vectors(queries, fitted.shape[1])
    grid = Curves(fitted, longest, curves, seed)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = grid.keys(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array(k) for k in found],
                                                 [f"k{c}" for c in range(curves)])

    # Cuts between windows of equal size; one number per window and curve.
    windows = -(-rows // window)
    parts = [i / windows for i in range(1, windows)]
    cuts = [[] for _ in range(curves)]
    if parts:
        cuts = list(held.mapInArrow(keys, ", ".join(f"k{c} long" for c in range(curves))).agg(
            *[F.percentile_approx(f"k{c}", parts, max(10_000, 20 * windows))
              for c in range(curves)]).first())

    def windows_of(vectors: np.ndarray, query: bool) -> np.ndarray:
        return np.stack([np.searchsorted(cut, own, "right")
                         for cut, own in zip(cuts, grid.keys(vectors, query))])

    reach = _reach(held, asked, count, windows_of)
    # Where queries look far, joining some windows saves copies of the queries.
    joined = min(8, reach)
    windows, reach = -(-windows // joined), -(-reach // joined)
    shares = max(1, -(-asked.count() * min(2 * reach + 1, windows) // (windows * QUERIES)))

    def place(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                own = windows_of(_matrix(batch.column(1)), query) // joined
                share = mix(batch.column(0).to_numpy().astype(np.uint64)) % np.uint64(shares)
                for c, at in enumerate(own):
                    for step in range(-reach, reach + 1) if query else (0,):
                        there = np.flatnonzero((at + step >= 0) & (at + step < windows))
                        if not len(there):
                            continue
                        part = batch.take(pa.array(there))
                        # Vectors go to every share of the queries.
                        for s in (share[there].astype(np.int64),) if query else range(shares):
                            place = (c * windows + at[there] + step) * shares + s
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(place, pa.int64()), pa.array(np.full(len(there), query)),
                                 part.column(0), part.column(1)],
                                ["window", "is_query", "vec_id", "embedding"])
        return run

    schema = "window long, is_query boolean, vec_id long, embedding array<double>"
    met = held.mapInArrow(place(False), schema).union(asked.mapInArrow(place(True), schema))
    found = (met.groupBy("window").applyInArrow(_best(count),
                                                "query_id long, vec_id long, score double")
             .dropDuplicates(["query_id", "vec_id"]))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
