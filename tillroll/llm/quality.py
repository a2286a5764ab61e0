"""Scores text quality with a factorisation machine.

Features are hashed words, statistics of a text's structure and its length. Every pair of features
interacts through short vectors, one for each feature. The sum over all pairs is half of (the
squared sum of vectors less the sum of squared vectors), so scoring takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Block, blocks

BUCKETS = 1 << 12
RANK = 4
#: Labelled documents of each class that train the machine at most, and characters of each.
TRAIN_ROWS = 1_500
TRAIN_CHARS = 20_000
EPOCHS = 60
THRESHOLD = 0.3
STATISTICS = ("capitals", "digits", "marks", "lines", "word_length", "repeated_words",
              "words_of_marks", "long_words", "log_words", "log_characters")

_CAPITAL, _DIGIT, _LINE = (np.zeros(256, dtype=bool) for _ in range(3))
_CAPITAL[65:91] = _DIGIT[48:58] = _LINE[10] = True
_MARK = np.array([32 < b < 128 and not chr(b).isalnum() for b in range(256)])


def _row_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of the values between successive offsets, along the first axis."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=sums[1:], dtype=np.float64)
    return sums[at[1:]] - sums[at[:-1]]


def statistics(block: Block) -> np.ndarray:
    """One row of STATISTICS for each text, each about 0 to 1."""
    size = np.maximum(np.diff(block.text_at), 1)
    words = np.diff(block.splits)
    count = np.maximum(words, 1)
    length = block.end - block.begin
    repeated = np.zeros(len(length))
    repeated[1:] = block.hashes[1:] == block.hashes[:-1]
    first = block.splits[:-1][words > 0]
    repeated[first] = 0
    marks = np.concatenate([[0], np.cumsum(_MARK[block.raw])])
    only_marks = (marks[block.end] - marks[block.begin]) == length
    return np.stack([
        _row_sums(_CAPITAL[block.raw], block.text_at) / size,
        _row_sums(_DIGIT[block.raw], block.text_at) / size,
        _row_sums(_MARK[block.raw], block.text_at) / size,
        _row_sums(_LINE[block.raw], block.text_at) / count,
        _row_sums(length, block.splits) / count / 10,
        _row_sums(repeated, block.splits) / count,
        _row_sums(only_marks, block.splits) / count,
        _row_sums(length > 20, block.splits) / count,
        np.log1p(words) / 10,
        np.log1p(np.diff(block.text_at)) / 12,
    ], axis=1)


class FactorisationMachine:
    """Weights and interaction vectors: first the statistics, then the word buckets."""

    def __init__(self, seed: int = 3):
        size = len(STATISTICS) + BUCKETS
        rng = np.random.default_rng(seed)
        self.bias = 0.0
        self.parts = np.hstack([np.zeros((size, 1)), rng.normal(0, 0.05, (size, RANK))])
        self.centre, self.width = np.zeros(len(STATISTICS)), np.ones(len(STATISTICS))

    def features(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled statistics; and for each word, its feature and its value."""
        stats = np.clip((statistics(block) - self.centre) / self.width, -8, 8)
        bucket = (block.hashes % np.uint64(BUCKETS)).astype(np.int64) + len(STATISTICS)
        words = np.diff(block.splits)
        return stats, bucket, np.repeat(1 / np.sqrt(np.maximum(words, 1)), words)

    def sums(self, stats, bucket, value, splits) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the weighted sum of each part, and the sum of squares of the vectors."""
        own = self.parts[:len(STATISTICS)]
        met = self.parts[bucket] * value[:, None]
        return (stats @ own + _row_sums(met, splits),
                stats ** 2 @ own[:, 1:] ** 2 + _row_sums(met[:, 1:] ** 2, splits))

    def scores(self, block: Block) -> np.ndarray:
        total, squares = self.sums(*self.features(block), block.splits)
        raw = self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(texts: list[str], labels: list[int], epochs: int = EPOCHS) -> FactorisationMachine:
    """Trains on labelled texts held in memory, by Adam on the logistic loss.

    With one class only, every score is near that class; without any text, all are 0.5.
    """
    model = FactorisationMachine()
    data = list(blocks(pa.array(texts, pa.large_string())))
    if not data:
        return model
    stats = np.concatenate([statistics(b) for b in data])
    model.centre, model.width = stats.mean(axis=0), stats.std(axis=0) + 1e-3
    made = [(*model.features(b), b.splits, np.array(labels[b.first_row:b.first_row + b.rows]))
            for b in data]
    first, second = np.zeros_like(model.parts), np.zeros_like(model.parts)
    rate, decay, steps, head = 0.02, 1e-4, 0, len(STATISTICS)
    for _ in range(epochs):
        for x, bucket, value, splits, y in made:
            steps += 1
            total, squares = model.sums(x, bucket, value, splits)
            raw = model.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) / len(y)
            # d raw / d v_i = x_i * (sum of vectors - v_i * x_i), and d raw / d w_i = x_i.
            pull = np.hstack([np.ones((len(y), 1)), total[:, 1:]]) * error[:, None]
            gradient = decay * model.parts
            gradient[:head] += x.T @ pull
            gradient[:head, 1:] -= model.parts[:head, 1:] * (x.T ** 2 @ error)[:, None]
            row = np.repeat(np.arange(len(y)), np.diff(splits))
            for k in range(1 + RANK):
                gradient[:, k] += np.bincount(bucket, pull[row, k] * value, len(gradient))
            gradient[:, 1:] -= model.parts[:, 1:] * np.bincount(
                bucket, error[row] * value ** 2, len(gradient))[:, None]
            first = 0.9 * first + 0.1 * gradient
            second = 0.99 * second + 0.01 * gradient ** 2
            model.parts -= rate * (first / (1 - 0.9 ** steps)
                                   / (np.sqrt(second / (1 - 0.99 ** steps)) + 1e-6))
            model.bias -= 0.5 * error.sum()
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> FactorisationMachine:
    """Trains on up to `rows` labelled documents of each class, the first by id hash.

    Takes docs (doc_id, text) and labels (doc_id, quality 0/1). Null labels and texts are left
    out, as are texts over TRAIN_CHARS characters, so that the sample fits in memory.
    """
    ids = None
    for value in (0, 1):
        part = (labels.where(F.col("quality") == value).select("doc_id", "quality")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
        ids = part if ids is None else ids.union(part)
    marked = ids.select("doc_id", F.col("quality").alias("_quality"))
    sample = (docs.select("doc_id", "text").where(F.length("text") <= TRAIN_CHARS)
              .join(F.broadcast(marked), "doc_id").select("doc_id", "text", "_quality").collect())
    sample.sort(key=lambda row: hash((row.doc_id, 1)))
    return fit([r[1] for r in sample], [int(r[2]) for r in sample])


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, quality_score 0 to 1) of each whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(b) for b in blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]))],
                ["doc_id", "quality_score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, quality_score double")
