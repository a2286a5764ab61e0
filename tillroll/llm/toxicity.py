"""Toxic documents, found by a support vector machine on a gapped-subsequence string kernel.

The kernel compares words by the three-letter subsequences they share, where one skipped letter
only lowers a subsequence's weight. So `idixot`, `i.d.i.o.t` and unseen endings of an abusive stem
stay close to the insult. A few landmark strings, taken from labelled texts, stand for the whole
kernel matrix (Nyström), which makes the machine linear and scoring one pass over the words.
It is trained on sentences; a document's score follows from its two most toxic ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that train the model at most, and characters of each.
TRAIN_TOXIC = 1_500
TRAIN_CLEAN = 3_000
TRAIN_CHARS = 20_000
LANDMARKS = 32
GAP_WEIGHT = 0.5
POWER = 3          # of the kernel: sets close matches apart from chance ones
MIN_SHARE = 0.03   # of toxic documents that a landmark's words must occur in
NEAR = 0.1         # kernel values below this count as zero
THRESHOLD = 0.3
_KNOWN_WORDS = 400_000
_PIECE_CHARS = 200_000
_SENTENCE = re.compile(r"[.!?]+(?=\s|$)|\n+")
_SPELLED = re.compile(r"(?<!\S)\w(?:[ .\-_*]\w){3,}(?!\S)")
_PUNCTUATION = b".,;:!?*#$%&|\"'()[]{}<>-_/\\+=~^`"
#: Five bits a letter: a-z, word start and end, two classes of accented letters, all others.
_LETTERS = np.full(256, 31, dtype=np.int64)
_LETTERS[128:] = 29 + np.arange(128) % 2
_LETTERS[97:123] = np.arange(26) + 1
_LETTERS[[60, 62]] = 27, 28


def _subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence code, weight) of all three-letter subsequences that span up to four."""
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    data = _LETTERS[np.frombuffer(b"".join(words), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), size)
    room = np.repeat(np.cumsum(size), size) - np.arange(len(owner))
    out = []
    for b, c, weight in ((1, 2, 1.0), (1, 3, GAP_WEIGHT), (2, 3, GAP_WEIGHT)):
        i = np.flatnonzero(room > c)
        code = (data[i] << 10) | (data[i + b] << 5) | data[i + c]
        out.append((owner[i], code, np.full(len(i), weight, dtype=np.float32)))
    return tuple(np.concatenate(x) for x in zip(*out))


@dataclass
class StringKernelSVM:
    landmarks: list[bytes]
    weights: np.ndarray = None                      # of the kernel to each landmark
    bias: float = 0.0
    calibration: np.ndarray = None
    _harmless: set = field(default_factory=set)     # words far from every landmark
    _scores: dict = field(default_factory=dict)     # of the other words met so far

    def __post_init__(self) -> None:
        self._table = np.zeros((1 << 15, len(self.landmarks)), dtype=np.float32)
        owner, code, weight = _subsequences(self.landmarks)
        np.add.at(self._table, (code, owner), weight)
        self._table /= np.maximum(np.linalg.norm(self._table, axis=0), 1e-9)
        self._known = self._table.any(axis=1)

    def __reduce__(self):
        return StringKernelSVM, (self.landmarks, self.weights, self.bias, self.calibration)

    def kernel(self, words: list[bytes]) -> np.ndarray:
        """Normalised kernel between each word and each landmark, raised to POWER."""
        out = np.zeros((len(words), len(self.landmarks)), dtype=np.float32)
        owner, code, weight = _subsequences(words)
        # Length of each word's own vector; repeats within a word are rare enough to ignore.
        norm = np.sqrt(np.bincount(owner, weight ** 2, minlength=len(words)))
        hit = np.flatnonzero(self._known[code])
        hit = hit[np.argsort(owner[hit], kind="stable")]
        owner, code, weight = owner[hit], code[hit], weight[hit]
        if len(owner):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sums = np.add.reduceat(self._table[code] * weight[:, None], first)
            at = owner[first]
            out[at] = np.minimum(sums / norm[at, None], 1) ** POWER
        return np.where(out < NEAR, 0, out)

    def near_words(self, words: set[bytes]) -> dict[bytes, float]:
        """Scores of those words that come near a landmark; all others add nothing."""
        new = [w for w in words - self._harmless if w not in self._scores]
        if len(self._harmless) + len(self._scores) > _KNOWN_WORDS:
            self._harmless.clear()
            self._scores.clear()
            new = list(words)
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            kernel = self.kernel([b"<" + w + b">" for w in part])
            near = kernel.any(axis=1).tolist()
            scores = (kernel @ self.weights).tolist()
            self._scores.update((w, s) for w, s, n in zip(part, scores, near) if n)
            self._harmless.update(w for w, n in zip(part, near) if not n)
        return {w: self._scores[w] for w in words - self._harmless}

    def top_sentences(self, text: str | None) -> tuple[float, float]:
        """Scores of the two most toxic sentences; the bias alone where there are fewer."""
        top = [0.0, 0.0]
        for piece in _pieces(text):
            near = self.near_words(piece_words(piece))
            if near:
                sums = [sum(near[w] for w in s & near.keys()) for s in sentence_words(piece)]
                top = sorted(top + sums)[-2:]
        return top[1] + self.bias, top[0] + self.bias

    def score(self, text: str | None) -> float:
        first, second = self.top_sentences(text)
        return float(_sigmoid(self.calibration @ [1.0, first, second]))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pieces(text: str | None) -> Iterator[str]:
    """A text in lower case, in pieces of bounded length that end at white space if possible.

    Letters spelled out one by one, as in `i d i o t`, are joined to one word.
    """
    text, at = text or "", 0
    while at < len(text):
        end = at + _PIECE_CHARS
        if end < len(text):
            gap = re.compile(r"\s").search(text, end, end + _PIECE_CHARS)
            end = gap.start() if gap else end
        yield _SPELLED.sub(lambda m: re.sub(r"\W|_", "", m.group()), text[at:end].lower())
        at = end


def piece_words(text: str) -> set[bytes]:
    """Distinct words without their punctuation."""
    return set(text.encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION).split())


def sentence_words(text: str) -> list[set[bytes]]:
    return [piece_words(s) for s in _SENTENCE.split(text)]


def _find_landmarks(toxic: list[set[bytes]], clean: list[set[bytes]], count: int) -> list[bytes]:
    """Word pieces that toxic texts hold far more often than chance, each for other words.

    The piece with the most surprising class split comes first; words that hold it are then set
    aside, so the next piece stands for another insult or stem.
    """
    in_toxic, in_clean = (Counter(w for words in side for w in words) for side in (toxic, clean))
    share = len(toxic) / (len(toxic) + len(clean))
    pieces = lambda w: {w[i:i + n] for w in (b"<" + w[:62] + b">",) for n in (4, 5, 6, 7, 8)
                        for i in range(len(w) - n + 1)}
    holders: dict[bytes, list[bytes]] = {}
    for w, n in in_toxic.items():
        if n / (n + in_clean.get(w, 0)) > 2 * share / (1 + share):
            for piece in pieces(w):
                holders.setdefault(piece, []).append(w)
    for_toxic = {p: sum(in_toxic[w] for w in ws) for p, ws in holders.items()}
    for_toxic = {p: n for p, n in for_toxic.items() if n >= max(3, MIN_SHARE * len(toxic))}
    for_clean: Counter = Counter()
    for w, n in in_clean.items():
        for piece in pieces(w) & for_toxic.keys():
            for_clean[piece] += n

    def surprise(piece: bytes) -> float:
        """Log-likelihood ratio of the piece's class split against chance."""
        a, b = for_toxic[piece], for_clean[piece]
        p = a / (a + b) if a else 0.0
        if p <= share:
            return 0.0
        return a * np.log(p / share) + (b * np.log((1 - p) / (1 - share)) if b else 0.0)

    chosen: list[bytes] = []
    gone: set[bytes] = set()
    # Chance alone gives some piece among so many a ratio of about the log of their number, and
    # near copies of a document raise it. Ratios only fall as words are set aside.
    least = np.log(len(for_toxic) + 1) + 5
    scores = {p: s for p in for_toxic if (s := surprise(p)) >= least}
    while scores and len(chosen) < count:
        best = max(scores, key=lambda p: (round(scores[p], 6), len(p), p))
        if scores[best] < least:
            break
        chosen.append(best)
        for w in holders[best]:
            if w not in gone:
                gone.add(w)
                for piece in pieces(w) & scores.keys():
                    for_toxic[piece] -= in_toxic[w]
                    scores[piece] = surprise(piece)
    return chosen or [b"<none>"]


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.where(y > 0, cost * len(y) / max(1, (y > 0).sum()), cost) / 2
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        inside = y * (x @ w) < 1
        a = x[inside] * weight[inside, None]
        new = np.linalg.solve(ridge + a.T @ x[inside], a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.hstack([np.ones((len(x), 1)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = _sigmoid(x @ w)
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge,
                                x.T @ (y - p) - ridge @ w)
    return w


def fit(texts: list[str], labels: list[int], landmarks: int = LANDMARKS) -> StringKernelSVM:
    """Trains on labelled texts held in memory. With one class only, every score is its share."""
    labels = np.array(labels, dtype=float)
    same: dict[bytes, bytes] = {}                   # one object for all places of a word
    bags = [{same.setdefault(w, w) for piece in _pieces(t) for w in piece_words(piece)}
            for t in texts]
    toxic = [b for b, y in zip(bags, labels) if y]
    clean = [b for b, y in zip(bags, labels) if not y]
    if not toxic or not clean:
        share = np.clip(labels.mean() if len(labels) else 0.0, 1e-6, 1 - 1e-6)
        return StringKernelSVM([b"<none>"], np.zeros(1, dtype=np.float32), 0.0,
                               np.array([np.log(share / (1 - share)), 0.0, 0.0]))
    model = StringKernelSVM(_find_landmarks(toxic, clean, landmarks))
    # A label speaks for the whole document, so of a toxic one only the sentences that come
    # near a landmark are taken as toxic, and the rest say nothing.
    vocabulary = sorted(set().union(*bags))
    near: dict[bytes, np.ndarray] = {}
    for i in range(0, len(vocabulary), 20_000):
        part = vocabulary[i:i + 20_000]
        kernel = model.kernel([b"<" + w + b">" for w in part])
        near.update((part[j], kernel[j]) for j in np.flatnonzero(kernel.any(axis=1)))
    rows, owner = [np.zeros(len(model.landmarks))], [int(np.argmin(labels))]
    for d in (d for d, bag in enumerate(bags) if bag & near.keys()):
        for sentence in (s for piece in _pieces(texts[d]) for s in sentence_words(piece)):
            close = sentence & near.keys()
            if close:
                rows.append(np.sum([near[w] for w in close], axis=0))
                owner.append(d)
    x, y = np.array(rows, dtype=np.float64), np.where(labels[owner] > 0, 1.0, -1.0)
    # Nyström: features K(x, L) K(L, L)^-1/2.
    values, vectors = np.linalg.eigh(model.kernel(model.landmarks).astype(np.float64))
    root = (vectors / np.sqrt(np.maximum(values, 1e-2))) @ vectors.T
    w = _fit_svm(x @ root, y)
    model.weights, model.bias = (root @ w[:-1]).astype(np.float32), float(w[-1])
    tops = np.array([model.top_sentences(t) for t in texts])
    model.calibration = _fit_logistic(tops, labels)
    return model


def train(docs: DataFrame, labels: DataFrame, toxic_rows: int = TRAIN_TOXIC,
          clean_rows: int = TRAIN_CLEAN) -> StringKernelSVM:
    """Trains on a bounded sample of labelled documents: the first of each class by id hash.

    Takes docs (doc_id, text) and labels (doc_id, toxic 0/1). Null labels and texts are left out,
    as are texts over TRAIN_CHARS characters, so that the sample fits in the driver's memory.
    """
    ids = None
    for value, count in ((1, toxic_rows), (0, clean_rows)):
        part = (labels.where(F.col("toxic") == value).select("doc_id", "toxic")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(count))
        ids = part if ids is None else ids.union(part)
    # At most toxic_rows + clean_rows ids, so they are broadcast and no text is shuffled.
    marked = ids.select("doc_id", F.col("toxic").alias("_toxic"))
    sample = (docs.select("doc_id", "text").where(F.length("text") <= TRAIN_CHARS)
              .join(F.broadcast(marked), "doc_id").select("text", "_toxic", "doc_id").collect())
    sample.sort(key=lambda row: row.doc_id)
    return fit([r[0] for r in sample], [int(r[1]) for r in sample])


def score_toxicity(docs: DataFrame, model: StringKernelSVM) -> DataFrame:
    """Adds toxic_score (0 to 1) for each document's whole text; only the text is read.

    Null and empty texts get the score of a text without any toxic sentence. Other columns stay.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn("toxic_score", score("text"))
