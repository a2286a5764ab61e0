"""Finds passages that repeat across or within documents, wherever in a text they stand.

Texts are cut into paragraphs of about eleven words at places that the words themselves choose,
so a copied passage is cut alike in every document, whatever surrounds it. Paragraphs meet by the
MinHash of their five-word shingles and are verified by exact Jaccard similarity; what is linked
forms components, and each component keeps its first occurrence. A band holds one MinHash value,
which two paragraphs share as often as they are similar: at 0.8, two bands find 96 % of pairs.

A match is then followed word by word to both sides, across single changed words too, so that the
words between a passage's edge and its first common cut count, and one matching paragraph is
enough to find the passage around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.llm.buckets import whole_buckets
from tillroll.llm.components import connected_components
from tillroll.llm.words import Block, blocks, mix, shingles

SHINGLE = 5
REACH = 5            # a cut is the smallest word hash of so many words to either side
LONGEST = 64         # words in a paragraph
#: Words that a repeated stretch must have; shorter ones are everyday phrases.
MIN_WORDS = 25
BANDS = 2
#: Words to either side of a paragraph that a match can grow by.
AROUND = 24
#: Distinct paragraphs that a bucket compares with each other. Larger buckets gather around common
#: phrases; their paragraphs are joined on their rarest shingles instead.
MEMBERS = 50

_PARAGRAPH = "key long, doc_id long, begin int, words binary"
#: `before` and `after` are the words that some copy shares beyond the paragraph; `old_before` and
#: `old_after` are those that an earlier copy shares.
_REACH = ["before", "after", "old_before", "old_after"]
_MATCH = ("doc_id long, begin int, end int, before int, after int, old_before int, old_after int, "
          "content long, leader long, words binary")


def _cuts(block: Block) -> np.ndarray:
    """Word positions where paragraphs begin, and the end of the block."""
    own = block.hashes
    padded = np.concatenate([np.zeros(REACH, np.uint64), own, np.zeros(REACH, np.uint64)])
    least = np.ones(len(own), dtype=bool)
    for step in range(1, REACH + 1):
        least &= own < padded[REACH + step:REACH + step + len(own)]
        least &= own < padded[REACH - step:REACH - step + len(own)]
    cuts = np.union1d(np.flatnonzero(least), block.splits)
    gaps = np.diff(cuts)
    more = np.maximum((gaps - 1) // LONGEST, 0)    # runs without a smallest word
    extra = (np.repeat(cuts[:-1], more) + LONGEST
             * (1 + np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)))
    return np.union1d(cuts, extra)


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each paragraph once per band, as its length, two bytes a word and a byte for each word around.

    Only the first band carries the words around: copies always meet there.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for block in blocks(batch.column(1)):
            if not len(block.hashes):
                continue
            cuts = _cuts(block)
            begin, end = cuts[:-1], cuts[1:]
            keep = end - begin >= SHINGLE
            if not keep.any():
                continue
            own = np.concatenate([shingles(block.hashes, SHINGLE),
                                  np.zeros(SHINGLE - 1, np.uint64)])[:len(block.hashes)]
            # Shingles that run over a paragraph's end don't count.
            over = np.arange(len(own)) + SHINGLE > np.repeat(end, end - begin)
            row = np.searchsorted(block.splits, begin[keep], "right") - 1
            small = block.hashes.astype(np.uint16).tobytes()
            words = [bytes([e - b]) + small[2 * b:2 * e]
                     for b, e in zip(begin[keep].tolist(), end[keep].tolist())]
            # Zeros between the texts end every match there.
            near = np.zeros(len(own) + AROUND * (block.rows + 1), np.uint8)
            near[np.arange(len(own)) + AROUND * (block.row_of_word() + 1)] = (
                block.hashes >> np.uint64(32)) % np.uint64(255) + np.uint64(1)
            ahead, back = near.tobytes(), near[::-1].tobytes()
            shift = AROUND * (row + 1)
            wide = [w + ahead[e:e + AROUND] + back[b:b + AROUND] for w, b, e in
                    zip(words, (len(near) - begin[keep] - shift).tolist(),
                        (end[keep] + shift).tolist())]
            places = [pa.array(ids[block.first_row + row]),
                      pa.array(begin[keep] - block.splits[row], pa.int32())]
            for band in range(BANDS):
                key = np.minimum.reduceat(np.where(over, ~np.uint64(0), mix(own, band)), begin)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[keep].view(np.int64)), *places,
                     pa.array(words if band else wide, pa.binary())],
                    ["key", "doc_id", "begin", "words"])


def _shingles_of(words: bytes) -> np.ndarray:
    return shingles(np.frombuffer(words, np.uint16, words[0], 1).astype(np.uint64), SHINGLE)


def _shared(one: bytes, other: bytes) -> int:
    """Words that two surroundings share from their start on, single changed words included."""
    if one == other:
        return len(one.partition(b"\0")[0])
    at, size = 0, min(len(one), len(other))
    while at < size and one[at] and other[at]:
        if one[at] == other[at]:
            at += 1
        elif at + 3 < size and one[at + 1:at + 4] == other[at + 1:at + 4] and all(one[at + 1:at + 4]):
            at += 4
        else:
            break
    return at


class _Paragraph:
    """A paragraph in a bucket, and how far its matches reach to either side."""

    def __init__(self, doc_id: int, begin: int, words: bytes):
        self.doc_id, self.begin, self.words = doc_id, begin, words
        self.size = 1 + 2 * words[0]
        self.text = words[:self.size]
        self.before = self.after = self.old_before = self.old_after = 0
        self.content = self.leader = None
        self.member = False
        self.shingles: set[int] = set()

    def is_before(self, other: _Paragraph) -> bool:
        return (self.doc_id, self.begin) < (other.doc_id, other.begin)

    def name(self) -> None:
        self.content = int.from_bytes(blake2b(self.text, digest_size=8).digest(), "big", signed=True)

    def match(self, other: _Paragraph) -> None:
        middle, theirs = self.size + AROUND, other.size + AROUND
        after = _shared(self.words[self.size:middle], other.words[other.size:theirs])
        before = _shared(self.words[middle:], other.words[theirs:])
        for one in (self, other):
            one.before, one.after = max(one.before, before), max(one.after, after)
            one.leader = one.content
        later = other if self.is_before(other) else self
        later.old_before = max(later.old_before, before)
        later.old_after = max(later.old_after, after)

    def row(self, leader: int | None, words: bytes | None = None) -> tuple:
        return (self.doc_id, self.begin, self.begin + self.words[0], self.before, self.after,
                self.old_before, self.old_after, self.content, leader, words)


class _Bucket:
    """Links the paragraphs of one key, which come sorted, so that copies follow each other.

    Distinct paragraphs are kept in groups of linked ones; one link to each group is enough.
    Beyond `members` of them, all are handed on with a null leader, for a join on rare shingles.
    """

    def __init__(self, similarity: float, members: float, out: list[tuple]):
        self.similarity, self.members, self.out = similarity, members, out
        self.groups: list[list[_Paragraph]] = []
        self.count = 0
        # Of the copies that follow each other, the latest one read and the first one by place.
        self.last: _Paragraph | None = None
        self.first: _Paragraph | None = None

    def add(self, new: _Paragraph) -> None:
        last, first = self.last, self.first
        if last is not None and last.text == new.text:
            new.content = last.content
            new.match(last)
            if first is not last:
                new.match(first)
            self.last, self.first = new, new if new.is_before(first) else first
            self._release(last)
            if first is not last:
                self._release(first)
            return
        self._end_copies()
        new.name()
        self.count += 1
        self.last = self.first = new
        new.member = self.count <= self.members
        if not new.member:
            if self.count == self.members + 1:
                self._hand_on([m for group in self.groups for m in group])
            self._hand_on([new])
            return
        new.shingles = set(_shingles_of(new.words).tolist())
        joined, apart = [new], []
        for group in self.groups:
            near = next((m for m in group if self._alike(new.shingles, m.shingles)), None)
            if near is None:
                apart.append(group)
                continue
            new.match(near)
            self.out.append(new.row(near.content))
            joined = group + joined
        self.groups = [*apart, joined]

    def _alike(self, one: set[int], other: set[int]) -> bool:
        both = len(one & other)
        return both >= self.similarity * (len(one) + len(other) - both)

    def _hand_on(self, paragraphs: list[_Paragraph]) -> None:
        self.out.extend(p.row(None, p.words) for p in paragraphs)

    def _release(self, old: _Paragraph | None) -> None:
        """Puts out a paragraph that nothing more will be compared with."""
        kept = old is None or old.member or old is self.last or old is self.first
        if not kept and old.leader is not None:
            self.out.append(old.row(old.leader))

    def _end_copies(self) -> None:
        last, first = self.last, self.first
        self.last = self.first = None
        self._release(last)
        if first is not last:
            self._release(first)

    def close(self) -> None:
        self._end_copies()
        self.out.extend(m.row(m.leader) for group in self.groups for m in group
                        if m.leader is not None)


def _match(similarity: float, members: float):
    """Links the paragraphs of each bucket that are similar enough."""

    def batch(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), *[pa.int32()] * 6, pa.int64(), pa.int64(), pa.binary()]
        names = [field.split()[0] for field in _MATCH.split(", ")]
        columns = list(zip(*out)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        here, bucket = None, _Bucket(similarity, members, out)
        for parts in whole_buckets(batches, "key", 20_000):
            for rows in parts:
                keys = rows["key"]
                again = np.zeros(len(keys), dtype=bool)
                again[1:] = keys[1:] == keys[:-1]
                again[:-1] |= again[1:]
                if len(keys):
                    again[0] |= keys[0] == here
                    again[[0, -1]] |= parts[1] is rows    # a part of a large bucket
                for i in np.flatnonzero(again):
                    if keys[i] != here:
                        bucket.close()
                        here, bucket = keys[i], _Bucket(similarity, members, out)
                    bucket.add(_Paragraph(int(rows["doc_id"][i]), int(rows["begin"][i]),
                                          rows["words"][i]))
            yield batch(out)
            out.clear()
        bucket.close()
        yield batch(out)

    return run


def _by_rare_shingles(crowded: DataFrame, similarity: float) -> DataFrame:
    """Paragraphs keyed by their rarest shingles, so that all pairs that are similar enough meet.

    Of two sets with Jaccard similarity s, each shares one of its first n - ceil(s * n) + 1
    elements with the other, in any common order; the rarest first keep the buckets small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(_shingles_of(w)).view(np.int64) for w in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(own, pa.list_(pa.int64()))], ["content", "shingles"])

    one = crowded.groupBy("content").agg(F.min(F.struct("doc_id", "begin", "words")).alias("row"))
    one = one.select("content", "row.*").checkpoint()
    pairs = (one.select("content", "words").mapInArrow(run, "content long, shingles array<long>")
             .select("content", F.explode("shingles").alias("shingle")))
    often = pairs.groupBy("shingle").count()
    first = F.size("order") - F.ceil(F.size("order") * F.lit(similarity) - 1e-9).cast("int") + 1
    keys = (pairs.join(often, "shingle").groupBy("content")
            .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("order"))
            .select("content", F.explode(F.slice("order", F.lit(1), first)).alias("rare")))
    return keys.join(one, "content").select(F.col("rare.shingle").alias("key"), "doc_id", "begin",
                                            "words")


def _meet(rows: DataFrame, similarity: float, members: float) -> DataFrame:
    return (rows.repartition("key").sortWithinPartitions("key", "words")
            .mapInArrow(_match(similarity, members), _MATCH).checkpoint())


def repeated_passages(docs: DataFrame, similarity: float = 0.8,
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches of text that occur more than once, and which of them to remove.

    Takes doc_id (long, unique) and text; other columns are ignored. Repeated stretches of at least
    `min_words` words are returned, in one row or, where copies stand beside first occurrences, in
    a row for each: doc_id, begin_word, end_word (end excluded; words are split at ASCII white
    space), first_doc_id (an earlier document that holds the passage; the same one for a first
    occurrence) and removed (false for a passage's first occurrence). A-Z count as lower-case.
    Null, empty and short texts have none, nor does an empty table.
    """
    met = _meet(docs.select("doc_id", "text").mapInArrow(_paragraphs, _PARAGRAPH), similarity, MEMBERS)
    found, crowded = met.where("leader is not null"), met.where("leader is null")
    if not crowded.isEmpty():
        rest = _meet(_by_rare_shingles(crowded, similarity), similarity, float("inf"))
        found = found.union(rest.where("leader is not null"))
    links = found.select(F.col("content").alias("a"), F.col("leader").alias("b")).distinct()
    groups = connected_components(links).select(F.col("node").alias("content"), "component")
    members = (found.groupBy("doc_id", "begin", "end", "content")
               .agg(*[F.max(n).alias(n) for n in _REACH]).join(groups, "content"))
    # What a match grew by ends where the next matching paragraph begins. Stretches without a gap
    # are one, which has to be long enough as a whole.
    along = Window.partitionBy("doc_id").orderBy("begin")
    whole = Window.partitionBy("doc_id", "stretch")
    members = (members
               .withColumn("to", F.least(F.col("end") + F.col("after"), F.lead("begin").over(along)))
               .withColumn("from", F.greatest(F.col("begin") - F.col("before"), F.lag("to").over(along)))
               .withColumn("new", F.when(F.lag("to").over(along) == F.col("from"), 0).otherwise(1))
               .withColumn("stretch", F.sum("new").over(along))
               .withColumn("size", F.max("to").over(whole) - F.min("from").over(whole))
               .where(F.col("size") >= min_words).drop("content", "new", "size").checkpoint())
    first = members.groupBy("component").agg(F.min(F.struct("doc_id", "begin")).alias("first"))
    # Each paragraph is judged by itself: a copy can stand beside a first occurrence. One that its
    # surroundings made different in the first document is a copy too if an earlier copy of a
    # neighbour reaches over it.
    again = (F.col("first.doc_id") != F.col("doc_id")) | (F.col("first.begin") != F.col("begin"))
    old_from, old_to = F.col("begin") - F.col("old_before"), F.col("end") + F.col("old_after")
    left = F.max(old_to).over(along.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("end")
    right = F.min(old_from).over(along.rowsBetween(1, Window.unboundedFollowing)) <= F.col("begin")
    covered = F.coalesce(left, F.lit(False)) | F.coalesce(right, F.lit(False))
    marked = members.join(first, "component").withColumn("removed", again | covered)
    # A short phrase from elsewhere inside a first occurrence stays.
    part = Window.partitionBy("doc_id", "part")
    short = F.max("to").over(part) - F.min("from").over(part) < min_words // 2
    marked = (_parts(marked, along).withColumn("short", short)
              .withColumn("removed", F.col("removed") & ~F.col("short")))
    # Of the words around a copy, only those go that an earlier text holds as well. The paragraph with
    # the widest match tells where the passage comes from.
    width = F.struct(old_to - old_from, "first.doc_id")
    source = F.max_by(F.when(again, F.col("first.doc_id")), F.when(again, width))
    return (_parts(marked, along)
            .withColumn("from", F.when(F.col("removed"), F.greatest("from", old_from))
                        .otherwise(F.col("from")))
            .withColumn("to", F.when(F.col("removed"), F.least("to", old_to)).otherwise(F.col("to")))
            .groupBy("doc_id", "part", "removed")
            .agg(F.min("from").alias("begin_word"), F.max("to").alias("end_word"),
                 source.alias("source"))
            .select("doc_id", "begin_word", "end_word",
                    F.when(F.col("removed"), F.coalesce("source", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("first_doc_id"), "removed"))


def _parts(marked: DataFrame, along: WindowSpec) -> DataFrame:
    """Numbers the neighbours in a stretch that have the same decision."""
    same = ((F.lag("stretch").over(along) == F.col("stretch"))
            & (F.lag("removed").over(along) == F.col("removed")))
    return (marked.withColumn("new", F.when(same, 0).otherwise(1))
            .withColumn("part", F.sum("new").over(along)))
