"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared by meeting in the middle. If two of them differ in d bits, some value
lies within d / 2 bits of both, so each fingerprint emits every value in its ball of half the
radius and equal values meet in one shuffle. A plain ball for d = 4 has 2,081 values. To emit
fewer, the 64 bits are first cut into three blocks: one block holds at least a third of the
differing bits, so with that block masked out only the rest must be met halfway, which takes 131
values for d = 4. Colliding pairs are then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import re
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.buckets import pairs_within, whole_buckets
from tillroll.llm.components import connected_components

SEED = 42
BLOCKS = ((0, 21), (21, 42), (42, 64))
#: Buckets with more fingerprints are linked through full balls instead of pair by pair.
BUCKET_LIMIT = 200
PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def _pieces(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Words of a text in pieces that overlap by size - 1 words, so no shingle is lost."""
    at, words = 0, []
    while at < len(text):
        gap = _SPACE.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words = words[max(0, len(words) - size + 1):] + text[at:end].split()
        yield words
        at = end


def fingerprint(text: str | None, size: int = 4) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    Words are separated by ASCII white space, with A-Z lower-cased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, repeats included. A text with fewer words than
    `size` is one shingle; an empty or null text gives 0.
    """
    ones, total, words = np.zeros(64, dtype=np.int64), 0, []
    for words in _pieces((text or "").encode("utf-8", "surrogatepass").lower(), size):
        if len(words) < size:
            continue
        joined = b" ".join(words)
        at = list(accumulate((len(w) + 1 for w in words), initial=0))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED)
                           for a, b in zip(at, at[size:])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """(doc_id, simhash) of every document; simhash holds the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, size) for t in texts], dtype=np.uint64)
                         .view(np.int64))

    return docs.select("doc_id", simhash("text").alias("simhash"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ball(bits: list[int], radius: int) -> list[int]:
    """All masks with up to `radius` of the given bits set."""
    return [_signed(sum(1 << b for b in chosen))
            for r in range(radius + 1) for chosen in combinations(bits, r)]


def _longs(values: list[int]):
    return F.explode(F.array(*map(F.lit, values)))


def _masked_balls(values: DataFrame, distance: int) -> DataFrame:
    """(meet, simhash): the half-radius ball of each fingerprint, once per masked block."""
    radius = -(-(distance - -(-distance // len(BLOCKS))) // 2)
    out = None
    for tag, (low, high) in enumerate(BLOCKS):
        block = ((1 << high) - 1) ^ ((1 << low) - 1)
        flips = _ball([b for b in range(64) if not low <= b < high], radius)
        # The masked block's own bits say which block it is.
        base = (F.col("simhash").bitwiseAND(F.lit(_signed(~block & ((1 << 64) - 1))))
                .bitwiseOR(F.lit(_signed(tag << low))))
        part = (values.select("simhash", base.alias("base"), _longs(flips).alias("flip"))
                .select(F.col("base").bitwiseXOR(F.col("flip")).alias("meet"), "simhash"))
        out = part if out is None else out.union(part)
    return out


def _links(meets: DataFrame, distance: int, limit: int) -> DataFrame:
    """Verified links (a, b) within each bucket; (a, null) for members of overfull buckets."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for small, large in whole_buckets(batches, "meet", limit):
            value, found = small["simhash"], [np.zeros((0, 2), dtype=np.int64)]
            for left, right in pairs_within(small["meet"]):
                near = np.bitwise_count((value[left] ^ value[right]).view(np.uint64)) <= distance
                found.append(np.stack([value[left[near]], value[right[near]]], axis=1))
            pairs = np.unique(np.concatenate(found), axis=0)
            crowd = np.unique(large["simhash"])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([pairs[:, 0], crowd])),
                pa.array(np.concatenate([pairs[:, 1], crowd]),
                         mask=np.arange(len(pairs) + len(crowd)) >= len(pairs))], ["a", "b"])

    return (meets.repartition("meet").sortWithinPartitions("meet", "simhash")
            .mapInArrow(scan, "a long, b long"))


def _full_ball_links(crowd: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints of overfull buckets, without comparing pairs.

    Members of one full half-radius ball are all within `distance` of each other, so linking
    each to the next one is enough.
    """
    balls = crowd.select("simhash", _longs(_ball(list(range(64)), distance // 2)).alias("flip"))
    meets = balls.select(F.col("simhash").bitwiseXOR(F.col("flip")).alias("meet"), "simhash")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_meet = last_value = None
        for batch in batches:
            if not batch.num_rows:
                continue
            meet, value = (batch.column(i).to_numpy() for i in (0, 1))
            same = meet[1:] == meet[:-1]
            pairs = np.stack([value[:-1][same], value[1:][same]], axis=1)
            if last_meet == meet[0]:
                pairs = np.concatenate([[[last_value, value[0]]], pairs])
            last_meet, last_value = meet[-1], value[-1]
            pairs = np.unique(pairs, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             ["a", "b"])

    return (meets.repartition("meet").sortWithinPartitions("meet", "simhash")
            .mapInArrow(chain, "a long, b long"))


def simhash_groups(docs: DataFrame, size: int = 4, distance: int = 4,
                   bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of `distance` bits or fewer.

    Takes doc_id (long, unique) and text; other columns are ignored. `size` is the words in a
    shingle, `distance` an even number of bits. Returns one row per document: doc_id, simhash
    (signed long), component_id (the smallest doc_id it can reach, itself included). Null, empty
    and blank texts share fingerprint 0 and so one group. Repeated texts cost one fingerprint.
    An empty table gives no rows.
    """
    if distance < 2 or distance % 2:
        raise ValueError("distance must be an even number of bits, at least 2")
    prints = fingerprints(docs, size).checkpoint()
    values = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = _links(_masked_balls(values, distance), distance, bucket_limit).distinct().checkpoint()
    links = found.where("b is not null")
    crowd = found.where("b is null").select(F.col("a").alias("simhash"))
    if not crowd.isEmpty():
        links = links.union(_full_ball_links(crowd, distance)).distinct()
    groups = connected_components(links).withColumnsRenamed({"node": "simhash"})
    # From fingerprints to the smallest document of each component.
    joined = values.join(groups, "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    roots = joined.join(smallest, "component").select("simhash", "component_id").checkpoint()
    return prints.join(roots, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group, with all its columns."""
    kept = simhash_groups(docs, size, distance).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
