"""Audits how document filters interact: what each removes, repeats or alone catches, in any order.

Every document is reduced to the set of filters it fails, and documents are counted per set. From
those counts follows what each coalition (subset) of filters removes together. A step's removals are
the difference of two coalitions. A filter's fair share over all orders, its Shapley value, is the
exact solution of a least-squares fit to the coalitions, weighted by the Shapley kernel and
constrained to add up to what all filters remove.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cache
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A: short texts. B: repetitive words. C: many capitals. D: unusual symbols. E: copies.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = "[#$%&*|]"

_COALITIONS = 1 << len(FILTERS)
_LAST_ID = (1 << 63) - 1


def _solve(rows: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solves a square linear system in rationals for several right-hand sides at once."""
    table = [row + values for row, values in zip(rows, right)]
    for i in range(len(table)):
        pivot = next(r for r in range(i, len(table)) if table[r][i])
        table[i], table[pivot] = table[pivot], table[i]
        table[i] = [x / table[i][i] for x in table[i]]
        for r in range(len(table)):
            if r != i and table[r][i]:
                table[r] = [x - table[r][i] * y for x, y in zip(table[r], table[i])]
    return [row[len(rows):] for row in table]


@cache
def shapley_weights(players: int) -> list[list[int]]:
    """For each player, the whole number that each coalition's value counts with.

    The weighted sum is the player's Shapley value times the number of orders. The values minimise
    the squared error of an additive model over all coalitions but the empty and the full one, each
    weighted by the Shapley kernel, under the constraint that they add up to the full one. The
    normal equations are linear in the coalitions' values, so they are solved once, for a value of
    one in each coalition.
    """
    full = (1 << players) - 1
    kernel = {s: Fraction(players - 1, comb(players, n) * n * (players - n))
              for s in range(1, full) for n in [s.bit_count()]}

    def both(i: int, j: int) -> Fraction:
        return sum(w for s, w in kernel.items() if s >> i & s >> j & 1)

    # The last row and column are the constraint and its multiplier.
    rows = [[both(i, j) for j in range(players)] + [Fraction(1)] for i in range(players)]
    rows.append([Fraction(1)] * players + [Fraction(0)])
    right = [[kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(full + 1)]
             for i in range(players)]
    right.append([Fraction(int(s == full)) for s in range(full + 1)])
    return [[int(x * factorial(players)) for x in row] for row in _solve(rows, right)[:players]]


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) of each row: the source, and a bit for each of FILTERS that it fails.

    `docs` has doc_id (long), text and source. Null texts and sources count as empty ones, a null id
    as larger than any other.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
        F.sha2(text, 256).alias("digest"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    size, distinct = F.size("words"), F.size(F.array_distinct("words"))
    fails = [size < MIN_WORDS,
             100 * distinct.cast("long") < MIN_DISTINCT_PERCENT * size.cast("long"),
             100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.length("text").cast("long"),
             F.col("text").rlike(SYMBOLS)]
    rows = words.select("doc_id", "part", "digest", _bits(fails).alias("own"))
    # Joined on the digest and the id, so that a large group of copies is spread over all tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn(
        "first", F.lit(True))
    copy = F.when(F.col("first"), 0).otherwise(1 << len(fails))
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("own") + copy).alias("failed"))


def _bits(conditions: list[Column]) -> Column:
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _removed(count: str) -> Column:
    """For each coalition, how many documents fail any of its filters."""
    sets = F.sequence(F.lit(0), F.lit(_COALITIONS - 1))
    per_set = F.transform(sets, lambda s: F.coalesce(F.col(count)[s], F.lit(0)))
    return F.transform(sets, lambda coalition: _total(F.zip_with(
        sets, per_set, lambda s, n: F.when(s.bitwiseAND(coalition) != 0, n).otherwise(0))))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each part (source) of `docs`.

    One row per part, filter_order and step, with document counts: kept after the step, removed in
    it, redundant (failing the filter, but removed earlier), unique_fails (failing this filter
    alone), good_lost and toxic_lost (of those removed) and shapley (the filter's removals, added up
    over all orders). `labels` has the booleans good and toxic by doc_id; documents without a label
    are neither, and of repeated labels any true one holds. `docs` as in `failed_filters`; every row
    counts, repeated ones too, and no rows give no result.
    """
    labels = labels.groupBy("doc_id").agg(F.bool_or("good").alias("good"),
                                          F.bool_or("toxic").alias("toxic"))
    counts = failed_filters(docs).join(labels, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    per_part = counts.groupBy("part").agg(F.sum("n").alias("documents"), *[
        F.map_from_entries(F.collect_list(F.struct("failed", name))).alias(name)
        for name in ("n", "good", "toxic")])
    removed = per_part.select("part", "documents", *[
        _removed(name).alias(name) for name in ("n", "good", "toxic")],
        F.explode(F.sequence(F.lit(0), F.lit(_COALITIONS - 2))).alias("before"))
    steps = docs.sparkSession.createDataFrame(
        _steps(), "filter_order string, step int, bit int, before int, weights array<long>")
    after, every = F.col("before") + F.col("bit"), _COALITIONS - 1

    def gained(name: str) -> Column:
        return F.col(name)[after] - F.col(name)[F.col("before")]

    share = _total(F.zip_with("weights", "n", lambda weight, n: weight * n))
    return removed.join(F.broadcast(steps), "before").select(
        "part", "filter_order", "step", (F.col("documents") - F.col("n")[after]).alias("kept"),
        gained("n").alias("removed"), (F.col("n")[F.col("bit")] - gained("n")).alias("redundant"),
        (F.col("n")[every] - F.col("n")[every - F.col("bit")]).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        share.alias("shapley"))


def _steps() -> list[tuple]:
    """Every step of every order: its filter's bit, the coalition before it, the filter's weights."""
    weights = shapley_weights(len(FILTERS))
    steps = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            steps.append((name, step, 1 << i, before, weights[i]))
            before += 1 << i
    return steps
