"""Judges text quality by counts of its words and lines and by the likelihood of its n-grams.

Two multinomial models over hashed n-grams are compared: one of trusted documents, one of the whole
corpus. A document's score is the mean log-likelihood ratio of its n-grams, so it doesn't depend on
length, and the same fixed threshold decides on every document. All steps are Spark SQL functions,
so rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.settings import ensure_checkpoint_dir

#: Hashed n-grams share this many counters. The model, a row for each counter, is broadcast.
BUCKETS = 1 << 16
#: Weight of the corpus model within the trusted one, in n-grams, so that rare ones say little.
PRIOR = 50_000
#: Documents with a lower score are dropped.
THRESHOLD = -0.4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = "#*$%&|<>"
WINDOW = 3
#: Scores are added up as whole numbers of this part of a nat, so that order doesn't matter.
UNIT = 1e-6

_SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
#: A run of letters and digits, or a run of other marks.
_TOKEN = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\x20\x09-\x0D]+"


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_counts(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text.

    Three-word windows are compared by a 64-bit hash. Null counts as an empty text, which has none
    of anything.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Each step is a column of its own, used more than once by the next, so it is worked out once.
    found = docs.withColumns({"_words": F.array_remove(F.split(text, _SPACE_RUN), ""),
                              "_lines": lines})
    size = F.size("_words")
    found = found.withColumn("_windows", F.when(size >= WINDOW, F.transform(
        F.sequence(F.lit(0), size - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + step) for step in range(WINDOW)])))
        .otherwise(F.array()))
    # Sorted by hash where any repeats, so that equal windows stand next to each other.
    found = found.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter("_sorted", lambda x, i: (x["h"] == F.get("_sorted", i - 1)["h"])
                        | (x["h"] == F.get("_sorted", i + 1)["h"]))
    found = found.withColumn("_starts", F.sort_array(repeated["i"]))
    # A repeated window adds its words up to the start of the next one.
    gaps = F.zip_with("_starts", F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1))),
                      lambda start, following: F.least(F.lit(WINDOW), following - start))
    repeated_words = F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)
    return found.select(
        *docs.columns,
        size.cast("long").alias("n_words"),
        _length_without(text, _SPACES).cast("long").alias("word_chars"),
        (F.length(text) - _length_without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated_words, F.lit(0)).cast("long").alias("n_repeat_words"))


def _ngrams(docs: DataFrame, *keys: str) -> DataFrame:
    """(keys, bucket): a row for every token and every two successive tokens of each text."""
    tokens = docs.select(*keys, F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN), F.lit(0))
                         .alias("tokens"))
    following = F.slice("tokens", 2, F.greatest(F.size("tokens"), F.lit(1)))
    rows = tokens.select(*keys, F.inline(F.arrays_zip("tokens", following.alias("following"))))
    pair = F.when(F.col("following").isNotNull(), F.xxhash64("tokens", "following"))
    return rows.select(*keys, F.explode(F.array(*[
        F.pmod(h, F.lit(BUCKETS)).cast("int") for h in (F.xxhash64("tokens"), pair)])).alias("bucket")
    ).where("bucket IS NOT NULL")


def train(docs: DataFrame) -> DataFrame:
    """(bucket, weight) from the texts of all `docs` and their boolean column `trusted`.

    A weight is the log of how much likelier an n-gram is in trusted documents than in the corpus.
    The trusted model holds PRIOR n-grams' worth of the corpus model. So without trusted documents
    every weight is 0, and an n-gram that the corpus lacks has no weight.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = (_ngrams(docs, "trusted").groupBy("bucket")
              .agg(F.count("*").alias("all"), F.count_if("trusted").alias("good")).checkpoint())
    total = counts.agg(F.sum("all"), F.sum("good")).first()
    share = F.col("all") / F.lit(float(total[0] or 1))
    good = (F.col("good") + PRIOR * share) / F.lit(float(PRIOR + (total[1] or 0)))
    return counts.select("bucket", F.log(good / share).alias("weight"))


def judge_quality(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Counts, score and verdict of every document, by `train`'s model.

    Returns one row per row of `docs`: doc_id, the columns of `text_counts`, base_failed, score and
    kept. base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED_PERCENT of them in
    repeated windows. Such documents aren't kept, nor are those that score below THRESHOLD. Texts
    without known n-grams score 0. Rows with equal id and text get equal results; null ids are
    allowed, and other columns of `docs` are left out.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    units = F.round(F.col("weight") / UNIT).cast("long")
    scores = (_ngrams(keyed, "doc_id", "text_hash")
              .join(F.broadcast(model.select("bucket", units.alias("units"))), "bucket")
              .groupBy("doc_id", "text_hash")
              .agg((F.sum("units") / F.count("*") * UNIT).alias("found"))
              .withColumnsRenamed({"doc_id": "scored_id", "text_hash": "scored_hash"}))
    score = F.coalesce("found", F.lit(0.0))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (text_counts(keyed).drop("text")
            .join(scores, F.col("doc_id").eqNullSafe(F.col("scored_id"))
                  & (F.col("text_hash") == F.col("scored_hash")), "left")
            .drop("text_hash", "scored_id", "scored_hash")
            .withColumns({"base_failed": failed, "score": score,
                          "kept": ~failed & (score >= THRESHOLD)})
            .drop("found"))
