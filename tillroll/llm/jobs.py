"""The corpus operators applied to the tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (contamination, filter_audit, licences, mixing, neighbours, passages, quality,
                          rules, runs, secrets, simhash, toxicity, url_rules)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out labels."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(4, 2)
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, and when."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return (mix.select("doc_id", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every possible credential in the documents, with its score and verdict."""
    return secrets.scan_secrets(_table(spark, folder, "documents"), path="source")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents hold, with their place and edit distance."""
    return contamination.find_leaks(_table(spark, folder, "documents"),
                                    _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


#: (host, path, verdict) of the crawl's URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out labels."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(5, 0)
    model = quality.train(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with their places."""
    return licences.find_licences(_table(spark, folder, "documents"))


#: Passages of fifty words count as copied text, even where an edit near an edge cuts some off.
PASSAGE_WORDS = 40


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat across documents, and which occurrences to remove."""
    return passages.repeated_passages(_table(spark, folder, "documents"), min_words=PASSAGE_WORDS)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each document filter removes at each step of every order, by source."""
    labels = _table(spark, folder, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(_table(spark, folder, "documents"), labels)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules on every document; good ones by label are trusted."""
    docs = _table(spark, folder, "documents")
    trusted = (_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
               .withColumn("trusted", F.lit(True)))
    # Labels grow with the corpus, so they are shuffled at every size rather than broadcast.
    model = rules.train(docs.select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left"))
    return rules.judge_quality(docs, model)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each document, its longest one, and digests to compare results by."""
    found = runs.collapse_runs(docs)
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"], r["length"], r["period"])), "\n")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    found = found.withColumns({"longest": longest, "listed": F.when(
        F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")})
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
