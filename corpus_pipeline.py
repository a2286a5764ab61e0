"""Prepares a document corpus for training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and
read again as the next stage's docs. All but the last keep the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import contamination, mixing, secrets, simhash, toxicity
from tillroll.settings import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.where(scored.toxic_score < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.drop_contaminated(docs, benchmark).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks credentials in the texts."""
    return secrets.redact_secrets(docs, path="source")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lays the documents out in training order, each source at its target weight."""
    return mixing.training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the folder's documents table; returns the training order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
