"""Stored intermediate tables reused while their inputs are unchanged.

De-duplicating the whole log is the most expensive step of every report, so
the clean lines (and the customer scores built on them) are stored once, as a
committed table version carrying a manifest of the input files it was built
from (path, length, modification time). A later job reuses the current
version only when its manifest still matches the input listing; otherwise it
writes a new version. The manifest is part of the version's commit, so a
failed build is never taken for a finished one.
"""

from __future__ import annotations

import functools
import hashlib
import json
import pathlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.settings import dataset_dir
from tillroll.sources.tables import TableStore


def input_signature(spark: SparkSession, paths: list[str]) -> list[str]:
    """Count, total length, latest modification and a hash of every input file.

    Spark lists the files in parallel (file contents are never read) and
    reduces the listing to one row, so the check stays cheap for inputs of
    many thousands of files. The hash is a sum over files, so it does not
    depend on listing order, and it changes when any file is added, removed,
    resized or rewritten.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "length", "modificationTime"))
    row = files.agg(
        F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")),
    ).first()
    return [None if v is None else str(v) for v in row]


@functools.cache
def code_fingerprint() -> str:
    """Hash of the library's source files: a code change invalidates stored tables."""
    digest = hashlib.sha1()
    package = pathlib.Path(__file__).resolve().parent.parent
    for path in sorted(package.rglob("*.py")):
        digest.update(path.relative_to(package).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()


def signature_of(spark: SparkSession, inputs: list[str]) -> str:
    """Changes whenever an input file or the library's code does."""
    return json.dumps({"code": code_fingerprint(), "inputs": input_signature(spark, inputs)})


def build_table(spark: SparkSession, data_dir: str, name: str, inputs: list[str],
                build: Callable[[], DataFrame]) -> DataFrame:
    """Writes ``build()`` as a new version carrying the input manifest; returns a scan of it."""
    signature = signature_of(spark, inputs)
    return TableStore(spark, dataset_dir(spark, data_dir)).write(name, build(), signature=signature)


def current_table(spark: SparkSession, data_dir: str, name: str, inputs: list[str],
                  build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table when its manifest matches ``inputs``, else a newly built version."""
    store = TableStore(spark, dataset_dir(spark, data_dir))
    signature = signature_of(spark, inputs)
    found = store.current(name)
    if found is not None and found[1] == signature:
        table = store.read(name)
        if table is not None:
            return table
    return store.write(name, build(), signature=signature)
