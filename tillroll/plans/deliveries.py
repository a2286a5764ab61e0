"""Brings the exports up to date with delivered lines, all tables together or none.

The exports of the log and the deliveries are built in a folder of their own and validated there.
Only then does one row in the commit log make that folder the current set. A run that fails or is
stopped before leaves the earlier set in place, and a run without new input builds nothing.
"""

from __future__ import annotations

import functools
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.differences import row_changes
from tillroll.plans import refresh, stored
from tillroll.schemas import EXPORT_TABLES
from tillroll.settings import dataset_dir
from tillroll.sources import feed
from tillroll.sources.retail_log import (log_columns, read_country_codes, read_line_arrivals,
                                         read_retail_lines, table_path)
from tillroll.sources.tables import TableStore, new_id

CURRENT = "current exports"
QUARANTINE = "quarantine"


def published_exports(spark: SparkSession, root: str) -> str | None:
    """The folder of the current set of exports under ``root``, or None before the first."""
    found = TableStore(spark, root).current(CURRENT)
    return None if found is None else posixpath.join(root, found[0])


def publish_with_deliveries(spark: SparkSession, data_dir: str, root: str,
                            row_bounds: tuple[int, int] | None = None) -> str:
    """Builds, validates and publishes the exports of the log with all delivered lines.

    Returns the folder of the current set, which also holds the delivered rows that don't parse.
    Raises ``QualityCheckFailed`` if a check fails. ``row_bounds`` as in ``refresh.validate``.
    """
    inputs = refresh.export_inputs(data_dir) + [table_path(data_dir, "line_arrivals")]
    signature = stored.signature_of(spark, inputs)
    sets = TableStore(spark, root)
    found = sets.current(CURRENT)
    if found is None or found[1] != signature:
        version = new_id()
        folder = posixpath.join(root, version)
        accepted, rejected = feed.parse_line_feed(read_line_arrivals(spark, data_dir))
        TableStore(spark, folder).write(QUARANTINE, rejected)
        log = read_retail_lines(spark, data_dir).unionByName(log_columns(accepted))
        refresh.build_exports(log, read_country_codes(spark, data_dir), folder)
        refresh.require_passed(refresh.validate(log, folder, row_bounds=row_bounds))
        sets.commit(CURRENT, version, signature)
    return published_exports(spark, root)


def refresh_from_deliveries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publishes the exports with all deliveries and reports what those changed in each table.

    One row per table: its rows for the log alone, its rows now, and the rows added and removed.
    """
    root = root or posixpath.join(dataset_dir(spark, data_dir), "exports_with_deliveries")
    now = refresh.read_exports(spark, publish_with_deliveries(spark, data_dir, root))
    before = refresh.read_exports(spark, refresh.current_exports(spark, data_dir))
    changes = [row_changes(before[name], now[name]).select(F.lit(name).alias("TableName"), "*")
               for name in EXPORT_TABLES]
    return functools.reduce(DataFrame.unionByName, changes)
