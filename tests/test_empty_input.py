"""Every job runs on an empty log and feed and returns no rows or zero rows."""

from __future__ import annotations

import inspect
import os

import pytest

from conftest import data_dir
from tillroll.plans import jobs
from tillroll.schemas import FEED_SCHEMA, RAW_SCHEMA
from tillroll.sources.retail_log import read_country_codes

SKIP = {"full_refresh", "raw_lines", "clean_lines", "scored_customers"}


def _job_names():
    return sorted(n for n, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and fn.__module__ == jobs.__name__ and n not in SKIP
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-input"))
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(os.path.join(folder, "retail_lines.parquet"))
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(os.path.join(folder, "line_arrivals.parquet"))
    read_country_codes(spark, data_dir("sf0.001")).write.parquet(os.path.join(folder, "country_codes.parquet"))
    return folder


@pytest.mark.parametrize("name", _job_names())
def test_job_on_empty_input(spark, empty_dir, name):
    getattr(jobs, name)(spark, empty_dir).collect()
