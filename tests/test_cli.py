"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from conftest import data_dir
from tillroll.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "customer_segmentation" in listed and "feed_batch_audit" in listed
    assert listed == job_names()


def test_runs_a_job_and_writes_it(spark, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["segment_counts", data_dir("sf0.001"), "--show", "0", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 11
