"""Writing a table never touches its earlier versions."""

from __future__ import annotations

import os

import pytest

from tillroll.sources.tables import TableStore


def test_table_versions_never_overwrite(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.write("t", spark.range(3))
    first = store.current("t")[0]
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert os.path.isdir(store.version_path("t", first))


def test_a_write_that_fails_before_its_commit_is_invisible(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.write("t", spark.range(3))

    def lost(*args):
        raise RuntimeError("lost before commit")

    monkeypatch.setattr(TableStore, "commit", lost)
    with pytest.raises(RuntimeError):
        store.write("t", spark.range(5))
    assert store.read("t").count() == 3
    monkeypatch.undo()
    assert store.write("t", spark.range(5)).count() == store.read("t").count() == 5
