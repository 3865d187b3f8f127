"""Merges into a stored table survive a stop at any point."""

from __future__ import annotations

import shutil

import pytest

from gridstats.operators import latest

SCHEMA = "id bigint, version bigint, text string, part int"


def merge(spark, table, rows):
    latest.upsert(spark, table, spark.createDataFrame(rows, SCHEMA), ["id", "part"], ["version"], ["part"])


def stored(spark, table):
    return sorted((r.id, r.version, r.text) for r in spark.read.parquet(table).collect())


def test_a_merge_stopped_while_it_replaces_partitions_loses_no_row(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    merge(spark, table, [(1, 1, "a", 0), (2, 1, "b", 0), (3, 1, "c", 1)])

    def stop(rows, path, parts):
        shutil.rmtree(tmp_path / "table" / "part=0")  # the old files are gone, the new ones not there yet
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(latest, "_replace_partitions", stop)
        with pytest.raises(RuntimeError):
            merge(spark, table, [(1, 2, "new", 0)])
    # A later merge, of other rows even, first finishes the stopped one.
    merge(spark, table, [(4, 1, "d", 1)])
    assert stored(spark, table) == [(1, 2, "new"), (2, 1, "b"), (3, 1, "c"), (4, 1, "d")]
    merge(spark, table, [(4, 2, "e", 1)])
    assert stored(spark, table) == [(1, 2, "new"), (2, 1, "b"), (3, 1, "c"), (4, 2, "e")]


def test_merged_rows_beside_the_table_go_when_the_merge_is_done(spark, tmp_path):
    table = str(tmp_path / "table")
    merge(spark, table, [(1, 1, "a", 0)])
    merge(spark, table, [(1, 2, "b", 0)])
    assert stored(spark, table) == [(1, 2, "b")]
    assert not list((tmp_path / "table.merges").iterdir())
