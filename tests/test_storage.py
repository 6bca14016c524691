"""Tests for result tables, keyed tables and scratch directories."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.errors import PySparkException

from ledgerpulse.functions.sql import aliased_columns
from ledgerpulse.operators.slicing import plan_slices
from ledgerpulse.sinks.folders import Folder, ScratchSpace, get_scratch_root
from ledgerpulse.sinks.keyed_table import KeyedTable
from ledgerpulse.sinks.standing import RefreshableTable
from ledgerpulse.sinks.tables import read_table, write_table


def rows(spark, *pairs):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, pairs))} AS t(key, value)"
    )


def read_sorted_rows(table, only=None):
    return sorted(map(tuple, table.read(only).collect()))


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], live="value > 0", snapshot_every=2
    )
    yield table
    table.await_compaction()


def test_overwrite_is_atomic_and_deletes_no_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    write_table(rows(spark, ("a", 1)), str(tmp_path))
    with pytest.raises(PySparkException):
        write_table(spark.range(1).selectExpr("1 / id AS value"), str(tmp_path))
    assert read_table(spark, str(tmp_path)).collect() == [("a", 1)]
    write_table(rows(spark, ("b", 2)), str(tmp_path))
    assert read_table(spark, str(tmp_path)).collect() == [("b", 2)]
    assert len(os.listdir(tmp_path)) == 4


def test_upsert_replaces_all_rows_for_matching_keys(spark, table):
    with pytest.raises(LookupError):
        table.read()
    table.upsert(rows(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4)), "first")
    table.upsert(rows(spark, ("a", 5), ("c", 0), ("d", 6)), "second")
    assert read_sorted_rows(table) == [("a", 5), ("b", 3), ("d", 6)]
    assert read_sorted_rows(table, only=rows(spark, ("a", 0), ("a", 0), ("b", 0))) == [
        ("a", 5),
        ("b", 3),
    ]


def test_combine_function_aggregates_across_snapshots(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(*aliased_columns(value="sum(value)"))

    totals = KeyedTable(
        spark, str(tmp_path), ["key"], combine=sum_by_key, snapshot_every=2
    )
    for i in range(4):
        totals.upsert(rows(spark, ("a", 1), ("a", 10), (f"only {i % 2}", 5)), f"run{i}")
    totals.await_compaction()
    assert read_sorted_rows(totals) == [("a", 44), ("only 0", 10), ("only 1", 10)]


def test_upsert_is_idempotent_per_run_id(spark, table):
    for run_id, value in [("first", 1), ("second", 2), ("first", 3)]:
        table.upsert(rows(spark, ("a", value)), run_id)
    assert (read_sorted_rows(table), table.last_run_id()) == ([("a", 2)], "second")


def test_interrupted_upsert_is_not_visible_and_can_be_retried(
    spark, table, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    table.upsert(rows(spark, ("a", 1)), "first")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "touch", interrupt)
        table.upsert(rows(spark, ("a", 2)), "second")
    assert read_sorted_rows(table) == [("a", 1)]
    table.upsert(rows(spark, ("a", 2)), "second")
    assert read_sorted_rows(table) == [("a", 2)]


def test_snapshots_bound_storage_but_preserve_files_from_earlier_runs(
    spark, table, tmp_path
):
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(rows(spark, ("old", 1)), "earlier")
    for i in range(1, 7):
        table.upsert(rows(spark, ("a", i)), f"run{i}")
        table.await_compaction()
    assert read_sorted_rows(table) == [("a", 6), ("old", 1)]
    assert len(os.listdir(tmp_path)) == 5
    assert "earlier" in table.superseded()[0]


def test_single_key_access_avoids_full_scan_and_rewrite(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(session, str(tmp_path), ["key"])
    table.upsert(
        session.range(1_000_000).selectExpr("string(id) AS key", "1 AS value"), "load"
    )
    table.upsert(rows(session, ("7", 2)), "small")
    table.compact()
    table.upsert(rows(session, ("8", 3)), "after")

    result_df = table.read(only=rows(session, ("7", 0)))
    assert result_df.collect() == [("7", 2)]
    scans = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        scans.apply(n).metrics().get("numOutputRows") for n in range(scans.size())
    )
    assert (
        0
        < sum(metric.get().value() for metric in metrics if metric.isDefined())
        < 21_000
    )
    assert session.read.parquet(f"{tmp_path}/*-after-*").count() == 1


def test_upsert_does_not_block_on_compaction(spark, table, monkeypatch):
    release = threading.Event()
    compact = KeyedTable.compact
    monkeypatch.setattr(
        table, "compact", lambda **kw: release.wait(60) and compact(table, **kw)
    )
    for i in range(1, 6):
        table.upsert(rows(spark, ("a", i), (f"only {i}", 1)), f"run{i}")
    expected = read_sorted_rows(table)
    assert not table.superseded()
    release.set()
    table.await_compaction()
    assert (read_sorted_rows(table), len(table.superseded()), table.last_run_id()) == (
        expected,
        5,
        "run5",
    )


def test_compaction_error_is_raised_once_by_next_upsert(spark, table, monkeypatch):
    def fail_compaction(**_):
        raise OSError("the disk is full")

    monkeypatch.setattr(table, "compact", fail_compaction)
    with pytest.raises(OSError, match="the disk is full"):
        for i in range(1, 6):
            table.upsert(rows(spark, ("a", i)), f"run{i}")
    monkeypatch.undo()
    table.upsert(rows(spark, ("a", 9)), "later")
    assert read_sorted_rows(table) == [("a", 9)]


def test_small_deltas_are_compacted_without_rewriting_large_table(
    spark, table, tmp_path
):
    table.upsert(
        spark.range(100_000).selectExpr("string(id) AS key", "1 AS value"), "load"
    )
    for i in range(7):
        table.upsert(rows(spark, (str(i), 0), ("99", i)), f"run{i}")
        table.await_compaction()
    names = os.listdir(tmp_path)
    assert len(names) <= 5 and not any("snapshot" in name for name in names)
    assert table.read().count() == 100_000 - 7
    assert read_sorted_rows(table, only=rows(spark, ("0", 0), ("99", 0))) == [("99", 6)]


def test_existing_plans_read_refreshed_table_contents(spark):
    with ScratchSpace(spark) as scratch:
        refreshable_table = RefreshableTable(scratch, spark.range(0).schema)
        doubled_df = refreshable_table.rows.selectExpr("2 * id AS twice")
        for size in (3, 0, 2):
            metrics = refreshable_table.fill(spark.range(size), top="max(id)")
            assert metrics == {"size": size, "top": size - 1 if size else None}
            assert sorted(scratch.save(doubled_df).collect()) == [
                (2 * n,) for n in range(size)
            ]


def test_upsert_rejects_path_traversal_in_run_id(spark, table):
    with pytest.raises(ValueError):
        table.upsert(rows(spark, ("a", 1)), "../elsewhere")


def test_only_directories_created_by_current_run_can_be_deleted(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).clear()
    assert tmp_path.exists()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        (file_path,) = scratch.save(spark.range(3).coalesce(1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") == get_scratch_root(spark).path
        assert get_scratch_root(spark).path in file_path
    assert not Folder(spark, file_path).exists()


def test_cluster_requires_checkpoint_dir_regardless_of_input_size(spark, monkeypatch):
    single_row_df = spark.range(1).selectExpr("'c' AS customer_id")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        plan_slices(single_row_df, "customer_id")
