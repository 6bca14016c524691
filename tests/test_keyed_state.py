"""Tests for keyed state in Spark's state store: contents, per-batch access, and recovery."""

from __future__ import annotations

import pytest

from ledgerpulse.session import meanwhile
from ledgerpulse.sinks.folders import Folder, ScratchSpace
from ledgerpulse.sinks.keyed_table import KeyedTable
from ledgerpulse.streaming import keyed_state
from ledgerpulse.streaming.keyed_state import KeyedState


def rows(spark, **values_by_key):
    pairs = [(key, value) for key, values in values_by_key.items() for value in values]
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, pairs))} AS t(key, value)"
    )


def lookup_state(spark, state, *keys) -> dict:
    result_df, row_count = state.lookup(rows(spark, **dict.fromkeys(keys, [0, 0])))
    pairs = sorted(result_df.select("*").collect())
    assert len(pairs) == row_count
    return {
        key: [value for row_key, value in pairs if row_key == key] for key, _ in pairs
    }


@pytest.fixture
def state(spark, tmp_path):
    with ScratchSpace(spark) as scratch:
        yield KeyedState(scratch, str(tmp_path), ["key"])
    assert not spark.streams.active and not any((tmp_path / "inbox").iterdir())


def test_upsert_replaces_rows_by_key_and_is_idempotent(spark, state):
    with pytest.raises(LookupError):
        lookup_state(spark, state, "a")
    state.upsert(rows(spark, a=[1, 2], b=[3], c=[4]), "first")
    state.upsert(rows(spark, a=[5], d=[6, 6]), "second")
    state.upsert(rows(spark, a=[7]), "second")
    assert lookup_state(spark, state, "a", "b", "d", "unknown") == {
        "a": [5],
        "b": [3],
        "d": [6, 6],
    }
    assert state.lookup(rows(spark, a=[0]).limit(0))[1] == 0
    assert lookup_state(spark, state, "c") == {"c": [4]}


@pytest.mark.parametrize("skewed", [False, True])
def test_large_key_is_paginated_and_can_shrink(spark, state, monkeypatch, skewed):
    monkeypatch.setattr(keyed_state, "PAGE_ROWS", 1)
    for run, values in enumerate([range(200), range(500, 530)]):
        state.upsert(rows(spark, heavy=values, light=[run]), f"run{run}", skewed=skewed)
        assert lookup_state(spark, state, "heavy", "light") == {
            "heavy": [*values],
            "light": [run],
        }
    assert state.query.lastProgress.stateOperators[0].numRowsTotal == 201


def test_shrinking_key_leaves_no_stale_rows(spark, state, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_state, "PAGE_ROWS", 2)
    state.upsert(rows(spark, shrinks=range(9), only_read=range(10, 15)), "first")
    lookup_state(spark, state, "shrinks", "only_read")
    state.upsert(rows(spark, shrinks=[20, 21, 22]), "second")
    expected = {"only_read": [10, 11, 12, 13, 14], "shrinks": [20, 21, 22]}
    assert lookup_state(spark, state, *expected) == expected

    state_df = (
        spark.read.format("statestore").load(str(tmp_path / "store")).select("value.*")
    )
    (struct_col,) = (
        name for name, dtype in state_df.dtypes if dtype.startswith("struct")
    )
    stored_rows = state_df.selectExpr(f"inline({struct_col}.rows)").collect()
    assert sorted(stored_rows) == [
        (key, value) for key in expected for value in expected[key]
    ]


def test_commit_writes_incremental_changelog(spark, state, tmp_path):
    all_keys_df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS key", "id AS value"
    )
    state.upsert(all_keys_df, "load")
    state.upsert(all_keys_df.filter("value < 20"), "few")
    state.query.processAllAvailable()
    logs = list(tmp_path.glob("store/state/0/*/*.changelog"))
    latest_version = max(int(log.stem) for log in logs)
    latest_bytes = sum(
        log.stat().st_size for log in logs if int(log.stem) == latest_version
    )
    assert 0 < 100 * latest_bytes < sum(log.stat().st_size for log in logs)


def test_upsert_aborts_if_concurrent_action_fails(spark, state, tmp_path):
    def fail_delivery():
        raise OSError("the broker is away")

    state.upsert(rows(spark, a=[1]), "first")
    with pytest.raises(OSError, match="broker"), meanwhile(
        spark, fail_delivery
    ) as delivery:
        state.upsert(rows(spark, a=[2]), "second", after=delivery)
    assert (state.last_run_id(), lookup_state(spark, state, "a")) == (
        "first",
        {"a": [1]},
    )
    assert not list(tmp_path.glob("applied/*second*"))


@pytest.mark.parametrize("stored", [20_000, 200_000])
def test_batch_accesses_only_its_keys_regardless_of_state_size(spark, state, stored):
    all_keys_df = spark.range(stored).selectExpr("string(id) AS key", "id AS value")
    state.upsert(all_keys_df, "load")
    state.query.processAllAvailable()
    load_batch_id = state.query.lastProgress.batchId
    assert (
        state.lookup(all_keys_df.filter(f"value % {stored // 10_000} = 0"))[1] == 10_000
    )

    progress = [
        report
        for report in state.query.recentProgress
        if report.batchId > load_batch_id
    ]
    state_ops = [report.stateOperators[0] for report in progress if report.numInputRows]
    assert sum(op.numRowsUpdated for op in state_ops) == 10_000
    assert sum(op.customMetrics["rocksdbGetCount"] for op in state_ops) < 31_000
    assert (
        sum(
            op.customMetrics["rocksdbTotalBytesReadThroughIterator"] for op in state_ops
        )
        == 0
    )
    assert state_ops[-1].numRowsTotal == stored


@pytest.mark.parametrize(
    ("step", "wanted"), [("touch", "first"), ("hand_over", "second")]
)
def test_interrupted_upsert_is_atomic(spark, tmp_path, monkeypatch, step, wanted):
    original_hand_over = Folder.hand_over

    def interrupt(*args):
        if step == "hand_over":
            original_hand_over(*args)
        raise KeyboardInterrupt

    def make_df(value):
        keys_df = spark.range(50).selectExpr("string(id) AS key").repartition(5, "key")
        return keys_df.selectExpr("key", f"'{value}' AS value")

    with pytest.raises(KeyboardInterrupt), ScratchSpace(spark) as scratch:
        state = KeyedState(scratch, str(tmp_path), ["key"])
        state.upsert(make_df("first"), "first")
        monkeypatch.setattr(Folder, step, interrupt)
        state.upsert(make_df("second"), "second")
    monkeypatch.undo()
    with ScratchSpace(spark) as scratch:
        state = KeyedState(scratch, str(tmp_path), ["key"])
        assert state.last_run_id() == wanted
        assert sorted(state.lookup(make_df(""))[0].collect()) == sorted(
            make_df(wanted).collect()
        )


def test_rejects_directory_with_incompatible_state_layout(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(rows(spark, a=[1]), "earlier")
    with pytest.raises(ValueError, match="another layout"):
        KeyedState(ScratchSpace(spark), str(tmp_path), ["key"])
