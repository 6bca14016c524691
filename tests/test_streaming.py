"""Tests that streaming and incremental runs match batch results across input splits and restarts."""

from __future__ import annotations

import json
from datetime import timedelta
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from ledgerpulse.operators.market import get_current_context
from ledgerpulse.plans.baselines import get_baseline_table
from ledgerpulse.plans.profiles import LateArrivalError, merge_profiles
from ledgerpulse.profile import master, money
from ledgerpulse.profile.state import ProfileRun, ProfileStore
from ledgerpulse.queries.decisions import publish_full_profiles
from ledgerpulse.queries.profiles import CURRENT_PROFILE, current_profiles_merge
from ledgerpulse.sinks.keyed_table import KeyedTable
from ledgerpulse.sinks.messages import FolderSink
from ledgerpulse.sinks.tables import write_table
from ledgerpulse.sources.landed import LandedFeeds, table_path
from ledgerpulse.sources.schemas import CUSTOMER_FEEDS, LOANS, RAW_TABLE, TRANSACTIONS
from ledgerpulse.streaming import live_profiles, lookups
from ledgerpulse.streaming.keyed_state import KeyedState
from ledgerpulse.streaming.ledger import ledger_table, start_ledger
from ledgerpulse.streaming.profiles import start_profiles
from tests.support.bank import EARLIEST, LATEST, START, BankDataBuilder, append_file
from tests.support.compare import (
    assert_same_rows,
    run_reference_query,
    collect_as_dicts,
)


class StreamingJobHarness:
    """Manage a streaming job's directories and land its test data incrementally."""

    def __init__(self, bank, base_dir, monkeypatch):
        self._bank = bank
        self._landing = base_dir / "input"
        self._monkeypatch = monkeypatch
        self.input, self.output, self.checkpoint = (
            str(base_dir / name) for name in ("input", "output", "checkpoint")
        )
        self.topics = table_path(self.input, RAW_TABLE)

    def deliveries(self, *cutoff_days):
        """Land the rows in batches split at the cutoffs, yielding the batch index after each."""
        boundaries = [
            EARLIEST,
            *(START + timedelta(days=days) for days in cutoff_days),
            LATEST,
        ]
        for batch_index, (since, until) in enumerate(pairwise(boundaries)):
            self._bank.land(self._landing, since, until)
            yield batch_index

    def crash(self, start, *, after_commit, store=KeyedTable):
        """Run the job and inject a failure just before or after its table or state commit."""
        original_upsert = store.upsert

        def fail_upsert(*args, **kwargs):
            if after_commit:
                original_upsert(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        with self._monkeypatch.context() as patch:
            patch.setattr(store, "upsert", fail_upsert)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start().awaitTermination()

    def run_roughly(self, start_job, spark, source, store=KeyedTable):
        """Run three batches, restarting for each; a post-commit crash replays the second."""
        start = partial(start_job, spark, source, self.output, self.checkpoint)
        for batch_index in self.deliveries(10, 29.5):
            if batch_index == 1:
                self.crash(start, after_commit=True, store=store)
            start().awaitTermination()


@pytest.fixture
def job(spark, awkward, tmp_path, monkeypatch):
    return StreamingJobHarness(awkward, tmp_path, monkeypatch)


def test_failed_sink_write_is_retried_after_restart(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("the sink is away")

    bank = BankDataBuilder()
    payment_seqs = [bank.pay("c", -5), bank.pay("c", -7)]
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    start = partial(
        start_profiles, spark, bank.land(tmp_path / "input"), output, checkpoint
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is away"
    ):
        patch.setattr(FolderSink, "write", fail_write)
        start().awaitTermination()
    start().awaitTermination()
    output_rows = FolderSink(output).read(spark).select("seq", "balance").collect()
    assert sorted(output_rows) == list(zip(payment_seqs, [-5, -12]))


@pytest.fixture
def runs(monkeypatch) -> list[ProfileRun]:
    """Record each ProfileRun that a stream creates."""
    created_runs = []

    def record_run(*args, **kwargs):
        created_runs.append(ProfileRun(*args, **kwargs))
        return created_runs[-1]

    monkeypatch.setattr(live_profiles, "ProfileRun", record_run)
    return created_runs


def test_sources_with_different_file_counts_stay_in_sync(spark, tmp_path):
    def append_rows(feed, *hours, **fields):
        rows = [
            {"seq": n, "record_ts": START + timedelta(hours=n), **fields} for n in hours
        ]
        append_file(tmp_path / f"{feed.table}.parquet", feed.schema, rows)

    append_rows(LOANS, 0, customer_id="c", credit_line_usage_pct=10)
    append_rows(LOANS, 2, customer_id="c", credit_line_usage_pct=90)
    append_rows(TRANSACTIONS, 1, 2, 3, customer_id="c", amount=-5)
    for feed in set(CUSTOMER_FEEDS) - {LOANS, TRANSACTIONS}:
        append_rows(feed)
    paths = (str(tmp_path / name) for name in ("", "output", "checkpoint"))
    query = start_profiles(spark, *paths, max_files=1)
    query.awaitTermination()
    snapshots = (
        FolderSink(f"{tmp_path}/output")
        .read(spark)
        .select("seq", "usage_pct", "balance")
    )
    assert sorted(snapshots.collect()) == [(1, 10, -5), (2, 90, -10), (3, 90, -15)]
    assert len(query.recentProgress) == 2


def test_stream_rejects_overwritten_source_table(spark, awkward_dir, job):
    transactions_df = LandedFeeds(spark, awkward_dir)[TRANSACTIONS]
    start = partial(
        lookups.start_daily_spend, spark, job.input, job.output, job.checkpoint
    )
    write_table(transactions_df, table_path(job.input, TRANSACTIONS.table))
    start().awaitTermination()
    write_table(transactions_df, table_path(job.input, TRANSACTIONS.table))
    with pytest.raises(ValueError, match="has been following"):
        start()


def test_merge_raises_on_late_rows_from_lagging_table(spark, tmp_path):
    first_batch = BankDataBuilder()
    late_batch = BankDataBuilder()
    first_batch.pay("c", -5, at=START + timedelta(hours=1))
    late_batch.loan("c", credit_line_usage_pct=90)
    merge = partial(
        merge_profiles, spark, table=f"{tmp_path}/profiles", view=CURRENT_PROFILE
    )
    merge(first_batch.land(tmp_path))
    with pytest.raises(LateArrivalError, match="LOAN"):
        merge(late_batch.land(tmp_path))


def test_rows_apply_in_batch_order_regardless_of_timestamp(spark, tmp_path):
    first_batch = BankDataBuilder()
    second_batch = BankDataBuilder()
    first_batch.account("c", 100, at=START + timedelta(days=9))
    first_batch.card("c", "k1", plafond_limit=500)
    second_batch.card("c", "k1", plafond_used=20)
    second_batch.pay("c", -30)
    store = ProfileStore(
        spark, str(tmp_path / "state"), [money.BALANCE, master.CREDIT_CARDS]
    )
    emitted = []
    for run_id, bank in [("first", first_batch), ("second", second_batch)]:
        feeds = LandedFeeds(spark, bank.land(tmp_path / run_id))
        columns = ["balance", "credit_cards.plafond_available"]
        store.advance(
            feeds, run_id, columns, lambda events, _: emitted.extend(events.collect())
        )
    assert emitted == [(70, [480])]

    with pytest.raises(ValueError, match="loan"):
        ProfileStore(spark, str(tmp_path / "state"), [master.LOAN]).advance(
            feeds, "other parts"
        )


def test_baseline_cache(spark, job):
    job.run_roughly(lookups.start_baseline_cache, spark, job.topics)
    baselines_df = get_baseline_table(spark, job.output).read()
    expected = run_reference_query(job.input, "cached_baselines")
    assert_same_rows(
        baselines_df.selectExpr(
            "customer_id", "seq", "size(counterparts) AS counterpart_count"
        ),
        expected.select(["customer_id", "seq", "counterpart_count"]),
    )


def test_market_context(spark, job):
    job.run_roughly(lookups.start_market_context, spark, job.topics)
    history = (
        run_reference_query(job.input, "market_context")
        .drop("seq")
        .sort_by("updated_ms")
    )
    context_df = get_current_context(lookups.market_table(spark, job.output).read())
    assert_same_rows(context_df, collect_as_dicts(history)[-1:])


def test_card_state(spark, job):
    job.run_roughly(lookups.start_card_state, spark, job.input)
    assert_same_rows(
        lookups.current_cards(spark, job.output),
        run_reference_query(job.input, "current_cards"),
    )


def test_daily_spend_counts_rows_exactly_once(spark, job):
    job.run_roughly(lookups.start_daily_spend, spark, job.input)
    totals_df = lookups.daily_spend_table(spark, job.output).read()
    assert_same_rows(totals_df, run_reference_query(job.input, "daily_category_spend"))


def test_single_run_processes_multiple_micro_batches(spark, job):
    batches = list(job.deliveries(-1, 5, 20))
    query = lookups.start_daily_spend(
        spark, job.input, job.output, job.checkpoint, max_files=1
    )
    query.awaitTermination()
    assert len(query.recentProgress) == len(batches)
    totals_df = lookups.daily_spend_table(spark, job.output).read()
    (state_op,) = query.recentProgress[-1].stateOperators
    assert 0 < state_op.numRowsUpdated < state_op.numRowsTotal == totals_df.count()
    assert "rocksdbSstFileSize" in state_op.customMetrics
    assert_same_rows(totals_df, run_reference_query(job.input, "daily_category_spend"))


@pytest.mark.parametrize("store", [KeyedTable, KeyedState])
def test_ledger_counts_rows_exactly_once_in_any_arrival_order(
    spark, tmp_path, monkeypatch, store
):
    bank = BankDataBuilder()

    def add_payment(day, amount, transaction_id="t", **fields):
        fields = {"transaction_id": transaction_id, "transaction_date": START, **fields}
        return bank.pay("c", amount, at=START + timedelta(days=day), **fields)

    add_payment(0, -10)
    late_rows = [bank.rows[TRANSACTIONS].pop()]
    corrected_seq = add_payment(1, -12)
    add_payment(2, -10)
    add_payment(3, 5, "u")
    nulled_seq = add_payment(15, None, "u")
    add_payment(40, 5, "u")
    add_payment(4, 1, "v")
    redated_seq = add_payment(
        16, 1, "v", transaction_date=START + timedelta(microseconds=1)
    )
    null_id_seqs = [add_payment(day, -7, None) for day in (5, 17)]
    job = StreamingJobHarness(bank, tmp_path, monkeypatch)
    job.run_roughly(start_ledger, spark, job.input, store)
    append_file(
        tmp_path / "input" / f"{TRANSACTIONS.table}.parquet",
        TRANSACTIONS.schema,
        late_rows,
    )
    start_ledger(spark, job.input, job.output, job.checkpoint).awaitTermination()

    ledger_df = ledger_table(spark, job.output).read().drop("booking")
    assert_same_rows(ledger_df, run_reference_query(job.input, "booking_ledger"))
    result_df = ledger_df.select(
        "seq", "amount", "version_count", "delivery_count", "overcounted"
    )
    expected = [
        (corrected_seq, -12, 2, 3, -20),
        (nulled_seq, None, 2, 3, 10),
        (redated_seq, 1, 2, 2, 1),
    ]
    assert sorted(result_df.collect()) == expected + [
        (seq, -7, 1, 1, 0) for seq in null_id_seqs
    ]


def test_compaction_error_propagates_to_await_termination(spark, job, monkeypatch):
    def fail_compaction(*_, **__):
        raise OSError("the disk is full")

    list(job.deliveries(20))
    monkeypatch.setattr(lookups, "KeyedTable", partial(KeyedTable, snapshot_every=1))
    monkeypatch.setattr(KeyedTable, "compact", fail_compaction)
    query = lookups.start_card_state(
        spark, job.input, job.output, job.checkpoint, max_files=1
    )
    with pytest.raises(OSError, match="the disk is full"):
        query.awaitTermination()


def test_profile_micro_batch_stages_only_required_fields(spark, tmp_path, monkeypatch):
    bank, staged = BankDataBuilder(), []
    for amount in (-1, -2, -3):
        bank.pay(
            "c", amount, transaction_id="t", description="a long text", channel="pos"
        )

    def capture_batch(profiles, run_id, emit):
        batch_df = profiles._batch.table.rows
        staged.extend(
            batch_df.select("file", f"{TRANSACTIONS.table}.*").orderBy("seq").collect()
        )

    monkeypatch.setattr(live_profiles.LiveProfiles, "advance", capture_batch)
    input_dir = bank.land(tmp_path / "input")
    start_profiles(
        spark, input_dir, f"{tmp_path}/output", f"{tmp_path}/state"
    ).awaitTermination()
    assert [(row.amount, row.channel) for row in staged] == [
        (-1, "pos"),
        (-2, "pos"),
        (-3, "pos"),
    ]
    assert {(row.transaction_id, row.description) for row in staged} == {(None, None)}
    assert [row.file is not None for row in staged] == [True, False, False]


@pytest.mark.parametrize("bookings", [300, 1])
def test_ledger_stages_versions_twice_only_for_skewed_bookings(
    spark, tmp_path, tiny_slices, saved_plans, bookings
):
    bank = BankDataBuilder()
    for i in range(300):
        bank.pay("c", i, transaction_id=str(i % bookings))
    input_dir = bank.land(tmp_path / "input")
    ledger_path = f"{tmp_path}/ledger"
    start_ledger(spark, input_dir, ledger_path, f"{tmp_path}/state").awaitTermination()
    ledger_df = ledger_table(spark, ledger_path).read().drop("booking")
    assert_same_rows(ledger_df, run_reference_query(input_dir, "booking_ledger"))
    assert bool(saved_plans) == (bookings == 1)
