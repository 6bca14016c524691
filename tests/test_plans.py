"""Regression tests for the query plan properties that keep cluster execution efficient."""

from __future__ import annotations

import re
from threading import Barrier

import pytest

from ledgerpulse.operators import backtests
from ledgerpulse.profile import baseline, master
from ledgerpulse.profile.state import ProfileRun
from ledgerpulse.queries import (
    alerts,
    decisions,
    market,
    profiles,
    reports,
)
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sources.landed import LandedFeeds
from ledgerpulse.sources.schemas import TRANSACTIONS
from tests.support.compare import assert_same_rows, run_reference_query


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{name}", plan, flags=re.MULTILINE))


def test_decision_pipeline_has_no_joins_or_python_udfs(plan):
    plan_text = plan(decisions.decided_events)
    assert operators(plan_text, "Join") == operators(plan_text, "Python") == 0
    assert (
        operators(plan_text, "Exchange") == 3
    ), "the history; narrow ones for balances and cards"


def test_baseline_map_lookups_share_one_shuffle(plan):
    plan_text = plan(alerts.counterpart_amount_shift)
    assert (operators(plan_text, "Exchange"), operators(plan_text, "Join")) == (1, 0)


def test_profile_part_scans_only_required_tables_and_columns(plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan(profiles.weekly_epochs))
    assert read_schemas == ["seq:bigint,record_ts:timestamp,customer_id:string"] * 2


def test_market_context_is_broadcast_without_shuffling_events(plan):
    plan_text = plan(market.attach_market_context)
    assert operators(plan_text, "NestedLoop") == operators(plan_text, "Cartesian") == 0
    plan_tree = plan_text.partition("\n\n")[0]
    events_side = plan_tree[: plan_tree.index("+- BroadcastExchange")]
    assert events_side.count("Scan parquet") == 2 and "Exchange" not in events_side


def test_large_market_history_falls_back_to_shuffle_join(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("ledgerpulse.operators.market.BROADCAST_CONTEXTS", 0)
    joined_df = market.attach_market_context(spark, sample_dir)
    assert_same_rows(
        joined_df, run_reference_query(sample_dir, "attach_market_context")
    )


def test_active_credit_cards_applies_one_window_to_transactions(spark, sample_dir):
    cards_df = profiles.active_credit_cards(spark, sample_dir)
    optimized_plan = cards_df._jdf.queryExecution().optimizedPlan().toString()
    _, transactions_plan = re.split(
        r"Filter isnotnull\(card_id#\d+\)\n", optimized_plan
    )
    assert transactions_plan.count("Window [") == 1


@pytest.mark.parametrize(
    "query", [alerts.counterpart_amount_shift, alerts.category_spend_shift]
)
def test_exploded_baseline_maps_use_one_window(spark, sample_dir, query):
    optimized_plan = (
        query(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    )
    post_explode_plan, _ = re.split(r"Generate explode\(\w+_entries#", optimized_plan)
    assert post_explode_plan.count("Window [") == 1


def test_both_restatement_replays_shuffle_baseline_maps_before_exploding(plan):
    plan_text = plan(reports.event_time_restatement)
    assert len(re.findall(r"\) Exchange\nInput .*counterpart_entries#", plan_text)) == 2


def test_computed_columns_are_packed_for_downstream_windows(plan):
    column_counts = re.findall(
        r"\) Window\nInput \[(\d+)\]", plan(decisions.detect_patterns)
    )
    assert int(column_counts[-1]) < 15


def test_restatement_replays_are_built_concurrently(spark, sample_dir, monkeypatch):
    barrier = Barrier(2, timeout=20)
    original_detect = backtests.detect_events

    def detect_after_barrier(*args):
        barrier.wait()
        return original_detect(*args)

    monkeypatch.setattr(backtests, "detect_events", detect_after_barrier)
    columns = reports.event_time_restatement(spark, sample_dir).columns
    assert (
        columns
        == "kind seq customer_id live_patterns restated_patterns changed".split()
    )


def test_state_only_columns_are_pruned_before_final_sort(plan):
    def build_history(spark, input_dir):
        parts = [master.LOAN, baseline.COUNTERPART]
        feeds = LandedFeeds(spark, input_dir)
        return ProfileRun(
            feeds, None, parts, ScratchSpace(spark), columns=["seq", "payee"]
        )._history

    *_, final_sort = re.findall(r"\) Sort\nInput .*", plan(build_history))
    assert not re.search(r"\b(loan|looked_up|adoption)#", final_sort)
