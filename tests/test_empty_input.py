"""Tests that jobs which estimate input size or persist their input handle empty input."""

from __future__ import annotations

import pytest

from ledgerpulse.operators.slicing import SLICE_ROWS_SETTING
from ledgerpulse.queries import market, models, profiles, reports, streams
from tests.support.bank import BankDataBuilder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return BankDataBuilder().land(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "query",
    [
        profiles.current_profiles_merge,
        market.market_regime,
        streams.market_context_stream,
        streams.card_state_stream,
        streams.booking_ledger_stream,
        models.spend_mix_clusters,
        models.risk_score_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_threshold_sweep_reports_zero_counts_for_empty_input(
    spark, empty_dir, tiny_slices
):
    spark.conf.set(SLICE_ROWS_SETTING, "1")
    counts_df = reports.threshold_sweep(spark, empty_dir).select(
        "alert_count", "customer_count"
    )
    assert counts_df.collect() == [(0, 0)] * 20
