"""Tests for batch job output (tables, quarantined records and messages), including reruns."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from ledgerpulse import cli
from ledgerpulse.functions.times import epoch_ms, timestamp
from ledgerpulse.operators.slicing import estimate_input_bytes
from ledgerpulse.plans import window_totals
from ledgerpulse.plans.backfill import run_backfill
from ledgerpulse.queries import REPORTING_DATE, decisions
from ledgerpulse.sinks.messages import KafkaSink
from ledgerpulse.sinks.tables import read_table, write_table
from ledgerpulse.sources.landed import SchemaMismatchError, read_landed_table
from ledgerpulse.sources.schemas import (
    BASELINES,
    CUSTOMER_FEEDS,
    TRANSACTIONS,
)
from tests.support.bank import START, BankDataBuilder, append_file
from tests.support.compare import assert_same_rows


def test_backfill_rejects_schema_mismatch(spark, tmp_path):
    for feed in CUSTOMER_FEEDS:
        schema = feed.schema.replace(
            "amount decimal(18,2), currency string", "amount double"
        )
        append_file(tmp_path / f"{feed.table}.parquet", schema, [])
    with pytest.raises(
        SchemaMismatchError, match="amount is double.*currency is missing"
    ):
        run_backfill(spark, str(tmp_path), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_full_profile_contains_current_maps_cards_and_counterparts(spark, tmp_path):
    bank = BankDataBuilder()
    new_customer_seq = bank.use_app("new")
    bank.card("c", "k1", plafond_limit=500, card_type="debit")
    bank.card("c", "k2", plafond_limit=900, plafond_used=100)
    bank.pay("c", -7, merchant_category="travel")
    bank.baseline(
        "c",
        w365_count=12,
        w90_monthly_sums=[1.0, None, 3.0],
        merchant_cat_amounts_30d={"dining": 100.0, "rent": 800.0},
        channel_counts_30d={"pos": 4},
        counterparts={"x": {"payment_count_12m": 6}},
    )
    bank.pay("c", -30, merchant_category="dining")
    bank.pay("c", -5, merchant_category="real_estate", channel="wire")
    bank.use_app("c", feature_category="Beta ")
    middle_seq = bank.use_app("c", feature_category="essential")
    bank.baseline("c", 2)
    last_seq = bank.use_app("c")

    messages = decisions.publish_full_profiles(spark, bank.land(tmp_path)).collect()

    profiles = {row.seq: json.loads(row.message)["profileSnapshot"] for row in messages}
    assert len(messages) == 7
    profile = profiles[middle_seq]
    assert profile["merchantCatAmounts30d"] == {
        "dining": 130,
        "rent": 800,
        "real_estate": 5,
    }
    assert profile["merchantCatCounts30d"] == {"dining": 1, "real_estate": 1}
    assert (profile["w365Count"], profile["w90MonthlySums"]) == (12, [1, 0, 3])
    assert profile["channelCounts30d"] == {"pos": 4}
    assert (
        profile["featureUsage"]
        == profiles[last_seq]["featureUsage"]
        == {"Beta ": 1, "essential": 1}
    )
    available = {
        key: card["plafondAvailable"] for key, card in profile["cards"].items()
    }
    assert available == {"k1": 500, "k2": 800}
    assert [event["amount"] for event in profile["recentSignificantEvents"]] == [5]
    assert profiles[last_seq]["merchantCatAmounts30d"] == {}
    assert profiles[last_seq]["counterparts"]["x"]["paymentCount12m"] == 6
    assert (
        profiles[new_customer_seq]["cards"],
        profiles[new_customer_seq]["counterparts"],
    ) == ({}, {})
    series_fields = ("w30WeeklySums", "w90MonthlySums", "w180MonthlySums")
    assert [profiles[new_customer_seq][name] for name in series_fields] == [
        [0] * 4,
        [0] * 3,
        [0] * 6,
    ]
    assert [profiles[last_seq][name] for name in series_fields] == [[], [], []]


def test_cli_forwards_batch_limits_and_kafka_options(tmp_path):
    kafka_options = {"kafka.security.protocol": "SASL_SSL"}
    (tmp_path / "kafka.json").write_text(json.dumps(kafka_options))
    flags = (
        f"--kafka-options {tmp_path}/kafka.json --max-offsets 9 --max-message-bytes 7"
    )
    args = cli.parse_args(
        f"enrich --source kafka://b --output o --checkpoint c {flags}".split()
    )
    assert cli._build_source(args).options == kafka_options | {
        "maxOffsetsPerTrigger": "9"
    }
    assert cli._build_destination("kafka://b/t", args) == KafkaSink(
        "b", "t", kafka_options, 7
    )


def test_years_old_transaction_still_ends_cold_start(spark, tmp_path):
    bank = BankDataBuilder()
    first_seq = bank.pay("c", -10, at=START - timedelta(days=800))
    late_seq = bank.pay("c", -30, at=START, transaction_date=START - timedelta(days=5))
    last_seq = bank.use_app("c", at=REPORTING_DATE)
    rows = decisions.walk_forward_decisions(spark, bank.land(tmp_path)).collect()
    assert {
        row.seq: (row.computed_at, row.is_cold_start, row.w90_avg_amt) for row in rows
    } == {
        first_seq: (0, False, 0),
        late_seq: (epoch_ms(START), False, 0),
        last_seq: (epoch_ms(REPORTING_DATE), False, -30),
    }


def test_incremental_totals_refresh_matches_full_recompute(spark, sample_dir, tmp_path):
    transactions_df = read_landed_table(spark, sample_dir, TRANSACTIONS)
    incremental_table, recomputed_table = (
        window_totals.get_totals_table(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    for days_before in (200, 7, 0, 0):
        as_of = REPORTING_DATE - timedelta(days=days_before)
        window_totals.refresh_totals(incremental_table, transactions_df, as_of)
    window_totals.refresh_totals(recomputed_table, transactions_df, REPORTING_DATE)
    assert_same_rows(incremental_table.read(), recomputed_table.read())
    with pytest.raises(ValueError):
        window_totals.refresh_totals(incremental_table, transactions_df, START)


def test_baseline_repeated_across_full_profiles_is_stored_compactly(spark, tmp_path):
    bank = BankDataBuilder()
    payees = {f"payee {n**5}": {"avg_amount_12m": n / 7} for n in range(200)}
    bank.baseline("c", counterparts=payees)
    for i in range(300):
        bank.pay("c", -i, merchant_category="dining")
    messages_df = decisions.publish_full_profiles(spark, bank.land(tmp_path / "input"))
    messages_df.write.parquet(f"{tmp_path}/copy")
    copy_df = spark.read.parquet(f"{tmp_path}/copy")
    row_count, text_bytes = copy_df.selectExpr(
        "count(*)", "sum(octet_length(message))"
    ).first()
    assert row_count == 300
    assert (
        len(json.loads(copy_df.first().message)["profileSnapshot"]["counterparts"])
        == 200
    )
    assert (
        max(estimate_input_bytes(messages_df), estimate_input_bytes(copy_df))
        < text_bytes / 50
    )
