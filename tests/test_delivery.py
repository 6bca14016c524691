"""Tests for message delivery to sinks and push notification suppression. No broker is used."""

from __future__ import annotations

import json
import random
from dataclasses import dataclass, field
from datetime import timedelta

import pytest

from ledgerpulse import cli
from ledgerpulse.operators.outbox import with_status
from ledgerpulse.operators.slicing import SLICE_ROWS_SETTING
from ledgerpulse.operators.timeline import tag_arrivals
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.messages import FolderSink, KafkaSink
from ledgerpulse.sinks.tables import read_table
from ledgerpulse.streaming.enrich import start_enrichment
from tests.support.bank import START, BankDataBuilder
from tests.support.compare import collect_as_dicts

EVENT_COUNT = 600


@dataclass(frozen=True)
class RecordingSink(KafkaSink):
    """Fake Kafka sink that captures outgoing records, their Spark partition ids and the executed plan."""

    sent: list = field(default_factory=list)
    plans: list = field(default_factory=list)

    def write(self, df, run_id):
        records_df = self.records(df).selectExpr("*", "spark_partition_id() AS task")
        self.sent.extend(records_df.collect())
        self.plans.append(records_df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Write out-of-order events, half of them for a single customer, and return the directory."""
    bank = BankDataBuilder()
    for i in range(EVENT_COUNT):
        customer_id = f"c{i % 40}" if i % 2 else "hot"
        arrival_time = START + timedelta(seconds=i * 37 % EVENT_COUNT)
        (
            bank.use_app(customer_id, at=arrival_time)
            if i % 3
            else bank.pay(customer_id, -1, at=arrival_time)
        )
    bank.baseline("hot", at=START + timedelta(seconds=100))
    return bank.land(tmp_path_factory.mktemp("skewed"))


def arrival(record) -> tuple[int, int]:
    headers = dict(record.headers)
    return int(headers["arrival-tick"]), int(headers["arrival-seq"])


def publish_to_recording_sink(spark, input_dir, job, parallel) -> RecordingSink:
    sink = RecordingSink("broker:9092", "events", parallel=parallel)
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    job(spark, input_dir, sink)
    post_shuffle_plan, _, pre_shuffle_plan = sink.plans[0].partition("Exchange")
    assert (
        "StructsToJson" in post_shuffle_plan and "StructsToJson" not in pre_shuffle_plan
    )
    assert len(sink.sent) == len(set(map(arrival, sink.sent))) == EVENT_COUNT
    return sink


def test_streaming_job_rejects_out_of_order_delivery(spark, tmp_path):
    with pytest.raises(ValueError, match="backfills"):
        start_enrichment(
            spark, "raw", "out", "state", sink=KafkaSink("b", "t", parallel=True)
        )


@pytest.mark.parametrize("slice_rows", ["50000", "60"], ids=["whole", "sliced"])
def test_push_statuses_match_sequential_replay(spark, tiny_slices, slice_rows):
    spark.conf.set(SLICE_ROWS_SETTING, slice_rows)
    choice = random.Random(1).choice
    hours = [*range(0, 300, 2), *[700] * 100, *range(900, 1200)]
    customer_ids = ["hot"] * 20 + ["a", "b"]
    opt_in_values = [True] * 4 + [False]
    rows = sorted(
        (choice(hours), n, choice(customer_ids), choice("xy"), choice(opt_in_values))
        for n in range(1200)
    )
    last_sent_hour, expected = {}, {}
    for hour, seq, *alert_key, opted_in in rows:
        in_cooldown = hour - last_sent_hour.get(tuple(alert_key), -168) < 168
        status = (
            "opted_out" if not opted_in else "suppressed" if in_cooldown else "sent"
        )
        if status == "sent":
            last_sent_hour[tuple(alert_key)] = hour
        expected[seq] = (status, last_sent_hour.get(tuple(alert_key)))

    schema = "hour long, seq long, customer_id string, code string, push_opt_in boolean"
    candidates_df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "timestamp(hour * 3600) record_ts"
    )
    with ScratchSpace(spark) as scratch:
        status_df = with_status(
            scratch.save(tag_arrivals(candidates_df, "APP", "code", "push_opt_in")),
            scratch,
        )
        result_df = status_df.selectExpr(
            "seq", "struct(status, unix_seconds(last_sent_at) div 3600)"
        )
        assert sorted(result_df.collect()) == sorted(expected.items())


def test_outbox_job_is_idempotent(spark, tmp_path):
    bank = BankDataBuilder()
    bank.baseline("c", estimated_monthly_income=100)
    payment_seqs = [
        bank.pay(
            "c", -50, merchant_category="dining", at=START + timedelta(hours=1 + hour)
        )
        for hour in (0, 10, 24, 50)
    ]
    bank.crm("c", push_opt_in=False, at=START + timedelta(hours=30))
    command = f"push-outbox --input {bank.land(tmp_path)} --output {tmp_path}/out --quiet-hours 24"
    args = cli.parse_args(command.split())
    for _ in range(2):
        args.run(spark, args)
    candidates = (
        read_table(spark, f"{tmp_path}/out/candidates").orderBy("seq").collect()
    )
    assert [row.status for row in candidates] == [
        "sent",
        "suppressed",
        "sent",
        "opted_out",
    ]
    messages = collect_as_dicts(
        FolderSink(f"{tmp_path}/out/messages").read(spark).orderBy("seq")
    )
    assert [(row["seq"], row["msg_key"]) for row in messages] == [
        (payment_seqs[0], "c"),
        (payment_seqs[2], "c"),
    ]
    assert json.loads(messages[0]["message"])["detectedPatterns"] == [
        "I-12:dining:50pct"
    ]
