"""Run a job from the command line: ``python -m ledgerpulse <job> --help``."""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerpulse.models import categories, intent, peer_groups, propensity
from ledgerpulse.operators.enrichment import Policy
from ledgerpulse.operators.outbox import QUIET_PERIOD
from ledgerpulse.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from ledgerpulse.plans import baselines, profiles, publish, window_totals
from ledgerpulse.plans.backfill import run_backfill
from ledgerpulse.plans.ingest import start_ingest
from ledgerpulse.plans.outbox import run_outbox
from ledgerpulse.plans.walk_forward import run_walk_forward
from ledgerpulse.scoring.scorers import STAND_IN_SCORER, service_scorer
from ledgerpulse.session import build_session
from ledgerpulse.sinks.messages import DEFAULT_MESSAGE_BYTES, KafkaSink, Sink
from ledgerpulse.sources.landed import LandedFeeds, read_landed_table
from ledgerpulse.sources.schemas import ALL_FEEDS, TRANSACTIONS
from ledgerpulse.sources.topics import ArchivedTopics, KafkaTopics, TopicSource
from ledgerpulse.streaming import lookups
from ledgerpulse.streaming.archive import start_archive
from ledgerpulse.streaming.enrich import start_enrichment
from ledgerpulse.streaming.ledger import start_ledger
from ledgerpulse.streaming.profiles import start_profiles

_KAFKA_SCHEME = "kafka://"

_CLI_OPTIONS = {
    "input": dict(required=True, help="folder of landed tables"),
    "source": dict(required=True, help="table of raw records, or kafka://<servers>"),
    "topics": dict(
        type=json.loads, default={}, help='Kafka names as JSON, e.g. {"cards": "a.b"}'
    ),
    "kafka-options": dict(
        type=lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
        default={},
        help='JSON file of client settings, e.g. {"kafka.security.protocol": "SASL_SSL"}',
    ),
    "max-offsets": dict(type=int, help="most Kafka records in a micro-batch"),
    "max-files": dict(type=int, help="most files of each table in a micro-batch"),
    "max-message-bytes": dict(
        type=int,
        default=DEFAULT_MESSAGE_BYTES,
        help="largest message that the Kafka topic takes",
    ),
    "start": dict(
        type=datetime.fromisoformat, help="skip archived activity before this time"
    ),
    "output": dict(required=True, help="folder for the results"),
    "to": dict(
        required=True, help="folder for the messages, or kafka://<servers>/<topic>"
    ),
    "sink": dict(
        help="send messages to kafka://<servers>/<topic> instead of the output folder"
    ),
    "table": dict(required=True, help="folder of the table to keep current"),
    "checkpoint": dict(
        required=True, help="folder in which the stream keeps its place and state"
    ),
    "interval": dict(help="keep running with this trigger, e.g. '30 seconds'"),
    "as-of": dict(
        required=True, type=datetime.fromisoformat, help="ISO time; UTC unless stated"
    ),
    "until": dict(
        type=datetime.fromisoformat, help="apply only rows that arrived before this"
    ),
    "train-before": dict(
        required=True, type=datetime.fromisoformat, help="end of training data"
    ),
    "thresholds": dict(
        type=lambda text: Thresholds(**json.loads(text)),
        default=DEFAULT_THRESHOLDS,
        help='rule settings as JSON, e.g. {"large_outflow_factor": 2.0}',
    ),
    "scorer": dict(
        type=lambda text: (
            STAND_IN_SCORER if text == "stand-in" else service_scorer(text)
        ),
        help="URL of the model service, or 'stand-in'; by default nothing is scored",
    ),
    "decide-on-scorer-failure": dict(
        action="store_true", help="act on unscored events too"
    ),
    "full": dict(action="store_true", help="include the complete nested profile"),
    "parallel": dict(
        action="store_true", help="send to Kafka evenly from all tasks, not in order"
    ),
    "quiet-hours": dict(
        type=lambda hours: timedelta(hours=float(hours)),
        default=QUIET_PERIOD,
        help="how long after a push the same alert is held back; a week by default",
    ),
}
_POLICY_OPTIONS = ("thresholds", "scorer", "decide-on-scorer-failure")
_SOURCE_OPTIONS = (
    "source",
    "topics",
    "kafka-options",
    "max-offsets",
    "max-files",
    "interval",
)
_RAW_STREAM_OPTIONS = (*_SOURCE_OPTIONS, "start", "checkpoint")
_LANDED_STREAM_OPTIONS = ("input", "checkpoint", "max-files", "interval")
_SINK_OPTIONS = ("to", "kafka-options", "max-message-bytes")

Job = Callable[[SparkSession, Namespace], StreamingQuery | None]
_JOBS: dict[Job, tuple[str, ...]] = {}


def _register_job(*options: str) -> Callable[[Job], Job]:
    def register(job_fn: Job) -> Job:
        _JOBS[job_fn] = options
        return job_fn

    return register


def _build_source(args: Namespace) -> TopicSource:
    if args.source.startswith(_KAFKA_SCHEME):
        topic_names = {
            feed: args.topics.get(feed.topic, feed.topic) for feed in ALL_FEEDS
        }
        rate_limit = (
            {"maxOffsetsPerTrigger": str(args.max_offsets)} if args.max_offsets else {}
        )
        return KafkaTopics(
            args.source.removeprefix(_KAFKA_SCHEME),
            topic_names,
            rate_limit | args.kafka_options,
        )
    return ArchivedTopics(args.source, getattr(args, "start", None), args.max_files)


def _build_destination(uri: str, args: Namespace) -> str | Sink:
    if not uri.startswith(_KAFKA_SCHEME):
        return uri
    servers, topic = uri.removeprefix(_KAFKA_SCHEME).split("/", 1)
    parallel = getattr(args, "parallel", False)
    return KafkaSink(
        servers, topic, args.kafka_options, args.max_message_bytes, parallel
    )


def _build_policy(args: Namespace) -> Policy:
    return Policy(args.thresholds, args.scorer, args.decide_on_scorer_failure)


def _get_trigger_options(args: Namespace) -> dict:
    return {"max_files": args.max_files, "interval": args.interval}


@_register_job(
    *_RAW_STREAM_OPTIONS,
    "output",
    "sink",
    "max-message-bytes",
    "full",
    *_POLICY_OPTIONS,
)
def enrich(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream raw topics into one decision message per event."""
    return start_enrichment(
        spark,
        _build_source(args),
        args.output,
        args.checkpoint,
        args.scorer,
        thresholds=args.thresholds,
        decide_on_scorer_failure=args.decide_on_scorer_failure,
        sink=args.sink and _build_destination(args.sink, args),
        full=args.full,
        interval=args.interval,
    )


@_register_job(*_RAW_STREAM_OPTIONS, "output")
def archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream raw topics, unparsed, into a table."""
    return start_archive(
        spark, _build_source(args), args.output, args.checkpoint, interval=args.interval
    )


@_register_job(*_RAW_STREAM_OPTIONS, "table")
def baseline_cache(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of each customer's last received baseline."""
    return lookups.start_baseline_cache(
        spark, _build_source(args), args.table, args.checkpoint, interval=args.interval
    )


@_register_job(*_RAW_STREAM_OPTIONS, "table")
def market_context(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the current market context."""
    return lookups.start_market_context(
        spark, _build_source(args), args.table, args.checkpoint, interval=args.interval
    )


@_register_job(*_LANDED_STREAM_OPTIONS, "output")
def stream_profiles(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream landed feeds into one profile snapshot per event."""
    return start_profiles(
        spark, args.input, args.output, args.checkpoint, **_get_trigger_options(args)
    )


@_register_job(*_LANDED_STREAM_OPTIONS, "table")
def card_state(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of current card state."""
    return lookups.start_card_state(
        spark, args.input, args.table, args.checkpoint, **_get_trigger_options(args)
    )


@_register_job(*_LANDED_STREAM_OPTIONS, "table")
def daily_spend(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of daily spending by category."""
    return lookups.start_daily_spend(
        spark, args.input, args.table, args.checkpoint, **_get_trigger_options(args)
    )


@_register_job(*_LANDED_STREAM_OPTIONS, "table")
def booking_ledger(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a deduplicated ledger with the latest version of each booking."""
    return start_ledger(
        spark, args.input, args.table, args.checkpoint, **_get_trigger_options(args)
    )


@_register_job(*_SOURCE_OPTIONS, "output")
def ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append new raw records to a folder of landed tables."""
    return start_ingest(spark, _build_source(args), args.output, interval=args.interval)


@_register_job("input", "output", *_POLICY_OPTIONS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Replay landed feeds into a table of decisions."""
    run_backfill(
        spark,
        args.input,
        args.output,
        args.thresholds,
        args.scorer,
        decide_on_scorer_failure=args.decide_on_scorer_failure,
    )


@_register_job("input", "output", *_POLICY_OPTIONS)
def walk_forward(spark: SparkSession, args: Namespace) -> None:
    """Replay landed feeds into decisions, with baselines built month by month."""
    run_walk_forward(spark, args.input, args.output, _build_policy(args))


@_register_job("input", *_SINK_OPTIONS, "parallel", "full", *_POLICY_OPTIONS)
def publish_decisions(spark: SparkSession, args: Namespace) -> None:
    """Replay landed feeds into decision messages."""
    publish_fn = (
        publish.publish_full_profiles if args.full else publish.publish_decisions
    )
    publish_fn(
        spark, args.input, _build_destination(args.to, args), _build_policy(args)
    )


@_register_job("input", *_SINK_OPTIONS, "parallel")
def publish_activity(spark: SparkSession, args: Namespace) -> None:
    """Publish landed transactions and app events as messages."""
    publish.publish_activity(spark, args.input, _build_destination(args.to, args))


@_register_job(
    "input",
    "output",
    "quiet-hours",
    "sink",
    "kafka-options",
    "max-message-bytes",
    *_POLICY_OPTIONS,
)
def push_outbox(spark: SparkSession, args: Namespace) -> None:
    """Replay landed feeds into customer push notifications."""
    sink = args.sink and _build_destination(args.sink, args)
    run_outbox(
        spark, args.input, args.output, args.quiet_hours, _build_policy(args), sink=sink
    )


@_register_job("input", *_SINK_OPTIONS, "as-of")
def build_baselines(spark: SparkSession, args: Namespace) -> None:
    """Compute and publish every customer's baseline."""
    baselines.publish_baselines(
        spark, args.input, _build_destination(args.to, args), args.as_of
    )


@_register_job("input", "table", "as-of")
def refresh_totals(spark: SparkSession, args: Namespace) -> None:
    """Refresh stored window totals up to the as-of time."""
    transactions = read_landed_table(spark, args.input, TRANSACTIONS)
    with window_totals.get_totals_table(spark, args.table) as table:
        window_totals.refresh_totals(table, transactions, args.as_of)


@_register_job("input", "output")
def snapshots(spark: SparkSession, args: Namespace) -> None:
    """Write a profile snapshot after every event."""
    profiles.write_snapshots(spark, args.input, args.output)


@_register_job("input", "table", "until")
def merge_profiles(spark: SparkSession, args: Namespace) -> None:
    """Update stored profiles with the rows that arrived since the last run."""
    profiles.merge_profiles(spark, args.input, args.table, args.until)


@_register_job("input", "output", "train-before")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train all five models and save each to its own subfolder."""
    feeds = LandedFeeds(spark, args.input)
    output = args.output
    intent.classify_intents(feeds, args.train_before, f"{output}/intent")
    categories.predict_categories(
        feeds[TRANSACTIONS], args.train_before, f"{output}/category"
    )
    propensity.risk_scores(feeds, f"{output}/risk")
    propensity.opportunity_scores(feeds, f"{output}/opportunity")
    peer_groups.peer_groups(feeds[TRANSACTIONS], f"{output}/peer_groups")


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the selected job's options. The job function is stored in the ``run`` attribute."""
    parser = argparse.ArgumentParser(prog="ledgerpulse")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for job_fn, options in _JOBS.items():
        job_parser = subparsers.add_parser(
            job_fn.__name__.replace("_", "-"), help=job_fn.__doc__
        )
        job_parser.set_defaults(run=job_fn)
        for option in options:
            job_parser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    # Stop the session to close the state stores; the JVM can abort if it exits during compaction.
    with build_session(f"ledgerpulse {args.job}") as spark:
        query = args.run(spark, args)
        if query is not None:
            query.awaitTermination()
