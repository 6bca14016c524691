"""Queries for pattern detection, scoring, decisions and publishing. Scores come from the stub model."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators import decisions
from ledgerpulse.operators.enrichment import (
    DECISION_COLUMNS,
    Policy,
    detect_events,
    enrich_events,
)
from ledgerpulse.plans import publish
from ledgerpulse.plans.backfill import run_backfill
from ledgerpulse.plans.outbox import run_outbox
from ledgerpulse.plans.walk_forward import BASELINE_SUMMARY_COLUMNS, run_walk_forward
from ledgerpulse.queries import EVENT_KEY
from ledgerpulse.scoring import events as scoring
from ledgerpulse.scoring.scorers import STAND_IN_SCORER, python_scorer, service_scorer
from ledgerpulse.scoring.stand_in import stand_in_model, stand_in_service
from ledgerpulse.session import with_setting
from ledgerpulse.sinks.folders import create_scratch_folder
from ledgerpulse.sinks.messages import MESSAGE_CODEC, FolderSink
from ledgerpulse.sources.landed import LandedFeeds

SERVICE_URL_SETTING = "spark.ledgerpulse.modelServiceUrl"
STUB_POLICY = Policy(scorer=STAND_IN_SCORER)


def detect_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the patterns detected for each event."""
    return detect_events(LandedFeeds(spark, sf_dir)).select(*EVENT_KEY, "patterns")


def scoring_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 12 model input features for each event."""
    feature_columns = (
        f"request.{name}" for name in scoring.REQUEST_FIELDS if name not in EVENT_KEY
    )
    requests = scoring.with_requests(detect_events(LandedFeeds(spark, sf_dir)))
    return requests.select(*EVENT_KEY, *feature_columns)


def _query_scores(
    spark: SparkSession, sf_dir: str, scorer: scoring.Scorer
) -> DataFrame:
    detected_events = detect_events(
        LandedFeeds(spark, sf_dir), read=scoring.REQUEST_FIELDS.values()
    )
    scored_events = scoring.score_events(detected_events, scorer)
    return scored_events.select(
        *EVENT_KEY, "intent_class", "risk_score", "opportunity_score", "scored"
    )


def score_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each event with a Python function, falling back to safe defaults on error or timeout."""
    return _query_scores(spark, sf_dir, python_scorer(stand_in_model))


def score_events_remote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each event with the model service at ``spark.ledgerpulse.modelServiceUrl``.

    If the URL is not set, warn and do a dry run in which a stub service handles the JSON requests.
    """
    url = spark.conf.get(SERVICE_URL_SETTING, None)
    if not url:
        message = f"Dry run: {SERVICE_URL_SETTING} is not set, so a stand-in makes up the scores"
        warnings.warn(message, stacklevel=2)
    return _query_scores(spark, sf_dir, service_scorer(url or stand_in_service))


def classify_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each detected pattern with its code, urgency and action."""
    classified = decisions.classify_patterns(detect_patterns(spark, sf_dir))
    return classified.select(*EVENT_KEY, "pattern", "code", "urgency", "action")


def decided_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full pipeline from landed feeds to decisions as one DataFrame, without writing output."""
    return enrich_events(LandedFeeds(spark, sf_dir), STUB_POLICY).select(
        *DECISION_COLUMNS
    )


def next_best_action(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single urgency and next action for each event."""
    decision_exprs = ("size(patterns) AS pattern_count", "urgency", "next_action")
    return decided_events(spark, sf_dir).selectExpr(*EVENT_KEY, *decision_exprs)


def enrich_events_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the backfill job and return the decisions table it writes."""
    output_path = create_scratch_folder(spark, "backfill").path
    return run_backfill(spark, sf_dir, output_path, scorer=STAND_IN_SCORER)


def walk_forward_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the decision for each event, using point-in-time monthly baselines."""
    output_path = create_scratch_folder(spark, "walk_forward").path
    event_decisions = run_walk_forward(spark, sf_dir, output_path, STUB_POLICY)
    return event_decisions.select(
        *EVENT_KEY, *BASELINE_SUMMARY_COLUMNS, "patterns", "urgency", "next_action"
    )


def push_outbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each candidate push notification with its status: sent, suppressed or no consent."""
    output_path = create_scratch_folder(spark, "push_outbox").path
    outbox = run_outbox(spark, sf_dir, output_path, policy=STUB_POLICY)
    candidate_columns = ("kind", "seq", "code", "customer_id", "record_ts")
    return outbox.select(*candidate_columns, "status", "last_sent_at")


def _parse_messages(messages: DataFrame, schema: str, *columns: str) -> DataFrame:
    parsed_messages = messages.selectExpr(
        "*", f"from_json(message, '{schema}') AS body"
    )
    return parsed_messages.selectExpr(
        *messages.columns, *(f"body.{column}" for column in columns)
    )


def publish_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish event messages and return them with selected fields parsed from the JSON payload."""
    sink = FolderSink(create_scratch_folder(spark, "activity_messages").path)
    publish.publish_activity(spark, sf_dir, sink)
    schema = "transactionId string, eventTimestamp bigint, description string"
    columns = ("transactionId AS event_id", "eventTimestamp AS ts_ms", "description")
    return _parse_messages(sink.read(spark), schema, *columns)


def publish_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish decision messages and return them with the decision parsed from the JSON payload."""
    sink = FolderSink(create_scratch_folder(spark, "decision_messages").path)
    publish.publish_decisions(spark, sf_dir, sink, STUB_POLICY)
    schema = "urgency string, nextAction string, detectedPatterns array<string>"
    columns = ("urgency", "nextAction AS next_action", "detectedPatterns AS patterns")
    return _parse_messages(sink.read(spark), schema, *columns)


def publish_full_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return decision messages that include the full nested profile.

    Writing the result to Parquet uses the messages' compression codec unless the writer sets one.
    """
    sink = FolderSink(create_scratch_folder(spark, "full_profile_messages").path)
    publish.publish_full_profiles(spark, sf_dir, sink, STUB_POLICY)
    return with_setting(
        sink.read(spark), "spark.sql.parquet.compression.codec", MESSAGE_CODEC
    )
