"""Detection, scoring and decision steps for profiled events, shared by backfill and the live job."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerpulse.operators.decisions import decide
from ledgerpulse.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    detect_patterns,
    get_required_features,
    patterns_sql,
)
from ledgerpulse.profile.build import ProfileFeature, build_event_profiles
from ledgerpulse.scoring.events import SCORING_PROFILE_FEATURES, Scorer, score_events
from ledgerpulse.sources.schemas import Feeds

DECISION_FEATURES = (*get_required_features(), *SCORING_PROFILE_FEATURES)
DECISION_COLUMNS = (
    "kind",
    "seq",
    "customer_id",
    "event_id",
    "ts_ms",
    "balance",
    "patterns",
    "intent_class",
    "risk_score",
    "opportunity_score",
    "urgency",
    "next_action",
)


@dataclass(frozen=True)
class Policy:
    """Configuration for pattern detection, scoring and decisions."""

    thresholds: Thresholds = DEFAULT_THRESHOLDS
    scorer: Scorer | None = None
    decide_on_scorer_failure: bool = False

    def apply(self, profiles: DataFrame) -> DataFrame:
        """Add patterns, scores and decisions without a shuffle. Requires ``DECISION_FEATURES``."""
        return self.respond(detect_patterns(profiles, self.thresholds))

    def respond(self, events: DataFrame) -> DataFrame:
        """Add scores and decisions to events that already have a ``patterns`` column."""
        scored = score_events(events, self.scorer)
        return decide(scored, decide_on_scorer_failure=self.decide_on_scorer_failure)


def detect_events(
    feeds: Feeds,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    read: Iterable[str] = (),
) -> DataFrame:
    """Return each event with its profile and ``patterns``.

    See ``build_profile_history`` for ``read``.
    """
    profiles = build_event_profiles(
        feeds, *DECISION_FEATURES, read=[patterns_sql(thresholds), *read]
    )
    return detect_patterns(profiles, thresholds)


def enrich_events(
    feeds: Feeds, policy: Policy, *extra_features: ProfileFeature
) -> DataFrame:
    """Return each event with its profile, patterns, scores, urgency and next action."""
    return policy.apply(
        build_event_profiles(feeds, *DECISION_FEATURES, *extra_features)
    )
