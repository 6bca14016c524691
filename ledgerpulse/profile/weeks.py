"""Per-customer weeks: 168-hour tumbling windows over arrival time, anchored at the first event."""

from __future__ import annotations

from ledgerpulse.functions.times import WEEK_US
from ledgerpulse.operators.running import count, running_first, running_max
from ledgerpulse.profile.build import ProfileFeature

WEEKLY = ("week_epoch",)
"""The ``restarts`` value for features that reset each week."""

EVENT_COUNT = ProfileFeature(running={"event_count": count("is_event")})

# Only events advance the week, so an inactive customer's weekly counters remain available.
WEEK = ProfileFeature(
    inputs={"event_us": "IF(is_event, unix_micros(record_ts), NULL)"},
    running={
        "first_event_us": running_first("event_us"),
        "newest_event_us": running_max("event_us"),
    },
    derived={
        "week_epoch": f"(newest_event_us - first_event_us) div {WEEK_US}",
        "next_reset": f"timestamp_micros(first_event_us + (week_epoch + 1) * {WEEK_US})",
    },
)
