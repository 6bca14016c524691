"""Time arithmetic in UTC, independent of the session time zone. A day is always 24 hours."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

DAY_MS = 86_400_000
WEEK_US = 7 * DAY_MS * 1000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def epoch_ms(instant: datetime) -> int:
    """Convert ``instant`` to whole epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_dt = instant if instant.tzinfo else instant.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(milliseconds=1)


def timestamp(instant: datetime) -> str:
    """Format ``instant`` as a SQL timestamp with millisecond precision."""
    return f"timestamp_millis({epoch_ms(instant)})"


def utc_date(millis: str) -> str:
    """Return SQL for the UTC calendar date of an epoch-millisecond expression."""
    return f"date_from_unix_date(int(floor(({millis}) / {DAY_MS})))"


def parse_instant(text: str) -> str:
    """Return SQL that parses ISO 8601 to epoch milliseconds; null if invalid or missing a zone."""
    return f"IF({text} RLIKE r'{_ISO_INSTANT}', unix_millis(try_cast({text} AS timestamp)), NULL)"
