"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from earshot.functions.sql import quoted


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC; a naive datetime is assumed to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> str:
    """Format ``moment`` as a SQL timestamp literal."""
    return f"TIMESTAMP '{as_utc(moment).isoformat()}'"


def to_local_time(timestamp: str, zone: str = "UTC") -> str:
    """Convert ``timestamp`` to local time in ``zone``, truncated to the second."""
    utc = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return utc if zone == "UTC" else f"convert_timezone('UTC', {quoted(zone)}, {utc})"


def extract_date(timestamp: str, zone: str = "UTC") -> str:
    """Extract the calendar date of ``timestamp`` in ``zone``."""
    if zone == "UTC":
        return f"date_from_unix_date(int({time_bucket(timestamp, 24 * 60)}))"
    return f"date({to_local_time(timestamp, zone)})"


def extract_hour(timestamp: str, zone: str = "UTC") -> str:
    """Extract the hour (0-23) of ``timestamp`` in ``zone``."""
    if zone == "UTC":
        return f"int(pmod({time_bucket(timestamp, 60)}, 24))"
    return f"hour({to_local_time(timestamp, zone)})"


def truncate_to_period(timestamp: str, grain: str) -> str:
    """Truncate ``timestamp`` to the first day of its UTC ``'week'`` (Monday) or ``'month'``."""
    return f"trunc({extract_date(timestamp)}, {quoted(grain)})"


def time_bucket(timestamp: str, minutes: int) -> str:
    """Return the index of the epoch-aligned, ``minutes``-wide bucket containing ``timestamp``."""
    return f"floor(unix_seconds({timestamp}) / {60 * minutes})"
