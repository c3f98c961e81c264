"""Casts from JSON values, given as strings, to column types. Invalid values become null."""

from __future__ import annotations

# ISO 8601 timestamp components. Spark's cast is more lenient: it reads "12:30" as a time today.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Stricter than Spark's cast, which also accepts Java literals such as "1d" and "0x1p-1".
_DECIMAL_PATTERN = r"^\s*[+-]?[\d.]+(?:[eE][+-]?\d+)?\s*\z"


def to_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp. A missing offset means UTC, regardless of session time zone."""
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {text}
        WHEN {text} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN overlay({text}, ':00', 17, 0)
        WHEN {text} RLIKE r'^{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?)?\z'
            THEN string(try_cast({text} AS timestamp_ntz)) || 'Z'
        END AS timestamp)"""


def to_bigint(text: str) -> str:
    """Cast to bigint, rounding decimal and scientific notation to the nearest integer."""
    rounded = f"try_cast(try_cast({text} AS decimal(19, 0)) AS bigint)"
    return f"coalesce(try_cast({text} AS bigint), {rounded})"


def to_double(text: str) -> str:
    """Cast to a finite double. NaN becomes null because Spark orders it above every threshold."""
    number = f"try_cast({text} AS double)"
    # Zero times infinity is NaN, so nanvl also nulls out infinities.
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', nanvl({number} + 0 * {number}, NULL), NULL)"


def to_boolean(text: str) -> str:
    """Parse ``true`` or ``false``, ignoring case; any other value becomes null."""
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


_CONVERSIONS = {
    "timestamp": to_instant,
    "bigint": to_bigint,
    "double": to_double,
    "boolean": to_boolean,
}


def cast_string(text: str, sql_type: str) -> str:
    """Cast ``text`` to a string, timestamp, bigint, double or boolean."""
    return text if sql_type == "string" else _CONVERSIONS[sql_type](text)
