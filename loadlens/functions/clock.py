"""Wall-clock arithmetic on ``timestamp_ntz``.

``date_trunc`` and ``timestamp_diff`` use the session time zone, which shifts timestamps around daylight saving time
transitions. These expressions count from a fixed epoch instead, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal, so that predicates on it are pushed down to the Parquet scan."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference in seconds, as a decimal with six places."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference in microseconds."""
    return (seconds_between(start, end) * MICROS_PER_SECOND).cast("long")


def add_seconds(timestamp: Column | str, seconds: float) -> Column:
    """Add ``seconds``, which may be negative or fractional, to ``timestamp``."""
    return F.timestamp_add(
        "MICROSECOND", F.lit(round(seconds * MICROS_PER_SECOND)), timestamp
    )


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to non-negative microseconds since ``date.min``, for lossless storage in Python state."""
    return micros_between(start_of_day(date.min), timestamp)


def from_micros(micros: Column | str) -> Column:
    """Convert a :func:`to_micros` value back to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, start_of_day(date.min))


def micros_to_date(micros: int) -> date:
    """Convert a :func:`to_micros` value to a date."""
    return date.fromordinal(micros // (DAY * MICROS_PER_SECOND) + 1)


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length, midnight-aligned period. ``unix_timestamp`` applies no time zone here."""
    return F.floor(F.unix_timestamp(timestamp) / seconds)


def period_from_number(period_index: Column | str, seconds: int) -> Column:
    """Return the start of the period with the given :func:`period_number` index."""
    return F.timestamp_add(
        "SECOND", _to_column(period_index) * seconds, start_of_day(date(1970, 1, 1))
    )


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its minute, hour, day or other period."""
    return period_from_number(period_number(timestamp, seconds), seconds)


def minute_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed, matching the database's semantics: 10:00:59 to 10:01:00 counts as one."""
    return period_number(end, MINUTE) - period_number(start, MINUTE)
