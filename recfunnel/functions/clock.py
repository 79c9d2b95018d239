"""UTC date and time arithmetic on epoch microseconds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows and watermarks."""
    return f"{to_microseconds(duration)} microseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(to_microseconds(to_utc(dt) - EPOCH)))


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are treated as UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``, regardless of daylight saving time in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(duration))


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the signed, fractional time from ``start`` to ``end``, measured in ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / to_microseconds(unit)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period that contains ``timestamp``; negative before 1970."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_microseconds(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Return the start of the epoch-aligned period that contains ``timestamp``."""
    return timestamp_micros(period_index(timestamp, period) * to_microseconds(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def time_decay(
    last_seen: Column | str, now: Column | str, half_life: timedelta = DAY
) -> Column:
    """Return an exponential decay weight: 1 at ``last_seen``, halving every ``half_life``, and 0 if never seen."""
    return coalesce(F.pow(lit(0.5), elapsed_time(last_seen, now, half_life)), lit(0.0))
