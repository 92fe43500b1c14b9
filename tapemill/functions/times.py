"""Timestamp arithmetic in Unix microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def instant(dt: datetime) -> str:
    """Format `dt` as a TIMESTAMP literal."""
    return f"timestamp_micros({to_micros(as_utc(dt) - EPOCH)}L)"


def in_time_range(time: str, start: datetime | None, end: datetime | None) -> str:
    """Check that `time` is between `start` and `end` inclusive; None means unbounded."""
    conditions = [
        f"{time} {op} {instant(dt)}" for op, dt in ((">=", start), ("<=", end)) if dt
    ]
    return " AND ".join(conditions) or "true"


def shift_timestamp(time: str, offset: timedelta) -> str:
    return f"timestamp_micros(unix_micros({time}) + {to_micros(offset)}L)"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def floor_to_multiple(number: str, step: int | str) -> str:
    """Round an integer down to a multiple of `step`, toward negative infinity."""
    return f"({number} - pmod({number}, {step}))"


def time_bucket_start(time: str, width: timedelta) -> str:
    """Return the start of the epoch-aligned bucket [start, start + width) containing `time`."""
    return f"timestamp_micros({floor_to_multiple(f'unix_micros({time})', to_micros(width))})"


def time_bucket_index(time: str, width: timedelta) -> str:
    """Return the index of the bucket containing `time`, where bucket 0 starts at the epoch."""
    return f"({floor_to_multiple(f'unix_micros({time})', to_micros(width))} div {to_micros(width)})"


def utc_date(time: str) -> str:
    return f"date_from_unix_date(int({time_bucket_index(time, DAY)}))"
