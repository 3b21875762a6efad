"""Date and time arithmetic in the session time zone, which the library sets to UTC."""

from datetime import UTC, date, datetime, time, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

TimestampLike = datetime | date | str


def to_utc(timestamp: TimestampLike) -> datetime:
    """Convert to a UTC datetime, treating dates as midnight and naive datetimes as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if not isinstance(timestamp, datetime):
        timestamp = datetime.combine(timestamp, time())
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def timestamp_literal(timestamp: TimestampLike | None) -> str:
    """Build a SQL timestamp literal, normalizing the value with `to_utc`."""
    if timestamp is None:
        return "cast(NULL AS timestamp)"
    return (
        f"timestamp_micros({(to_utc(timestamp) - _EPOCH) // timedelta(microseconds=1)})"
    )


def month_number(timestamp: str) -> str:
    """Return months since January 1970, a compact grouping key in which consecutive months differ by one."""
    return f"((year({timestamp}) - 1970) * 12 + month({timestamp}) - 1)"


def month_start(month_index: str) -> str:
    """Return the first day of the month with the given `month_number`."""
    return f"add_months(DATE '1970-01-01', {month_index})"


def month_label(month_index: str) -> str:
    """Format a `month_number` as yyyy-MM."""
    return f"date_format({month_start(month_index)}, 'yyyy-MM')"


def seconds_between(start: str, end: str) -> str:
    """Return whole seconds from `start` to `end`, rounded towards negative infinity."""
    micros = f"(unix_micros({end}) - unix_micros({start}))"
    return f"(({micros} - pmod({micros}, 1000000)) div 1000000)"
