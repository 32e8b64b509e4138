"""Time arithmetic and calendar features.

Timestamps are timezone-naive (``timestamp_ntz``), and nothing here depends on the session timezone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)
SUNDAY, SATURDAY = 1, 7


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_sql(timestamp: datetime) -> str:
    """Format a naive datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"times must not carry a zone, got {timestamp.isoformat()}")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def timestamp_lit(timestamp: datetime) -> Column:
    """Convert a naive datetime to a literal column."""
    return F.expr(timestamp_sql(timestamp))


def interval_lit(duration: timedelta) -> Column:
    """Convert a duration to an interval literal column."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch."""
    seconds = (as_column(timestamp) - timestamp_lit(EPOCH)).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("long")


def as_utc(timestamp: ColumnOrName) -> Column:
    """Interpret a naive timestamp as UTC, returning the timestamp type that watermarks require."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_utc(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC; the inverse of ``as_utc``."""
    return timestamp_lit(EPOCH) + interval_lit(MICROSECOND) * F.unix_micros(timestamp)


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(timestamp)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``; 23:00 to 01:00 the next day counts as one."""
    return F.datediff(end, start)


def calendar_columns(timestamp: ColumnOrName, prefix: str = "tx_") -> dict[str, Column]:
    """Return year, quarter, month, day-of-month, hour and day-of-week columns."""
    return {
        f"{prefix}year": F.year(timestamp),
        f"{prefix}quarter": F.quarter(timestamp),
        f"{prefix}month": F.month(timestamp),
        f"{prefix}day": F.dayofmonth(timestamp),
        f"{prefix}hour": F.hour(timestamp),
        "day_of_week": day_of_week(timestamp),
    }


def weekend_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return weekend label and flag columns. A null timestamp is treated as a weekday."""
    is_weekend = day_of_week(timestamp).isin(SUNDAY, SATURDAY)
    return {
        "day_type": F.when(is_weekend, "Weekend").otherwise("Weekday"),
        "is_weekend": F.when(is_weekend, 1).otherwise(0),
    }
