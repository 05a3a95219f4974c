"""Date and time expressions. Timestamp fields use epoch arithmetic, so they are UTC in any session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    least,
    lit,
    month,
    pmod,
    quarter,
    substring,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# 1970-01-01 was a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def to_micros(interval: timedelta) -> int:
    """Convert `interval` to microseconds."""
    return interval // timedelta(microseconds=1)


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Truncate `timestamp` to the start of its UTC minute, hour or other epoch-aligned `interval`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def shift_time(timestamp: Column, interval: timedelta) -> Column:
    """Shift `timestamp` by exactly `interval`, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(interval))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def month_label(date: Column) -> Column:
    """Format `date` as a `yyyy-MM` string."""
    return substring(date.cast("string"), 1, len("yyyy-MM"))


def week_number(date: Column) -> Column:
    """Return the Monday-based week index since the epoch. Consecutive weeks differ by one, even across years."""
    return floor((unix_date(date) + _EPOCH_WEEKDAY) / 7).cast("int")


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""

    def count_weekdays_before(date: Column) -> Column:
        return week_number(date) * 5 + least(weekday(date), lit(5))

    return count_weekdays_before(end) - count_weekdays_before(date_add(start, 1))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Extract the `year`, `quarter`, `month` and `day` from a date."""
    return {
        "year": year(date),
        "quarter": quarter(date),
        "month": month(date),
        "day": dayofmonth(date),
    }


def date_key(date: Column) -> Column:
    """Encode a date as a `yyyyMMdd` integer key."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def second_of_day(timestamp: Column) -> Column:
    """Return the seconds since UTC midnight, truncating fractional seconds."""
    return pmod(unix_seconds(timestamp), lit(DAY // SECOND)).cast("int")


def clock_parts(seconds: Column) -> dict[str, Column]:
    """Split seconds since midnight into `hour`, `minute`, `second` and an `HH:mm:ss` label (`full_time`)."""
    hour = (seconds / 3600).cast("int")
    minute = (seconds % 3600 / 60).cast("int")
    second = seconds % 60
    label = format_string("%02d:%02d:%02d", hour, minute, second)
    return {"hour": hour, "minute": minute, "second": second, "full_time": label}


def time_key(seconds: Column) -> Column:
    """Encode seconds since midnight as an `HHmmss` integer key, e.g. 507 for 00:05:07."""
    parts = clock_parts(seconds)
    return parts["hour"] * 10_000 + parts["minute"] * 100 + parts["second"]


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal, treating a naive `value` as UTC."""
    return lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return `loaded_at` (default: now) as a literal, so all actions and retries in a run use the same load time."""
    return timestamp_literal(loaded_at or datetime.now(timezone.utc))
