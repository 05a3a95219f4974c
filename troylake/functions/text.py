"""Parse dates, timestamps and numbers from dirty strings. Invalid input returns null and never raises.

Spark's casts accept formats the feeds do not intend (`1.5d`, `0x1p3`, seven-digit years, a time without a date), so
each cast is guarded by a regex that defines the accepted formats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_and,
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    right,
    timestamp_micros,
    unix_micros,
    when,
)

ASCII_SPACE = " \t\n\v\f\r"

_DATE_PATTERN = r"(?s)\A\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*+)?)?)?\s*\z"
_TIMESTAMP_PATTERN = r"\A\s*(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\s*\z"
_NUMBER_PATTERN = r"(?i)\A\s*(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|[+-]?inf(?:inity)?)\s*\z"
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"


def trim_ascii(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace from `text`."""
    return btrim(text, lit(ASCII_SPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, since CSV cannot distinguish them from missing values."""
    return when(text != "", text)


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-M-d` date, ignoring any time or offset. `yyyy` and `yyyy-M` default to the period's first day."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. The time zone defaults to UTC and the time to midnight."""
    trimmed = trim_ascii(text)
    local_time = left(trimmed, length(trimmed) - len("+HH:mm"))
    offset = right(trimmed, lit(len("+HH:mm")))
    offset_micros = offset.try_cast("interval hour to minute").cast("long") * 60_000_000

    def parse_as_utc(prefix: Column, suffix: str = "Z") -> Column:
        return concat(prefix, lit(suffix)).try_cast("timestamp")

    instant = (
        when(text.contains("Z"), text.try_cast("timestamp"))
        .when(length(trimmed) == len("yyyy-MM-dd"), parse_as_utc(trimmed, "T00:00:00Z"))
        .when(
            offset.substr(1, 1).isin("+", "-"),
            timestamp_micros(unix_micros(parse_as_utc(local_time)) - offset_micros),
        )
        .otherwise(parse_as_utc(trimmed))
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), instant)


def parse_price(text: Column) -> Column:
    """Parse a decimal number, `NaN` or infinity as a double. Thousands separators are not accepted."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_integer(text: Column) -> Column:
    """Check whether `text` consists of an optional sign followed by digits."""
    return text.rlike(_INTEGER_PATTERN)


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the first of `integer`, `double`, `date` and `string` that matches every non-null value."""
    type_checks = {
        "integer": is_integer(text),
        "double": parse_price(text).isNotNull(),
        "date": parse_date(text).isNotNull(),
    }
    matching_types = (
        when(bool_and(when(text.isNotNull(), is_valid)), name)
        for name, is_valid in type_checks.items()
    )
    return coalesce(*matching_types, lit("string"))
