"""Event timestamp parsing and UTC date arithmetic."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_dt_interval,
    octet_length,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\z"
)

# Epoch seconds at the start of the year 1 and at the end of the year 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

SECONDS_PER_DAY = 86_400


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Returns null for any other format.

    Spark's built-in cast is too lenient for validation: it accepts `2025` and `10:00:00` as timestamps.
    """
    text = trim(text)
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    suffix = (
        when(octet_length(text) == 10, "T00:00:00Z").when(has_offset, "").otherwise("Z")
    )
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), concat(text, suffix)).try_cast(
        "timestamp"
    )


def epoch_as_iso_text(number: Column) -> Column:
    """Format epoch seconds as a UTC timestamp string. Returns null outside the years 1 to 9999."""
    seconds = number.try_cast("decimal(18,6)")
    elapsed = make_dt_interval(secs=when(seconds.between(*EPOCH_RANGE), seconds))
    return (expr("TIMESTAMP_NTZ'1970-01-01'") + elapsed).cast("string")


def parse_timestamp(column: Column, data_type: str) -> Column:
    """Convert a column of the Spark type `data_type` to a timestamp. Invalid values become null."""
    if data_type == "timestamp":
        return column
    if data_type in ("int", "bigint", "double") or data_type.startswith("decimal"):
        return parse_iso_timestamp(epoch_as_iso_text(column))
    return parse_iso_timestamp(column.cast("string"))


def time_bucket(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing `ts`. `duration` is truncated to whole seconds."""
    return floor(unix_seconds(ts) / int(duration.total_seconds()))


def time_bucket_start(bucket: Column, duration: timedelta) -> Column:
    return timestamp_seconds(bucket * int(duration.total_seconds()))


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(time_bucket(ts, timedelta(days=1)).cast("int"))


def utc_date_string(ts: Column | str) -> Column:
    """Return the UTC date as `yyyy-MM-dd`, the format used in partition directory names."""
    return utc_date(ts).cast("string")


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(ts), "week")


def utc_month(ts: Column | str) -> Column:
    return trunc(utc_date(ts), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would follow the session time zone's DST changes."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def date_literal(day: date | str) -> Column:
    return lit(str(day)).cast("date")


def normalize_iso_dates(dates: date | str | Iterable[date | str]) -> list[str]:
    """Validate one or more dates and return them deduplicated and sorted as `yyyy-MM-dd` strings."""
    if isinstance(dates, (date, str)):
        dates = [dates]
    return sorted({date.fromisoformat(str(day)).isoformat() for day in dates})


def group_consecutive_days(days: Iterable[str]) -> list[tuple[str, str]]:
    """Group consecutive days into inclusive (start, end) ranges."""
    ranges: list[tuple[str, str]] = []
    for day in sorted(set(days)):
        start = (
            ranges.pop()[0] if ranges and shift_date(ranges[-1][1], 1) == day else day
        )
        ranges.append((start, day))
    return ranges


def is_on_utc_days(ts: str, days: Iterable[str]) -> Column:
    """Return true where `ts` falls on one of the given UTC days.

    Combines a range predicate, which lets Parquet skip row groups, with an exact set lookup.
    """
    epoch_days = sorted(
        (date.fromisoformat(day) - date(1970, 1, 1)).days for day in days
    )
    if not epoch_days:
        return lit(False)
    start, end = (
        timestamp_seconds(lit(number * SECONDS_PER_DAY))
        for number in (epoch_days[0], epoch_days[-1] + 1)
    )
    in_days = expr(
        f"floor(unix_seconds({ts}) / {SECONDS_PER_DAY}) IN ({', '.join(f'{n}L' for n in epoch_days)})"
    )
    return (col(ts) >= start) & (col(ts) < end) & in_days


def shift_date(day: date | str, days: int) -> str:
    """Shift a date by `days`, clamping the result to the supported date range."""
    ordinal = date.fromisoformat(str(day)).toordinal() + days
    return date.fromordinal(min(max(ordinal, 1), date.max.toordinal())).isoformat()
