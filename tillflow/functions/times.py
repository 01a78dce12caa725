"""Date, hour and age expressions. Timestamps are epoch milliseconds and day boundaries are UTC."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    try_multiply,
    try_subtract,
    unix_millis,
    when,
    year,
)

from tillflow.functions.columns import ColumnOrName, column

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
DAY_MICROS = 1000 * DAY_MS

# A cast alone accepts other formats and is slow to fail. These patterns check all but leap years.
_MONTH_DAY_PATTERN = (
    r"(0[1-9]|1[0-2])-(0[1-9]|[12]\d)|(0[13-9]|1[0-2])-30|(0[13578]|1[02])-31"
)
_DATE_PATTERN = rf"\A\d{{4}}-({_MONTH_DAY_PATTERN})\z"
_TIMESTAMP_PATTERN = (
    rf"\A\d{{4}}-({_MONTH_DAY_PATTERN}) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)


def midnight_millis(day: date) -> int:
    """Return midnight UTC on the given date as epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def event_date(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(column(millis) / DAY_MS).try_cast("int"))


def event_hour(millis: ColumnOrName) -> Column:
    """Extract the UTC hour from epoch milliseconds as a two-digit string."""
    return _pad_two_digits(floor(pmod(column(millis), lit(DAY_MS)) / HOUR_MS))


def arrival_day() -> Column:
    """Return a record's UTC arrival date, aliased as `day`."""
    return event_date(unix_millis("arrived_at")).alias("day")


def time_bucket_start(millis: ColumnOrName, bucket_ms: int) -> Column:
    """Floor a timestamp to the start of its UTC-aligned bucket, or null on long underflow."""
    millis = column(millis)
    return try_subtract(millis, pmod(millis, lit(bucket_ms)))


def hours_of_day() -> Column:
    """Return an array of the hours '00' to '23'."""
    return transform(sequence(lit(0), lit(23)), _pad_two_digits)


def wall_clock_millis(millis: ColumnOrName, zone: str) -> Column:
    """Shift a timestamp so that its UTC date and hour match the local time in `zone`."""
    timestamp = timestamp_micros(try_multiply(millis, lit(1000)))
    return coalesce(unix_millis(from_utc_timestamp(timestamp, zone)), millis)


def text_millis(text: ColumnOrName) -> Column:
    """Parse a UTC `yyyy-MM-dd HH:mm:ss` string to epoch milliseconds, or null if invalid."""
    text = column(text)
    timestamp = concat(text, lit("Z")).try_cast("timestamp")
    return when(text.rlike(_TIMESTAMP_PATTERN), unix_millis(timestamp))


def text_date(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string to a date, or null if invalid."""
    text = column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("date"))


def parse_birth_date(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd` string to a date, or null if invalid."""
    text = column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def age_on(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age in completed years on `as_of_date`, or null if it precedes `birth_date`.

    Someone born on 29 February turns a year older on 1 March in non-leap years.
    """
    birth_date = column(birth_date)
    as_of_date = column(as_of_date)
    return when(
        birth_date <= as_of_date,
        ((_to_yyyymmdd(as_of_date) - _to_yyyymmdd(birth_date)) / 10_000).cast("int"),
    )


def _to_yyyymmdd(day: Column) -> Column:
    return year(day).cast("long") * 10_000 + month(day) * 100 + dayofmonth(day)


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
