"""Timestamp and epoch conversions. All use UTC, regardless of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from stopwise.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def as_utc(value: datetime | date | str) -> datetime:
    """Convert a datetime, date or ISO-8601 string to a UTC datetime.

    Dates map to midnight, and naive values are assumed to be UTC.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    elif not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_to_clamped_date(seconds: int) -> date:
    """Convert epoch seconds to a date, clamped to the years 1 to 9999."""
    lower, upper = _EPOCH_SECONDS_RANGE
    return date(1970, 1, 1) + timedelta(
        days=min(max(seconds, lower), upper) // SECONDS_PER_DAY
    )


def _null_if_out_of_range(seconds: ColumnOrName) -> Column:
    seconds = as_column(seconds)
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)


def _epoch_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return timestamp_seconds(_null_if_out_of_range(seconds))


def epoch_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a date; null outside the years 1 to 9999."""
    return _epoch_to_date(_null_if_out_of_range(seconds))


def epoch_hour(seconds: ColumnOrName) -> Column:
    """Extract the hour of day from epoch seconds; null outside the years 1 to 9999."""
    return floor(
        pmod(_null_if_out_of_range(seconds), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    )


def is_weekend(seconds: ColumnOrName) -> Column:
    """Check whether epoch seconds fall on a Saturday or Sunday."""
    return weekday(epoch_date(seconds)) >= 5


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_to_date(unix_seconds(timestamp))


def midnight_epoch(day: ColumnOrName) -> Column:
    """Return the start of a date in epoch seconds."""
    return unix_date(day).cast("long") * SECONDS_PER_DAY


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """A timestamp as ``2024-01-01T00:00:00.000500+00:00``, leaving out a zero fraction."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    datetime_str = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast(
        "string"
    )
    micros = pmod(unix_micros(timestamp), MICROS_PER_SECOND)
    digits = lpad(micros.cast("string"), 6, "0")
    fraction = when(micros == 0, "").otherwise(concat(lit("."), digits))
    return concat(replace(datetime_str, lit(" "), lit("T")), fraction, lit("+00:00"))
