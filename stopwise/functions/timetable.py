"""Parse timetable string fields. Malformed values become null.

The patterns end in ``\\z`` because ``$`` would also accept a trailing line break.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, substring, substring_index, when

from stopwise.functions import ColumnOrName, as_column


def clock_seconds(clock: ColumnOrName) -> Column:
    """Parse an ``H:MM:SS`` time as seconds since midnight, allowing hours up to 999."""
    clock = as_column(clock)
    hours = substring_index(clock, ":", 1).try_cast("long")
    minutes = substring(clock, -5, 2).try_cast("long")
    seconds = substring(clock, -2, 2).try_cast("long")
    is_valid = clock.rlike(r"^[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]\z")
    return when(is_valid, hours * 3600 + minutes * 60 + seconds)


def sequence_number(text: ColumnOrName) -> Column:
    """Parse a stop sequence of one to nine ASCII digits as a long."""
    text = as_column(text)
    return when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("long"))


def whole_number(text: ColumnOrName) -> Column:
    """Parse ASCII digits of any length as a long, for matching stop sequences from feeds."""
    text = as_column(text)
    return when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal as a double, rejecting exponents, plus signs, padding and decimal commas."""
    text = as_column(text)
    return when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def calendar_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYYMMDD`` string as a date; null if it is not a valid calendar date."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
