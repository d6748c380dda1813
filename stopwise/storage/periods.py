"""Read only the time ranges around a batch's rows from a time-partitioned table.

A batch has one period for each day in its data. A very late row or a bad timestamp therefore adds
a scan of only its own day, rather than of every day since.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, lpad

from stopwise.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_date,
    epoch_hour,
    epoch_to_clamped_date,
)
from stopwise.schemas import TEXT
from stopwise.storage.table import NULL_PARTITION_VALUE, Partitioning, Table

# Inclusive (start, end) range in epoch seconds.
Period = tuple[int, int]

_LAST_SECOND = 2**63 - 1


def partition_by_hour(name: str, epoch_seconds: Column) -> Partitioning:
    """Partition by hour (``2025-03-10T07``), for tables whose recent rows change in every batch."""
    hour = lpad(epoch_hour(epoch_seconds).cast("string"), 2, "0")
    return Partitioning(
        name, concat(epoch_date(epoch_seconds).cast("string"), lit("T"), hour), TEXT
    )


def get_daily_periods(
    df: DataFrame, start_col: str, end_col: str | None = None
) -> list[Period]:
    """Return the minimum ``start_col`` and maximum ``end_col`` for each day of ``start_col``."""
    start = col(start_col).cast("long")
    end = col(end_col or start_col).cast("long")
    daily_bounds_df = df.groupBy(epoch_date(start)).agg(F.min(start), F.max(end))
    return [row[1:] for row in daily_bounds_df.collect()]


def expand_periods(
    periods: Sequence[Period], seconds_before: int, seconds_after: int
) -> list[Period]:
    """Extend each period by the given number of seconds at each end."""
    return [
        (start - seconds_before, min(end + seconds_after, _LAST_SECOND))
        for start, end in periods
    ]


def is_within(table: Table, time_col: str, periods: Sequence[Period]) -> Column:
    """Build a scan predicate for ``time_col`` (timestamp or epoch seconds) being in any period."""
    template = "{0} BETWEEN {1} AND {2}"
    if table.schema[time_col].dataType.typeName() == "timestamp":
        template = "{0} >= timestamp_seconds({1}) AND {0} < timestamp_seconds({2}L + 1)"
    return expr(
        " OR ".join(template.format(time_col, *period) for period in periods) or "false"
    )


def read_rows_in_periods(
    table: Table, time_col: str, periods: Sequence[Period]
) -> DataFrame:
    """Read the rows in ``periods`` from a table partitioned by the day or hour of ``time_col``."""
    bounds = [
        (_format_hour_partition(start, "00"), _format_hour_partition(end, "23"))
        for start, end in periods
    ]
    partitions = [
        partition
        for partition in table.partitions()
        if partition == NULL_PARTITION_VALUE
        or any(start[: len(partition)] <= partition <= end for start, end in bounds)
    ]
    return table.read(partitions).where(is_within(table, time_col, periods))


def _format_hour_partition(epoch_seconds: int, clamped_hour: str) -> str:
    day = epoch_to_clamped_date(epoch_seconds)
    hour = f"{epoch_seconds % SECONDS_PER_DAY // SECONDS_PER_HOUR:02d}"
    return f"{day}T{clamped_hour if day in (date.min, date.max) else hour}"
