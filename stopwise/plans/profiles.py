"""Jobs that profile, preview and sample the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics.observations import RUN_KEY
from stopwise.operators import profiling
from stopwise.plans.fragments import epoch_timestamp
from stopwise.schemas import REALTIME_TABLES, TIMETABLE_TABLES
from stopwise.sources.tables import Tables


def _profile_aggregates(column: str) -> str:
    return f"""count(*) AS row_count, count(*) FILTER ({column} = 0) AS zero_count,
    {epoch_timestamp(f"min({column})")} AS earliest, {epoch_timestamp(f"max({column})")} AS latest,
    avg({column}) AS mean_epoch, quantile_cont({column}, 0.25) AS q25_epoch,
    quantile_cont({column}, 0.5) AS median_epoch, quantile_cont({column}, 0.75) AS q75_epoch"""


def profile_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max, mean and exact quartiles of ``arrival_time`` over the whole log.

    A healthy log spans only the days it was polled on. Missing times give a minimum in 1970, and
    millisecond values give a maximum outside the valid date range.
    """
    return profiling.profile_epochs(
        Tables(spark, data_dir)["trip_updates"], "arrival_time"
    )


PROFILE_ARRIVAL_TIMES_SQL = (
    f"SELECT {_profile_aggregates('arrival_time')} FROM trip_updates"
)


def profile_vehicle_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max, mean and exact quartiles of vehicle timestamps per poll.

    In a fresh feed the quartiles are a few seconds before ``fetched_at``. In a stalled feed the lag
    grows with every poll.
    """
    positions = Tables(spark, data_dir)["vehicle_positions"]
    return profiling.profile_epochs(positions, "timestamp", by=["fetched_at"])


PROFILE_VEHICLE_TIMESTAMPS_SQL = f"""
SELECT fetched_at, {_profile_aggregates("timestamp")} FROM vehicle_positions GROUP BY fetched_at
"""


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each realtime and timetable table.

    Realtime tables are counted per ``fetched_at`` to expose polls that stored too few rows.
    """
    tables = Tables(spark, data_dir)
    return profiling.table_shapes(
        {**tables.realtime(), **tables.timetable(all_columns=True)}
    )


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {fetch_time_expr} AS fetched_at, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {name})) AS column_count FROM {name} {group_by_clause}"""
    for table_names, fetch_time_expr, group_by_clause in [
        (REALTIME_TABLES, "fetched_at", "GROUP BY fetched_at"),
        (TIMETABLE_TABLES, "NULL", ""),
    ]
    for name in table_names
)


def preview_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "trip_updates",
    sort_by: Sequence[str] | None = None,
    count: int = 20,
) -> DataFrame:
    """Return a table's first rows in a deterministic order, earliest fetched first by default."""
    df = Tables(spark, data_dir)[table]
    if sort_by is None:
        sort_by = ["fetched_at"] if "fetched_at" in df.columns else []
    return profiling.preview_rows(df, sort_by, count)


PREVIEW_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY fetched_at, entity_id, trip_id, route_id, start_date,
    stop_sequence, stop_id, arrival_time, arrival_delay, departure_time, schedule_relationship)
    AS row_no, *
FROM trip_updates QUALIFY row_no <= 20
"""


def sample_runs(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample about ``share`` of the runs, with all their rows, for cheaper exploration of the log.

    Row-level sampling would leave prediction histories incomplete. Runs are selected by a hash of
    trip and date instead, so a run stays in the sample as the log grows.
    """
    return profiling.sample_groups(
        Tables(spark, data_dir)["trip_updates"], RUN_KEY, share, seed
    )
