"""Incrementally maintained tables over the realtime streams.

Each function starts a streaming query that updates the table at ``path`` every ``interval_seconds``
or, without an interval, until all available data is processed. Restarting on the same path resumes
from the checkpoint. The final table doesn't depend on batch boundaries, arrival order or restarts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from stopwise.analytics.alerts import (
    ALERT_KEY,
    alert_changes,
    extract_alert_observations,
)
from stopwise.analytics.observations import (
    IS_ARRIVAL,
    IS_DATED_RUN,
    LATE_SECONDS,
    RUN_KEY,
)
from stopwise.analytics.predictions import delay_incidents, delay_readings
from stopwise.analytics.vehicles import (
    POLL_SECONDS,
    SESSION_GAP_SECONDS,
    join_trips_to_vehicles,
    vehicle_sessions,
)
from stopwise.functions.geo import is_valid_position
from stopwise.functions.times import SECONDS_PER_DAY, epoch_date, utc_date
from stopwise.functions.timetable import calendar_date
from stopwise.operators.joins import with_min_lookup
from stopwise.operators.picks import greatest_per_key
from stopwise.schemas import (
    DOUBLE,
    INSTANT,
    LONG,
    TEXT,
    VEHICLE_POSITIONS,
    build_schema,
)
from stopwise.session import materialize, materialize_and_measure
from stopwise.storage.periods import (
    partition_by_hour,
    is_within,
    get_daily_periods,
    read_rows_in_periods,
    expand_periods,
)
from stopwise.storage.table import NULL_PARTITION_VALUE, Batch, Partitioning, Table
from stopwise.storage.upsert import KeyedTable, upsert
from stopwise.streaming.incremental import (
    Monitor,
    NewRecords,
    ResultRevision,
    start_incremental_query,
    start_incremental_query_with_history,
    write_new_records,
)

DELAY_WINDOWS_SCHEMA = build_schema(
    route_id=TEXT,
    window_start=INSTANT,
    agency_id=TEXT,
    predictions=LONG,
    late=LONG,
    mean_delay=DOUBLE,
    max_delay=LONG,
    total_delay=LONG,
)
SESSIONS_SCHEMA = build_schema(
    vehicle_id=TEXT, first_timestamp=LONG, last_timestamp=LONG, reports=LONG, trips=LONG
)
MATCHES_SCHEMA = build_schema(
    trip_id=TEXT,
    update_fetched_at=INSTANT,
    vehicle_id=TEXT,
    position_fetched_at=INSTANT,
)
INCIDENTS_SCHEMA = build_schema(
    trip_id=TEXT,
    start_date=TEXT,
    opened_at=INSTANT,
    closed_at=INSTANT,
    readings=LONG,
    peak_delay=LONG,
)
ALERT_CHANGES_SCHEMA = build_schema(
    publisher=TEXT,
    entity_id=TEXT,
    fetched_at=INSTANT,
    change=TEXT,
    cause=TEXT,
    effect=TEXT,
    header_text=TEXT,
    description_text=TEXT,
)

# Each sliding window spans three slide intervals.
_SLIDE_SECONDS = 300
_SLIDES_PER_WINDOW = 3


def watch_route_delays(
    trip_updates: DataFrame,
    routes: DataFrame,
    path: str,
    interval_seconds: int | None = None,
) -> Monitor:
    """Aggregate predicted delays per route over 15-minute windows that slide every 5 minutes."""
    partitioning = partition_by_hour("window_hour", unix_seconds("window_start"))
    table = Table(routes.sparkSession, path, DELAY_WINDOWS_SCHEMA, partitioning)

    def merge_aggregates(windows: DataFrame) -> DataFrame:
        totals = windows.groupBy("route_id", "window_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("predictions", "late", "total_delay")
            ),
            F.max("max_delay").alias("max_delay"),
        )
        totals = totals.withColumn("mean_delay", expr("total_delay / predictions"))
        return with_min_lookup(totals, routes, "route_id", "agency_id")

    def process_batch(batch: Batch, df: DataFrame) -> None:
        # Pre-aggregate per slide so that only partial aggregates are exploded into three windows.
        slide_totals = df.groupBy("route_id", "slide").agg(
            count("*").alias("predictions"),
            count_if(col("arrival_delay") > LATE_SECONDS).alias("late"),
            F.sum("arrival_delay").alias("total_delay"),
            F.max("arrival_delay").alias("max_delay"),
        )
        first_slide = explode(
            sequence(col("slide") - (_SLIDES_PER_WINDOW - 1), "slide")
        )
        windows = slide_totals.withColumn("slide", first_slide).withColumn(
            "window_start", timestamp_seconds(col("slide") * _SLIDE_SECONDS)
        )
        upsert(batch, table, windows, merge_aggregates)

    slide = floor(unix_seconds("fetched_at") / _SLIDE_SECONDS).alias("slide")
    delays = trip_updates.where(IS_ARRIVAL).select("route_id", "arrival_delay", slide)
    return start_incremental_query(delays, table, process_batch, interval_seconds)


def watch_vehicle_state(
    positions: DataFrame, path: str, interval_seconds: int | None = None
) -> Monitor:
    """Maintain each vehicle's latest valid position, by event time rather than fetch time.

    Each micro-batch reads and rewrites only the buckets of the vehicles it contains.
    """
    table = KeyedTable(positions.sparkSession, path, VEHICLE_POSITIONS, ["vehicle_id"])

    def get_latest_positions(df: DataFrame) -> DataFrame:
        return greatest_per_key(df, ["vehicle_id"], ["timestamp", "fetched_at"])

    valid_positions = positions.where(is_valid_position()).where("timestamp > 0")
    return start_incremental_query(
        valid_positions.select(*VEHICLE_POSITIONS.names),
        table,
        lambda batch, df: table.upsert(batch, df, get_latest_positions),
        interval_seconds,
    )


def watch_distinct_reports(
    positions: DataFrame, path: str, interval_seconds: int | None = None
) -> Monitor:
    """Deduplicate vehicle reports, regardless of how often or how late the feed repeats them."""
    reports = (
        positions.select(*VEHICLE_POSITIONS.names)
        .drop("fetched_at")
        .where("timestamp > 0")
    )
    partitioning = Partitioning("report_date", epoch_date("timestamp"))
    table = Table(
        positions.sparkSession,
        path,
        reports.schema,
        partitioning,
        sort_by=["timestamp"],
    )

    def process_batch(batch: Batch, df: DataFrame) -> None:
        write_new_records(batch, table, df.distinct())

    return start_incremental_query(reports, table, process_batch, interval_seconds)


def watch_vehicle_sessions(
    positions: DataFrame, path: str, interval_seconds: int | None = None
) -> Monitor:
    """Maintain :func:`vehicle_sessions` results. A late-arriving report may merge two sessions."""
    events = positions.where("timestamp > 0").select(
        "vehicle_id", "timestamp", "trip_id"
    )
    history = _build_history_table(events, path, epoch_date("timestamp"), "timestamp")
    # The few sessions longer than a day go in the null partition, so the rest can be pruned by hour.
    is_long = expr("last_timestamp - first_timestamp") > SECONDS_PER_DAY
    partitioning = partition_by_hour("end_hour", when(~is_long, col("last_timestamp")))
    table = Table(events.sparkSession, path, SESSIONS_SCHEMA, partitioning)

    def compute_revision(new_records: NewRecords) -> ResultRevision:
        gap = SESSION_GAP_SECONDS
        end_periods = expand_periods(
            get_daily_periods(new_records.rows, "timestamp"), gap, gap + SECONDS_PER_DAY
        )
        short_sessions = read_rows_in_periods(
            table, "last_timestamp", end_periods
        ).where(~is_long)
        time_ranges = new_records.rows.groupBy(
            col("vehicle_id").alias("vehicle"), epoch_date("timestamp")
        )
        time_ranges = time_ranges.agg(
            F.min("timestamp").alias("since"), F.max("timestamp").alias("until")
        )
        within_gap = (
            f"since - last_timestamp < {gap} AND first_timestamp - until < {gap}"
        )
        candidates = short_sessions.union(
            table.read([NULL_PARTITION_VALUE]).where(is_long)
        )
        affected = candidates.join(
            time_ranges, expr(f"vehicle_id = vehicle AND {within_gap}"), "left_semi"
        )
        affected = materialize(affected, "reopened-sessions")
        replay_periods = get_daily_periods(
            affected, "first_timestamp", "last_timestamp"
        )
        history_df = read_rows_in_periods(history, "timestamp", replay_periods).join(
            affected, "vehicle_id"
        )
        history_df = history_df.where(
            "timestamp BETWEEN first_timestamp AND last_timestamp"
        )
        return ResultRevision(
            affected,
            vehicle_sessions(
                history_df.select(*events.columns).union(new_records.rows)
            ),
        )

    return start_incremental_query_with_history(
        events, history, table, vehicle_sessions, compute_revision, interval_seconds
    )


def watch_trips_with_vehicles(
    trip_updates: DataFrame,
    positions: DataFrame,
    path: str,
    interval_seconds: int | None = None,
) -> Monitor:
    """Maintain :func:`join_trips_to_vehicles` results.

    A late-arriving position replaces its trip's unmatched row.
    """
    events = (
        positions.select("trip_id", "fetched_at", "vehicle_id")
        .unionByName(
            trip_updates.select("trip_id", "fetched_at"), allowMissingColumns=True
        )
        .where("trip_id != ''")
    )
    history = _build_history_table(events, path, utc_date("fetched_at"), "fetched_at")
    partitioning = partition_by_hour("fetch_hour", unix_seconds("update_fetched_at"))
    table = Table(events.sparkSession, path, MATCHES_SCHEMA, partitioning)

    def compute_matches(df: DataFrame) -> DataFrame:
        return join_trips_to_vehicles(df.where("vehicle_id IS NULL"), df.dropna())

    def compute_revision(new_records: NewRecords) -> ResultRevision:
        poll_periods = expand_periods(
            get_daily_periods(new_records.rows, "fetched_at"), POLL_SECONDS, 0
        )
        trip_ids = new_records.rows.select("trip_id")
        existing = read_rows_in_periods(table, "update_fetched_at", poll_periods)
        history_df = read_rows_in_periods(
            history, "fetched_at", expand_periods(poll_periods, 0, POLL_SECONDS)
        )
        recomputed = compute_matches(
            history_df.join(trip_ids, "trip_id", "left_semi").union(new_records.rows)
        )
        is_revised = is_within(table, "update_fetched_at", poll_periods)
        return ResultRevision(
            existing.join(trip_ids, "trip_id", "left_semi"),
            recomputed.where(is_revised),
        )

    return start_incremental_query_with_history(
        events, history, table, compute_matches, compute_revision, interval_seconds
    )


def watch_delay_incidents(
    trip_updates: DataFrame, path: str, interval_seconds: int | None = None
) -> Monitor:
    """Maintain :func:`delay_incidents` results.

    Each affected trip run is recomputed from its earliest new reading onward.
    """
    events = trip_updates.where(f"{IS_DATED_RUN} AND arrival_time > 0").select(
        *RUN_KEY, "fetched_at", "arrival_delay"
    )
    history = _build_history_table(
        events, path, calendar_date("start_date"), "fetched_at"
    )
    partitioning = Partitioning("service_date", calendar_date("start_date"))
    table = Table(events.sparkSession, path, INCIDENTS_SCHEMA, partitioning)

    def compute_revision(new_records: NewRecords) -> ResultRevision:
        existing = table.read(new_records.days)
        history_df = history.read(new_records.days)
        earliest_new = new_records.rows.groupBy(*RUN_KEY).agg(
            F.min("fetched_at").alias("since")
        )
        affected = existing.join(earliest_new, RUN_KEY)
        affected = affected.where("closed_at IS NULL OR closed_at >= since")
        replay_starts = earliest_new.union(
            affected.select(*RUN_KEY, "opened_at")
        ).groupBy(*RUN_KEY)
        replay_starts, metrics = materialize_and_measure(
            replay_starts.agg(F.min("since").alias("since")),
            "starts",
            second=F.min("since").cast("long"),
        )
        recent_history = history_df.where(
            col("fetched_at") >= timestamp_seconds(lit(metrics["second"]))
        )
        readings = (
            recent_history.join(replay_starts, RUN_KEY)
            .where("fetched_at >= since")
            .drop("since")
        )
        return ResultRevision(
            affected, delay_incidents(readings.union(new_records.rows))
        )

    return start_incremental_query_with_history(
        events,
        history,
        table,
        delay_incidents,
        compute_revision,
        interval_seconds,
        condense=delay_readings,
    )


def watch_alert_changes(
    snapshots: DataFrame, path: str, interval_seconds: int | None = None
) -> Monitor:
    """Maintain :func:`alert_changes` results.

    A late-arriving payload may move a change to an earlier poll.
    """
    events = extract_alert_observations(snapshots)
    history = _build_history_table(events, path, utc_date("fetched_at"), "fetched_at")
    partitioning = Partitioning("fetch_date", utc_date("fetched_at"))
    table = Table(events.sparkSession, path, ALERT_CHANGES_SCHEMA, partitioning)
    state_schema = build_schema(events.schema, first_seen=INSTANT)
    state_table = KeyedTable(
        events.sparkSession, path, state_schema, ALERT_KEY, name="latest"
    )

    def get_latest_observations(df: DataFrame) -> DataFrame:
        latest = F.max(struct(*events.drop(*ALERT_KEY).columns)).alias("newest")
        alerts = df.groupBy(*ALERT_KEY).agg(
            latest, F.min("first_seen").alias("first_seen")
        )
        return alerts.select(*ALERT_KEY, "newest.*", "first_seen")

    def upsert_state(batch: Batch, new_records: NewRecords) -> None:
        observations = new_records.rows.withColumn("first_seen", col("fetched_at"))
        state_table.upsert(batch, observations, get_latest_observations)

    def compute_revision(new_records: NewRecords) -> ResultRevision:
        earliest_new = new_records.rows.groupBy(*ALERT_KEY).agg(
            F.min("fetched_at").alias("since")
        )
        previous_state = state_table.read_near(new_records.rows).join(
            earliest_new, ALERT_KEY
        )
        previous_state = materialize(previous_state, "last-sightings")
        # Only alerts with out-of-order observations need history beyond their latest state.
        late_alerts = previous_state.where("since <= fetched_at")
        is_revised = "fetched_at >= since"

        def join_late_alerts(df: DataFrame) -> DataFrame:
            return df.join(late_alerts.select(*ALERT_KEY, "since"), ALERT_KEY)

        lifetime_periods = get_daily_periods(late_alerts, "first_seen", "fetched_at")
        replay_periods = get_daily_periods(late_alerts, "since", "fetched_at")
        changes = join_late_alerts(
            read_rows_in_periods(table, "fetched_at", lifetime_periods)
        )
        observation_dfs = [
            new_records.rows,
            previous_state.where("fetched_at < since"),
            changes.where("fetched_at < since"),
            join_late_alerts(
                read_rows_in_periods(history, "fetched_at", replay_periods)
            ).where(is_revised),
        ]
        aligned_dfs = [df.to(new_records.rows.schema) for df in observation_dfs]
        recomputed = alert_changes(reduce(DataFrame.union, aligned_dfs))
        return ResultRevision(
            changes.where(is_revised),
            recomputed.join(earliest_new, ALERT_KEY).where(is_revised),
        )

    return start_incremental_query_with_history(
        events,
        history,
        table,
        alert_changes,
        compute_revision,
        interval_seconds,
        remember=upsert_state,
    )


def _build_history_table(
    events: DataFrame, path: str, date_expr: Column, time_col: str
) -> Table:
    partitioning = Partitioning("day", date_expr)
    return Table(
        events.sparkSession,
        path,
        events.schema,
        partitioning,
        sort_by=[time_col],
        name="history",
    )
