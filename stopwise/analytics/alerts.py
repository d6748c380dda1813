"""Reports on service alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from stopwise.analytics.observations import HAS_PLAUSIBLE_DELAY, get_observed_calls
from stopwise.functions.feed import field_or_default
from stopwise.operators.flatten import alert_content_columns
from stopwise.operators.joins import join_lookup, with_min_lookup
from stopwise.operators.lookups import latest_cycle
from stopwise.operators.ordered import (
    Series,
    with_previous,
    with_running_totals,
    with_islands,
)
from stopwise.operators.picks import greatest_per_key
from stopwise.session import materialize
from stopwise.sources.protobuf import decode_feed

ALERT_KEY = ["publisher", "entity_id"]

_ALERT_CONTENT_COLUMNS = ["cause", "effect", "header_text", "description_text"]


def extract_alert_observations(snapshots: DataFrame) -> DataFrame:
    """Extract the content of every alert entity from a batch or streaming DataFrame of payloads."""
    fields = ["entity.id", *(f"entity.alert.{name}" for name in _ALERT_CONTENT_COLUMNS)]
    entities = decode_feed(snapshots, "alerts", fields).select(
        "publisher",
        "fetched_at",
        "snapshot_id",
        posexplode("entity").alias("entity_pos", "entity"),
    )
    return entities.where("entity.alert IS NOT NULL").select(
        "publisher",
        field_or_default("entity.id", "").alias("entity_id"),
        "fetched_at",
        "snapshot_id",
        "entity_pos",
        *alert_content_columns(col("entity.alert")),
    )


def alert_changes(sightings: DataFrame) -> DataFrame:
    """Return the :func:`extract_alert_observations` rows where an alert is ``new`` or ``changed``."""
    poll_key = [*ALERT_KEY, "fetched_at"]
    deduplicated = greatest_per_key(sightings, poll_key, ["snapshot_id", "entity_pos"])
    alert_content = deduplicated.select(
        *poll_key, struct(*_ALERT_CONTENT_COLUMNS).alias("wording")
    )
    return (
        with_previous(alert_content, Series.by_time(ALERT_KEY, "fetched_at"))
        .where("wording IS DISTINCT FROM previous.wording")
        .selectExpr(
            *poll_key, "if(previous IS NULL, 'new', 'changed') AS change", "wording.*"
        )
    )


def build_alert_episodes(snapshots: DataFrame) -> DataFrame:
    """Group a publisher's consecutive polls containing an alert into episodes, with clearing times.

    Empty and malformed responses don't count as polls, so an outage doesn't end an episode.
    """
    non_empty = snapshots.where(length("content") > 0).drop("snapshot_id")
    decoded = decode_feed(non_empty, "alerts", ["entity.id", "entity.alert.cause"])
    alert_ids = F.filter("entity", lambda entity: entity["alert"].isNotNull())["id"]
    payloads = materialize(
        decoded.select("publisher", "fetched_at", alert_ids.alias("ids")), "alert-ids"
    )

    poll_key = ["publisher", "fetched_at"]
    next_polls = (
        payloads.select(*poll_key)
        .distinct()
        .transform(with_previous, Series.by_time(["publisher"], "fetched_at"))
        .where("previous IS NOT NULL")
        .selectExpr("publisher", "fetched_at AS next_poll", "previous.fetched_at")
    )
    observations = (
        payloads.select(*poll_key, explode("ids").alias("id"))
        .select(*poll_key, field_or_default("id", "").alias("entity_id"))
        .distinct()
        .join(next_polls, poll_key, "left")
    )
    episodes = with_islands(
        observations,
        Series.by_time(ALERT_KEY, "fetched_at"),
        lambda previous, current: previous["next_poll"] == current["fetched_at"],
    )
    return (
        episodes.groupBy(*ALERT_KEY, "stretch_no")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("polls"),
            max_by("next_poll", "fetched_at").alias("cleared_at"),
        )
        .drop("stretch_no")
    )


def alert_rollup(alerts: DataFrame) -> DataFrame:
    """Count distinct alerts and routes by cause and effect, with subtotals and a grand total."""
    # Alerts without a route are stored on every poll. Deduplicate before the cube expands the rows.
    distinct_alerts = alerts.groupBy("cause", "effect", "entity_id", "route_id").agg(
        F.max("fetched_at").alias("last_seen")
    )
    routeless_alert_id = when(col("route_id").isNull(), col("entity_id"))
    return distinct_alerts.cube("cause", "effect").agg(
        count_distinct("entity_id").alias("alert_count"),
        count_distinct("route_id").alias("route_count"),
        count_distinct(routeless_alert_id).alias("routeless_alerts"),
        F.max("last_seen").alias("last_seen"),
    )


def alert_affected_stops(
    alerts: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return the stops served by routes that have an alert in the latest polling cycle."""
    alerted_routes = (
        latest_cycle(alerts)
        .where("route_id IS NOT NULL")
        .groupBy("route_id")
        .agg(
            count_distinct("entity_id").alias("notices"),
            bool_or(col("effect") == "NO_SERVICE").alias("no_service"),
        )
    )
    trip_routes = trips.select("route_id", "trip_id")
    alerted_trips = join_lookup(trip_routes, alerted_routes, ["route_id"], "inner")
    affected_stops = (
        stop_times.where("stop_id IS NOT NULL")
        .join(alerted_trips.distinct(), "trip_id")
        .select("stop_id", *alerted_routes.columns)
        .distinct()
        .groupBy("stop_id")
        .agg(
            count("*").alias("route_count"),
            F.sum("notices").alias("notices"),
            bool_or("no_service").alias("no_service"),
        )
    )
    return with_min_lookup(affected_stops, stops, "stop_id", "stop_name").select(
        "stop_id", "stop_name", "route_count", "notices", "no_service"
    )


def alert_delay_impact(
    alerts: DataFrame, trip_updates: DataFrame, window_seconds: int = 3600
) -> DataFrame:
    """Compute a route's mean delay inside and outside the window before each alert was last seen.

    Avoids a range join between alerts and calls. The route's running totals are looked up at both
    window boundaries, and their differences give the aggregates for the window.
    """
    calls = (
        get_observed_calls(trip_updates)
        .where(HAS_PLAUSIBLE_DELAY)
        .groupBy("route_id", col("arrival_time").alias("second"))
        .agg(count("*").alias("calls"), F.sum("arrival_delay").alias("delay"))
    )
    window_end = unix_seconds("last_seen")
    boundaries = (
        alerts.where("route_id IS NOT NULL")
        .groupBy("entity_id", "route_id")
        .agg(F.max("fetched_at").alias("last_seen"))
        .withColumn("sign", explode(lit([-1, 1])))
        .withColumn(
            "second",
            when(col("sign") > 0, window_end).otherwise(window_end - window_seconds),
        )
    )
    timeline_key = ["route_id", "second"]
    timeline = (
        calls.unionByName(
            boundaries.selectExpr(*timeline_key, "0L AS calls", "0L AS delay")
        )
        .groupBy(*timeline_key)
        .agg(F.sum("calls").alias("calls"), F.sum("delay").alias("delay"))
    )
    running_totals = with_running_totals(
        timeline, Series.by_number(["route_id"], "second"), ["calls", "delay"]
    )

    def sum_in_window(metric: str) -> Column:
        return F.sum(col("sign") * col(f"{metric}_so_far"))

    def sum_outside_window(metric: str) -> Column:
        return F.max(f"{metric}_total") - sum_in_window(metric)

    return (
        boundaries.join(running_totals, timeline_key)
        .groupBy("entity_id", "route_id", "last_seen")
        .agg(
            sum_in_window("calls").alias("calls_during"),
            try_divide(sum_in_window("delay"), sum_in_window("calls")).alias(
                "delay_during"
            ),
            try_divide(sum_outside_window("delay"), sum_outside_window("calls")).alias(
                "delay_otherwise"
            ),
        )
    )
