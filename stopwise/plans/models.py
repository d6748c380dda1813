"""Jobs that fit models to the stored tables.

Prediction jobs write their predictions to ``out_dir``, with evaluation metrics in ``scores.json``.
"""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stopwise.models import (
    causes,
    clusters,
    disruptions,
    forecasts,
    matching,
    paths,
    shapes,
)
from stopwise.plans.defaults import CUTOFF, TRAVEL_DAY
from stopwise.plans.fragments import CALLS
from stopwise.session import save, scratch_path, run_concurrently
from stopwise.sources.tables import Tables


def forecast_arrival_delay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime | str = CUTOFF,
) -> DataFrame:
    """Return predicted and actual arrival delays from ``cutoff`` onward.

    Predictions use each trip run's delay three stops earlier. The metrics compare the model's mean
    absolute error with a baseline that assumes the delay stays constant.
    """
    scored = forecasts.forecast_arrival_delay(
        Tables(spark, data_dir)["trip_updates"], cutoff
    )
    return scored.publish(out_dir or scratch_path(spark, "delay-forecast"))


def forecast_crowding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime | str = CUTOFF,
) -> DataFrame:
    """Predict occupancy, from 0 (empty) to 5 (full), for every report from ``cutoff`` onward.

    Vehicles without passenger counters are included. The metrics compare the model's root mean
    squared error with a baseline that predicts the pre-cutoff mean.
    """
    scored = forecasts.forecast_crowding(
        Tables(spark, data_dir)["vehicle_positions"], cutoff
    )
    return scored.publish(out_dir or scratch_path(spark, "crowding-forecast"))


def classify_alert_cause(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime | str = CUTOFF,
) -> DataFrame:
    """Predict the cause from the text of unlabeled alerts and alerts from ``cutoff`` onward.

    Many alerts state their cause only in the text. Accuracy is measured on the labeled alerts from
    the cutoff onward.
    """
    scored = causes.classify_alert_cause(Tables(spark, data_dir)["alerts"], cutoff)
    return scored.publish(out_dir or scratch_path(spark, "alert-causes"))


def cluster_stop_delays(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Compute each stop's 10th, 50th and 90th delay percentiles and cluster on them with k-means.

    Consistently slightly late stops need retiming, unlike those with occasional large delays.
    """
    return clusters.cluster_stop_delays(
        Tables(spark, data_dir)["trip_updates"], num_clusters
    )


def detect_unannounced_disruptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each route's polled hours, flagging abnormal delays or reduced service with no alert.

    Flagged hours are when passengers should have been notified. ``<out_dir>/spells`` holds periods
    of consecutive flagged hours, and ``<out_dir>/norms`` each route's baseline delay and headway by
    time of day. The metrics are the flag rates for clearly late, sparse and normal hours. If
    present, the ``daylong_updates`` log is also evaluated and the alert span tables are used.
    """
    tables = Tables(spark, data_dir)
    path = out_dir or scratch_path(spark, "disruptions")
    logs = {"trip_updates": tables["trip_updates"], **tables.present("daylong_updates")}
    spans = tables.present("alert_spans", "daylong_alert_spans").values()
    spans = reduce(DataFrame.union, spans) if spans else None
    result = disruptions.detect_unannounced_disruptions(logs, tables["alerts"], spans)
    route_hours, *_ = run_concurrently(
        spark,
        lambda: result.hours.publish(path),
        lambda: save(result.norms, f"{path}/norms"),
        lambda: save(result.spells, f"{path}/spells"),
    )
    return route_hours.select(
        "table_name",
        "route_id",
        "hour_start",
        "calls",
        "median_delay",
        "covered",
        "flagged",
    )


# Route hours for one log, labeled as clearly late, sparse or normal. Omits the model's flag.
CLEAR_HOURS_SQL = f"""WITH {CALLS},
polled AS (
    SELECT epoch(fetched_at)::DECIMAL(18, 6) AS second, floor(second / 3600)::BIGINT AS hour
    FROM trip_updates),
shown AS (
    FROM alert_spans UNION ALL FROM daylong_alert_spans
    UNION ALL SELECT entity_id, route_id, fetched_at, fetched_at FROM alerts),
hours AS (
    SELECT routes.route_id, hour, quarters, count(arrival_time) AS calls,
        median(arrival_delay) AS delay, greatest((hour // 24 + 3) % 7, 4) AS day_type
    FROM (SELECT DISTINCT route_id FROM trip_updates WHERE route_id <> '') routes
    CROSS JOIN (SELECT hour, count(DISTINCT floor(second / 900)) AS quarters FROM polled GROUP BY 1)
    LEFT JOIN calls ON calls.route_id = routes.route_id AND arrival_time // 3600 = hour
    GROUP BY ALL),
norms AS (
    SELECT own.route_id, own.hour, median(other.calls) AS usual, median(other.delay) AS usual_delay
    FROM hours own JOIN hours other USING (route_id, day_type)
    WHERE own.hour % 24 = other.hour % 24 AND own.hour <> other.hour
    GROUP BY ALL HAVING count(*) >= 2),
marked AS (
    SELECT *, EXISTS (
        FROM shown WHERE shown.route_id = hours.route_id AND first_seen <= last_seen
            AND epoch(first_seen) < (hour + 1) * 3600 AND epoch(last_seen) >= hour * 3600
    ) AS covered
    FROM hours)
SELECT 'trip_updates' AS name, route_id, to_timestamp(hour * 3600) AS start, calls, delay, covered,
    NOT covered AND usual >= 8 AND delay > usual_delay + 600 AS late,
    NOT covered AND usual >= 8 AND calls < usual / 4 AND quarters = 4 AS sparse,
    abs(calls - usual) <= usual / 4 AND (delay IS NULL OR abs(delay - usual_delay) <= 120) AS normal
FROM marked LEFT JOIN norms USING (route_id, hour)
"""


def infer_route_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime | str | None = CUTOFF,
) -> DataFrame:
    """Infer a polyline for each route pattern from observed vehicle positions.

    If ``cutoff`` is set, GPS fixes from then onward are held out. The metrics are the fractions of
    those fixes within 25 metres of the inferred path and of a straight-line baseline between
    platforms. The ``street_positions`` table is also used, if present.
    """
    scored = paths.route_paths(*_shape_inputs(Tables(spark, data_dir)), cutoff)
    published = scored.publish(out_dir or scratch_path(spark, "route-paths"))
    return published.drop("near_path", "near_straight")


def route_shape_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pattern's shape points with cumulative distance in metres, as in GTFS shapes."""
    return shapes.infer_route_shapes(*_shape_inputs(Tables(spark, data_dir)))


def match_vehicles_to_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date | str = TRAVEL_DAY,
) -> DataFrame:
    """Return the stored and best-matching scheduled trip per GPS fix from ``first_day`` onward.

    This imputes the trip for reports that lack one and reveals vehicles logged on to the wrong
    trip. The metrics are the accuracy where the stored trip is clearly correct and the number of
    reports imputed.
    """
    tables = Tables(spark, data_dir)
    calendars = tables["service_calendars"], tables["service_exceptions"]
    positions = tables["vehicle_positions"]
    scored = matching.match_vehicles_to_trips(
        positions, tables.timetable(), *calendars, first_day
    )
    return scored.publish(out_dir or scratch_path(spark, "trip-matches")).drop(
        "is_scored"
    )


def _shape_inputs(tables: Tables) -> tuple[DataFrame, ...]:
    extra_positions = tables.present("street_positions").values()
    positions = reduce(DataFrame.union, extra_positions, tables["vehicle_positions"])
    return positions, tables["trips"], tables["stop_times"], tables["stops"]
