"""Delay and crowding forecasts, trained on data before a cutoff and evaluated on data after it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullifzero,
    percentile_approx,
    sqrt,
    when,
)

from stopwise.analytics.observations import (
    CALL_KEY,
    HAS_PLAUSIBLE_DELAY,
    REPORT_KEY,
    run_call_series,
    get_observed_calls,
    deduplicate_vehicle_reports,
)
from stopwise.analytics.vehicles import CROWDED, SEATED
from stopwise.functions.times import as_utc, epoch_hour, is_weekend
from stopwise.models.effects import fit_group_effects
from stopwise.models.scoring import ScoredPredictions
from stopwise.operators.ordered import with_previous
from stopwise.session import materialize

OCCUPANCY_LEVELS = (*SEATED, *CROWDED)


def forecast_arrival_delay(
    trip_updates: DataFrame, cutoff: datetime | str, stops_ahead: int = 3
) -> ScoredPredictions:
    """Predict each call's arrival delay from the delay observed ``stops_ahead`` calls earlier.

    The model estimates the median change in delay by time of day, route, stop and current delay.
    The baseline assumes that the known delay does not change.
    """
    plausible_delay = when(expr(HAS_PLAUSIBLE_DELAY), col("arrival_delay")).alias(
        "delay"
    )
    id_columns = [*CALL_KEY, "route_id", "stop_id"]
    calls = get_observed_calls(trip_updates).select(
        *id_columns, "arrival_time", plausible_delay
    )
    call_pairs = with_previous(calls, run_call_series(), stops_ahead).select(
        *id_columns,
        col("previous.delay").alias("known_delay"),
        col("delay").alias("actual_delay"),
        col("previous.arrival_time").alias("known_at"),
        (col("arrival_time") < as_utc(cutoff).timestamp()).alias("is_training"),
    )
    features = {
        **_time_features("known_at"),
        "lateness": floor(col("known_delay") / 120),
    }
    examples = materialize(call_pairs.dropna().withColumns(features), "delay-examples")
    model = fit_group_effects(
        examples.where("is_training"),
        target=expr("actual_delay - known_delay"),
        groupings=[
            ["hour", "weekend"],
            ["lateness"],
            ["route_id"],
            ["route_id", "stop_id"],
        ],
        centre=lambda values: percentile_approx(values, 0.5, 1000),
    )
    predictions = model.predict(examples.where("NOT is_training"), "gain").selectExpr(
        *CALL_KEY,
        "known_delay",
        "actual_delay",
        "known_delay + gain AS predicted_delay",
    )
    metrics = {
        "examples": count("*"),
        "model_mae": expr("avg(abs(predicted_delay - actual_delay))"),
        "baseline_mae": expr("avg(abs(known_delay - actual_delay))"),
    }
    return ScoredPredictions(predictions, metrics)


def forecast_crowding(
    positions: DataFrame, cutoff: datetime | str
) -> ScoredPredictions:
    """Predict the occupancy level (0 to 5) of each vehicle report, including unlabelled ones.

    The model sums effects for time of day, route, stop sequence and trip. The baseline is the mean
    occupancy level before the cutoff.
    """
    level_position = array_position(
        lit(list(OCCUPANCY_LEVELS)), col("occupancy_status")
    )
    reports = (
        deduplicate_vehicle_reports(positions)
        .where("trip_id != ''")
        .select(
            *REPORT_KEY,
            "route_id",
            "trip_id",
            "current_stop_sequence",
            (nullifzero(level_position) - 1).alias("actual_level"),
            (col("timestamp") < as_utc(cutoff).timestamp()).alias("is_training"),
        )
    )
    examples = materialize(
        reports.withColumns(_time_features("timestamp")), "crowding-examples"
    )
    model = fit_group_effects(
        examples.where("is_training AND actual_level IS NOT NULL"),
        target=col("actual_level"),
        groupings=[
            ["hour", "weekend"],
            ["route_id"],
            ["route_id", "current_stop_sequence"],
            ["trip_id", "weekend"],
        ],
        prior_examples=10,
    )
    clamped_level = greatest(lit(0.0), least("level", lit(len(OCCUPANCY_LEVELS) - 1.0)))
    predictions = model.predict(examples.where("NOT is_training"), "level").select(
        *REPORT_KEY, "route_id", "actual_level", clamped_level.alias("predicted_level")
    )
    metrics = {
        "examples": count("actual_level"),
        "model_rmse": expr("sqrt(avg(pow(predicted_level - actual_level, 2)))"),
        "baseline_rmse": sqrt(avg(F.pow(col("actual_level") - model.intercept, 2))),
    }
    return ScoredPredictions(predictions, metrics)


def _time_features(epoch_column: str) -> dict[str, Column]:
    return {"hour": epoch_hour(epoch_column), "weekend": is_weekend(epoch_column)}
