"""Flatten decoded payloads into rows of the realtime tables, in batch or streaming mode.

Entities aren't filtered by type or deletion flag, and nothing is deduplicated.
Missing strings default to ``''`` and missing numbers to 0, matching protobuf's accessors.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    inline,
    lit,
    posexplode,
)

from stopwise.functions.feed import (
    CAUSE,
    EFFECT,
    SCHEDULE_RELATIONSHIP,
    STOP_STATUS,
    affected_routes,
    enum_name,
    field_or_default,
    first_translation,
    float_field_as_double,
    occupancy_or_null,
    vehicle_id_or_entity_id,
)
from stopwise.functions.times import as_utc
from stopwise.sources.protobuf import decode_feed


def stamp_fetched_at(
    df: DataFrame, default_time: datetime | str | None = None
) -> DataFrame:
    """Fill missing ``fetched_at`` values with one timestamp: ``default_time``, or now if unset."""
    fetched_at = lit(as_utc(default_time)) if default_time else current_timestamp()
    if "fetched_at" in df.columns:
        fetched_at = coalesce("fetched_at", fetched_at)
    return df.withColumn("fetched_at", fetched_at)


def trip_update_rows(decoded: DataFrame) -> DataFrame:
    """Return one ``trip_updates`` row per stop update. Entities without any are dropped."""
    entities = decoded.select("fetched_at", inline("entity"))
    stop_updates = entities.select(
        "fetched_at", "id", "trip_update.trip", inline("trip_update.stop_time_update")
    )
    return stop_updates.select(
        field_or_default("id", "").alias("entity_id"),
        field_or_default("trip.trip_id", "").alias("trip_id"),
        field_or_default("trip.route_id", "").alias("route_id"),
        field_or_default("trip.start_date", "").alias("start_date"),
        field_or_default("stop_sequence", 0).alias("stop_sequence"),
        field_or_default("stop_id", "").alias("stop_id"),
        field_or_default("arrival.time", 0).alias("arrival_time"),
        field_or_default("arrival.delay", 0).alias("arrival_delay"),
        field_or_default("departure.time", 0).alias("departure_time"),
        enum_name("schedule_relationship", SCHEDULE_RELATIONSHIP).alias(
            "schedule_relationship"
        ),
        "fetched_at",
    )


def vehicle_position_rows(decoded: DataFrame) -> DataFrame:
    """Return one ``vehicle_positions`` row per entity."""
    return decoded.select("fetched_at", inline("entity")).select(
        field_or_default("id", "").alias("entity_id"),
        field_or_default("vehicle.trip.trip_id", "").alias("trip_id"),
        field_or_default("vehicle.trip.route_id", "").alias("route_id"),
        vehicle_id_or_entity_id("vehicle.vehicle.id", "id").alias("vehicle_id"),
        field_or_default("vehicle.vehicle.label", "").alias("vehicle_label"),
        float_field_as_double("vehicle.position.latitude").alias("lat"),
        float_field_as_double("vehicle.position.longitude").alias("lon"),
        float_field_as_double("vehicle.position.bearing").alias("bearing"),
        float_field_as_double("vehicle.position.speed").alias("speed"),
        field_or_default("vehicle.current_stop_sequence", 0).alias(
            "current_stop_sequence"
        ),
        enum_name("vehicle.current_status", STOP_STATUS).alias("current_status"),
        field_or_default("vehicle.timestamp", 0).alias("timestamp"),
        occupancy_or_null("vehicle.occupancy_status").alias("occupancy_status"),
        "fetched_at",
    )


def alert_content_columns(alert: Column) -> list[Column]:
    """Extract the cause, effect, header text and description text of a decoded alert."""
    return [
        enum_name(alert["cause"], CAUSE).alias("cause"),
        enum_name(alert["effect"], EFFECT).alias("effect"),
        first_translation(alert["header_text"]).alias("header_text"),
        first_translation(alert["description_text"]).alias("description_text"),
    ]


def alert_rows(decoded: DataFrame) -> DataFrame:
    """Return one ``alerts`` row per entity and affected route, with a null route if it has none.

    ``snapshot_id`` and ``entity_pos`` record each row's lineage and break ties during the merge.
    """
    entities = decoded.select(
        "snapshot_id", "fetched_at", posexplode("entity").alias("entity_pos", "entity")
    )
    return entities.select(
        "snapshot_id",
        col("entity_pos").cast("long"),
        field_or_default("entity.id", "").alias("entity_id"),
        *alert_content_columns(col("entity.alert")),
        explode(affected_routes("entity.alert.informed_entity")).alias("route_id"),
        "fetched_at",
    )


class Flattener(NamedTuple):
    """The fields to decode for a feed, and the function that flattens them."""

    fields: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame]


FLATTENERS = {
    "trip_updates": Flattener(("entity.id", "entity.trip_update"), trip_update_rows),
    "vehicle_positions": Flattener(
        ("entity.id", "entity.vehicle"), vehicle_position_rows
    ),
    "alerts": Flattener(("entity.id", "entity.alert"), alert_rows),
}


def flatten_feed(snapshots: DataFrame, feed: str) -> DataFrame:
    """Decode and flatten one feed's payloads without a shuffle. Malformed payloads are dropped."""
    fields, flatten = FLATTENERS[feed]
    return flatten(decode_feed(snapshots, feed, fields))
