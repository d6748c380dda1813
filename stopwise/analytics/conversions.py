"""Flattening audits that compare each publisher's raw values with the stored values.

These reports show where a default, fallback or selection was applied, which stored tables can't.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from stopwise.functions import feed
from stopwise.functions.times import epoch_to_timestamp, format_iso_timestamp
from stopwise.operators.flatten import stamp_fetched_at
from stopwise.sources.protobuf import decode_feed, decode_feeds

_STOP_UPDATE = "trip_update.stop_time_update"

# Feed name -> (parent message path, enum fields).
_ENUMS = {
    "trip_updates": (
        _STOP_UPDATE,
        {"schedule_relationship": feed.SCHEDULE_RELATIONSHIP},
    ),
    "vehicle_positions": (
        "vehicle",
        {"current_status": feed.STOP_STATUS, "occupancy_status": feed.OCCUPANCY},
    ),
    "alerts": ("alert", {"cause": feed.CAUSE, "effect": feed.EFFECT}),
}


def count_defaulted_trip_ids(snapshots: DataFrame) -> DataFrame:
    """Count trip updates per stored trip, and how often each id field was missing."""
    id_cols = ["trip_id", "route_id", "start_date"]
    trips = _explode_entities(snapshots, "trip_updates", "trip_update.trip").select(
        "publisher", "trip_update.trip.*"
    )
    stored_ids = [feed.field_or_default(name, "").alias(name) for name in id_cols]
    return trips.groupBy("publisher", *stored_ids).agg(
        count("*").alias("entities"),
        *(count_if(isnull(name)).alias(f"without_{name}") for name in id_cols),
    )


def summarize_enum_mappings(snapshots: DataFrame) -> DataFrame:
    """Count records by raw enum number and stored name, exposing unrecognized numbers."""

    def extract_mappings(
        feed_name: str, message_path: str, enums: dict[str, feed.FeedEnum]
    ) -> DataFrame:
        entities = _explode_entities(
            snapshots, feed_name, *(f"{message_path}.{field}" for field in enums)
        )
        message = (
            explode(message_path) if message_path == _STOP_UPDATE else col(message_path)
        )
        enum_structs = [
            struct(
                lit(field).alias("field_name"),
                col("holder")[field].alias("number"),
                feed.enum_name(col("holder")[field], enum).alias("name"),
            )
            for field, enum in enums.items()
        ]
        return entities.withColumn("holder", message).select(
            "publisher", inline(array(*enum_structs))
        )

    mappings = reduce(
        DataFrame.union,
        [extract_mappings(feed_name, *spec) for feed_name, spec in _ENUMS.items()],
    )
    return mappings.groupBy(*mappings.columns).agg(count("*").alias("records"))


def count_vehicle_id_fallbacks(snapshots: DataFrame) -> DataFrame:
    """Count entities per stored vehicle id, and how often the entity id was used as a fallback."""
    raw_id = col("vehicle.vehicle.id")
    return (
        _explode_entities(snapshots, "vehicle_positions", "vehicle.vehicle.id")
        .groupBy(
            "publisher", feed.vehicle_id_or_entity_id(raw_id, "id").alias("vehicle_id")
        )
        .agg(
            count("*").alias("entities"),
            count_if(raw_id.isNull() | (raw_id == "")).alias("borrowed"),
        )
    )


def summarize_occupancy_coverage(snapshots: DataFrame) -> DataFrame:
    """Count vehicle entities by route and stored occupancy (null if missing or unusable)."""
    return (
        _explode_entities(
            snapshots, "vehicle_positions", "vehicle.trip", "vehicle.occupancy_status"
        )
        .groupBy(
            "publisher",
            feed.field_or_default("vehicle.trip.route_id", "").alias("route_id"),
            feed.occupancy_or_null("vehicle.occupancy_status").alias(
                "occupancy_status"
            ),
        )
        .agg(count("*").alias("entities"))
    )


def summarize_alert_translations(snapshots: DataFrame) -> DataFrame:
    """Return each alert's stored headers with the maximum number of translations available."""
    translation_count = zeroifnull(array_size("alert.header_text.translation")).cast(
        "long"
    )
    return (
        _explode_entities(snapshots, "alerts", "alert.header_text")
        .withColumn("header_text", feed.first_translation("alert.header_text"))
        .groupBy("publisher", "entity_id", "header_text")
        .agg(
            count("*").alias("entities"), F.max(translation_count).alias("translations")
        )
    )


def summarize_alert_selectors(snapshots: DataFrame) -> DataFrame:
    """Return each alert's stored routes with the maximum number of entity selectors received."""
    selector_count = zeroifnull(array_size("alert.informed_entity")).cast("long")
    return (
        _explode_entities(snapshots, "alerts", "alert.informed_entity")
        .withColumn("route_id", explode(feed.affected_routes("alert.informed_entity")))
        .groupBy("publisher", "entity_id", "route_id")
        .agg(count("*").alias("flat_rows"), F.max(selector_count).alias("selectors"))
    )


def extract_header_timestamps(snapshots: DataFrame) -> DataFrame:
    """Return the publication time from each payload's header alongside its fetch time."""
    return decode_feeds(snapshots, ["header.timestamp"]).select(
        *snapshots.drop("content").columns,
        epoch_to_timestamp("header.timestamp").alias("published_at"),
    )


def extract_cycle_timestamps(snapshots: DataFrame) -> DataFrame:
    """Return the timestamp stored on all rows of each payload, as an ISO-8601 string."""
    return stamp_fetched_at(snapshots).select(
        "snapshot_id",
        "publisher",
        "feed",
        format_iso_timestamp("fetched_at").alias("fetched_at"),
    )


def _explode_entities(snapshots: DataFrame, feed_name: str, *fields: str) -> DataFrame:
    decoded = decode_feed(
        snapshots, feed_name, [f"entity.{field}" for field in ("id", *fields)]
    )
    entities = decoded.select("publisher", inline("entity"))
    return entities.withColumn("entity_id", feed.field_or_default("id", ""))
