"""Jobs that each audit one conversion from payload fields to stored values."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import conversions
from stopwise.sources.tables import Tables


def field_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payload trips as stored, counting how often each ID falls back to its default."""
    return conversions.count_defaulted_trip_ids(
        Tables(spark, data_dir)["feed_snapshots"]
    )


def enum_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric enum values each publisher sends and the names they map to."""
    return conversions.summarize_enum_mappings(
        Tables(spark, data_dir)["feed_snapshots"]
    )


def vehicle_id_or_entity_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle IDs as stored, counting how often each falls back to the entity ID."""
    return conversions.count_vehicle_id_fallbacks(
        Tables(spark, data_dir)["feed_snapshots"]
    )


def occupancy_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reported occupancy values per route and how often they are missing."""
    return conversions.summarize_occupancy_coverage(
        Tables(spark, data_dir)["feed_snapshots"]
    )


def first_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored header and the number of available translations for each alert."""
    return conversions.summarize_alert_translations(
        Tables(spark, data_dir)["feed_snapshots"]
    )


def affected_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that each alert's selectors resolve to."""
    return conversions.summarize_alert_selectors(
        Tables(spark, data_dir)["feed_snapshots"]
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's header time as a timestamp, along with its capture time."""
    return conversions.extract_header_timestamps(
        Tables(spark, data_dir)["feed_snapshots"]
    )


def stamp_fetched_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch time assigned to each payload's rows as an ISO-8601 string."""
    return conversions.extract_cycle_timestamps(
        Tables(spark, data_dir)["feed_snapshots"]
    )
