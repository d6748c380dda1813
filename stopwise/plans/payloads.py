"""Jobs that inspect captured realtime payloads without storing any output."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import payloads
from stopwise.sources.tables import Tables


def decode_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's JSON or parse error, and the first snapshot with the same content."""
    return payloads.decode_payloads_to_json(Tables(spark, data_dir)["feed_snapshots"])


def first_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's first entity as JSON, with the frequency of its field set."""
    return payloads.extract_first_entity(Tables(spark, data_dir)["feed_snapshots"])


def summarize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payload with its size in bytes, parse status, header and entity count.

    Unlike the stored tables, this includes polls that produced no rows.
    """
    return payloads.summarize_feeds(Tables(spark, data_dir)["feed_snapshots"])


def inspect_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes, flattened shape and event time range of each publisher's feeds.

    Use this as an ingestion dry run for a new publisher. An earliest time in 1970 means that some
    events had no timestamp.
    """
    return payloads.inspect_feeds(Tables(spark, data_dir)["feed_snapshots"])


def feed_health(
    spark: SparkSession, data_dir: str, outage_seconds: int = 60
) -> DataFrame:
    """Report the reliability of each publisher's feeds across consecutive polls.

    Counts responses that failed to parse, were byte-identical to the previous one, or followed a
    gap longer than ``outage_seconds``. ``max_header_age`` is the maximum payload age at fetch time,
    in seconds.
    """
    return payloads.feed_health(
        Tables(spark, data_dir)["feed_snapshots"], outage_seconds
    )


def feed_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, explicit zero and non-zero values for each numeric column of the logs.

    The logs store missing values as 0, so check this report before treating a publisher's zero
    delays as on-time service.
    """
    return payloads.summarize_field_presence(Tables(spark, data_dir)["feed_snapshots"])
