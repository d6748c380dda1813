"""Validate feed payloads and identify those to quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    format_string,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from stopwise.schemas import FEEDS
from stopwise.sources.protobuf import decode_feeds


def unusable_payloads(snapshots: DataFrame) -> DataFrame:
    """Return the payloads to quarantine, including their raw content.

    Adds ``n_bytes``, an ``error`` message and a ``reason``, which is the first that applies of
    ``unknown_feed``, ``empty`` and ``malformed``.
    """
    decoded = decode_feeds(snapshots, fields=(), keep_content=True)
    is_unknown_feed = ~coalesce(col("feed").isin(*FEEDS), lit(False))
    n_bytes = zeroifnull(length("content")).cast("long")
    classified = decoded.select(
        *snapshots.columns,
        n_bytes.alias("n_bytes"),
        when(is_unknown_feed, "unknown_feed")
        .when(n_bytes == 0, "empty")
        .when(col("error").isNotNull(), "malformed")
        .alias("reason"),
        when(is_unknown_feed, f"the feed is none of {', '.join(FEEDS)}")
        .when(n_bytes == 0, "the response has no content")
        .otherwise(col("error"))
        .alias("error"),
    )
    return classified.where("reason IS NOT NULL")


def fail_on_malformed(decoded: DataFrame) -> DataFrame:
    """Return decoded payloads unchanged, failing the job on the first parse error."""
    error_message = format_string(
        "snapshot %s is malformed: %s", "snapshot_id", "error"
    )
    return decoded.where(assert_true(isnull("error"), error_message).isNull())
