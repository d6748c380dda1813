"""Merge flattened alerts by alert and route with last-write-wins semantics."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stopwise.operators.joins import join_lookup
from stopwise.operators.picks import greatest_per_key
from stopwise.schemas import ALERTS, LONG, build_schema

ALERT_KEY = ["entity_id", "route_id"]

# Lineage columns stored with each row, so tie-breaking doesn't depend on how payloads are batched.
# Rows that didn't come from a payload have nulls here and rank last in a tie.
ALERT_ORIGIN = build_schema(snapshot_id=LONG, entity_pos=LONG)

NullKeys = Literal["distinct", "equal"]


def merge_alerts(rows: DataFrame, null_keys: NullKeys = "distinct") -> DataFrame:
    """Keep the most recently fetched row for each alert and route, including its null values.

    With ``distinct``, null routes never match, as in a SQL unique key, so all such rows are kept.
    With ``equal``, alerts with a null route are deduplicated like any other.
    """
    if null_keys not in ("distinct", "equal"):
        raise ValueError(f"null_keys must be 'distinct' or 'equal', not {null_keys!r}")
    has_key = col("route_id").isNotNull() | lit(null_keys == "equal")
    latest_alerts = greatest_per_key(
        rows.where(has_key), ALERT_KEY, ["fetched_at", *ALERT_ORIGIN.names]
    )
    return latest_alerts.unionByName(rows.where(~has_key))


def classify_merge_actions(existing: DataFrame, merged: DataFrame) -> DataFrame:
    """Label each ``merged`` alert with an ``action`` of inserted, updated or kept."""
    version = struct("fetched_at", *ALERT_ORIGIN.names)
    existing_versions = existing.groupBy(*ALERT_KEY).agg(
        F.max(version).alias("standing")
    )
    action = (
        when(col("standing").isNull(), "inserted")
        .when(version > col("standing"), "updated")
        .otherwise("kept")
    )
    return join_lookup(merged, existing_versions, ALERT_KEY).select(
        *ALERTS.names, action.alias("action")
    )
