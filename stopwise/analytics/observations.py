"""Derive observed events by deduplicating log records that repeat across polls.

A *call* is a run's visit to a stop, a *report* is one message from a vehicle, and a *fix* is a
report with a valid position. Ties are broken on the rows' column values, so results are
deterministic regardless of input order or duplicate rows.
"""

from pyspark.sql import DataFrame

from stopwise.functions.geo import is_valid_position
from stopwise.operators.ordered import Series
from stopwise.operators.picks import greatest_per_key, min_row_per_key
from stopwise.operators.splits import repartition_oversized_splits
from stopwise.schemas import TRIP_UPDATES, VEHICLE_POSITIONS

RUN_KEY = ["trip_id", "start_date"]
CALL_KEY = [*RUN_KEY, "stop_sequence"]
REPORT_KEY = ["vehicle_id", "timestamp"]

# A call is on time from one minute early to five minutes late.
EARLY_SECONDS = -60
LATE_SECONDS = 300

# SQL predicates for trip_updates rows.
IS_DATED_RUN = "trip_id != '' AND start_date != ''"
IS_SERVED = "schedule_relationship NOT IN ('SKIPPED', 'NO_DATA')"
IS_ARRIVAL = f"arrival_time > 0 AND {IS_SERVED}"
HAS_PLAUSIBLE_DELAY = "arrival_delay BETWEEN -3600 AND 3600"


def run_call_series() -> Series:
    """Return a Series of calls partitioned by run and ordered by stop sequence."""
    return Series.by_number(RUN_KEY, "stop_sequence")


def last_predictions(trip_updates: DataFrame) -> DataFrame:
    """Return the latest fetched row for each call, including skipped stops."""
    updates = repartition_oversized_splits(
        trip_updates.select(*TRIP_UPDATES.names), *CALL_KEY, "fetched_at"
    )
    return greatest_per_key(updates.where(IS_DATED_RUN), CALL_KEY, ["fetched_at"])


def get_observed_calls(trip_updates: DataFrame) -> DataFrame:
    """Return the latest predictions that have an arrival, treating them as the actual arrivals."""
    return last_predictions(trip_updates).where(IS_ARRIVAL)


def deduplicate_vehicle_reports(positions: DataFrame) -> DataFrame:
    """Return the earliest fetched row per vehicle and positive timestamp."""
    timestamped = positions.select(*VEHICLE_POSITIONS.names).where("timestamp > 0")
    # Sorting is faster with the numeric timestamp first, as vehicle ids tend to share a prefix.
    return min_row_per_key(timestamped, ["timestamp", "vehicle_id"], ["fetched_at"])


def get_valid_vehicle_fixes(positions: DataFrame) -> DataFrame:
    """Return the earliest fetched row with a valid position per vehicle and positive timestamp."""
    return deduplicate_vehicle_reports(positions.where(is_valid_position()))
