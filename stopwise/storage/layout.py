"""Parquet layout that enables data skipping on lookups, with a single copy of each table.

A table is sorted by its first, lower-cardinality key, so Parquet min/max statistics can prune on
it. Each value of the second key has few rows and so appears in few row groups, which lets
dictionaries and Bloom filters prune the rest.
"""

from collections.abc import Iterable

LOOKUP_KEYS = {
    "trip_updates": ("route_id", "trip_id"),
    "vehicle_positions": ("route_id", "vehicle_id"),
    "alerts": ("route_id",),
    "trips": ("route_id",),
    "stop_times": ("stop_id", "trip_id"),
}

# This data compresses so well that a default-sized row group would hold tens of millions of rows.
ROWS_PER_GROUP = 100_000


def lookup_options(keys: Iterable[str]) -> dict[str, object]:
    """Return Parquet writer options for small row groups and a Bloom filter per ID in ``keys``."""
    return {
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        "parquet.bloom.filter.max.bytes": ROWS_PER_GROUP,
        **{
            f"parquet.bloom.filter.enabled#{key}": True
            for key in keys
            if key.endswith("_id")
        },
    }
