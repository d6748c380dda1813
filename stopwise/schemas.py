"""Schemas of the captured, realtime and timetable tables. Column order is significant."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
BYTES = BinaryType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def _string_schema(column_names: str) -> StructType:
    return build_schema(**dict.fromkeys(column_names.split(), TEXT))


FEED_SNAPSHOTS = build_schema(
    snapshot_id=LONG, publisher=TEXT, feed=TEXT, fetched_at=INSTANT, content=BYTES
)

SCHEDULE_ARCHIVES = build_schema(
    archive_id=LONG, publisher=TEXT, fetched_at=INSTANT, content=BYTES
)

TRIP_UPDATES = build_schema(
    entity_id=TEXT,
    trip_id=TEXT,
    route_id=TEXT,
    start_date=TEXT,
    stop_sequence=LONG,
    stop_id=TEXT,
    arrival_time=LONG,
    arrival_delay=LONG,
    departure_time=LONG,
    schedule_relationship=TEXT,
    fetched_at=INSTANT,
)

VEHICLE_POSITIONS = build_schema(
    entity_id=TEXT,
    trip_id=TEXT,
    route_id=TEXT,
    vehicle_id=TEXT,
    vehicle_label=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    bearing=DOUBLE,
    speed=DOUBLE,
    current_stop_sequence=LONG,
    current_status=TEXT,
    timestamp=LONG,
    occupancy_status=TEXT,
    fetched_at=INSTANT,
)

ALERTS = build_schema(
    entity_id=TEXT,
    cause=TEXT,
    effect=TEXT,
    header_text=TEXT,
    description_text=TEXT,
    route_id=TEXT,
    fetched_at=INSTANT,
)

CAPTURE_TABLES = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "schedule_archives": SCHEDULE_ARCHIVES,
}

# Each realtime feed is stored in the table of the same name.
REALTIME_TABLES = {
    "trip_updates": TRIP_UPDATES,
    "vehicle_positions": VEHICLE_POSITIONS,
    "alerts": ALERTS,
}

FEEDS = tuple(REALTIME_TABLES)

# The columns that jobs rely on. A publisher's CSV may lack some of them or add others.
TIMETABLE_TABLES = {
    "routes": _string_schema(
        "route_id agency_id route_short_name route_long_name route_desc route_type"
    ),
    "trips": _string_schema(
        "trip_id route_id service_id trip_headsign direction_id block_id"
    ),
    "stop_times": _string_schema(
        "trip_id arrival_time departure_time stop_id stop_sequence pickup_type"
    ),
    "stops": _string_schema(
        "stop_id stop_name stop_lat stop_lon location_type parent_station"
    ),
}

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

SERVICE_TABLES = {
    "service_calendars": _string_schema(
        f"service_id {' '.join(WEEKDAYS)} start_date end_date"
    ),
    "service_exceptions": _string_schema("service_id service_date exception_type"),
}

ALERT_SPANS = build_schema(
    entity_id=TEXT, route_id=TEXT, first_seen=INSTANT, last_seen=INSTANT
)

# Used by jobs if present in the data directory: alert display periods and logs for extra routes.
OPTIONAL_TABLES = {
    "alert_spans": ALERT_SPANS,
    "street_positions": VEHICLE_POSITIONS,
    "daylong_updates": TRIP_UPDATES,
    "daylong_alert_spans": ALERT_SPANS,
}

ALL_TABLES = (
    CAPTURE_TABLES
    | REALTIME_TABLES
    | TIMETABLE_TABLES
    | SERVICE_TABLES
    | OPTIONAL_TABLES
)

# Holds any additional CSV columns, so that files with different schemas fit into one table.
EXTRA_COLUMNS = build_schema(extra_columns=MapType(TEXT, TEXT))
