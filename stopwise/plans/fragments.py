"""DuckDB expressions and CTEs shared by the SQL statements of several jobs."""


def clock(expr: str) -> str:
    """Build SQL that parses an HH:MM:SS string to seconds since midnight, or null if malformed."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,3}}:[0-5][0-9]:[0-5][0-9]')
        THEN TRY_CAST(split_part({expr}, ':', 1) AS BIGINT) * 3600
            + TRY_CAST(split_part({expr}, ':', 2) AS BIGINT) * 60
            + TRY_CAST(split_part({expr}, ':', 3) AS BIGINT) END"""


def number(expr: str, quantifier: str = "{1,9}") -> str:
    """Build SQL that casts a digit string to BIGINT if its length fits the regex ``quantifier``."""
    pattern = f"'[0-9]{quantifier}'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN TRY_CAST({expr} AS BIGINT) END"


def decimal(expr: str) -> str:
    """Build SQL that casts a plain decimal string to DOUBLE, or null if malformed."""
    pattern = r"'-?[0-9]+(\.[0-9]+)?'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_date(expr: str) -> str:
    """Build SQL that parses a YYYYMMDD string to a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'
        THEN try_strptime({expr}, '%Y%m%d')::DATE END"""


def seconds(timestamp: str) -> str:
    """Build SQL that converts a timestamp to whole epoch seconds."""
    return f"floor(epoch_us({timestamp}) / 1e6)::BIGINT"


def utc_date(timestamp: str) -> str:
    """Build SQL that extracts the UTC date from a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def epoch_timestamp(epoch: str) -> str:
    """Build SQL that converts epoch seconds to a UTC timestamp, or null outside years 1 to 9999."""
    return f"""make_timestamp(
        CASE WHEN {epoch} BETWEEN -62135596800 AND 253402300799 THEN {epoch} END * 1000000)"""


def valid_position(lat: str = "lat", lon: str = "lon") -> str:
    """Build a SQL predicate that checks that coordinates are in range and not (0, 0)."""
    return f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180 AND ({lat} <> 0 OR {lon} <> 0), false)"


def metres(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Build SQL for the haversine distance between two points, in metres."""
    return f"""2 * 6371000 * asin(sqrt(pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
            * pow(sin(radians({other_lon} - {lon}) / 2), 2)))"""


def reports(condition: str = "true") -> str:
    """Build a subquery for the first-fetched row matching ``condition`` per vehicle and timestamp."""
    return f"""(
    SELECT * FROM vehicle_positions WHERE timestamp > 0 AND {condition}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp
        ORDER BY fetched_at, entity_id, trip_id, route_id, vehicle_label, lat NULLS FIRST,
            lon NULLS FIRST, bearing NULLS FIRST, speed NULLS FIRST, current_stop_sequence,
            current_status, occupancy_status NULLS FIRST) = 1)"""


def active(dates_query: str) -> str:
    """Build the ``active`` CTE, listing the services that run on each date in ``dates_query``."""
    return f"""dates(service_date) AS ({dates_query}),
exceptional AS (
    SELECT service_id, {parse_date("service_date")} AS service_date, exception_type
    FROM service_exceptions),
active AS (
    (SELECT service_id, service_date FROM service_calendars JOIN dates
        ON service_date BETWEEN {parse_date("start_date")} AND {parse_date("end_date")}
     WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)]
        = '1'
     EXCEPT SELECT service_id, service_date FROM exceptional WHERE exception_type = '2')
    UNION SELECT service_id, service_date FROM exceptional JOIN dates USING (service_date)
    WHERE exception_type = '1')"""


SERVED = "schedule_relationship NOT IN ('SKIPPED', 'NO_DATA')"

UPDATE_TIEBREAK_ORDER = """entity_id DESC, route_id DESC, stop_id DESC, arrival_time DESC,
    arrival_delay DESC, departure_time DESC, schedule_relationship DESC"""

CALLS = f"""last_predictions AS (
    SELECT * FROM trip_updates WHERE trip_id <> '' AND start_date <> ''
    QUALIFY row_number() OVER (PARTITION BY trip_id, start_date, stop_sequence
        ORDER BY fetched_at DESC, {UPDATE_TIEBREAK_ORDER}) = 1),
calls AS (SELECT * FROM last_predictions WHERE arrival_time > 0 AND {SERVED})"""

REPORTS = f"reports AS {reports()}"

FIXES = f"fixes AS {reports(valid_position())}"

PLANNED_CALLS = f"""planned AS (
    SELECT trip_id, {number("stop_sequence")} AS number, stop_id,
        {clock("arrival_time")} AS arrival, {clock("departure_time")} AS departure
    FROM stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, number
        ORDER BY arrival_time NULLS LAST, departure_time NULLS LAST, stop_id) = 1)"""

PLATFORMS = f"""platforms AS (
    SELECT stop_id, {decimal("stop_lat")} AS lat, {decimal("stop_lon")} AS lon FROM stops
    WHERE stop_id IS NOT NULL AND coalesce(location_type, '0') = '0' AND {valid_position()}
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY lat, lon) = 1)"""

AGENCIES = (
    "(SELECT route_id, min(agency_id) AS agency_id FROM routes GROUP BY route_id)"
)

STOP_NAMES = "(SELECT stop_id, min(stop_name) AS stop_name FROM stops GROUP BY stop_id)"
