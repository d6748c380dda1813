"""Data quality checks on raw feed payloads, run before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    get,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_subtract,
    unhex,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from stopwise.functions.feed import affected_routes, field_or_default
from stopwise.functions.times import MICROS_PER_SECOND, epoch_to_timestamp
from stopwise.operators.joins import join_lookup
from stopwise.operators.ordered import Series, with_previous
from stopwise.schemas import FEEDS, REALTIME_TABLES
from stopwise.session import materialize
from stopwise.sources.protobuf import decode_feeds

_SNAPSHOT_COLUMNS = ["snapshot_id", "publisher", "feed", "fetched_at"]

_STOP_UPDATE = "entity.trip_update.stop_time_update"

# Numeric columns of the trip update and vehicle position tables, mapped to their protobuf paths.
_STOP_UPDATE_NUMBERS = {
    "stop_sequence": "stop_sequence",
    "arrival_time": "arrival.time",
    "arrival_delay": "arrival.delay",
    "departure_time": "departure.time",
}
_VEHICLE_NUMBERS = {
    "lat": "position.latitude",
    "lon": "position.longitude",
    "bearing": "position.bearing",
    "speed": "position.speed",
    "timestamp": "timestamp",
}


def summarize_feeds(snapshots: DataFrame) -> DataFrame:
    """Return each payload's size, header and entity count, or only its size if malformed."""
    return decode_feeds(_with_size(snapshots), ["header", "entity.id"]).select(
        *_SNAPSHOT_COLUMNS,
        "n_bytes",
        col("error").isNull().alias("well_formed"),
        "header.gtfs_realtime_version",
        "header.incrementality",
        col("header.timestamp").alias("header_timestamp"),
        array_size("entity").cast("long").alias("entities"),
    )


def decode_payloads_to_json(snapshots: DataFrame) -> DataFrame:
    """Decode each payload's ``header`` and ``entity`` list to JSON, or report its ``error``.

    ``first_snapshot_id`` is the earliest snapshot with the same publisher, feed and entities.
    If it differs from ``snapshot_id``, the payload is a duplicate. It is null if malformed.
    """
    decoded = decode_feeds(snapshots).withColumns(
        {n: to_json(n) for n in ("header", "entity")}
    )
    decoded = materialize(decoded.withColumn("digest", sha2("entity", 256)), "payloads")
    content_key = ["publisher", "feed", "digest"]
    sort_key = struct("fetched_at", "snapshot_id")
    first_seen = decoded.where("error IS NULL").groupBy(*content_key)
    first_seen = first_seen.agg(
        F.min(sort_key)["snapshot_id"].alias("first_snapshot_id")
    )
    return join_lookup(decoded, first_seen, content_key).drop("digest")


def extract_first_entity(snapshots: DataFrame) -> DataFrame:
    """Return each payload's first ``entity`` as JSON, or null if it is empty or malformed.

    ``fields`` lists the populated fields, and ``alike`` counts the sampled entities with the same
    publisher, feed and field set. A low count indicates a payload with an unusual structure.
    """
    first_entity = to_json(get("entity", 0)).alias("entity")
    field_names = regexp_extract_all("entity", lit(r'[{,]"(\w+)":(?!\[\])'))
    samples = decode_feeds(snapshots, ["entity"]).select(
        *_SNAPSHOT_COLUMNS, first_entity
    )
    fields = array_join(sort_array(array_distinct(field_names)), ",")
    samples = materialize(samples.withColumn("fields", fields), "specimens")
    keys = ["publisher", "feed", "fields"]
    return join_lookup(
        samples, samples.groupBy(*keys).agg(count("*").alias("alike")), keys
    )


def inspect_feeds(snapshots: DataFrame) -> DataFrame:
    """Summarize the flattened size and event time range of valid payloads per publisher and feed.

    An event time is a predicted arrival or a vehicle's timestamp. Missing times default to 0.
    """
    fields = [
        f"{_STOP_UPDATE}.arrival.time",
        "entity.vehicle.timestamp",
        "entity.alert.informed_entity",
    ]
    supported = snapshots.select("publisher", "feed", "content").where(
        col("feed").isin(*FEEDS)
    )
    decoded = decode_feeds(_with_size(supported), fields).where("error IS NULL")
    raw_times = when(
        col("feed") == "trip_updates", _flatten_stop_updates()["arrival"]["time"]
    ).when(col("feed") == "vehicle_positions", col("entity.vehicle.timestamp"))
    event_times = transform(raw_times, lambda time: field_or_default(time, 0))
    alert_rows = flatten(transform("entity.alert.informed_entity", affected_routes))
    totals = (
        decoded.withColumn("times", event_times)
        .groupBy("publisher", "feed")
        .agg(
            count("*").alias("snapshots"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(array_size("entity")).alias("entities"),
            F.sum(coalesce(array_size("times"), array_size(alert_rows))).alias(
                "flat_rows"
            ),
            F.sum(array_size(F.filter("times", lambda time: time == 0))).alias(
                "zero_times"
            ),
            F.min(array_min("times")).alias("earliest"),
            F.max(array_max("times")).alias("latest"),
        )
    )
    # A flattened row has every column of its table schema except the fetch time.
    col_counts = [lit(len(schema) - 1) for schema in REALTIME_TABLES.values()]
    col_count = map_from_arrays(lit(list(REALTIME_TABLES)), array(*col_counts))[
        col("feed")
    ]
    return totals.select(
        "publisher",
        "feed",
        "snapshots",
        "n_bytes",
        "entities",
        "flat_rows",
        col_count.cast("long").alias("flat_columns"),
        zeroifnull("zero_times").alias("zero_times"),
        epoch_to_timestamp("earliest").alias("earliest"),
        epoch_to_timestamp("latest").alias("latest"),
    )


def feed_health(snapshots: DataFrame, outage_seconds: int = 60) -> DataFrame:
    """Report outages, unchanged and malformed payloads, and header age per publisher and feed.

    Payloads are compared by SHA-256 digest to avoid shuffling their raw bytes.
    """
    hashed = snapshots.withColumn("digest", unhex(sha2("content", 256)))
    polls = decode_feeds(hashed, ["header.timestamp"]).select(
        *_SNAPSHOT_COLUMNS,
        "digest",
        col("error").isNotNull().alias("is_malformed"),
        try_subtract(unix_seconds("fetched_at"), "header.timestamp").alias(
            "header_age"
        ),
    )
    series = Series.by_time(["publisher", "feed"], "fetched_at", "snapshot_id")
    gap = unix_micros("fetched_at") - unix_micros("previous.fetched_at")
    return (
        with_previous(polls, series)
        .groupBy("publisher", "feed")
        .agg(
            count("*").alias("snapshots"),
            count_if("is_malformed").alias("malformed"),
            count_if(col("digest") == col("previous.digest")).alias("unchanged"),
            count_if(gap > outage_seconds * MICROS_PER_SECOND).alias("outages"),
            (F.max(gap) / MICROS_PER_SECOND).alias("longest_gap_seconds"),
            F.max("header_age").alias("max_header_age"),
        )
    )


def summarize_field_presence(snapshots: DataFrame) -> DataFrame:
    """Count missing, zero and non-zero values of each numeric field per publisher.

    The realtime tables store missing numbers as 0, so only raw payloads distinguish the two.
    """
    paths = [f"{_STOP_UPDATE}.{path}" for path in _STOP_UPDATE_NUMBERS.values()]
    paths += [f"entity.vehicle.{path}" for path in _VEHICLE_NUMBERS.values()]
    filtered = snapshots.where("feed IN ('trip_updates', 'vehicle_positions')")
    decoded = decode_feeds(filtered.select("publisher", "feed", "content"), paths)
    records = decoded.select(
        "publisher",
        when(col("feed") == "trip_updates", _flatten_stop_updates()).alias("stops"),
        when(col("feed") == "vehicle_positions", col("entity.vehicle")).alias(
            "vehicles"
        ),
    )
    value_columns = [col(f"stops.{path}") for path in _STOP_UPDATE_NUMBERS.values()]
    value_columns += [col(f"vehicles.{path}") for path in _VEHICLE_NUMBERS.values()]
    values_by_field = map_from_arrays(
        lit([*_STOP_UPDATE_NUMBERS, *_VEHICLE_NUMBERS]),
        array(*(column.cast("array<double>") for column in value_columns)),
    )
    return (
        records.select(
            "publisher", explode(values_by_field).alias("field_name", "values")
        )
        .select("publisher", "field_name", explode("values").alias("value"))
        .groupBy("publisher", "field_name")
        .agg(
            count("*").alias("records"),
            count_if(col("value").isNull()).alias("absent"),
            count_if(col("value") == 0).alias("sent_zero"),
            count_if(col("value") != 0).alias("sent_other"),
        )
    )


def _with_size(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("n_bytes", length("content").cast("long"))


def _flatten_stop_updates() -> Column:
    """Flatten the stop updates of all entities in a payload into one array."""
    return flatten(array_compact(_STOP_UPDATE))
