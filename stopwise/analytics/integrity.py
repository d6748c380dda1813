"""Timetable validation, referential integrity of realtime feeds, and diffs between versions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from stopwise.functions.geo import is_valid_position
from stopwise.functions.timetable import clock_seconds, decimal_number, sequence_number
from stopwise.operators.joins import join_lookup
from stopwise.operators.subset import Timetable
from stopwise.session import materialize
from stopwise.sources.timetable_csv import (
    parse_blocks,
    prevalidate_archives,
    unpack_blocks,
)

# The timetable table that each id column references.
_REFERENCED_TABLES = {"route_id": "routes", "trip_id": "trips", "stop_id": "stops"}

_CALL_COLUMNS = ["stop_sequence", "stop_id", "arrival_time", "departure_time"]

# Key counts to look up for each table: count name -> (column, referenced table, referenced column).
_OCCURRENCES = {
    "routes": {"same_id": ("route_id", "routes", "route_id")},
    "trips": {
        "same_id": ("trip_id", "trips", "trip_id"),
        "routes": ("route_id", "routes", "route_id"),
        "calls": ("trip_id", "stop_times", "trip_id"),
    },
    "stop_times": {
        "trips": ("trip_id", "trips", "trip_id"),
        "stops": ("stop_id", "stops", "stop_id"),
    },
    "stops": {
        "same_id": ("stop_id", "stops", "stop_id"),
        "parents": ("parent_station", "stops", "stop_id"),
    },
}


def _build_validation_rules() -> dict[str, dict[str, Column]]:
    """Build each rule's violation predicate. ``_<name>`` is a match count, null for no matches."""
    arrival = clock_seconds("arrival_time")
    departure = clock_seconds("departure_time")
    is_duplicate = col("_same_id") > 1
    return {
        "routes": {"missing_id": isnull("route_id"), "repeated_id": is_duplicate},
        "trips": {
            "missing_id": isnull("trip_id"),
            "repeated_id": is_duplicate,
            "unknown_route": isnull("_routes"),
            "no_stop_times": isnull("_calls"),
        },
        "stop_times": {
            "unknown_trip": isnull("_trips"),
            "unknown_stop": isnull("_stops"),
            "bad_sequence": sequence_number("stop_sequence").isNull(),
            "bad_clock": (isnotnull("arrival_time") & arrival.isNull())
            | (isnotnull("departure_time") & departure.isNull()),
            "departs_before_arrival": departure < arrival,
        },
        "stops": {
            "missing_id": isnull("stop_id"),
            "repeated_id": is_duplicate,
            "unknown_parent": isnotnull("parent_station") & isnull("_parents"),
            "bad_position": ~is_valid_position(
                decimal_number("stop_lat"), decimal_number("stop_lon")
            ),
        },
    }


def find_invalid_rows(timetable: Timetable) -> DataFrame:
    """Return each invalid timetable ``row`` as JSON, with its ``table_name`` and failed ``rules``.

    A null id never matches a row in another table. Null times and parent stations are allowed.
    """

    def validate_table(name: str, rules: dict[str, Column]) -> DataFrame:
        df = timetable[name].withColumn("_row", struct("*"))
        for count_name, (column, ref_table, ref_column) in _OCCURRENCES[name].items():
            ids = timetable[ref_table].select(col(ref_column).alias(column)).dropna()
            counts = ids.groupBy(column).agg(count("*").alias(f"_{count_name}"))
            df = join_lookup(df, counts, [column])
        failed_rules = array_compact(
            array(*(when(predicate, rule) for rule, predicate in rules.items()))
        )
        return df.where(
            reduce(lambda acc, predicate: acc | predicate, rules.values())
        ).select(
            lit(name).alias("table_name"),
            failed_rules.alias("rules"),
            to_json("_row").alias("row"),
        )

    return reduce(
        DataFrame.union,
        [
            validate_table(name, rules)
            for name, rules in _build_validation_rules().items()
        ],
    )


def count_violations(invalid_rows: DataFrame) -> DataFrame:
    """Count the rows from :func:`find_invalid_rows` per table and rule, including zero counts."""
    counts = [
        struct(
            lit(name).alias("table_name"),
            lit(rule).alias("rule"),
            count_if((col("table_name") == name) & array_contains("rules", rule)).alias(
                "violations"
            ),
        )
        for name, rules in _build_validation_rules().items()
        for rule in rules
    ]
    return invalid_rows.agg(array(*counts).alias("counts")).select(inline("counts"))


def unmatched_realtime_ids(
    realtime_tables: Mapping[str, DataFrame], timetable: Timetable
) -> DataFrame:
    """Find trip, route and stop ids in the realtime tables that are missing from the timetable."""

    def count_id_references(name: str, df: DataFrame) -> DataFrame:
        id_cols = [column for column in _REFERENCED_TABLES if column in df.columns]
        # The same id combinations recur in every poll, so aggregate before unpivoting.
        counts = df.groupBy(*id_cols).agg(
            count("*").alias("row_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        ids = counts.unpivot(
            counts.drop(*id_cols).columns, id_cols, "id_column", "id_value"
        )
        return ids.withColumn("table_name", lit(name))

    references = reduce(
        DataFrame.union,
        [count_id_references(name, df) for name, df in realtime_tables.items()],
    )
    timetable_id_dfs = [
        timetable[ref_table].select(
            lit(column).alias("id_column"), col(column).alias("id_value")
        )
        for column, ref_table in _REFERENCED_TABLES.items()
    ]
    totals = (
        references.where("id_value != ''")
        .groupBy("table_name", "id_column", "id_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    timetable_ids = reduce(DataFrame.union, timetable_id_dfs).distinct()
    return join_lookup(totals, timetable_ids, ["id_column", "id_value"], "left_anti")


def schedule_changes(archives: DataFrame) -> DataFrame:
    """Find trips whose calls differ between each publisher's oldest and newest readable archive.

    Calls are compared as sets of raw string values.
    """
    records = parse_blocks(
        _read_oldest_and_newest_stop_times(archives), ["trip_id", *_CALL_COLUMNS]
    )
    calls = (
        records.where("trip_id IS NOT NULL")
        .groupBy("publisher", "trip_id", *_CALL_COLUMNS)
        .agg(
            bool_or(~col("is_newest")).alias("was"),
            bool_or("is_newest").alias("is_now"),
        )
    )
    change_type = (
        when(~bool_or("was"), "added")
        .when(~bool_or("is_now"), "removed")
        .otherwise("changed")
    )
    return (
        calls.groupBy("publisher", "trip_id")
        .agg(
            change_type.alias("change"),
            count_if(~col("was")).alias("calls_added"),
            count_if(~col("is_now")).alias("calls_removed"),
        )
        .where("calls_added + calls_removed > 0")
    )


def _read_oldest_and_newest_stop_times(archives: DataFrame) -> DataFrame:
    """Read the blocks of each publisher's oldest and newest readable archive, with ``is_newest``.

    Intermediate archives are only unpacked as a fallback when the oldest or newest is corrupt.
    """
    members = {"stop_times.txt": ()}
    sort_key = struct("fetched_at", "archive_id")
    candidates = materialize(
        prevalidate_archives(archives, members).where("problem IS NULL"), "screened"
    )
    unprocessed, valid_blocks = archives, []
    while True:
        selected = (
            candidates.groupBy("publisher")
            .agg(
                F.min(sort_key)["archive_id"].alias("oldest"),
                F.max(sort_key)["archive_id"].alias("newest"),
            )
            .where("oldest != newest")
            .selectExpr(
                "stack(2, oldest, false, newest, true) AS (archive_id, is_newest)"
            )
        )
        blocks = unpack_blocks(
            unprocessed.join(selected, "archive_id", "left_semi"), members
        )
        valid_blocks.append(blocks.where("problem IS NULL"))
        if blocks.where("problem IS NOT NULL").isEmpty():
            return reduce(DataFrame.union, valid_blocks).join(selected, "archive_id")
        unprocessed = unprocessed.join(blocks, "archive_id", "left_anti")
        candidates = candidates.join(
            blocks.where("problem IS NOT NULL"), "archive_id", "left_anti"
        )
