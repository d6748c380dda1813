"""Export plain Parquet datasets for downstream tools and teams."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, xxhash64

from stopwise.functions.times import epoch_to_timestamp, format_iso_timestamp
from stopwise.operators.subset import ID_COLUMNS, Timetable, split_by_agency
from stopwise.session import map_concurrently, save

_COUNT_NAMES = {
    "routes": "route_rows",
    "trips": "trip_rows",
    "stop_times": "stop_time_rows",
    "stops": "stop_rows",
}


def export_vehicle_log(positions: DataFrame, path: str) -> DataFrame:
    """Write the log with ``fetched_at`` as ISO-8601 text, and ``timestamp`` as ``reported_at``."""
    time_columns = {
        "fetched_at": format_iso_timestamp("fetched_at"),
        "reported_at": epoch_to_timestamp("timestamp"),
    }
    return save(positions.withColumns(time_columns), path)


def export_agency_timetables(timetable: Timetable, path: str) -> DataFrame:
    """Write ``<path>/<table>/agency=<id>`` for every agency and return row counts per agency."""
    spark = timetable["routes"].sparkSession
    tables = split_by_agency(timetable)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write_table(name: str) -> DataFrame:
        # Range partitioning gives a small agency one file and spreads a large one over many tasks.
        df = tables[name].repartitionByRange(
            num_partitions, "agency", xxhash64(*ID_COLUMNS[name])
        )
        df.write.partitionBy("agency").parquet(f"{path}/{name}")
        return (
            tables[name]
            .selectExpr("agency AS agency_id")
            .withColumn("table_name", lit(name))
        )

    exported = reduce(
        DataFrame.union, map_concurrently(spark, write_table, tables).values()
    )
    return exported.groupBy("agency_id").agg(
        *(
            count_if(col("table_name") == name).alias(count_name)
            for name, count_name in _COUNT_NAMES.items()
        )
    )
