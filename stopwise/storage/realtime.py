"""Storage for the three realtime tables and the receipts of their ingested payloads."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from stopwise.functions.times import utc_date
from stopwise.operators.alerts import ALERT_KEY, ALERT_ORIGIN, NullKeys, merge_alerts
from stopwise.operators.splits import repartition_oversized_splits
from stopwise.schemas import ALERTS, FEED_SNAPSHOTS, REALTIME_TABLES, TEXT, build_schema
from stopwise.session import map_concurrently
from stopwise.storage.catalog import Catalog
from stopwise.storage.layout import LOOKUP_KEYS
from stopwise.storage.table import Batch, Partitioning, Table
from stopwise.storage.upsert import KeyedTable

LOG_TABLES = ("trip_updates", "vehicle_positions")

# One row per ingested payload. Only malformed payloads have an error and retain their content.
RECEIPTS_SCHEMA = build_schema(FEED_SNAPSHOTS, error=TEXT)

LoadFunction = Callable[[Table, DataFrame], object]


def load_loose(table: Table, rows: DataFrame) -> None:
    """Append ``rows`` to a new table without sorting for lookups. Tasks sort by partition only."""
    table.append(repartition_oversized_splits(rows, "fetched_at", "entity_id"))


class RealtimeStore:
    """Stores trip updates, vehicle positions and alerts in subdirectories of ``path``.

    The first two are append-only logs, partitioned by fetch date. Alerts have one row per alert
    and route, and are hash-partitioned on that key. ``null_keys`` controls whether an alert with a
    null route is stored once or on every poll. In the latter case, those rows go to separate daily
    partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, null_keys: NullKeys = "distinct"
    ):
        self.spark = spark
        self.path = str(path)
        self.null_keys = null_keys
        self.catalog = Catalog(spark, self.path)
        self._by_day = Partitioning("fetch_date", utc_date("fetched_at"))
        self.tables: dict[str, Table] = {
            name: self._declared(name) for name in REALTIME_TABLES
        }

    def create_tables(
        self,
        seed_data: Mapping[str, DataFrame] | None = None,
        load_fn: LoadFunction = load_loose,
    ) -> "RealtimeStore":
        """Create missing tables and load ``seed_data`` into those that have no commits yet."""
        for table in self.tables.values():
            table.create()
        to_seed = [
            name for name in seed_data or {} if not self.tables[name].mark.has_passed(0)
        ]
        map_concurrently(
            self.spark,
            lambda name: load_fn(self.tables[name], _stored(seed_data[name])),
            to_seed,
        )
        return self

    def read(self, name: str) -> DataFrame:
        """Read the current rows of one of the three tables."""
        return self.tables[name].read().select(*REALTIME_TABLES[name].names)

    def receipts(self, feed: str) -> Table:
        """Return the receipts table of ``feed``: one row per payload, committed with its data."""
        path = f"{self.path}/{feed}"
        return Table(
            self.spark, path, RECEIPTS_SCHEMA, self._by_day, ["fetched_at"], "receipts"
        )

    def quarantine(self, feed: str) -> DataFrame:
        """Return the quarantined payloads of ``feed``, with their raw bytes and errors."""
        return self.receipts(feed).read().where("error IS NOT NULL")

    def write(self, batch: Batch, name: str, rows: DataFrame) -> None:
        """Append a feed's flattened rows to its log table, or upsert them into the alerts table."""
        if name in LOG_TABLES:
            batch.write(self.tables[name], rows)
            return
        # Seed rows, and rows written under the other null_keys mode, may contain duplicate keys.
        rebuild = batch.progress.get("null_keys") != self.null_keys
        self.tables[name].upsert(
            batch, rows, partial(merge_alerts, null_keys=self.null_keys), rebuild
        )
        batch.progress["null_keys"] = self.null_keys

    def write_scripts(self) -> None:
        """Write up-to-date DDL scripts for sessions that don't share the catalog."""
        for name, table in self.tables.items():
            self.catalog.write_script(name, REALTIME_TABLES[name], table)

    def settle(self) -> None:
        """Finalize a run: refresh the DDL scripts and delete files replaced by the last batches."""
        self.write_scripts()
        for table in self.tables.values():
            table.settle()

    def _declared(self, name: str) -> Table:
        path = f"{self.path}/{name}"
        schema = REALTIME_TABLES[name]
        options = {
            "sort_by": (*LOOKUP_KEYS[name], "fetched_at"),
            "on_change": partial(self.catalog.follow, name, schema),
        }
        if name in LOG_TABLES:
            return Table(self.spark, path, schema, self._by_day, **options)
        has_no_key = col("route_id").isNull() & lit(self.null_keys == "distinct")
        keyless_partition = when(
            has_no_key, concat(lit("no-route-"), self._by_day.text)
        )
        storage_schema = build_schema(ALERTS, ALERT_ORIGIN)
        return KeyedTable(
            self.spark, path, storage_schema, ALERT_KEY, keyless_partition, **options
        )


def _stored(rows: DataFrame) -> DataFrame:
    """Add null lineage columns to rows that did not come from a payload."""
    return rows.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in ALERT_ORIGIN}
    )
