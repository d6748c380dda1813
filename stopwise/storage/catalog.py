"""Register a store's tables in the Spark catalog, for SQL access with or without this library.

Each is an external, partitioned Parquet table. Appends need no catalog update, and an overwritten
partition is switched to its new location in one statement, so queries never see missing or
duplicate rows. For sessions that don't share the writer's catalog, ``<store>/sql/<table>.sql``
contains the DDL for the table as of the last completed run.
"""

import zlib
from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stopwise.schemas import build_schema
from stopwise.storage.files import Folder
from stopwise.storage.table import Table

_DATABASE_FILE = "database.txt"


class Catalog:
    """Catalog registration for the tables of the store at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, f"{path}/sql")

    def choose_database(self, database: str | None = None) -> str:
        """Set the database where the store's writers register tables, and return its quoted name.

        Defaults to the previously configured database, or else a name derived from the store path.
        """
        if database or not self.folder.exists(_DATABASE_FILE):
            default_database = f"stopwise_{zlib.crc32(self.folder.uri.encode()):08x}"
            self.folder.write_text(_DATABASE_FILE, database or default_database)
        return _quote_identifier(self.folder.read_text(_DATABASE_FILE))

    def follow(
        self,
        name: str,
        schema: StructType,
        table: Table,
        partitions: Collection[str] | None,
    ) -> None:
        """Sync ``partitions`` (all if None) to the configured database, if there is one."""
        if not self.folder.exists(_DATABASE_FILE):
            return
        database = _quote_identifier(self.folder.read_text(_DATABASE_FILE))
        name, db_location = f"{database}.{name}", _quote_literal(
            f"{self.folder.uri}/catalog"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {db_location}"
        )
        is_new = not self.spark.catalog.tableExists(name)
        if not is_new and self.spark.catalog.getTable(
            name
        ).description != _table_comment(table):
            raise ValueError(
                f"{name} is another table already, so choose another database"
            )
        locations = _partition_locations(table, None if is_new else partitions)
        statements = _build_table_ddl(name, schema, table, locations)
        if not is_new:
            statements += [
                f"ALTER TABLE {name} {spec} SET {location}"
                for spec, location in locations.items()
            ]
        for statement in [*statements, f"REFRESH TABLE {name}"]:
            self.spark.sql(statement)

    def write_script(self, name: str, schema: StructType, table: Table) -> None:
        """Write a DDL script that registers the current state of ``table`` in any catalog."""
        statements = _build_table_ddl(
            name, schema, table, _partition_locations(table, None)
        )
        self.folder.write_text(
            f"{name}.sql", "".join(f"{stmt};\n" for stmt in statements)
        )


def _partition_locations(
    table: Table, partitions: Collection[str] | None
) -> dict[str, str]:
    """Map each partition's ``PARTITION`` clause to its ``LOCATION`` clause."""
    column = table.partitioning.name
    base_uri = table.folder.uri
    return {
        f"PARTITION ({column} = {_quote_literal(value)})": f"LOCATION {_quote_literal(f'{base_uri}/{subdir}')}"
        for value, subdir in table.folders(partitions).items()
    }


def _build_table_ddl(
    name: str, schema: StructType, table: Table, locations: Mapping[str, str]
) -> list[str]:
    partitioning = table.partitioning
    schema_ddl = build_schema(schema, **{partitioning.name: partitioning.kind}).toDDL()
    create_sql = (
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl})\n"
        f"USING parquet PARTITIONED BY ({partitioning.name}) LOCATION {_quote_literal(table.location)}\n"
        f"COMMENT {_quote_literal(_table_comment(table))}"
    )
    partition_sql = "".join(
        f"\n{spec} {location}" for spec, location in locations.items()
    )
    return (
        [create_sql, f"ALTER TABLE {name} ADD IF NOT EXISTS{partition_sql}"]
        if partition_sql
        else [create_sql]
    )


def _table_comment(table: Table) -> str:
    return f"Kept by stopwise at {table.location}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
