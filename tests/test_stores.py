from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stopwise.jobs.compaction import compact
from stopwise.jobs.upkeep import (
    vacuum_store,
    register_store,
    rows_on_disk,
    get_store_tables,
)
from stopwise.plans import ingestion, lookups, monitors, stores, timetable
from stopwise.schemas import (
    ALL_TABLES,
    CAPTURE_TABLES,
    REALTIME_TABLES,
    TIMETABLE_TABLES,
)
from stopwise.sources.tables import Tables
from stopwise.storage import files, layout
from stopwise.storage.realtime import RealtimeStore
from tests import plain_archives, plain_feeds
from tests.compare import assert_same_rows, records
from tests.made_up import at, make_dataframe, position, read_table, update, write_tables


def count_scanned_rows(df) -> int:
    """Execute the query and return the output row count of its first scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_store_is_queryable_with_sql_at_every_stage(spark, awkward_dir, tmp_path):
    raw_tables = {name: read_table(awkward_dir, name) for name in CAPTURE_TABLES}
    input_dir = write_tables(tmp_path, raw_tables | dict.fromkeys(REALTIME_TABLES, []))
    subsets = [
        plain_archives.cut(archive)
        for archive in plain_archives.get_latest_valid_archives(input_dir).values()
    ]
    stats = {}
    for name, schema in TIMETABLE_TABLES.items():
        ids = [
            record.get(schema.names[0])
            for subset in subsets
            for record in subset[name][1]
        ]
        stats[name] = len(ids), len(set(ids) - {None}), None
    for name, rows in plain_feeds.ingested(input_dir).items():
        stats[name] = (
            len(rows),
            len({row[0] for row in rows}),
            max(row[-1] for row in rows),
        )
    refreshed_stats = stats | dict.fromkeys(REALTIME_TABLES, (0, 0, None))
    stages = {"refreshed": refreshed_stats, "ingested": stats, "repeated": stats}
    assert_same_rows(
        stores.build_sql_store(
            spark, input_dir, str(tmp_path / "the store"), "transit"
        ),
        [
            (stage, name, *row)
            for stage, tables in stages.items()
            for name, row in tables.items()
        ],
    )

    new_spark = spark.newSession()
    new_spark.sql(f"CREATE DATABASE from_scripts LOCATION '{tmp_path}/catalog'")
    new_spark.sql("USE from_scripts")
    for name, (row_count, *_) in stats.items():
        script = Path(tmp_path, "the store", "sql", f"{name}.sql").read_text()
        for statement in script.split(";\n")[:-1]:
            new_spark.sql(statement)
        *columns, partition = new_spark.catalog.listColumns(name)
        assert [(column.name, column.dataType) for column in columns] == [
            (field.name, field.dataType.simpleString()) for field in ALL_TABLES[name]
        ]
        assert (
            partition.isPartition
            and new_spark.catalog.getTable(name).tableType == "EXTERNAL"
        )
        assert (
            new_spark.table(name).count()
            == new_spark.table(f"transit.{name}").count()
            == row_count
        )


def test_data_skipping_applies_to_every_lookup_key(
    spark, tmp_path, monkeypatch, settings
):
    # Sorting by trip id does not cluster routes, and each trip's stops span the full stop id range.
    trip_stops = [
        (f"T{n * 7919 % 2000}", f"R{n % 100}", k)
        for n in range(2000)
        for k in range(10)
    ]
    tables = {
        "trip_updates": [
            update(trip_id=t, route_id=r, fetched_at=at(k)) for t, r, k in trip_stops
        ],
        "vehicle_positions": [
            position(vehicle_id=t, route_id=r) for t, r, _ in trip_stops
        ],
        "alerts": [(f"{t}{k}", "", "", None, None, r, at(0)) for t, r, k in trip_stops],
        "trips": [(f"{t}{k}", r) for t, r, k in trip_stops],
        "stop_times": [(t, None, None, f"S{k}{r}") for t, r, k in trip_stops],
    }
    monkeypatch.setattr(layout, "ROWS_PER_GROUP", 200)
    input_dir = write_tables(tmp_path, tables)
    store_dir = str(tmp_path / "store")
    stores.index_store(spark, input_dir, store_dir)
    settings({"spark.sql.adaptive.enabled": "false"})
    values = {
        "route_id": "R57",
        "trip_id": "T1234",
        "vehicle_id": "T1234",
        "stop_id": "S4R57",
    }
    for name, keys in layout.LOOKUP_KEYS.items():
        for key in keys:
            matched_df = Tables(spark, store_dir)[name].where(col(key) == values[key])
            assert (
                10
                <= matched_df.count()
                <= count_scanned_rows(matched_df)
                <= len(trip_stops) / 8
            )


def test_lookups_return_all_matches_after_append(spark, sample_dir, tmp_path):
    stores.index_store(spark, sample_dir, str(tmp_path))
    updates_df = ingestion.append_trip_updates(spark, sample_dir, str(tmp_path))
    history_df = lookups.route_update_history(
        spark, str(tmp_path), since=None, until=None
    )
    assert_same_rows(updates_df, plain_feeds.ingested(sample_dir)["trip_updates"])
    assert_same_rows(history_df, updates_df.where("route_id = 'MX1'"))


def test_jobs_raise_descriptive_errors_for_inputs_missing_from_store(
    spark, sample_dir, tmp_path
):
    ingestion.create_tables(spark, sample_dir, str(tmp_path))
    with pytest.raises(
        FileNotFoundError, match="service_id, monday.*service_calendars.parquet"
    ):
        timetable.stop_frequency(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="stopwise watch"):
        monitors.stream_vehicle_sessions(spark, str(tmp_path))


def test_catalog_stays_in_sync_after_appends_and_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "it's a store")
    table = RealtimeStore(spark, path).create_tables().tables["trip_updates"]
    name = f"{register_store(spark, path, 'followed')}.trip_updates"
    for count, timestamp in enumerate([0, 1, 86_400], 1):
        table.append(
            make_dataframe(spark, "trip_updates", [update(fetched_at=at(timestamp))])
        )
        assert spark.table(name).count() == count

    def fail_move(*args):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files.Folder, "move", fail_move)
        compact(table)
    assert spark.table(name).count() == table.read().count() == 3
    table.append(make_dataframe(spark, "trip_updates", [update()]))
    assert spark.table(name).count() == rows_on_disk(table).count() == 4
    assert (
        spark.sql(f"SELECT * FROM {name} WHERE fetch_date = '1970-01-01'").count() == 2
    )

    other_store = RealtimeStore(spark, str(tmp_path / "other")).create_tables()
    with pytest.raises(ValueError, match="is another table"):
        register_store(spark, other_store.path, "followed")


def test_maintain_store_retains_only_current_rows(spark, data_dir, tmp_path):
    downloads = read_table(data_dir, "schedule_archives")
    cutoff = sorted(row["fetched_at"] for row in downloads)[len(downloads) // 2]
    before_cutoff = {
        "schedule_archives": [row for row in downloads if row["fetched_at"] < cutoff]
    }
    old, new = (
        set(plain_archives.refresh_schedule(input_dir))
        for input_dir in (write_tables(tmp_path, before_cutoff), data_dir)
    )
    expected = []
    for name in TIMETABLE_TABLES:
        retained, replaced = (
            sum(r[3] for r in rows if r[1] == name) for rows in (new, old - new)
        )
        expected.append((name, retained, replaced, retained))
    for name, rows in plain_feeds.ingested(data_dir).items():
        input_rows = [
            *read_table(data_dir, name),
            *getattr(plain_feeds, f"flatten_{name}")(data_dir),
        ]
        expected.append((name, len(rows), len(input_rows) - len(rows), len(rows)))

    path = str(tmp_path / "store")
    report_df = stores.maintain_store(spark, data_dir, path, cutoff)
    assert_same_rows(report_df.drop("bytes_freed"), expected)
    assert all(
        row["bytes_freed"] > 0 for row in records(report_df) if row["rows_replaced"]
    )
    assert old - new and vacuum_store(spark, path) == []

    assert_same_rows(
        ingestion.ingest_once(spark, data_dir, path).select("snapshots"), [[0]] * 3
    )
    route_rows = [
        row for row in plain_feeds.ingested(data_dir)["trip_updates"] if row[2] == "MX1"
    ]
    assert_same_rows(
        lookups.route_update_history(spark, path, since=None, until=None), route_rows
    )


def test_vacuum_preserves_other_writers_files_and_uncommitted_writes(
    spark, tmp_path, monkeypatch
):
    table = get_store_tables(spark, str(tmp_path))["trip_updates"]
    rows = [update()]
    with monkeypatch.context() as patch:
        patch.setattr(files, "RUN", "earlier")
        table.append(make_dataframe(spark, "trip_updates", rows))
    (prior_run_file,) = tmp_path.glob("trip_updates/data/*/*/*.parquet")
    table.append(make_dataframe(spark, "trip_updates", rows))
    compact(table)
    unmanaged_file = prior_run_file.with_name("_notes.txt")
    unmanaged_file.write_text("not the library's")
    with table.batch() as batch:
        batch.write(table, make_dataframe(spark, "trip_updates", rows))
        (stats,) = vacuum_store(spark, str(tmp_path))
    assert (
        stats[:2] == ("trip_updates", f"file:{prior_run_file.parent}")
        and stats.bytes_freed > 0
    )
    assert (
        stats.bytes_left
        == prior_run_file.stat().st_size + unmanaged_file.stat().st_size
    )
    assert (table.read().count(), rows_on_disk(table).count()) == (3, 4)
