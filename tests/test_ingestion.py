import os
import random
import threading
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from stopwise.jobs import compaction
from stopwise.jobs.batches import store_payloads
from stopwise.jobs.upkeep import rows_on_disk
from stopwise.plans import ingestion
from stopwise.schemas import FEEDS, REALTIME_TABLES
from stopwise.sources.landing import (
    archived_landing_path,
    land_feed_snapshots,
    scan_feed_snapshots,
)
from stopwise.sources.tables import Tables
from stopwise.storage import upsert
from stopwise.storage.marks import BatchMark
from stopwise.storage.realtime import RealtimeStore
from stopwise.streaming import ingest, runner
from stopwise.streaming.ingest import Payloads, ingest_once, start_ingestion
from stopwise.streaming.runner import get_trigger_options
from tests import plain_feeds
from tests.compare import assert_same_rows, noting_reads, records
from tests.made_up import (
    ERROR_PAGE,
    MIDNIGHT,
    at,
    make_dataframe,
    read_table,
    write_tables,
)
from tests.wire import encode

# Produces exactly one row regardless of which feed type it is parsed as.
PAYLOAD = encode({"entity": [{"id": "a", "trip_update": {"stop_time_update": [{}]}}]})


def write_landing_payloads(
    spark, landing_dir, *snapshots: tuple[int, str, bytes]
) -> Payloads:
    rows = [(n, "p", feed, at(MIDNIGHT + n), content) for n, feed, content in snapshots]
    land_feed_snapshots(make_dataframe(spark, "feed_snapshots", rows), str(landing_dir))
    return Payloads.from_landing(spark, str(landing_dir))


def sizes(store: RealtimeStore) -> list[int]:
    return [store.read(feed).count() for feed in FEEDS]


def test_result_is_independent_of_batching_order_and_restarts(
    spark, awkward_dir, tmp_path
):
    snapshots = read_table(awkward_dir, "feed_snapshots")
    random.Random(0).shuffle(snapshots)
    store = Tables(spark, awkward_dir).realtime_store(str(tmp_path / "store"))
    for run in range(2):
        for file_index in range(2):
            input_dir = write_tables(
                tmp_path, {"feed_snapshots": snapshots[2 * run + file_index :: 4]}
            )
        ingest_once(
            Payloads.from_table(Tables(spark, input_dir), files_per_batch=1), store
        )
    for feed, expected in plain_feeds.ingested(awkward_dir).items():
        assert_same_rows(store.read(feed), expected)
        malformed = [
            s for s in plain_feeds.snapshots(awkward_dir, feed) if s["message"] is None
        ]
        assert_same_rows(
            store.quarantine(feed)
            .where("error != ''")
            .select("snapshot_id", "content"),
            [(snapshot["snapshot_id"], snapshot["content"]) for snapshot in malformed],
        )


def test_rerun_ingests_only_unprocessed_files_regardless_of_mtime(spark, tmp_path):
    store = RealtimeStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    payloads = write_landing_payloads(
        spark, landing_dir, (1, "trip_updates", PAYLOAD), (2, "alerts", PAYLOAD)
    )
    assert_same_rows(
        ingest_once(payloads, store),
        [
            ("trip_updates", 1, 0, 1, 1),
            ("vehicle_positions", 0, 0, 0, 0),
            ("alerts", 1, 0, 1, 1),
        ],
    )
    late_file = landing_dir / "alerts" / "restored.pb"
    late_file.write_bytes(PAYLOAD)
    os.utime(late_file, (1000, 1000))
    assert_same_rows(
        ingest_once(payloads, store),
        [
            ("trip_updates", 0, 0, 0, 1),
            ("vehicle_positions", 0, 0, 0, 0),
            ("alerts", 1, 0, 1, 2),
        ],
    )
    assert_same_rows(
        store.read("alerts").select("fetched_at"), [(at(1000),), (at(MIDNIGHT + 2),)]
    )


def test_landing_files_and_source_table_produce_same_counts(
    spark, awkward_dir, tmp_path
):
    land_feed_snapshots(Tables(spark, awkward_dir)["feed_snapshots"], str(tmp_path))
    counts = ingestion.ingest_once(spark, awkward_dir, landing_dir=str(tmp_path))
    assert_same_rows(counts, plain_feeds.ingest_once(awkward_dir))


def test_strict_mode_failure_stops_only_affected_feed(spark, tmp_path):
    store = RealtimeStore(spark, str(tmp_path / "store"))
    snapshots = [(snapshot_id, feed, PAYLOAD) for snapshot_id, feed in enumerate(FEEDS)]
    payloads = write_landing_payloads(
        spark, tmp_path / "landing", *snapshots, (9, "trip_updates", ERROR_PAGE)
    )
    with pytest.raises(StreamingQueryException, match="snapshot 9 is malformed"):
        ingest_once(payloads, store, strict=True)
    assert sizes(store) == [0, 1, 1]
    ingest_once(payloads, store)
    assert sizes(store) == [1, 1, 1]


def test_crash_after_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    store = RealtimeStore(spark, str(tmp_path / "store")).create_tables()
    snapshots = [(snapshot_id, feed, PAYLOAD) for snapshot_id, feed in enumerate(FEEDS)]
    payloads = write_landing_payloads(
        spark, tmp_path / "landing", *snapshots, (9, "alerts", ERROR_PAGE)
    )
    original_commit = BatchMark.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(BatchMark, "commit", commit_and_crash)
        ingest_once(payloads, store)
    ingest_once(payloads, store)
    assert sizes(store) == [1, 1, 1]
    assert store.quarantine("alerts").count() == 1


def test_task_retries_do_not_duplicate_or_double_count_rows(
    spark, awkward_dir, monkeypatch
):
    dataframe_cls = type(spark.range(1))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("worker lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_fail_once)
    counts = ingestion.ingest_once(spark, awkward_dir)
    assert_same_rows(counts, plain_feeds.ingest_once(awkward_dir))


def test_follow_mode_reports_batches_and_resumes_after_stop(spark, tmp_path):
    store = RealtimeStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    payloads = write_landing_payloads(
        spark, landing_dir, (1, "vehicle_positions", PAYLOAD)
    )
    reports, batch_reported = [], threading.Event()

    def on_batch(report):
        reports.append(report)
        batch_reported.set()

    queries = start_ingestion(payloads, store, on_batch=on_batch)
    try:
        assert batch_reported.wait(120)
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert reports == [("vehicle_positions", 0, 1, 0, 1)]
    ingest_once(
        write_landing_payloads(spark, landing_dir, (2, "vehicle_positions", PAYLOAD)),
        store,
    )
    assert sizes(store) == [0, 2, 0]


@pytest.mark.parametrize("asked, used", [(5, 15), (15, 15), (60, 60)])
def test_trigger_interval_is_clamped_to_minimum(asked, used):
    assert get_trigger_options(asked) == {"processingTime": f"{used} seconds"}


def test_creates_missing_tables_and_preserves_existing_tables(
    spark, awkward_dir, tmp_path
):
    empty_store = RealtimeStore(spark, str(tmp_path / "empty")).create_tables()
    for name, schema in REALTIME_TABLES.items():
        assert empty_store.read(name).schema == schema
    assert sizes(empty_store) == [0, 0, 0]

    store_dir = str(tmp_path / "store")
    appended_count = ingestion.append_trip_updates(
        spark, awkward_dir, store_dir
    ).count()
    table_stats = records(ingestion.create_tables(spark, awkward_dir, store_dir))
    source_counts = [len(read_table(awkward_dir, name)) for name in FEEDS[1:]]
    assert [row["row_count"] for row in table_stats] == [appended_count, *source_counts]


@pytest.mark.parametrize(
    "job",
    [
        ingestion.append_vehicle_positions,
        ingestion.upsert_alerts,
        ingestion.upsert_alerts_one_per_key,
    ],
)
def test_payload_writes_are_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = records(job(spark, awkward_dir, str(tmp_path)).drop("action"))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)).drop("action"), first_result
    )


def test_switching_to_null_safe_keys_deduplicates_alerts_without_route(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    landing_dir = tmp_path / "landing"
    for snapshot_id, null_keys, expected_count in [
        (1, "distinct", 1),
        (2, "distinct", 2),
        (3, "equal", 1),
    ]:
        store = RealtimeStore(spark, store_dir, null_keys)
        ingest_once(
            write_landing_payloads(
                spark, landing_dir, (snapshot_id, "alerts", PAYLOAD)
            ),
            store,
        )
        assert store.read("alerts").count() == expected_count


def test_payloads_round_trip_through_landing_directory(spark, awkward_dir, tmp_path):
    snapshots = Tables(spark, awkward_dir)["feed_snapshots"]
    landing_dir = str(tmp_path / "in box")
    assert land_feed_snapshots(snapshots, landing_dir) == snapshots.count()
    scanned = scan_feed_snapshots(spark, landing_dir).select(*snapshots.columns)
    assert_same_rows(scanned, snapshots.where("length(content) > 0"))


def test_backfills_and_streams_store_each_payload_once(spark, awkward_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    landing_dir = str(tmp_path / "landing")
    snapshots = Tables(spark, awkward_dir)["feed_snapshots"]
    land_feed_snapshots(snapshots.where("snapshot_id % 2 = 0"), landing_dir)
    ingestion.append_trip_updates(spark, awkward_dir, store_dir)
    ingestion.ingest_once(spark, awkward_dir, store_dir, landing_dir)
    ingestion.ingest_once(spark, awkward_dir, store_dir)
    ingestion.upsert_alerts(spark, awkward_dir, store_dir)
    for feed, expected in plain_feeds.ingested(awkward_dir).items():
        assert_same_rows(Tables(spark, store_dir)[feed], expected)


def test_batch_with_malformed_payload_is_parsed_once(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(1))
    parsed_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_and_count(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                parsed_count.add(len(batch))
                yield batch

        return original_map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_count)
    rows = [
        (n, "p", "alerts", at(n), content)
        for n, content in enumerate([PAYLOAD, ERROR_PAGE])
    ]
    store = RealtimeStore(spark, str(tmp_path))
    assert store_payloads(
        make_dataframe(spark, "feed_snapshots", rows), "alerts", store
    ) == (2, 1, 1)
    assert parsed_count.value == 2


def store_alerts(store: RealtimeStore, epoch_seconds: int, *alert_ids: str) -> None:
    """Store an alert on route R1 for each ID, plus one alert with no route."""
    alert = {"informed_entity": [{"route_id": "R1"}]}
    content = encode(
        {
            "entity": [
                {"id": "general"},
                *({"id": alert_id, "alert": alert} for alert_id in alert_ids),
            ]
        }
    )
    payloads = make_dataframe(
        store.spark,
        "feed_snapshots",
        [(epoch_seconds, "p", "alerts", at(epoch_seconds), content)],
    )
    store_payloads(payloads, "alerts", store)


@pytest.mark.parametrize(
    "null_keys, general_rows, keys", [("distinct", 5, 1), ("equal", 1, 2)]
)
def test_alert_upsert_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch, null_keys, general_rows, keys
):
    monkeypatch.setattr(upsert, "ROWS_PER_BUCKET", 100)
    store = RealtimeStore(spark, str(tmp_path), null_keys)
    table = store.tables["alerts"]
    store_alerts(store, 0, *map(str, range(1000)))
    assert table.bucket_count() == 32
    for epoch_seconds in range(1, 5):
        files_before = set(table.read().inputFiles())
        with noting_reads() as reads:
            store_alerts(store, epoch_seconds, str(epoch_seconds))
        buckets = {partition for name, partition in reads if name == "data"}
        assert 1 <= len(buckets) <= keys and all(map(str.isdecimal, buckets))
        assert len(files_before - set(table.read().inputFiles())) == len(buckets)
    route_alerts = store.read("alerts").where("route_id IS NOT NULL")
    assert_same_rows(
        route_alerts.selectExpr("entity_id", "unix_seconds(fetched_at)"),
        [(str(n), n * (n < 5)) for n in range(1000)],
    )
    assert store.read("alerts").count() == 1000 + general_rows


def test_compaction_across_batches_leaves_no_duplicates_on_disk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "WRITES_PER_MERGE", 3)
    store = RealtimeStore(spark, str(tmp_path / "store"))
    alert = encode(
        {"entity": [{"id": "a", "alert": {"informed_entity": [{"route_id": "R1"}]}}]}
    )
    snapshots = [(n, "trip_updates", PAYLOAD) for n in range(7)]
    write_landing_payloads(
        spark,
        tmp_path / "landing",
        *snapshots,
        *((n, "alerts", alert) for n in range(10, 17)),
    )
    ingest_once(
        Payloads.from_landing(spark, f"{tmp_path}/landing", files_per_batch=1), store
    )
    assert (
        sizes(store)
        == [rows_on_disk(store.tables[feed]).count() for feed in FEEDS]
        == [7, 0, 1]
    )
    assert len(store.read("trip_updates").inputFiles()) < 7
    assert rows_on_disk(store.receipts("alerts")).count() == 7
    assert not list(tmp_path.glob("store/*/staging/*"))


def test_source_archiving_moves_processed_files_without_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "BATCHES_PER_CHECKPOINT", 2)
    store = RealtimeStore(spark, str(tmp_path / "store"))
    landing_dir = str(tmp_path / "landing")
    archive_dir = str(tmp_path / "archive")
    month_seconds = 30 * 86_400
    # The fourth run starts a new checkpoint with a month-late payload and a duplicate of the first.
    for snapshot_ids in ([1, 2], [3], [4], [-month_seconds, 1], [5]):
        write_landing_payloads(
            spark, landing_dir, *((n, "trip_updates", PAYLOAD) for n in snapshot_ids)
        )
        for late_file in Path(landing_dir).rglob(f"*@{-month_seconds}.pb"):
            os.utime(late_file, (1000, 1000))
        ingest_once(Payloads.from_landing(spark, landing_dir, archive_dir), store)
    assert sizes(store) == [6, 0, 0]
    assert len(list(tmp_path.glob("store/trip_updates/checkpoints/*"))) == 2
    remaining_ids, archived_ids = (
        {row.snapshot_id for row in scan_feed_snapshots(spark, directory).collect()}
        for directory in (
            landing_dir,
            archived_landing_path(spark, landing_dir, archive_dir),
        )
    )
    # The duplicate stays in the landing directory instead of overwriting the archived copy.
    assert (remaining_ids, archived_ids) == ({1, 5}, {-month_seconds, 1, 2, 3, 4})


def test_follow_mode_rotates_checkpoint_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "BATCHES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(runner, "MIN_INTERVAL_SECONDS", 1)
    store = RealtimeStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    payloads = Payloads.from_landing(spark, str(landing_dir), str(tmp_path / "archive"))
    payloads = payloads._replace(
        streams={"trip_updates": payloads.streams["trip_updates"]}
    )
    reports = []

    def write_payload(snapshot_id: int) -> None:
        temp_file = landing_dir / "trip_updates" / ".draft"
        temp_file.write_bytes(PAYLOAD)
        temp_file.rename(temp_file.with_name(f"p@{snapshot_id}@{snapshot_id}.pb"))

    def on_batch(report):
        reports.append((report.batch_id, report.snapshots))
        if len(reports) == 1:
            write_payload(2)
        if len(reports) == 3:
            threading.Timer(0.5, spark.streams.active[0].stop).start()

    write_payload(1)
    ingest.ingest_stream(payloads, store, 1, on_batch=on_batch)
    assert reports == [(0, 1), (1, 1), (0, 0)] and sizes(store) == [2, 0, 0]


def test_scan_prunes_directories_by_feed_and_date(spark, tmp_path):
    time_offsets = [day * 86_400 + second for day in range(3) for second in (0, 60)]
    write_landing_payloads(
        spark,
        tmp_path,
        *((n + k, feed, PAYLOAD) for n in time_offsets for k, feed in enumerate(FEEDS)),
    )
    (tmp_path / "alerts" / f"p@{(MIDNIGHT + 90_000) * 10**6}@7.pb").write_bytes(PAYLOAD)
    bounds = "2025-03-11T00:00:30", "2025-03-12"
    scanned = scan_feed_snapshots(spark, str(tmp_path), ["alerts", "unknown"], *bounds)
    assert_same_rows(
        scanned.select("snapshot_id", "feed"), [(7, "alerts"), (86_462, "alerts")]
    )
    assert {Path(file).parent.name for file in scanned.inputFiles()} == {
        "2025-03-11",
        "alerts",
    }
    assert len(scanned.inputFiles()) == 3
    assert scan_feed_snapshots(spark, str(tmp_path), since="2025-03-12").count() == 6
    assert scan_feed_snapshots(spark, str(tmp_path), feeds=[]).isEmpty()
