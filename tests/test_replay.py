import pytest
from pyspark.sql.functions import col

from stopwise.jobs.batches import store_payloads
from stopwise.jobs.replay import replay_payloads
from stopwise.jobs.upkeep import register_store
from stopwise.plans.maintenance import replay_archived_payloads
from stopwise.sources.landing import land_feed_snapshots
from stopwise.sources.tables import Tables
from stopwise.storage.marks import BatchMark
from stopwise.storage.realtime import RealtimeStore
from stopwise.streaming.ingest import Payloads, ingest_once
from tests.compare import assert_same_rows, noting_reads, to_sorted_tuples
from tests.made_up import ERROR_PAGE, MIDNIGHT, at, make_dataframe
from tests.wire import encode

FEED, DAY = "vehicle_positions", 86_400


def make_payload(*entity_ids: str) -> bytes:
    return encode(
        {"entity": [{"id": entity_id, "vehicle": {}} for entity_id in entity_ids]}
    )


def make_snapshots_df(spark, *snapshots: tuple[int, int, bytes]):
    """Snapshots from their ids, their seconds after midnight of 2025-03-10 and their bytes."""
    rows = [
        (n, "p", FEED, at(MIDNIGHT + offset), payload)
        for n, offset, payload in snapshots
    ]
    return make_dataframe(spark, "feed_snapshots", rows)


def collect_actions(report_df) -> list[str]:
    return [
        action
        for _, action in to_sorted_tuples(report_df.select("fetched_at", "action"))
    ]


def entities(df) -> str:
    return "".join(
        entity_id for (entity_id,) in to_sorted_tuples(df.select("entity_id"))
    )


@pytest.fixture
def store(spark, tmp_path) -> RealtimeStore:
    return RealtimeStore(spark, str(tmp_path / "store")).create_tables()


def test_replay_repairs_incorrect_cycles_without_rewriting_other_partitions(
    spark, store
):
    to_replay = [
        (1, 0, make_payload("a")),
        (2, 30, make_payload("b")),
        (3, DAY, make_payload("c")),
    ]
    not_replayed = [(4, 15, make_payload("d")), (5, 2 * DAY, make_payload("e"))]
    store_payloads(make_snapshots_df(spark, *to_replay, *not_replayed), FEED, store)
    table = store.tables[FEED]
    database = register_store(spark, store.path)
    corrupted_df = table.read().replace("b", "x", "entity_id")
    table.replace(corrupted_df.union(corrupted_df.where("entity_id = 'a'")))
    old_dirs = table.folders()
    snapshots_df = make_snapshots_df(
        spark, *to_replay, (6, DAY + 30, make_payload("f"))
    )

    with noting_reads() as reads:
        report_df = replay_payloads(snapshots_df, FEED, store)
    assert_same_rows(
        report_df,
        [
            (at(MIDNIGHT), 1, 0, 2, 1, "replaced"),
            (at(MIDNIGHT + 30), 1, 0, 1, 1, "replaced"),
            (at(MIDNIGHT + DAY), 1, 0, 1, 1, "unchanged"),
            (at(MIDNIGHT + DAY + 30), 1, 0, 0, 1, "added"),
        ],
    )
    assert (
        entities(table.read())
        == entities(spark.table(f"{database}.{FEED}"))
        == "abcdef"
    )
    assert {day for _, day in reads} == {"2025-03-10", "2025-03-11"}
    assert [day for day, dirs in table.folders().items() if dirs != old_dirs[day]] == [
        "2025-03-10"
    ]

    def get_input_files() -> set[str]:
        return {*table.read().inputFiles(), *store.receipts(FEED).read().inputFiles()}

    files_before = get_input_files()
    assert (
        collect_actions(replay_payloads(snapshots_df, FEED, store)) == ["unchanged"] * 4
    )
    assert get_input_files() == files_before


def test_replay_skips_cycles_that_cannot_be_rebuilt_from_payloads(spark, store):
    snapshot = (1, 0, make_payload("a"))
    store_payloads(
        make_snapshots_df(
            spark, snapshot, (2, 0, make_payload("b")), (3, 30, make_payload("c"))
        ),
        FEED,
        store,
    )
    loaded_df = make_dataframe(
        spark, FEED, [{"entity_id": "d", "fetched_at": at(MIDNIGHT + 60)}]
    )
    store.tables[FEED].append(loaded_df)
    snapshots_df = make_snapshots_df(
        spark, snapshot, (3, 30, ERROR_PAGE), (4, 60, make_payload("e"))
    )
    assert (
        collect_actions(replay_payloads(snapshots_df, FEED, store)) == ["skipped"] * 3
    )
    assert entities(store.read(FEED)) == "abcd"
    receipts_df = store.receipts(FEED).read().select("snapshot_id", "error")
    assert_same_rows(receipts_df, [(1, None), (2, None), (3, None)])


def test_failed_replay_commits_nothing_and_retry_clears_quarantine(
    spark, store, monkeypatch
):
    store_payloads(
        make_snapshots_df(spark, (1, 0, ERROR_PAGE), (2, DAY, make_payload("x"))),
        FEED,
        store,
    )
    empty_payload = encode({"header": {"gtfs_realtime_version": "2.0"}})
    snapshots_df = make_snapshots_df(
        spark, (1, 0, make_payload("a")), (2, DAY, empty_payload)
    )

    def fail_commit(*args):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(BatchMark, "commit", fail_commit)
        replay_payloads(snapshots_df, FEED, store)
    assert (entities(store.read(FEED)), store.quarantine(FEED).count()) == ("x", 1)
    assert collect_actions(replay_payloads(snapshots_df, FEED, store)) == [
        "added",
        "replaced",
    ]
    assert (entities(store.read(FEED)), store.quarantine(FEED).count()) == ("a", 0)
    # The latest date partition is now empty, so the latest cycle comes from the previous day.
    assert entities(Tables(spark, store.path).recent(FEED)) == "a"


def test_replay_detects_value_swapped_with_null_in_adjacent_column(spark, store):
    position = {"latitude": 1.5, "longitude": float("nan")}
    payload = encode({"entity": [{"id": "a", "vehicle": {"position": position}}]})
    snapshots_df = make_snapshots_df(spark, (1, 0, payload))
    table = store.tables[FEED]
    store_payloads(snapshots_df, FEED, store)
    table.replace(table.read().withColumns({"lat": col("lon"), "lon": col("lat")}))
    assert collect_actions(replay_payloads(snapshots_df, FEED, store)) == ["replaced"]
    assert_same_rows(table.read().select("lat", "lon"), [(1.5, None)])


def test_archived_and_pending_files_are_replayed_and_not_reingested(
    spark, store, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    archive_dir = str(tmp_path / "archive")
    snapshot = (1, 0, make_payload("a"))
    land_feed_snapshots(
        make_snapshots_df(spark, snapshot, (2, -DAY, make_payload("z"))),
        archive_dir + landing_dir,
    )
    pending_df = make_snapshots_df(
        spark, snapshot, (3, 30, make_payload("b")), (4, DAY, make_payload("c"))
    )
    land_feed_snapshots(pending_df, landing_dir)
    report_df = replay_archived_payloads(
        spark,
        store.path,
        None,
        landing_dir,
        archive_dir,
        since="2025-03-10",
        until="2025-03-11",
    )
    assert (collect_actions(report_df), entities(store.read(FEED))) == (
        ["added"] * 2,
        "ab",
    )
    ingest_once(Payloads.from_landing(spark, landing_dir), store)
    assert entities(store.read(FEED)) == "abc"


def test_replay_rejects_alerts_feed(spark, store):
    with pytest.raises(ValueError, match="not 'alerts'"):
        replay_payloads(make_snapshots_df(spark), "alerts", store)
