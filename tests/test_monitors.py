import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stopwise.jobs import compaction
from stopwise.plans import monitors
from stopwise.plans.catalog import get_job_sql
from stopwise.storage.marks import BatchMark
from stopwise.streaming.incremental import Monitor
from stopwise.streaming.runner import await_all
from tests import plain_feeds
from tests.compare import assert_same_rows, noting_reads, run_sql
from tests.made_up import MIDNIGHT, at, position, read_table, update, write_tables
from tests.wire import encode

DAY = 86_400

STREAMING_JOB_INPUTS = {
    monitors.stream_route_delay_windows: ["trip_updates"],
    monitors.stream_latest_vehicle_state: ["vehicle_positions"],
    monitors.stream_distinct_vehicle_reports: ["vehicle_positions"],
    monitors.stream_vehicle_sessions: ["vehicle_positions"],
    monitors.stream_trips_with_vehicles: ["trip_updates", "vehicle_positions"],
    monitors.stream_delay_incidents: ["trip_updates"],
    monitors.stream_alert_changes: ["feed_snapshots"],
}


def get_expected_rows(job, data_dir: str):
    sql = get_job_sql(job)
    return (
        run_sql(sql, data_dir) if sql else getattr(plain_feeds, job.__name__)(data_dir)
    )


def split_into_batches(rows: list[dict]) -> list[list[dict]]:
    """An earlier half, a later half, and then stragglers from both."""
    rows = random.Random(0).sample(rows, len(rows))
    stragglers = rows[: len(rows) // 6]
    punctual = rows[len(rows) // 6 :]
    punctual.sort(key=lambda row: row["fetched_at"])
    return [
        punctual[: len(punctual) * 3 // 4],
        punctual[len(punctual) * 3 // 4 :],
        stragglers,
    ]


@pytest.mark.parametrize("job", STREAMING_JOB_INPUTS, ids=lambda job: job.__name__)
def test_late_rows_restarts_and_a_crash_do_not_change_the_result(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    pieces = {
        name: split_into_batches(read_table(awkward_dir, name))
        for name in STREAMING_JOB_INPUTS[job]
    }
    inbox = write_tables(tmp_path, {"routes": read_table(awkward_dir, "routes")})
    out_dir = str(tmp_path / "out")
    commit = BatchMark.commit

    def commit_and_crash(*arguments, **options):
        commit(*arguments, **options)
        raise OSError("power cut")

    write_tables(tmp_path, {name: rows[0] for name, rows in pieces.items()})
    job(spark, inbox, out_dir)
    write_tables(tmp_path, {name: rows[1] for name, rows in pieces.items()})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(BatchMark, "commit", commit_and_crash)
        job(spark, inbox, out_dir)
    write_tables(tmp_path, {name: rows[2] for name, rows in pieces.items()})

    assert_same_rows(job(spark, inbox, out_dir), get_expected_rows(job, awkward_dir))


@pytest.mark.parametrize("job", STREAMING_JOB_INPUTS, ids=lambda job: job.__name__)
def test_a_batch_with_a_bad_clock_leaves_unrelated_days_alone(
    spark, tmp_path, monkeypatch, job
):
    def arrive(*seconds: int):
        alerts = [
            encode({"entity": [{"id": str(s // DAY), "alert": {}}]}) for s in seconds
        ]
        tables = {
            "routes": [],
            "feed_snapshots": [
                (s, "p", "alerts", at(s), a) for s, a in zip(seconds, alerts)
            ],
            "vehicle_positions": [
                position(timestamp=s, fetched_at=at(s)) for s in seconds
            ],
            "trip_updates": [
                update(
                    start_date=f"{at(s):%Y%m%d}", arrival_delay=400, fetched_at=at(s)
                )
                for s in seconds
            ],
        }
        return job(spark, write_tables(tmp_path, tables), str(tmp_path / "out"))

    noon = MIDNIGHT + DAY // 2
    arrive(*range(noon - 10 * DAY, noon + 1, DAY))
    with monkeypatch.context() as patch, noting_reads() as reads:
        patch.setattr(
            Monitor, "result", lambda it: await_all([it.query]) or spark.range(0)
        )
        arrive(noon + 30)
        arrive(noon + 60, noon - 10 * DAY - 30)
    days_read = {partition[:10] for _, partition in reads}
    assert not days_read & {f"{at(noon - back * DAY):%F}" for back in range(1, 9)}
    assert sum(partition.isdecimal() for _, partition in reads) <= 2
    assert_same_rows(arrive(), get_expected_rows(job, str(tmp_path)))
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/temporary-*"))


def test_a_late_report_unites_two_sessions_across_midnight(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "WRITES_PER_MERGE", 1)

    def arrive(*offsets: int):
        rows = [
            position(timestamp=MIDNIGHT + each, trip_id=f"T{each > 0}")
            for each in offsets
        ]
        folder = write_tables(tmp_path, {"vehicle_positions": rows})
        return monitors.stream_vehicle_sessions(spark, folder, str(tmp_path / "out"))

    assert arrive(-2000, -700, -300, 300).count() == 3
    assert_same_rows(
        arrive(0, 300),
        [
            ("V1", MIDNIGHT - 2000, MIDNIGHT - 2000, 1, 1),
            ("V1", MIDNIGHT - 700, MIDNIGHT + 300, 4, 2),
        ],
    )


def test_polls_match_across_midnight_and_unchanged_rows_stay_in_place(spark, tmp_path):
    def arrive(updates: list, positions: list):
        folder = write_tables(
            tmp_path, {"trip_updates": updates, "vehicle_positions": positions}
        )
        return monitors.stream_trips_with_vehicles(spark, folder, str(tmp_path / "out"))

    polled, seen = at(MIDNIGHT - 1), at(MIDNIGHT + 1)
    assert_same_rows(
        arrive([update(fetched_at=polled)], []), [("T1", polled, None, None)]
    )
    matched = arrive([], [position(fetched_at=seen)])
    assert_same_rows(matched, [("T1", polled, "V1", seen)])
    added_to = arrive([update(fetched_at=at(MIDNIGHT - 2))], [])
    assert added_to.count() == 2
    assert set(matched.inputFiles()) < set(added_to.inputFiles())
