import signal
import threading
import time

import pytest

from stopwise import cli
from stopwise.plans import lookups, profiles
from stopwise.sources import landing
from stopwise.sources.tables import Tables
from tests import plain_archives, plain_feeds
from tests.compare import assert_same_rows
from tests.made_up import read_table


def test_sigterm_stops_ingestion_in_follow_mode(spark, tmp_path, monkeypatch):
    handlers = {}
    monkeypatch.setattr(signal, "signal", handlers.__setitem__)

    def terminate_once_running():
        while len(spark.streams.active) < 3:
            time.sleep(0.1)
        handlers[signal.SIGTERM]()

    threading.Thread(target=terminate_once_running, daemon=True).start()
    cli.main(
        [
            "ingest",
            "--landing",
            f"{tmp_path}/in",
            "--store",
            f"{tmp_path}/store",
            "--follow",
        ]
    )
    assert Tables(spark, f"{tmp_path}/store")["alerts"].isEmpty()


def test_ingests_landing_files_and_runs_jobs_end_to_end(
    spark, sample_dir, tmp_path, capsys
):
    tables = Tables(spark, sample_dir)
    landing_dir = str(tmp_path / "in")
    store_dir = str(tmp_path / "store")
    landing.land_feed_snapshots(tables["feed_snapshots"], landing_dir)
    landing.land_schedule_archives(tables["schedule_archives"], landing_dir)
    for command in (["refresh"], ["ingest"], ["watch", "route_delays"]):
        cli.main([*command, "--landing", landing_dir, "--store", store_dir])
    cli.main(["compact", "--store", store_dir])
    stdout = capsys.readouterr().out
    assert all(
        column in stdout for column in ("column_count", "rows_stored", "window_start")
    )

    def run_job(job: str, *parameters: str) -> list[dict]:
        cli.main(
            [
                "run",
                job,
                *parameters,
                "--data",
                store_dir,
                "--save",
                f"{tmp_path}/{job}.parquet",
            ]
        )
        return read_table(tmp_path, job)

    updates = plain_feeds.flatten_trip_updates(sample_dir)
    latest_fetched_at = max(row[-1] for row in updates)
    assert_same_rows(
        run_job("latest_cycle"),
        [row for row in updates if row[-1] == latest_fetched_at],
    )
    assert_same_rows(
        run_job("route_update_history", "since=2025-03-10", "until="),
        [row for row in updates if row[2] == "MX1"],
    )
    row_counts = {
        row["table_name"]: row["row_count"] for row in run_job("table_shapes")
    }
    for _, name, _, row_count, _ in plain_archives.refresh_schedule(sample_dir):
        assert row_counts[name] == row_count


def test_job_parameters_are_parsed_as_declared_types():
    assert cli.parse_job_parameters(lookups.stop_timetable, ["stop_id=007"]) == {
        "stop_id": "007"
    }
    parsed = cli.parse_job_parameters(profiles.preview_rows, ["count=5", "sort_by=a,b"])
    assert parsed == {"count": 5, "sort_by": ["a", "b"]}
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        cli.parse_job_parameters(profiles.preview_rows, ["colour=red"])


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 100 and all(line.endswith(".") for line in lines)
    cli.main(["jobs", "fewest_rides"])
    assert "origin='000000001'" in capsys.readouterr().out
