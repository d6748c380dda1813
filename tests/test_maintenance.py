import os
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, timestamp_seconds

from stopwise.jobs import activity, final_calls
from stopwise.jobs.compaction import CompactionError, compact
from stopwise.operators.subset import subset_schedule
from stopwise.plans import maintenance, schedule
from stopwise.sources.tables import Tables
from stopwise.storage.realtime import RealtimeStore
from stopwise.storage.table import Batch, Table
from tests.compare import assert_same_rows, records, run_sql
from tests.made_up import at, make_dataframe, position, read_table, update, write_tables
from tests.plain_feeds import group_by_key
from tests.wire import encode


def fetch_date(row: dict) -> date:
    return row["fetched_at"].date()


def make_fragmented_log(spark, awkward_dir, path) -> tuple[Table, list[dict]]:
    table = RealtimeStore(spark, str(path)).tables["trip_updates"]
    rows = read_table(awkward_dir, "trip_updates")
    for offset in range(3):
        table.append(make_dataframe(spark, "trip_updates", rows[offset::3]))
    return table, rows


def test_ingestion_audit_reports_completeness_per_snapshot(spark, tmp_path):
    payload = encode({"entity": [{"id": "a"}, {"id": "b"}]})
    tables = {
        "feed_snapshots": [
            (n, "p", "vehicle_positions", at(n), payload) for n in range(4)
        ],
        "vehicle_positions": [
            position(fetched_at=at(n)) for n in range(5) for _ in range(n)
        ],
        "trip_updates": [update(fetched_at=at(0))],
    }
    statuses = enumerate(["missing", "partial", "complete", "surplus"])
    assert_same_rows(
        maintenance.audit_ingestion(spark, write_tables(tmp_path, tables)),
        [("vehicle_positions", at(n), 2, n, status) for n, status in statuses],
    )


def test_log_compaction_preserves_rows_and_totals(spark, data_dir, tmp_path):
    report_df = maintenance.compact_logs(spark, data_dir, str(tmp_path))
    expected = []
    sequence_cols = {
        "trip_updates": "stop_sequence",
        "vehicle_positions": "current_stop_sequence",
    }
    for name, column in sequence_cols.items():
        log_rows = read_table(data_dir, name)
        assert_same_rows(Tables(spark, str(tmp_path))[name], log_rows)
        for day, rows in group_by_key(log_rows, fetch_date).items():
            n_distinct = [
                len({row[key] for row in rows}) for key in ("fetched_at", "trip_id")
            ]
            expected.append(
                (name, day, len(rows), *n_distinct, sum(row[column] for row in rows))
            )
    assert_same_rows(report_df.drop("files"), expected)
    assert all(1 <= row["files"] <= 8 for row in records(report_df))


def test_compaction_is_idempotent_and_preserves_concurrent_append(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table, rows = make_fragmented_log(spark, awkward_dir, tmp_path)
    initial_file_count = len(table.read().inputFiles())
    concurrent_writer = RealtimeStore(spark, str(tmp_path)).tables["trip_updates"]

    def write_with_concurrent_append(batch, *args, **kwargs):
        monkeypatch.undo()
        concurrent_writer.append(make_dataframe(spark, "trip_updates", rows[:1]))
        return batch.write(*args, **kwargs)

    monkeypatch.setattr(Batch, "write", write_with_concurrent_append)
    assert compact(table) == len(group_by_key(rows, fetch_date))
    assert_same_rows(table.read(), rows + rows[:1])
    assert len(table.read().inputFiles()) < initial_file_count
    concurrent_writer.append(make_dataframe(spark, "trip_updates", rows[:1]))
    assert (compact(table), compact(table)) == (1, 0)


def test_compaction_does_not_commit_on_row_loss(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table, rows = make_fragmented_log(spark, awkward_dir, tmp_path)
    original_write = Batch.write

    def write_deduplicated(batch, table, df, *args, **kwargs):
        return original_write(batch, table, df.distinct(), *args, **kwargs)

    monkeypatch.setattr(Batch, "write", write_deduplicated)
    with pytest.raises(CompactionError):
        compact(table)
    assert_same_rows(table.read(), rows)


def test_final_calls_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    log_files = Tables(spark, awkward_dir)["trip_updates"].inputFiles()
    days = sorted(
        group_by_key(read_table(awkward_dir, "trip_updates"), fetch_date), reverse=True
    )
    table = final_calls.final_calls_table(spark, str(tmp_path))
    for day in [*days, days[0]]:
        final_calls.merge_final_calls(log_files, table, [day])
    assert_same_rows(
        table.read(), run_sql(maintenance.MERGE_FINAL_CALLS_SQL, awkward_dir)
    )


def test_incremental_jobs_process_late_rows_in_old_partition(
    spark, awkward_dir, tmp_path
):
    rows = read_table(awkward_dir, "trip_updates")
    late_rows = random.Random(0).sample(
        min(group_by_key(rows, fetch_date).items())[1], 100
    )
    for batch in ([row for row in rows if row not in late_rows], late_rows):
        input_dir = write_tables(tmp_path, {"trip_updates": batch})
        calls_df = maintenance.merge_final_calls(
            spark, input_dir, str(tmp_path / "calls")
        )
        activity_df = maintenance.approx_distinct_activity(
            spark, input_dir, str(tmp_path / "activity")
        )
    assert_same_rows(calls_df, run_sql(maintenance.MERGE_FINAL_CALLS_SQL, awkward_dir))
    assert_same_rows(
        activity_df, maintenance.approx_distinct_activity(spark, input_dir)
    )


def test_row_thirty_days_late_is_processed_without_scanning_other_days(spark, tmp_path):
    def append_and_run(stop_sequence: int, day: int) -> tuple[list[int], int]:
        row = update(stop_sequence=stop_sequence, fetched_at=at(day * 86_400))
        input_dir = write_tables(tmp_path / "the log", {"trip_updates": [row]})
        calls_df = maintenance.merge_final_calls(
            spark, input_dir, str(tmp_path / "calls")
        )
        activity_df = maintenance.approx_distinct_activity(
            spark, input_dir, str(tmp_path / "activity")
        )
        stop_sequences = sorted(row["stop_sequence"] for row in records(calls_df))
        return stop_sequences, max(row["row_count"] for row in records(activity_df))

    append_and_run(1, 0)
    append_and_run(2, 30)
    # Corrupt the unchanged day's file, keeping its size and mtime, so any read of it fails.
    unchanged_file = tmp_path / "the log" / "trip_updates.parquet" / "1.parquet"
    file_stat = unchanged_file.stat()
    unchanged_file.write_bytes(bytes(file_stat.st_size))
    os.utime(unchanged_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert append_and_run(3, 0) == ([1, 2, 3], 3)


def test_log_compaction_does_not_invalidate_daily_summaries(
    spark, awkward_dir, tmp_path
):
    log_table, rows = make_fragmented_log(spark, awkward_dir, tmp_path)
    summary_table = activity.activity_table(spark, str(tmp_path / "activity"))
    activity.update_daily_summaries(log_table.read().inputFiles(), summary_table)
    last_commit = summary_table.mark.last()
    compact(log_table)
    activity.update_daily_summaries(log_table.read().inputFiles(), summary_table)
    assert summary_table.mark.last() == last_commit and sum(
        last_commit.progress.values()
    ) == len(rows)


def test_approx_distinct_activity_is_within_tolerance(spark, data_dir):
    log_rows = read_table(data_dir, "trip_updates")
    rows_by_day = {**group_by_key(log_rows, fetch_date), None: log_rows}
    estimates = records(maintenance.approx_distinct_activity(spark, data_dir))
    assert len(estimates) == len(rows_by_day)
    for estimate in estimates:
        rows = rows_by_day[estimate["fetch_date"]]
        runs = {(row["trip_id"], row["start_date"]) for row in rows if row["trip_id"]}
        stops = {row["stop_id"] for row in rows if row["stop_id"]}
        assert estimate["row_count"] == len(rows)
        assert estimate["approx_runs"] == pytest.approx(len(runs), rel=0.05, abs=2)
        assert estimate["approx_stops"] == pytest.approx(len(stops), rel=0.05, abs=2)


def test_high_cardinality_sketches_are_accurate_and_ignore_duplicates_and_order(spark):
    log_df = spark.range(300_000).select(
        col("id").cast("string").alias("trip_id"),
        lit("20250310").alias("start_date"),
        (col("id") % 70_001).cast("string").alias("stop_id"),
        timestamp_seconds(col("id") % 3 * 86_400).alias("fetched_at"),
        date_from_unix_date((col("id") % 3).cast("int")).alias("fetch_date"),
    )
    results = []
    for df in (log_df.coalesce(1), log_df.union(log_df).repartition(5)):
        summaries_df = activity.build_daily_summaries(df)
        estimates_df = activity.estimate_distinct_activity(
            summaries_df, first_day=date(1970, 1, 2)
        )
        results.append(records(estimates_df.drop("row_count")))
    assert_same_rows(*results)
    (overall,) = (row for row in results[0] if row["fetch_date"] is None)
    assert overall["approx_runs"] == pytest.approx(200_000, rel=0.05)
    assert overall["approx_stops"] == pytest.approx(70_001, rel=0.05)


def test_subset_schedule_is_idempotent_and_empty_for_unknown_agency(spark, awkward_dir):
    timetable = Tables(spark, awkward_dir).timetable()
    subset = subset_schedule(timetable)
    second_subset = subset_schedule(subset)
    unknown_subset = subset_schedule(timetable, "nobody")
    for name, df in timetable.items():
        assert_same_rows(second_subset[name], subset[name])
        assert (
            unknown_subset[name].schema == df.schema and unknown_subset[name].isEmpty()
        )


def test_agency_partition_can_be_read_independently(spark, awkward_dir, tmp_path):
    schedule.split_schedule_by_agency(spark, awkward_dir, str(tmp_path))
    sql = """SELECT * FROM trips
        WHERE route_id IN (SELECT route_id FROM routes WHERE agency_id = 'SMNW')"""
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/trips/agency=SMNW"), run_sql(sql, awkward_dir)
    )


def test_invalid_rows_are_written_with_all_violated_rules(spark, tmp_path):
    call = ("T9", "10:00:00", "9:00:00", None, "x", None)
    input_dir = write_tables(
        tmp_path, {"routes": [], "trips": [], "stops": [], "stop_times": [call]}
    )
    counts_df = schedule.validate_schedule(
        spark, input_dir, f"{tmp_path}/offenders.parquet"
    )
    (invalid_row,) = read_table(input_dir, "offenders")
    expected_rules = [
        "unknown_trip",
        "unknown_stop",
        "bad_sequence",
        "departs_before_arrival",
    ]
    assert (
        invalid_row["rules"] == expected_rules
        and '"trip_id":"T9"' in invalid_row["row"]
    )
    assert sorted(row["violations"] for row in records(counts_df)) == [0] * 11 + [1] * 4
