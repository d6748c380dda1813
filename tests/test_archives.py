import csv
import hashlib
import io
import zipfile
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import lit, raise_error

from stopwise.jobs import refresh
from stopwise.jobs.refresh import refresh_schedule
from stopwise.plans import schedule
from stopwise.plans.catalog import all_jobs
from stopwise.schemas import BYTES, LONG, build_schema
from stopwise.sources import landing
from stopwise.sources.archives import (
    CHUNK_BYTES,
    as_files,
    expand_archives,
    extract_schedule_archives,
    assign_members_to_tasks,
)
from stopwise.sources.tables import Tables
from stopwise.sources.timetable_csv import (
    parse_blocks,
    read_schedule_table,
    split_records,
    unpack_blocks,
)
from stopwise.storage.schedule import ScheduleStore
from tests import plain_archives
from tests.compare import assert_same_rows, records
from tests.made_up import (
    ERROR_PAGE,
    at,
    make_dataframe,
    read_table,
    write_tables,
    make_zip,
)

JOBS = {name: job for name, job in all_jobs().items() if hasattr(plain_archives, name)}


def timetable(agency="SMNW", stops="stop_id,stop_name\nS1,Mill\nS2,Unused\n") -> bytes:
    return make_zip(
        ("routes.txt", f"route_id,agency_id\nR1,{agency}\nR2,OTHER\n"),
        ("trips.txt", "route_id,trip_id\nR1,T1\nR2,T2\n"),
        ("stop_times.txt", "trip_id,stop_id\nT1,S1\nT2,S2\n"),
        ("stops.txt", stops),
    )


def make_archives_df(spark, *archives: tuple[int, str, bytes]):
    rows = [
        (archive_id, publisher, at(archive_id), content)
        for archive_id, publisher, content in archives
    ]
    return make_dataframe(spark, "schedule_archives", rows)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_python_reference(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).drop("path")
    assert_same_rows(actual, getattr(plain_archives, name)(data_dir))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text('ab,"\n\r é', max_size=60) | st.text(',"\n', max_size=60),
    st.integers(1, 12),
)
def test_blocks_split_on_record_boundaries(body, block_bytes):
    def parse_csv(text: str) -> list[list[str]]:
        return [row for row in csv.reader(io.StringIO(text, newline="")) if row]

    header, blocks = split_records(
        io.BytesIO(f"\ufeffa,b\n{body}".encode()), block_bytes
    )
    assert header == ["a", "b"]
    assert [row for block in blocks for row in parse_csv(block.decode())] == parse_csv(
        body
    )


def test_large_member_is_parsed_in_multiple_blocks(spark):
    text = "note,trip_id\r\n" + "".join(
        f'"line\n{n}, ""q""",{n:05}\r\n' for n in range(3000)
    )
    archives = make_archives_df(spark, (1, "p", make_zip(("stop_times.txt", text))))
    blocks = unpack_blocks(archives, {"stop_times.txt": ()}, block_bytes=1000)
    assert blocks.count() > 50
    actual = parse_blocks(blocks, ["trip_id"]).selectExpr(
        "trip_id", "extra_columns['note']"
    )
    assert_same_rows(actual, [(f"{n:05}", f'line\n{n}, "q"') for n in range(3000)])


def test_reads_values_as_strings_and_preserves_extra_columns(spark):
    # The last record deliberately contains invalid UTF-8.
    text = b'stop_id,zone,zone,stop_name\n007,NA,"", 12" pipe \n  \n"NULL",a\n1,2,3,caf\xe9,surplus'
    archives = make_archives_df(spark, (1, "p", make_zip(("stops.txt", text))))
    stops = read_schedule_table(archives, "stops.txt").orderBy("stop_id")
    assert [
        (r["stop_id"], r["stop_name"], dict(r["extra_columns"])) for r in records(stops)
    ] == [
        (None, None, {"zone": "a", "zone.1": None}),
        ("007", ' 12" pipe ', {"zone": None, "zone.1": None}),
        ("1", "caf\ufffd", {"zone": "2", "zone.1": "3"}),
    ]


def test_extraction_reports_rejections_and_is_idempotent(spark, tmp_path):
    archives = make_archives_df(
        spark,
        (1, "p", timetable()),
        (2, "p", ERROR_PAGE),
        (3, "p", make_zip(("routes.txt", ""))),
    )
    staging_dir = tmp_path / "staging area"
    extract_schedule_archives(archives, str(staging_dir))
    files, rejected = extract_schedule_archives(archives, str(staging_dir))
    assert sorted(path.name for path in (staging_dir / "1").iterdir()) == sorted(
        plain_archives.MEMBERS
    )
    assert files.count() == 4
    for row in records(files):
        content = Path(row["path"].removeprefix("file:")).read_bytes()
        assert hashlib.sha256(content).hexdigest() == row["sha256"]
    reasons = rejected.selectExpr("archive_id", "split_part(problem, ':', 1)")
    assert_same_rows(reasons, [(2, "unreadable"), (3, "missing member")])


def test_refresh_from_files_stores_filtered_rows_with_all_columns(
    spark, awkward_dir, tmp_path
):
    archives = Tables(spark, awkward_dir)["schedule_archives"]
    landing.land_schedule_archives(archives, str(tmp_path / "in"))
    store = ScheduleStore(spark, str(tmp_path / "store"))
    refresh_schedule(landing.scan_schedule_archives(spark, str(tmp_path / "in")), store)
    for publisher, archive in plain_archives.get_latest_valid_archives(
        awkward_dir
    ).items():
        for name, (header, expected_rows) in plain_archives.cut(archive).items():
            stored = store.read_publisher(name, publisher)
            assert stored.columns == header
            assert_same_rows(
                stored, [tuple(map(record.get, header)) for record in expected_rows]
            )
    complete_archives = plain_archives.load_readable_archives(
        awkward_dir, *plain_archives.MEMBERS
    )
    valid_ids = {
        row["archive_id"] for row in complete_archives if plain_archives.cut(row)
    }
    landed_ids = {row["archive_id"] for row in records(archives) if row["content"]}
    assert {
        row["archive_id"] for row in records(store.rejections.read())
    } == landed_ids - valid_ids


def test_refresh_replaces_only_publishers_with_valid_archive(spark, tmp_path):
    store = ScheduleStore(spark, str(tmp_path))
    refresh_schedule(
        make_archives_df(spark, (1, "a", timetable()), (2, "b", timetable())), store
    )
    new_archives = make_archives_df(
        spark,
        (3, "a", timetable(stops="stop_id\nS1\nS1\n")),
        (4, "b", timetable(agency="RENAMED")),
    )
    table_stats = records(refresh_schedule(new_archives, store))
    assert_same_rows(refresh_schedule(new_archives, store), table_stats)
    assert {(row["publisher"], row["archive_id"]) for row in table_stats} == {
        ("a", 3),
        ("b", 2),
    }
    assert records(store.read_publisher("stops", "a")) == [{"stop_id": "S1"}] * 2
    stops = Tables(spark, str(tmp_path))["stops"].select("stop_id", "stop_name")
    assert_same_rows(stops, [("S1", None), ("S1", None), ("S1", "Mill")])


def test_failed_write_leaves_all_tables_unchanged(spark, awkward_dir, tmp_path):
    store = ScheduleStore(spark, str(tmp_path))
    tables = Tables(spark, awkward_dir).timetable()
    tables["routes"] = (
        tables["routes"].drop("route_desc").withColumn("a.b", lit("kept"))
    )
    store.replace_publisher("p", tables)
    failing_tables = {name: df.limit(1) for name, df in tables.items()}
    error_expr = raise_error("disk full").cast("string")
    failing_tables["stop_times"] = tables["stop_times"].withColumn(
        "stop_id", error_expr
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace_publisher("p", failing_tables)
    for name, df in tables.items():
        assert store.read_publisher(name, "p").columns == df.columns
        assert_same_rows(store.read_publisher(name, "p"), df)


def test_older_versions_are_unpacked_only_as_fallback_and_rejections_persist(
    spark, tmp_path, monkeypatch
):
    unmatched_zip = make_zip(
        ("routes.txt", "route_id,agency_id\nR1,SMNW\n"),
        ("trips.txt", "route_id,trip_id\nR1,T1\n"),
        ("stop_times.txt", "trip_id,stop_id\nT9,S1\n"),
        ("stops.txt", "stop_id\n"),
    )
    versions = {
        "a": [ERROR_PAGE, timetable(), timetable()],
        "b": [timetable()] * 2 + [unmatched_zip],
    }
    entries = [
        (publisher, content)
        for publisher, contents in versions.items()
        for content in contents
    ]
    archives = make_archives_df(
        spark, *((archive_id, *entry) for archive_id, entry in enumerate(entries))
    )
    store = ScheduleStore(spark, str(tmp_path))
    unpacked_ids = []

    def spy_unpack_blocks(selected_archives, members):
        unpacked_ids.extend(row.archive_id for row in selected_archives.collect())
        return unpack_blocks(selected_archives, members)

    monkeypatch.setattr(refresh, "unpack_blocks", spy_unpack_blocks)
    table_stats = records(refresh_schedule(archives, store))
    assert sorted(unpacked_ids) == [2, 4, 5] and {
        row["archive_id"] for row in table_stats
    } == {2, 4}
    assert_same_rows(refresh_schedule(archives, store), table_stats)
    rejections = store.rejections.read().selectExpr("archive_id", "left(problem, 10)")
    assert_same_rows(rejections, [(0, "unreadable"), (5, "no stop ti")])
    assert Tables(spark, str(tmp_path))["trip_updates"].isEmpty()


def test_unknown_agency_id_does_not_overwrite_schedule(spark, sample_dir, tmp_path):
    table_stats = records(schedule.replace_schedule(spark, sample_dir, str(tmp_path)))
    with pytest.raises(ValueError, match="no stop times"):
        schedule.replace_schedule(spark, sample_dir, str(tmp_path), agency_id="SMWN")
    for stats in table_stats:
        assert (
            Tables(spark, str(tmp_path))[stats["table_name"]].count()
            == stats["row_count"]
            > 0
        )


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"refresh_schedule"}))
def test_landing_files_and_source_table_produce_same_rows(
    spark, awkward_dir, tmp_path, name
):
    nonempty_archives = [
        row for row in read_table(awkward_dir, "schedule_archives") if row["content"]
    ]
    input_dir = write_tables(tmp_path, {"schedule_archives": nonempty_archives})
    landing.land_schedule_archives(
        Tables(spark, input_dir)["schedule_archives"], f"{input_dir}/in box"
    )
    actual = JOBS[name](spark, "unused", landing_dir=f"{input_dir}/in box").drop("path")
    assert_same_rows(actual, getattr(plain_archives, name)(input_dir))


@pytest.mark.parametrize("form", [as_files, lambda df: df], ids=["files", "rows"])
def test_corruption_at_end_of_any_member_rejects_whole_archive(spark, form):
    text = "trip_id\n" + "".join(f"T{n}\n" for n in range(20_000))
    members = ("stop_times.txt", f"{text}last\n"), ("other.txt", "the end")
    valid_zip = make_zip(*members, method=zipfile.ZIP_STORED)
    # Deliberately corrupt the last bytes of one member in each copy.
    corrupt_zips = valid_zip.replace(b"last", b"lost"), valid_zip.replace(
        b"the end", b"the and"
    )
    archives = make_archives_df(
        spark, (1, "p", valid_zip), (2, "p", corrupt_zips[0]), (3, "p", corrupt_zips[1])
    )
    blocks = unpack_blocks(form(archives), {"stop_times.txt": ()}, block_bytes=4000)
    errors = blocks.where("archive_id > 1").selectExpr(
        "archive_id", "left(problem, 19)", "block"
    )
    assert_same_rows(
        errors, [(archive_id, "unreadable: Bad CRC", None) for archive_id in (2, 3)]
    )
    assert parse_blocks(blocks.where("problem IS NULL"), ["trip_id"]).count() == 20_001


def test_worker_yields_blocks_incrementally(spark, monkeypatch):
    archives = make_archives_df(spark, (1, "p", b""))
    buffered = []
    buffer_sizes = []

    def generate_blocks(_):
        for n in range(40):
            buffered.append(n)
            yield {"block": bytes(CHUNK_BYTES)}

    def map_on_driver(df, func, schema):
        for batch in func(df.toArrow().to_batches()):
            buffer_sizes.append(len(buffered))
            del buffered[: len(batch)]

    monkeypatch.setattr(type(archives), "mapInArrow", map_on_driver)
    expand_archives(archives, build_schema(block=BYTES), generate_blocks)
    assert buffer_sizes == [2] * 20


def test_archive_members_run_in_separate_tasks(spark):
    def emit_partition_id(_):
        return [{"task": TaskContext.get().partitionId()}]

    files = as_files(make_archives_df(spark, (1, "p", timetable())))
    tasks = expand_archives(
        assign_members_to_tasks(files, plain_archives.MEMBERS),
        build_schema(task=LONG),
        emit_partition_id,
    )
    assert tasks.select("task").distinct().count() == min(
        5, spark.sparkContext.defaultParallelism
    )


def test_unpacks_archive_exceeding_row_size_limit(spark, tmp_path):
    small_zip = zipfile.ZipFile(io.BytesIO(timetable()))
    with open(tmp_path / "large.zip", "wb") as file:
        # Write the members after a 5 GiB sparse region, which uses no disk but forces ZIP64 offsets.
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as large_zip:
            for name in small_zip.namelist():
                large_zip.writestr(name, small_zip.read(name))
    archives = landing.scan_schedule_archives(spark, str(tmp_path))
    files, rejected = extract_schedule_archives(archives, str(tmp_path / "staging"))
    assert (files.count(), rejected.count()) == (4, 0)
    table_stats = refresh_schedule(
        archives, ScheduleStore(spark, str(tmp_path / "store"))
    )
    assert [row["row_count"] for row in records(table_stats)] == [1] * 4


def test_missing_file_fails_job_instead_of_being_rejected_as_corrupt(spark, tmp_path):
    missing_archive = spark.createDataFrame(
        [(1, f"file:{tmp_path}/a")], "archive_id long, location string"
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        read_schedule_table(missing_archive, "routes.txt")


def test_refresh_does_not_rewrite_unchanged_schedules_and_reuses_partitions(
    spark, tmp_path
):
    store = ScheduleStore(spark, str(tmp_path))
    refresh_schedule(
        make_archives_df(spark, (1, "stable", timetable()), (2, "daily", timetable())),
        store,
    )
    files_per_run = []
    for archive_id in (3, 4, 5):
        refresh_schedule(
            make_archives_df(spark, (archive_id, "daily", timetable())), store
        )
        files_per_run.append(store.read_publisher("stops", "stable").inputFiles())
    assert files_per_run[0] == files_per_run[1] == files_per_run[2]
    assert store.tables["stops"].partitions() == ["0", "1", "2"]
    assert_same_rows(
        store.read_by_publisher("stops").select("publisher"), [["daily"], ["stable"]]
    )
