"""Pure-Python reference implementations used to verify the Spark jobs that read archives."""

import csv
import hashlib
import io
import zipfile

from stopwise.schemas import TIMETABLE_TABLES
from stopwise.sources.timetable_csv import MISSING_VALUES
from tests.made_up import read_table
from tests.plain_feeds import group_by_key

MEMBERS = [f"{name}.txt" for name in TIMETABLE_TABLES]


def load_readable_archives(data_dir: str, *members: str) -> list[dict]:
    """Return readable archives containing ``members``, oldest first, with extracted ``files``."""
    archives = []
    for row in read_table(data_dir, "schedule_archives"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            files = {
                entry.filename: archive.read(entry) for entry in archive.infolist()
            }
        except zipfile.BadZipFile:
            continue
        if set(members) <= set(files):
            archives.append({**row, "files": files})
    return sorted(archives, key=lambda row: (row["fetched_at"], row["archive_id"]))


def parse_csv(content: bytes) -> tuple[list[str], list[dict]]:
    """Parse CSV content into a header and records, omitting fields with missing values."""
    rows = [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]
    header = rows[0] if rows else []
    return header, [
        {name: value for name, value in zip(header, row) if value not in MISSING_VALUES}
        for row in rows[1:]
    ]


def cut(archive: dict) -> dict[str, tuple[list[str], list[dict]]] | None:
    """Return each table's header and records, filtered to the SMNW agency.

    Return None if a key column is missing or no stop times match.
    """
    join_keys = ["agency_id", "route_id", "trip_id", "stop_id", "stop_id"]
    tables, selected_ids = {}, {"SMNW"}
    for name, filter_key, next_key in zip(TIMETABLE_TABLES, join_keys, join_keys[1:]):
        header, records = parse_csv(archive["files"][f"{name}.txt"])
        if not {filter_key, next_key} <= set(header):
            return None
        tables[name] = header, [
            record for record in records if record.get(filter_key) in selected_ids
        ]
        selected_ids = {record.get(next_key) for record in tables[name][1]}
    return tables if tables["stop_times"][1] else None


def get_latest_valid_archives(data_dir: str) -> dict[str, dict]:
    """Return the latest valid archive for each publisher."""
    return {
        archive["publisher"]: archive
        for archive in load_readable_archives(data_dir, *MEMBERS)
        if cut(archive)
    }


def refresh_schedule(data_dir):
    for publisher, archive in get_latest_valid_archives(data_dir).items():
        for name, (header, records) in cut(archive).items():
            yield publisher, name, archive["archive_id"], len(records), len(header)


def list_archive_members(data_dir):
    for row in read_table(data_dir, "schedule_archives"):
        content = io.BytesIO(row["content"])
        entries = (
            zipfile.ZipFile(content).infolist() if zipfile.is_zipfile(content) else []
        )
        members = [
            (index, entry.filename, entry.file_size)
            for index, entry in enumerate(entries)
        ]
        for entry in members or [(None, None, None)]:
            yield row["archive_id"], len(row["content"]), *entry


def extract_schedule_archives(data_dir):
    for archive in load_readable_archives(data_dir, *MEMBERS):
        for member in MEMBERS:
            content = archive["files"][member]
            yield archive["archive_id"], member, len(content), hashlib.sha256(
                content
            ).hexdigest()


def read_schedule_table(data_dir):
    for archive in load_readable_archives(data_dir, "routes.txt"):
        for record in parse_csv(archive["files"]["routes.txt"])[1]:
            yield archive["archive_id"], *map(
                record.get, TIMETABLE_TABLES["routes"].names
            )


def union_stop_times(data_dir):
    columns = TIMETABLE_TABLES["stop_times"].names
    for archive in load_readable_archives(data_dir, "stop_times.txt"):
        for record in parse_csv(archive["files"]["stop_times.txt"])[1]:
            yield archive["archive_id"], archive["publisher"], *map(record.get, columns)


def schedule_changes(data_dir):
    def get_stop_times_by_trip(archive: dict) -> dict[str, set]:
        columns = ("stop_sequence", "stop_id", "arrival_time", "departure_time")
        trips = group_by_key(
            parse_csv(archive["files"]["stop_times.txt"])[1], lambda r: r.get("trip_id")
        )
        trips.pop(None, None)
        return {
            trip_id: {tuple(map(r.get, columns)) for r in rows}
            for trip_id, rows in trips.items()
        }

    by_publisher = group_by_key(
        load_readable_archives(data_dir, "stop_times.txt"),
        lambda archive: archive["publisher"],
    )
    for publisher, archives in by_publisher.items():
        old = get_stop_times_by_trip(archives[0])
        new = get_stop_times_by_trip(archives[-1])
        for trip_id in {*old, *new}:
            before = old.get(trip_id, set())
            after = new.get(trip_id, set())
            if before != after:
                change = "added" if not before else "changed" if after else "removed"
                yield publisher, trip_id, change, len(after - before), len(
                    before - after
                )
