"""Synthetic test data, including corrupted payloads, archives and values.

The edge-case tables sample from small sets of values, so they contain many ties, duplicate keys,
nulls and values that fall exactly on a threshold, at midnight or on a time slice boundary.
"""

import csv
import io
import random
import warnings
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stopwise.functions.feed import OCCUPANCY
from stopwise.operators.ordered import SLICE_WIDTH
from stopwise.schemas import ALL_TABLES, REALTIME_TABLES, TIMETABLE_TABLES
from tests.wire import encode

MIDNIGHT = 1_741_564_800
ERROR_PAGE = b"<html><body>502 Bad Gateway</body></html>"

_SLICE_BOUNDARY = (MIDNIGHT - 200_000) // SLICE_WIDTH * SLICE_WIDTH
_TRIPS = [
    "0001.01.001",
    "T1",
    "t1",
    "T1 ",
    "É",
    "😀",
    *(f"T{number}" for number in range(2, 14)),
]
_ROUTES = ["MX1", "MX1", "mx1", "MX1 ", "R1", "R2"]
_STOPS = [
    "000000001",
    "000000001",
    "1",
    "ｚ",
    "😀",
    *(f"S{number}" for number in range(14)),
]
_DELAYS = [
    -3601,
    -3600,
    -61,
    -60,
    0,
    120,
    121,
    240,
    241,
    300,
    301,
    301,
    900,
    3600,
    3601,
    86400,
]
_COORDINATES = [
    (-33.5, 151.25),
    (0.0, 179.9995),
    (0.0, -179.9995),
    (89.9995, 10.0),
    (89.9995, -170.0),
]
_TEXTS = [None, "", " ", "Lift out", "LIFT OUT", "Verspätung ⚠", "<p>long</p> " * 900]


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the named schema from tuples or dicts, which may omit columns."""
    schema = to_arrow_schema(ALL_TABLES[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, table_name: str, rows: list):
    """Build a DataFrame from the same inputs as :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), ALL_TABLES[table_name]
    )


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Append a Parquet file to each given table under ``data_dir`` and return the directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table under ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def update(**values) -> dict:
    """Build a ``trip_updates`` row, overriding the defaults with ``values``."""
    defaults = (
        "e",
        "T1",
        "R1",
        "20250310",
        1,
        "S1",
        MIDNIGHT,
        0,
        MIDNIGHT,
        "SCHEDULED",
        at(MIDNIGHT),
    )
    return {**dict(zip(ALL_TABLES["trip_updates"].names, defaults)), **values}


def position(**values) -> dict:
    """Build a ``vehicle_positions`` row, overriding the defaults with ``values``."""
    defaults = (
        "e",
        "T1",
        "R1",
        "V1",
        "",
        1.0,
        1.0,
        0.0,
        0.0,
        1,
        "IN_TRANSIT_TO",
        MIDNIGHT,
        None,
    )
    columns = ALL_TABLES["vehicle_positions"].names
    return {**dict(zip(columns, (*defaults, at(MIDNIGHT)))), **values}


def texts(*translations: str | None) -> dict:
    """Build a GTFS Realtime ``TranslatedString``."""
    return {"translation": [{"text": text, "language": "xx"} for text in translations]}


def make_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from ``(name, content)`` pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate a small edge-case dataset for every table."""
    rng = random.Random(seed)
    offsets = [
        -600,
        -300,
        -120,
        -119.5,
        -15,
        -0.000001,
        0,
        14.999999,
        15,
        33.25,
        120,
        120.000001,
    ]
    poll_times = [
        base + offset for base in (_SLICE_BOUNDARY, MIDNIGHT) for offset in offsets
    ]
    poll_times += [
        _SLICE_BOUNDARY + 3 * SLICE_WIDTH,
        MIDNIGHT - 237_600,
        MIDNIGHT - 21_600,
    ]
    tables = {
        "trip_updates": [
            _generate_trip_update(rng, rng.choice(poll_times)) for _ in range(2500)
        ],
        "vehicle_positions": [
            _generate_vehicle_position(rng, rng.choice(poll_times)) for _ in range(900)
        ],
        "alerts": [
            _generate_stored_alert(
                rng, rng.choice(poll_times[4:-3:3] + poll_times[-4:])
            )
            for _ in range(80)
        ],
        **_generate_timetable(rng),
        **_make_service_tables(),
    }
    with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 8) for name, rows in tables.items()
    }
    return {
        **with_duplicates,
        "feed_snapshots": _generate_snapshots(rng, poll_times),
        "schedule_archives": _generate_archives(rng),
    }


def _generate_trip_update(rng: random.Random, poll_time: float) -> tuple:
    pick = rng.choice
    event_time = int(poll_time) + pick(
        [-3600, -61, 0, 0, 30, 59, 60, 119, 120, 900, 2000, 3600]
    )
    return (
        pick(["", "e1", "e2"]),
        pick(["", "unknown", *_TRIPS[:4] * 4, *_TRIPS]),
        pick(["", "unknown", *_ROUTES]),
        pick(["", "2025-03-07", "20250230", "20250309", *["20250307", "20250310"] * 4]),
        pick([0, 1, 2, 3, 9, 10]),
        pick(["", "unknown", *_STOPS[:8]]),
        pick([0, -5, 10**15, *[event_time] * 20]),
        pick(_DELAYS),
        pick([0, event_time, event_time, event_time + 20]),
        pick(["SKIPPED", "NO_DATA", "UNSCHEDULED", *["SCHEDULED"] * 12]),
        at(poll_time),
    )


def _generate_vehicle_position(rng: random.Random, poll_time: float) -> tuple:
    pick = rng.choice
    vehicle_id = pick(["V0001-0101", "V2", "V3", "", " "])
    lat, lon = _jitter_coordinates(
        rng, pick([*[_COORDINATES[len(vehicle_id) % 5]] * 6, *_COORDINATES])
    )
    event_time = int(poll_time) + pick([-900, -91, -90, -7, 0, 0, 1, 301])
    return (
        pick(["e1", "e2"]),
        pick(["", "unknown", *_TRIPS[:1] * 8, *_TRIPS[:4]]),
        pick(["", "unknown", *_ROUTES]),
        vehicle_id,
        pick(["", "Set 1"]),
        *pick(
            [(0.0, 0.0), (None, 5.0), (999.0, 1.0), (90.0, 180.0), *[(lat, lon)] * 16]
        ),
        pick([None, 0.0, 90.0]),
        pick([None, -1.0, 0.0, 7.5, 8.0, 60.0, 60.5]),
        pick([1, 1, 1, 1, 2, 10]),
        pick(["IN_TRANSIT_TO", "INCOMING_AT", *["STOPPED_AT"] * 5]),
        pick([0, -1, 10**15, 10**15 + 5, *[event_time] * 30]),
        pick([None, *OCCUPANCY.names]),
        at(poll_time),
    )


def _jitter_coordinates(
    rng: random.Random, coords: tuple[float, float]
) -> tuple[float, float]:
    return coords[0] + rng.uniform(-0.002, 0.0004), coords[1] + rng.uniform(
        -0.0004, 0.0004
    )


def _generate_stored_alert(rng: random.Random, poll_time: float) -> tuple:
    pick = rng.choice
    return (
        pick(["", "a", "b", "c", "d", "stored"]),
        pick(["UNKNOWN_CAUSE", "STRIKE", "WEATHER"]),
        pick(["NO_SERVICE", "DETOUR", "UNKNOWN_EFFECT"]),
        pick(_TEXTS),
        pick(_TEXTS),
        pick([None, None, "", "unknown", *_ROUTES]),
        at(poll_time),
    )


def _generate_timetable(rng: random.Random) -> dict[str, list]:
    pick = rng.choice

    def generate_gtfs_time(seconds: int) -> str | None:
        valid = f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"
        invalid = [
            None,
            "TBA",
            "17:60:00",
            " 17:20:00",
            "17:20:00\n",
            "1000:00:00",
            "١٧:20:00",
        ]
        return pick([*invalid, "04:00:00", "125:10:00", *[valid] * 50])

    stop_times = []
    for trip_id in [None, "orphan", *_TRIPS[:-1]]:
        arrival_seconds = pick(
            [18_000, 61_700, 62_100, 62_100, 62_400, 63_000, 63_600, 86_100]
        )
        for sequence in sorted(rng.choices([1, 2, 3, 9, 10, 11, 40], k=7)):
            arrival_seconds += pick([0, 300, 300, 600])
            edge_cases = [None, "3a", "+3", "3\n", f"{sequence:010}", f"{sequence:03}"]
            stop_times.append(
                (
                    trip_id,
                    generate_gtfs_time(arrival_seconds),
                    generate_gtfs_time(arrival_seconds + pick([0, 0, 0, 300, -300])),
                    pick([None, "unlisted", *_STOPS]),
                    pick([*edge_cases, *[str(sequence)] * 30]),
                    pick([None, "0", "0", "1"]),
                )
            )
    stop_times += [
        ("ferry", None, None, stop_id, "1", None) for stop_id in ("island", "Island")
    ]
    stop_times += [("shuttle", None, None, "alone", "1", None)]

    def generate_stop(stop_id: str | None) -> tuple:
        valid = tuple(
            f"{value:.6f}" for value in _jitter_coordinates(rng, pick(_COORDINATES))
        )
        edge_cases = [(None, "1"), ("0", "0.0"), ("-33,5", "151,25")]
        edge_cases += [("1e1", "2"), ("91", "0"), (".5", "1")]
        coords = pick([*edge_cases, *[("-33.5", "151.25")] * 3, *[valid] * 25])
        location_type = pick([None, "0", "0", "0", "1"])
        parent = pick([None, None, "S1", "nowhere"])
        return (
            stop_id,
            pick([None, "Mill", 'The "Cross", east', "Årby"]),
            *coords,
            location_type,
            parent,
        )

    agencies = [None, "", "SMNW", "SMNW", "smnw", "SMNW ", "007", "a/b=c%"]
    services = [None, "unknown", "DAILY", "DAILY", "DAILY", "WEEK", "FAIR", "OVER"]
    return {
        "routes": [
            (
                route_id,
                pick(agencies),
                "007",
                pick([None, "Coast"]),
                'Via "Mill",\r\nthen on',
                "3",
            )
            for route_id in [None, None, "idle", *_ROUTES * 2]
        ],
        "trips": [
            (
                trip_id,
                pick([None, "unknown", *_ROUTES * 2]),
                pick(services),
                pick([None, "Wharf", " wharf"]),
                pick("01"),
                pick([None, "B1", "B1", "B1", "B2"]),
            )
            for trip_id in [None, *_TRIPS * 2]
        ],
        "stop_times": stop_times,
        "stops": [
            generate_stop(stop_id)
            for stop_id in [None, *_STOPS * 2, *(f"P{n}" for n in range(40))]
        ],
    }


def _make_service_tables() -> dict[str, list]:
    return {
        "service_calendars": [
            ("DAILY", *"1111111", "20240101", "99991231"),
            ("WEEK", *"1111100", "20250307", "20250311"),
            ("OVER", *"1111111", "20250312", "20250301"),
            ("OVER", *"1111111", "2025-03-01", "20250331"),
            (None, *"1111111", "20250301", "20250331"),
            ("FAIR", None, *"111111", "20250301", None),
        ],
        "service_exceptions": [
            ("DAILY", "20250309", "2"),
            ("FAIR", "20250310", "1"),
            ("FAIR", "20250310", "2"),
            ("WEEK", "20250308", "1"),
            ("WEEK", "20250310", None),
            ("WEEK", "20250307", "3"),
            ("OVER", "20250332", "1"),
            (None, "20250310", "1"),
        ],
    }


def _generate_entity(rng: random.Random, feed: str) -> dict:
    pick = rng.choice

    def generate_stop_time_event() -> dict | None:
        return pick(
            [
                None,
                {},
                {"delay": pick([None, 0, -45]), "time": pick([None, 0, MIDNIGHT])},
            ]
        )

    trip = pick(
        [
            None,
            {},
            {"trip_id": "T1", "route_id": pick(_ROUTES), "start_date": "20250310"},
        ]
    )
    stop_updates = [
        {
            "stop_sequence": pick([None, 0, 7, 2**32 - 1]),
            "arrival": generate_stop_time_event(),
            "departure": generate_stop_time_event(),
            "stop_id": pick([None, "007", " S1"]),
            "schedule_relationship": pick([None, 0, 1, 3, 4, -1]),
        }
        for _ in range(pick([0, 1, 3]))
    ]
    readings = [None, 0.0, -0.0, -33.8688, float("nan")]
    position_fields = {
        name: pick(readings) for name in ("latitude", "longitude", "bearing", "speed")
    }
    vehicle = {
        "trip": trip,
        "position": pick([None, position_fields, position_fields]),
        "current_stop_sequence": pick([None, 3]),
        "current_status": pick([None, 0, 1, 3]),
        "timestamp": pick([None, 0, MIDNIGHT, MIDNIGHT + 9]),
        "vehicle": pick(
            [None, {"id": pick([None, "", " ", "V1"]), "label": pick([None, "Set"])}]
        ),
        "occupancy_status": pick([None, 0, 8, 9, 99]),
    }
    selectors = [
        {},
        {"route_id": ""},
        {"trip": {"route_id": "R9"}},
        {"route_id": "MX1"},
    ]
    alert = {
        "informed_entity": rng.choices(
            [*selectors, {"route_id": "R1"}], k=pick([0, 1, 3])
        ),
        "cause": pick([None, 0, 1, 1, 1, 12, 13]),
        "effect": pick([None, None, 8, 8, 1, 12]),
        "header_text": pick(
            [None, texts(), texts(), texts(None, "second"), texts(pick(_TEXTS), "b")]
        ),
        "description_text": pick([None, None, None, texts(""), texts(pick(_TEXTS))]),
    }
    bodies_by_feed = {
        "trip_updates": {
            "trip_update": {"trip": trip, "stop_time_update": stop_updates}
        },
        "vehicle_positions": {"vehicle": vehicle},
        "alerts": {"alert": pick([alert, alert, {}])},
    }
    body = pick(
        [
            {"is_deleted": 1},
            *bodies_by_feed.values(),
            *[bodies_by_feed.get(feed, {})] * 10,
        ]
    )
    return {"id": pick([None, "", "a", "a", "b", "new"]), **body}


def _generate_snapshots(rng: random.Random, poll_times: list[float]) -> list[tuple]:
    pick = rng.choice
    snapshots = []
    for _ in range(260):
        feed = pick(
            ["Alerts", "", "_a b/c%41", *list(REALTIME_TABLES) * 8, *["alerts"] * 8]
        )
        header = {"gtfs_realtime_version": "2.0", "incrementality": pick([None, 0, 7])}
        header = pick([None, {}, header, {**header, "timestamp": pick([0, MIDNIGHT])}])
        entities = [_generate_entity(rng, feed) for _ in range(pick([0, 2, 4, 6]))]
        payload = encode({"header": header, "entity": entities})
        content = pick(
            [b"", ERROR_PAGE, payload[:-1], payload + b"\xf8\x07\x01", *[payload] * 16]
        )
        publisher = pick(["north", "north", "north", "south", ".é @/+"])
        snapshots += [(publisher, feed, at(pick(poll_times)), content)] * pick(
            [1, 1, 1, 2]
        )
    ids = rng.sample(range(-5, 10_000), len(snapshots))
    return [(snapshot_id, *snapshot) for snapshot_id, snapshot in zip(ids, snapshots)]


def _generate_csv(rng: random.Random, table_name: str, rows: list[tuple]) -> str:
    columns = TIMETABLE_TABLES[table_name].names
    header = rng.choice([columns, columns[:-1], [*columns, "note", "a.b c"]])
    header = rng.sample(header, len(header))
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow(header)
    ragged = rng.random() < 0.4
    for row in rows:
        values = {"note": " x\ny ", "a.b c": "NA", **dict(zip(columns, row))}
        record = [
            values[column] or rng.choice(["", "NULL", "n/a"]) for column in header
        ]
        writer.writerow(record[:-2] if ragged and rng.random() < 0.1 else record)
        buffer.write(line_end * (rng.random() < 0.05))
    prefix = rng.choice(["", "\ufeff", line_end])
    return prefix + buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def _generate_archives(rng: random.Random) -> list[tuple]:
    def make_members(
        timetable: dict[str, list], agency: str = "SMNW"
    ) -> list[tuple[str, str]]:
        routes = [
            (route_id, agency if route_agency == "SMNW" else route_agency, *rest)
            for route_id, route_agency, *rest in timetable["routes"]
        ]
        routes.append(("MX1", agency, None, None, None, None))
        tables = {**timetable, "routes": routes}
        return [
            (f"{name}.txt", _generate_csv(rng, name, rows))
            for name, rows in tables.items()
        ]

    base = _generate_timetable(rng)
    other = _generate_timetable(rng)
    revised = {
        **base,
        "stop_times": base["stop_times"][17:] + other["stop_times"][40:44],
    }
    revised["stop_times"].append(("brand new", "9:00:00", None, "S1", "1", None))
    valid_zip = make_zip(*make_members(base))
    uncompressed_zip = make_zip(
        *make_members(base), ("agency.txt", "intact"), method=zipfile.ZIP_STORED
    )
    downloads = [
        ("north", 1, valid_zip),
        ("north", 2, valid_zip),
        (
            "north",
            3,
            make_zip(("docs/", ""), ("stops.txt", "old\n1\n"), *make_members(revised)),
        ),
        ("north", 4, valid_zip[:-40]),
        ("south", 1, make_zip(*make_members(other))),
        ("south", 1, make_zip(*make_members(base))),
        ("south", 2, make_zip(*make_members(other, agency="RENAMED"))),
        (
            "south",
            3,
            make_zip(*make_members(revised)[:3], ("docs/stops.txt", "stop_id\n1\n")),
        ),
        ("east", 1, make_zip(*make_members(other))),
        ("east", 2, uncompressed_zip.replace(b"intact", b"broken")),
        ("west", 1, ERROR_PAGE),
        ("west", 2, make_zip()),
        ("west", 3, make_zip(*make_members(base), ("trips.txt", "trip_id\nT1\n"))),
        (
            "west",
            4,
            make_zip(
                *make_members(base), ("stop_times.txt", ""), ("routes.txt", "route_id")
            ),
        ),
        ("west", 5, b""),
    ]
    ids = rng.sample(range(1000), len(downloads))
    return [
        (archive_id, publisher, at(MIDNIGHT + day * 86_400), content)
        for archive_id, (publisher, day, content) in zip(ids, downloads)
    ]
