"""Pure-Python reference implementations used to verify the Spark jobs that read feed payloads."""

import hashlib
import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise

from stopwise.functions.feed import CAUSE, EFFECT, OCCUPANCY
from tests.made_up import at, read_table
from tests.wire import decode, get

FEEDS = ("trip_updates", "vehicle_positions", "alerts")

_RELATIONSHIPS = {1: "SKIPPED", 2: "NO_DATA", 3: "UNSCHEDULED"}
_STATUSES = {0: "INCOMING_AT", 1: "STOPPED_AT"}


def snapshots(data_dir: str, feed: str | None = None) -> list[dict]:
    """Return snapshots in fetch order, with their decoded ``message`` and ``entities``."""
    rows = [
        row
        for row in read_table(data_dir, "feed_snapshots")
        if feed in (None, row["feed"])
    ]
    for row in rows:
        row["message"] = decode(row["content"])
        row["entities"] = get(row["message"], "entity", [])
    return sorted(rows, key=lambda row: (row["fetched_at"], row["snapshot_id"]))


def group_by_key(rows, key) -> dict:
    """Group rows by ``key(row)``, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def flatten_trip_updates(data_dir):
    return [
        row
        for snapshot in snapshots(data_dir, "trip_updates")
        for row in _stop_rows(snapshot)
    ]


def flatten_vehicle_positions(data_dir):
    return [
        row
        for snapshot in snapshots(data_dir, "vehicle_positions")
        for row in _vehicle_rows(snapshot)
    ]


def flatten_alerts(data_dir):
    return [
        row
        for snapshot in snapshots(data_dir, "alerts")
        for row in _alert_rows(snapshot)
    ]


def append_trip_updates(data_dir):
    return _stored(data_dir, "trip_updates") + flatten_trip_updates(data_dir)


def append_vehicle_positions(data_dir):
    return _stored(data_dir, "vehicle_positions") + flatten_vehicle_positions(data_dir)


def upsert_alerts(data_dir):
    writes = [row for row, _ in _alert_writes(data_dir)]
    latest_by_key = {(row[0], row[5]): row for row in writes if row[5] is not None}
    return [*latest_by_key.values(), *(row for row in writes if row[5] is None)]


def upsert_alerts_one_per_key(data_dir):
    existing_keys = {(row[0], row[5]) for row in _stored(data_dir, "alerts")}
    latest_by_key = {
        (row[0], row[5]): (row, is_incoming)
        for row, is_incoming in _alert_writes(data_dir)
    }
    return [
        (
            *row,
            (
                "inserted"
                if key not in existing_keys
                else "updated" if is_incoming else "kept"
            ),
        )
        for key, (row, is_incoming) in latest_by_key.items()
    ]


def ingested(data_dir) -> dict[str, list[tuple]]:
    """Return the expected rows of the three realtime tables after ingesting all payloads."""
    jobs = (append_trip_updates, append_vehicle_positions, upsert_alerts)
    return {feed: job(data_dir) for feed, job in zip(FEEDS, jobs)}


def ingest_once(data_dir):
    for feed, stored in ingested(data_dir).items():
        non_empty = [s for s in snapshots(data_dir, feed) if s["content"]]
        rejected_count = sum(s["message"] is None for s in non_empty)
        yield feed, len(non_empty), rejected_count, sum(
            len(_flatten_snapshot(s)) for s in non_empty
        ), len(stored)


def ingest_stream(data_dir):
    for feed, stored in ingested(data_dir).items():
        route_index = 5 if feed == "alerts" else 2
        for key, rows in group_by_key(
            stored, lambda row: (row[-1].date(), row[route_index])
        ).items():
            yield feed, *key, len(rows), len({row[0] for row in rows}), max(
                row[-1] for row in rows
            )


def replay_archived_payloads(data_dir):
    for feed in ("trip_updates", "vehicle_positions"):
        stored = group_by_key(_stored(data_dir, feed), lambda row: row[-1])
        non_empty = [s for s in snapshots(data_dir, feed) if s["content"]]
        for fetched_at, batch in group_by_key(
            non_empty, lambda s: s["fetched_at"]
        ).items():
            existing = stored[fetched_at]
            replayed = [row for s in batch for row in _flatten_snapshot(s)]
            is_unchanged = sorted(map(repr, existing)) == sorted(map(repr, replayed))
            action = "unchanged" if is_unchanged else "skipped" if existing else "added"
            rejected_count = sum(s["message"] is None for s in batch)
            yield feed, fetched_at, len(batch), rejected_count, len(existing), len(
                existing or replayed
            ), action


def quarantine_bad_payloads(data_dir):
    for snapshot in snapshots(data_dir):
        failures = {
            "unknown_feed": snapshot["feed"] not in FEEDS,
            "empty": not snapshot["content"],
            "malformed": snapshot["message"] is None,
        }
        if any(failures.values()):
            yield *_snapshot_metadata(snapshot), next(
                reason for reason, failed in failures.items() if failed
            )


def scan_feed_snapshots(data_dir):
    for snapshot in snapshots(data_dir):
        if content := snapshot["content"]:
            digest = hashlib.sha256(content).hexdigest()
            yield snapshot["snapshot_id"], snapshot["feed"], snapshot[
                "fetched_at"
            ], len(content), digest


def summarize_feeds(data_dir):
    for snapshot in snapshots(data_dir):
        is_parsed = snapshot["message"] is not None
        fields = ("gtfs_realtime_version", "incrementality", "timestamp")
        header = [get(snapshot["message"], f"header.{name}") for name in fields]
        yield *_snapshot_metadata(snapshot), is_parsed, *header, (
            len(snapshot["entities"]) if is_parsed else None
        )


def inspect_feeds(data_dir):
    valid = [
        s
        for s in snapshots(data_dir)
        if s["feed"] in FEEDS and s["message"] is not None
    ]
    for (publisher, feed), group in group_by_key(
        valid, lambda s: (s["publisher"], s["feed"])
    ).items():
        rows = [row for snapshot in group for row in _flatten_snapshot(snapshot)]
        time_index = {"trip_updates": 6, "vehicle_positions": 11}.get(feed)
        event_times = [row[time_index] for row in rows] if time_index else []
        yield (
            publisher,
            feed,
            len(group),
            sum(len(snapshot["content"]) for snapshot in group),
            sum(len(snapshot["entities"]) for snapshot in group),
            len(rows),
            dict(zip(FEEDS, (10, 13, 6)))[feed],
            event_times.count(0),
            at(min(event_times)) if event_times else None,
            at(max(event_times)) if event_times else None,
        )


def feed_health(data_dir):
    for key, group in group_by_key(
        snapshots(data_dir), lambda s: (s["publisher"], s["feed"])
    ).items():
        gaps = [
            (b["fetched_at"] - a["fetched_at"]).total_seconds()
            for a, b in pairwise(group)
        ]
        ages = [
            math.floor(snapshot["fetched_at"].timestamp()) - header_time
            for snapshot in group
            if (header_time := get(snapshot["message"], "header.timestamp")) is not None
        ]
        yield (
            *key,
            len(group),
            sum(snapshot["message"] is None for snapshot in group),
            sum(a["content"] == b["content"] for a, b in pairwise(group)),
            sum(gap > 60 for gap in gaps),
            max(gaps, default=None),
            max(ages, default=None),
        )


def feed_field_presence(data_dir):
    stop_fields = {
        "stop_sequence": "stop_sequence",
        "arrival_time": "arrival.time",
        "arrival_delay": "arrival.delay",
        "departure_time": "departure.time",
    }
    vehicle_fields = {
        "lat": "vehicle.position.latitude",
        "lon": "vehicle.position.longitude",
        "bearing": "vehicle.position.bearing",
        "speed": "vehicle.position.speed",
        "timestamp": "vehicle.timestamp",
    }
    counts = defaultdict(Counter)
    for snapshot in snapshots(data_dir):
        records, fields = {
            "trip_updates": (
                [stop for _, stop in _stop_updates(snapshot)],
                stop_fields,
            ),
            "vehicle_positions": (snapshot["entities"], vehicle_fields),
        }.get(snapshot["feed"], ([], {}))
        for record in records:
            for name, path in fields.items():
                value = get(record, path)
                counts[snapshot["publisher"], name][
                    None if value is None else value != 0
                ] += 1
    return [(*key, n.total(), n[None], n[False], n[True]) for key, n in counts.items()]


def alert_episodes(data_dir):
    parsed = [s for s in snapshots(data_dir, "alerts") if s["message"] is not None]
    non_empty = [s for s in parsed if s["content"]]
    for publisher, group in group_by_key(non_empty, lambda s: s["publisher"]).items():
        ids_by_poll = {
            poll: {
                e.get("id", "") for s in batch for e in s["entities"] if "alert" in e
            }
            for poll, batch in group_by_key(group, lambda s: s["fetched_at"]).items()
        }
        next_poll = dict(pairwise(ids_by_poll))
        for entity_id in set().union(*ids_by_poll.values()):
            for is_present, polls in groupby(
                ids_by_poll, lambda poll: entity_id in ids_by_poll[poll]
            ):
                if is_present and (polls := list(polls)):
                    cleared_at = next_poll.get(polls[-1])
                    yield publisher, entity_id, polls[0], polls[-1], len(
                        polls
                    ), cleared_at


def stream_alert_changes(data_dir):
    observations = {
        (
            snapshot["publisher"],
            entity.get("id", ""),
            snapshot["fetched_at"],
        ): _alert_content(entity)
        for snapshot in snapshots(data_dir, "alerts")
        for entity in snapshot["entities"]
        if "alert" in entity
    }
    last_content = {}
    for key, content in observations.items():
        if last_content.get(key[:2]) != content:
            yield *key, "changed" if key[:2] in last_content else "new", *content
        last_content[key[:2]] = content


def field_or_default(data_dir):
    fields = ("trip_id", "route_id", "start_date")
    records = [
        (publisher, *(get(entity, f"trip_update.trip.{name}") for name in fields))
        for publisher, entity in _read_entities(data_dir, "trip_updates")
    ]
    for key, rows in group_by_key(
        records, lambda row: tuple(value or "" for value in row)
    ).items():
        yield *key, len(rows), *[column.count(None) for column in zip(*rows)][1:]


def enum_name(data_dir):
    enums = {
        "schedule_relationship": (_RELATIONSHIPS, "SCHEDULED"),
        "current_status": (_STATUSES, "IN_TRANSIT_TO"),
        "occupancy_status": (dict(enumerate(OCCUPANCY.names)), None),
        "cause": (dict(enumerate(CAUSE.names, 1)), "UNKNOWN_CAUSE"),
        "effect": (dict(enumerate(EFFECT.names, 1)), "UNKNOWN_EFFECT"),
    }
    counts = Counter()
    for snapshot in snapshots(data_dir):
        records, paths = {
            "trip_updates": (
                [stop for _, stop in _stop_updates(snapshot)],
                ["schedule_relationship"],
            ),
            "vehicle_positions": (
                snapshot["entities"],
                ["vehicle.current_status", "vehicle.occupancy_status"],
            ),
            "alerts": (snapshot["entities"], ["alert.cause", "alert.effect"]),
        }.get(snapshot["feed"], ([], []))
        for record in records:
            for path in paths:
                field = path.split(".")[-1]
                number = get(record, path)
                names, default = enums[field]
                counts[
                    snapshot["publisher"], field, number, names.get(number, default)
                ] += 1
    return [(*key, count) for key, count in counts.items()]


def vehicle_id_or_entity_id(data_dir):
    records = [
        (publisher, get(entity, "vehicle.vehicle.id"), entity.get("id", ""))
        for publisher, entity in _read_entities(data_dir, "vehicle_positions")
    ]
    for key, rows in group_by_key(
        records, lambda row: (row[0], row[1] or row[2])
    ).items():
        yield *key, len(rows), sum(not row[1] for row in rows)


def occupancy_or_null(data_dir):
    counts = Counter(
        (snapshot["publisher"], row[2], row[12])
        for snapshot in snapshots(data_dir, "vehicle_positions")
        for row in _vehicle_rows(snapshot)
    )
    return [(*key, count) for key, count in counts.items()]


def first_translation(data_dir):
    records = [
        (
            publisher,
            e.get("id", ""),
            _alert_content(e)[2],
            get(e, "alert.header_text.translation", []),
        )
        for publisher, e in _read_entities(data_dir, "alerts")
    ]
    for key, rows in group_by_key(records, lambda row: row[:3]).items():
        yield *key, len(rows), max(len(row[3]) for row in rows)


def affected_routes(data_dir):
    records = [
        (
            snapshot["publisher"],
            row[2],
            row[7],
            _informed_entities(snapshot["entities"][row[1]]),
        )
        for snapshot in snapshots(data_dir, "alerts")
        for row in _alert_rows(snapshot)
    ]
    for key, rows in group_by_key(records, lambda row: row[:3]).items():
        yield *key, len(rows), max(len(row[3]) for row in rows)


def epoch_to_timestamp(data_dir):
    for snapshot in snapshots(data_dir):
        header_time = get(snapshot["message"], "header.timestamp")
        yield *_snapshot_metadata(snapshot)[:4], (
            None if header_time is None else at(header_time)
        )


def stamp_fetched_at(data_dir):
    return [
        (*_snapshot_metadata(s)[:3], s["fetched_at"].isoformat())
        for s in snapshots(data_dir)
    ]


def _read_entities(data_dir: str, feed: str) -> list[tuple[str, dict]]:
    return [
        (s["publisher"], entity)
        for s in snapshots(data_dir, feed)
        for entity in s["entities"]
    ]


def _snapshot_metadata(snapshot: dict) -> tuple:
    columns = ("snapshot_id", "publisher", "feed", "fetched_at")
    return *(snapshot[name] for name in columns), len(snapshot["content"])


def _stored(data_dir: str, name: str) -> list[tuple]:
    return [tuple(row.values()) for row in read_table(data_dir, name)]


def _alert_writes(data_dir: str) -> list[tuple[tuple, bool]]:
    """Return stored and incoming alerts as ``(row, is_incoming)`` in last-write-wins order."""
    stored = sorted(
        _stored(data_dir, "alerts"), key=lambda row: [(v is not None, v) for v in row]
    )
    writes = [(row, False) for row in stored]
    writes += [(row[2:], True) for row in flatten_alerts(data_dir)]
    return sorted(writes, key=lambda write: write[0][-1])


def _flatten_snapshot(snapshot: dict) -> list[tuple]:
    return dict(zip(FEEDS, (_stop_rows, _vehicle_rows, _alert_rows)))[snapshot["feed"]](
        snapshot
    )


def _stop_updates(snapshot: dict) -> list[tuple[dict, dict]]:
    return [
        (entity, stop)
        for entity in snapshot["entities"]
        for stop in get(entity, "trip_update.stop_time_update", [])
    ]


def _stop_rows(snapshot: dict) -> list[tuple]:
    return [
        (
            entity.get("id", ""),
            get(entity, "trip_update.trip.trip_id", ""),
            get(entity, "trip_update.trip.route_id", ""),
            get(entity, "trip_update.trip.start_date", ""),
            stop.get("stop_sequence", 0),
            stop.get("stop_id", ""),
            *(
                get(stop, path, 0)
                for path in ("arrival.time", "arrival.delay", "departure.time")
            ),
            _RELATIONSHIPS.get(stop.get("schedule_relationship"), "SCHEDULED"),
            snapshot["fetched_at"],
        )
        for entity, stop in _stop_updates(snapshot)
    ]


def _vehicle_rows(snapshot: dict) -> list[tuple]:
    def get_position_field(entity: dict, name: str) -> float | None:
        value = get(entity, f"vehicle.position.{name}", 0.0)
        return None if math.isnan(value) else value

    return [
        (
            entity.get("id", ""),
            get(entity, "vehicle.trip.trip_id", ""),
            get(entity, "vehicle.trip.route_id", ""),
            get(entity, "vehicle.vehicle.id") or entity.get("id", ""),
            get(entity, "vehicle.vehicle.label", ""),
            *(
                get_position_field(entity, name)
                for name in ("latitude", "longitude", "bearing", "speed")
            ),
            get(entity, "vehicle.current_stop_sequence", 0),
            _STATUSES.get(get(entity, "vehicle.current_status"), "IN_TRANSIT_TO"),
            get(entity, "vehicle.timestamp", 0),
            dict(enumerate(OCCUPANCY.names)).get(
                get(entity, "vehicle.occupancy_status")
            ),
            snapshot["fetched_at"],
        )
        for entity in snapshot["entities"]
    ]


def _alert_content(entity: dict) -> tuple:
    text_fields = ("header_text", "description_text")
    translations = [get(entity, f"alert.{field}.translation") for field in text_fields]
    return (
        dict(enumerate(CAUSE.names, 1)).get(
            get(entity, "alert.cause"), "UNKNOWN_CAUSE"
        ),
        dict(enumerate(EFFECT.names, 1)).get(
            get(entity, "alert.effect"), "UNKNOWN_EFFECT"
        ),
        *(entries and entries[0].get("text", "") for entries in translations),
    )


def _informed_entities(entity: dict) -> list[dict]:
    return get(entity, "alert.informed_entity", [])


def _alert_rows(snapshot: dict) -> list[tuple]:
    rows = []
    for index, entity in enumerate(snapshot["entities"]):
        base_row = (
            snapshot["snapshot_id"],
            index,
            entity.get("id", ""),
            *_alert_content(entity),
        )
        raw_route_ids = (
            selector.get("route_id") for selector in _informed_entities(entity)
        )
        route_ids = [*filter(None, raw_route_ids)] or [None]
        rows += [
            (*base_row, route_id, snapshot["fetched_at"]) for route_id in route_ids
        ]
    return rows
