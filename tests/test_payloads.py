import json
import random
from itertools import cycle

import pytest

from stopwise.analytics.payloads import (
    extract_first_entity,
    inspect_feeds,
    decode_payloads_to_json,
)
from stopwise.operators.flatten import flatten_feed, stamp_fetched_at
from stopwise.plans.catalog import all_jobs
from stopwise.plans.ingestion import quarantine_bad_payloads
from stopwise.sources.protobuf import (
    project_fields,
    decode_feeds,
    decode_payloads,
    message_classes,
)
from tests import plain_feeds
from tests.compare import assert_same_rows, records
from tests.made_up import ERROR_PAGE, MIDNIGHT, at, make_dataframe, read_table
from tests.wire import encode

JOBS = {name: job for name, job in all_jobs().items() if hasattr(plain_feeds, name)}


def make_snapshots_df(spark, feed: str, *payloads: bytes):
    rows = [
        (index, "p", feed, at(MIDNIGHT), payload)
        for index, payload in enumerate(payloads)
    ]
    return make_dataframe(spark, "feed_snapshots", rows).coalesce(1)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_python_reference(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).drop("path", "error")
    assert_same_rows(actual, getattr(plain_feeds, name)(data_dir))


def test_literal_bytes_decode_to_the_expected_row(spark):
    payload = bytes.fromhex(
        "0a05 0a03322e30 1227 0a026531 1a21 0a08 0a025431 2a025231"
        "1215 0801 120d 08d3ffffffffffffffff01 1064 22025331"
    )
    assert_same_rows(
        flatten_feed(make_snapshots_df(spark, "trip_updates", payload), "trip_updates"),
        [("e1", "T1", "R1", "", 1, "S1", 100, -45, 0, "SCHEDULED", at(MIDNIGHT))],
    )


def test_flatten_widens_floats_exactly_and_uses_defaults_for_other_entity_types(spark):
    vehicle = {"position": {"latitude": -33.8688}}
    entities = [{"id": "v", "vehicle": vehicle}, {"id": "x", "alert": {}}]
    snapshots_df = make_snapshots_df(
        spark, "vehicle_positions", encode({"entity": entities})
    )
    defaults = (0.0, 0.0, 0.0, 0, "IN_TRANSIT_TO", 0, None, at(MIDNIGHT))
    assert_same_rows(
        flatten_feed(snapshots_df, "vehicle_positions"),
        [
            ("v", "", "", "v", "", -33.86880111694336, *defaults),
            ("x", "", "", "x", "", 0.0, *defaults),
        ],
    )


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    # The corrupted id is synthetic test data.
    payload = encode({"entity": [{"id": b"caf\xe9"}, {"id": "café"}]})
    (row,) = records(
        decode_feeds(make_snapshots_df(spark, "alerts", payload), ["entity.id"])
    )
    assert row["entity"] == [{"id": "caf\ufffd"}, {"id": "café"}]


def test_values_colliding_with_sentinels_are_decoded(monkeypatch):
    sentinels = cycle([int.from_bytes(b"same"), 7, 0x3F800000, 99])
    monkeypatch.setattr(random, "getrandbits", lambda _: next(sentinels))
    vehicle = {"position": {"speed": 1.0}, "timestamp": 7}
    root = project_fields(
        ["entity.id", "entity.vehicle.position.speed", "entity.vehicle.timestamp"]
    )
    entities = [{"id": "same", "vehicle": vehicle}, {"id": None, "vehicle": None}]
    decoded, _ = decode_payloads(
        [encode({"entity": entities})], root, message_classes()
    )
    assert decoded.to_pylist() == [entities]


def test_decode_merges_duplicate_fields_and_skips_wrong_wire_types():
    first_header = encode({"header": {"gtfs_realtime_version": "2.0", "timestamp": 1}})
    incrementality_as_text = bytes.fromhex("0a03 120141")
    payload = (
        first_header + encode({"header": {"timestamp": 2}}) + incrementality_as_text
    )
    root = project_fields(["header"])
    headers, _ = decode_payloads([payload, ERROR_PAGE], root, message_classes())
    merged = {"gtfs_realtime_version": "2.0", "incrementality": None, "timestamp": 2}
    assert headers.to_pylist() == [merged, None]


def test_large_payloads_stay_aligned_with_input_rows(spark):
    payloads = [
        encode({"entity": [{"id": str(index) * 700_000}]}) for index in range(5)
    ]
    decoded_df = decode_feeds(
        make_snapshots_df(spark, "alerts", *payloads, ERROR_PAGE), ["entity.id"]
    )
    actual = decoded_df.selectExpr(
        "snapshot_id", "right(entity[0].id, 1)", "length(entity[0].id)"
    )
    assert_same_rows(
        actual, [*((n, str(n), 700_000) for n in range(5)), (5, None, None)]
    )


def test_only_projected_fields_are_decoded(spark):
    decoded_df = decode_feeds(
        make_snapshots_df(spark, "alerts", b""), ["entity.vehicle.timestamp"]
    )
    assert (
        dict(decoded_df.dtypes)["entity"]
        == "array<struct<vehicle:struct<timestamp:bigint>>>"
    )
    with pytest.raises(ValueError, match="no field 'colour'"):
        decode_feeds(make_snapshots_df(spark, "alerts", b""), ["entity.vehicle.colour"])


def test_first_entity_is_null_without_entities(spark):
    payload = encode({"entity": [{"id": "a", "alert": {"cause": 4}}, {"id": "b"}]})
    rows = records(
        extract_first_entity(
            make_snapshots_df(spark, "alerts", payload, b"", ERROR_PAGE)
        )
    )
    alert = {"informed_entity": [], "cause": 4}
    assert json.loads(rows[0]["entity"]) == {"id": "a", "alert": alert}
    assert [row["entity"] for row in rows[1:]] == [None, None]


def test_decode_preserves_all_payloads_and_entities(spark, awkward_dir):
    decoded = records(all_jobs()["decode_feeds"](spark, awkward_dir))
    entity_ids = {
        row["snapshot_id"]: [
            entity.get("id") for entity in json.loads(row["entity"] or "[]")
        ]
        for row in decoded
    }
    assert entity_ids == {
        snapshot["snapshot_id"]: [entity.get("id") for entity in snapshot["entities"]]
        for snapshot in plain_feeds.snapshots(awkward_dir)
    }


def test_out_of_range_event_time_becomes_null(spark):
    payload = encode(
        {"entity": [{"vehicle": {"timestamp": time}} for time in (5, 2**62)]}
    )
    (row,) = records(
        inspect_feeds(make_snapshots_df(spark, "vehicle_positions", payload))
    )
    assert (row["earliest"], row["latest"]) == (at(5), None)


def test_every_payload_is_accepted_or_quarantined_with_raw_bytes(
    spark, awkward_dir, tmp_path
):
    quarantine_bad_payloads(spark, awkward_dir, str(tmp_path))
    quarantined = read_table(tmp_path, "quarantine")
    assert all(row["error"] for row in quarantined)
    assert_same_rows(
        read_table(tmp_path, "feed_snapshots")
        + [tuple(row.values())[:5] for row in quarantined],
        read_table(awkward_dir, "feed_snapshots"),
    )


def test_rows_missing_fetched_at_get_the_same_timestamp(spark):
    assert (
        stamp_fetched_at(spark.range(50)).select("fetched_at").distinct().count() == 1
    )
    df = spark.createDataFrame([(at(5),), (None,)], "fetched_at timestamp")
    assert_same_rows(stamp_fetched_at(df, "2025-03-10"), [(at(5),), (at(MIDNIGHT),)])


def test_identifies_duplicate_content_and_rare_field_sets(spark):
    entities = [
        {"id": "a"},
        {"id": 'b,"x":'},
        {"id": "a"},
        {"id": "a", "alert": {"cause": 4}},
    ]
    payloads = [
        encode({"header": {"timestamp": n}, "entity": [e]})
        for n, e in enumerate(entities)
    ]
    snapshots_df = make_snapshots_df(spark, "alerts", *payloads, ERROR_PAGE)
    first_seen_df = decode_payloads_to_json(snapshots_df).select(
        "snapshot_id", "first_snapshot_id"
    )
    assert_same_rows(first_seen_df, enumerate([0, 1, 0, 3, None]))
    field_sets_df = extract_first_entity(snapshots_df).select("fields", "alike")
    assert_same_rows(
        field_sets_df, [("id", 3)] * 3 + [("alert,cause,id", 1), (None, 1)]
    )
