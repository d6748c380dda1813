"""Decode GTFS-Realtime payloads into nested Spark columns.

The protobuf runtime parses each payload on the executors. Defaults, enum names and flattening are
left to Spark expressions, so a null here always means that the field wasn't sent.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from stopwise.schemas import TEXT, build_schema


class Field(NamedTuple):
    """A protobuf message field. ``children`` are the subfields selected for decoding."""

    name: str
    number: int
    kind: str
    repeated: bool = False
    children: tuple = ()


# The fields of the GTFS-Realtime specification that are stored. Enums are read as int32 to
# preserve unknown values, and uint64 as int64, which has the same wire encoding.
MESSAGES = {
    "FeedMessage": [
        Field("header", 1, "FeedHeader"),
        Field("entity", 2, "FeedEntity", repeated=True),
    ],
    "FeedHeader": [
        Field("gtfs_realtime_version", 1, "string"),
        Field("incrementality", 2, "int32"),
        Field("timestamp", 3, "int64"),
    ],
    "FeedEntity": [
        Field("id", 1, "string"),
        Field("trip_update", 3, "TripUpdate"),
        Field("vehicle", 4, "VehiclePosition"),
        Field("alert", 5, "Alert"),
    ],
    "TripUpdate": [
        Field("trip", 1, "TripDescriptor"),
        Field("stop_time_update", 2, "StopTimeUpdate", repeated=True),
    ],
    "TripDescriptor": [
        Field("trip_id", 1, "string"),
        Field("start_date", 3, "string"),
        Field("route_id", 5, "string"),
    ],
    "StopTimeUpdate": [
        Field("stop_sequence", 1, "uint32"),
        Field("arrival", 2, "StopTimeEvent"),
        Field("departure", 3, "StopTimeEvent"),
        Field("stop_id", 4, "string"),
        Field("schedule_relationship", 5, "int32"),
    ],
    "StopTimeEvent": [Field("delay", 1, "int32"), Field("time", 2, "int64")],
    "VehiclePosition": [
        Field("trip", 1, "TripDescriptor"),
        Field("position", 2, "Position"),
        Field("current_stop_sequence", 3, "uint32"),
        Field("current_status", 4, "int32"),
        Field("timestamp", 5, "int64"),
        Field("vehicle", 8, "VehicleDescriptor"),
        Field("occupancy_status", 9, "int32"),
    ],
    "Position": [
        Field("latitude", 1, "float"),
        Field("longitude", 2, "float"),
        Field("bearing", 3, "float"),
        Field("speed", 5, "float"),
    ],
    "VehicleDescriptor": [Field("id", 1, "string"), Field("label", 2, "string")],
    "Alert": [
        Field("informed_entity", 5, "EntitySelector", repeated=True),
        Field("cause", 6, "int32"),
        Field("effect", 7, "int32"),
        Field("header_text", 10, "TranslatedString"),
        Field("description_text", 11, "TranslatedString"),
    ],
    "EntitySelector": [Field("route_id", 2, "string")],
    "TranslatedString": [Field("translation", 1, "Translation", repeated=True)],
    "Translation": [Field("text", 1, "string")],
}

_SCALAR_ARROW_TYPES = {
    "string": pa.string(),
    "int32": pa.int64(),
    "uint32": pa.int64(),
    "int64": pa.int64(),
    "float": pa.float32(),
}

# Numeric field types in the columnar message classes. Strings and nested messages use bytes.
_RAW_NUMERIC_TYPES = {
    "int32": "TYPE_INT64",
    "uint32": "TYPE_INT64",
    "int64": "TYPE_INT64",
    "float": "TYPE_FIXED32",
}

# Parsed messages use many times the memory of their payloads, so decode in small slices.
_SLICE_BYTES = 1 << 20


def decode_feeds(
    snapshots: DataFrame,
    fields: Sequence[str] = ("header", "entity"),
    keep_content: bool = False,
) -> DataFrame:
    """Replace the binary ``content`` of a batch or streaming DataFrame with its decoded message.

    ``fields`` are dotted paths such as ``entity.vehicle.timestamp``. Spark can't prune columns
    inside a Python task, so request only the fields needed. The whole payload is parsed either way,
    and a malformed one gets null fields and a message in the added ``error`` column.
    """
    root = project_fields(fields)
    passthrough_cols = [
        name for name in snapshots.columns if keep_content or name != "content"
    ]
    schema = build_schema(
        snapshots.select(*passthrough_cols).schema,
        from_arrow_type(_arrow_type(root)),
        error=TEXT,
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = message_classes()
        for batch in chain.from_iterable(map(_slice_batch, batches)):
            decoded = decode_payloads(batch["content"].to_pylist(), root, classes)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(passthrough_cols).columns, *decoded], schema.names
            )

    return snapshots.mapInArrow(decode_batches, schema)


def decode_feed(snapshots: DataFrame, feed: str, fields: Sequence[str]) -> DataFrame:
    """Filter to one feed, then decode its payloads and drop the malformed ones."""
    decoded_df = decode_feeds(snapshots.where(col("feed") == feed), fields)
    return decoded_df.where(col("error").isNull())


def project_fields(paths: Sequence[str]) -> Field:
    """Return the ``FeedMessage`` field tree, pruned to the dotted ``paths``."""
    return _project_field(
        Field("", 0, "FeedMessage"), [path.split(".") for path in paths]
    )


def message_classes() -> Mapping[str, type]:
    """Build a protobuf class and a columnar ``<name>Columns`` class for each of :data:`MESSAGES`.

    In a columnar class, every field is repeated and typed as raw integers or bytes.
    """
    try:
        from google.protobuf import descriptor_pb2, message_factory
    except ImportError as error:
        raise ImportError(
            "decoding feeds needs the protobuf package on executors"
        ) from error

    file_proto = descriptor_pb2.FileDescriptorProto(name="feed.proto", syntax="proto2")
    for name, fields in MESSAGES.items():
        standard, columnar = (
            file_proto.message_type.add(name=n) for n in (name, f"{name}Columns")
        )
        for field in fields:
            is_nested = field.kind in MESSAGES
            standard.field.add(
                name=field.name,
                number=field.number,
                label="LABEL_REPEATED" if field.repeated else "LABEL_OPTIONAL",
                type="TYPE_MESSAGE" if is_nested else f"TYPE_{field.kind.upper()}",
                type_name=f".{field.kind}" if is_nested else None,
            )
            raw_type = _RAW_NUMERIC_TYPES.get(field.kind, "TYPE_BYTES")
            columnar.field.add(
                name=field.name,
                number=field.number,
                label="LABEL_REPEATED",
                type=raw_type,
            )
    return message_factory.GetMessages([file_proto])


def decode_payloads(
    payloads: Sequence[bytes | None], root: Field, classes: Mapping[str, type]
) -> list[pa.Array]:
    """Decode payloads into one column per child of ``root``, plus a final nullable error column."""
    from google.protobuf.message import DecodeError

    excluded_fields = {"header", "entity"} - {child.name for child in root.children}
    normalized, errors = [], []
    for payload in payloads:
        try:
            message = classes[root.kind].FromString(payload or b"")
        except DecodeError as error:
            errors.append(str(error))
            continue
        # Reserialize so the message has only known fields and no duplicate singular fields.
        for name in excluded_fields:
            message.ClearField(name)
        message.DiscardUnknownFields()
        normalized.append(message.SerializeToString())
        errors.append(None)
    is_valid = np.array([error is None for error in errors], dtype=bool)
    columns = [
        _scatter(column, is_valid)
        for column in _decode_columns(normalized, root, classes)
    ]
    return [*columns, pa.array(errors, pa.string())]


def _project_field(field: Field, paths: list[list[str]]) -> Field:
    """Return ``field`` with the subfields selected by ``paths``. An empty path selects them all."""
    subfields = MESSAGES.get(field.kind, [])
    unknown_names = {path[0] for path in paths if path} - {
        child.name for child in subfields
    }
    if unknown_names:
        raise ValueError(f"{field.kind} has no field {sorted(unknown_names)[0]!r}")
    children = []
    for child in subfields:
        child_paths = [path[1:] for path in paths if not path or path[0] == child.name]
        if child_paths:
            children.append(_project_field(child, child_paths))
    return field._replace(children=tuple(children))


def _arrow_type(field: Field) -> pa.DataType:
    if field.kind in _SCALAR_ARROW_TYPES:
        data_type = _SCALAR_ARROW_TYPES[field.kind]
    else:
        data_type = pa.struct(
            [(child.name, _arrow_type(child)) for child in field.children]
        )
    return pa.list_(data_type) if field.repeated else data_type


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows_per_slice = max(
        1, len(batch) * _SLICE_BYTES // max(batch["content"].nbytes, 1)
    )
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def _decode_columns(
    messages: list[bytes], parent: Field, classes: Mapping[str, type]
) -> list[pa.Array]:
    """Decode serialized messages of one type into one column per selected field.

    Iterating over parsed messages in Python takes twenty times as long as parsing them. However,
    concatenated messages parse as a single message with their repeated fields appended, so
    parsing them with the columnar class yields whole columns. A sentinel value, added to every
    field after each message, marks the message boundaries.
    """
    columnar_cls = classes[f"{parent.kind}Columns"]
    sentinel = random.getrandbits(32)
    sentinels = {
        child.name: [
            sentinel if child.kind in _RAW_NUMERIC_TYPES else sentinel.to_bytes(4)
        ]
        for child in parent.children
    }
    merged = columnar_cls.FromString(
        columnar_cls(**sentinels).SerializeToString().join([*messages, b""])
    )
    columns = []
    for child in parent.children:
        raw = getattr(merged, child.name)
        raw = np.asarray(raw, np.int64) if child.kind in _RAW_NUMERIC_TYPES else raw[:]
        delimited = pa.array(
            raw, pa.int64() if child.kind in _RAW_NUMERIC_TYPES else pa.binary()
        )
        is_value = np.asarray(pc.not_equal(delimited, *sentinels[child.name]))
        boundaries = np.flatnonzero(~is_value)
        if len(boundaries) != len(messages):
            # A value collided with the sentinel, so retry with a new one.
            return _decode_columns(messages, parent, classes)
        if child.children:
            child_columns = _decode_columns(
                list(compress(raw, is_value.tobytes())), child, classes
            )
            values = pa.StructArray.from_arrays(
                child_columns, [field.name for field in child.children]
            )
        else:
            values = _cast_scalars(delimited.filter(is_value), child.kind)
        offsets = np.append(0, boundaries - np.arange(len(boundaries))).astype(np.int32)
        if child.repeated:
            columns.append(pa.ListArray.from_arrays(offsets, values))
        else:
            columns.append(_scatter(values, np.diff(offsets) > 0))
    return columns


def _cast_scalars(raw: pa.Array, kind: str) -> pa.Array:
    if kind == "float":
        return raw.cast(pa.uint32()).view(pa.float32())
    try:
        return raw.cast(_SCALAR_ARROW_TYPES[kind])
    except pa.ArrowInvalid:
        # proto2 doesn't enforce valid UTF-8 in strings.
        return pa.array([text.decode(errors="replace") for text in raw.to_pylist()])


def _scatter(values: pa.Array, is_present: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``is_present`` is true, with nulls elsewhere."""
    if len(values) == len(is_present):
        return values
    return values.take(pa.array(np.cumsum(is_present) - 1, mask=~is_present))
