"""A minimal GTFS-Realtime protobuf codec, independent of the library's decoder."""

import struct

_TRIP = {1: ("trip_id", "text"), 3: ("start_date", "text"), 5: ("route_id", "text")}
_EVENT = {1: ("delay", "int"), 2: ("time", "int")}
_TRANSLATED_STRING = {
    1: ("translation", [{1: ("text", "text"), 2: ("language", "text")}])
}
_STOP_UPDATE = {
    1: ("stop_sequence", "int"),
    2: ("arrival", _EVENT),
    3: ("departure", _EVENT),
    4: ("stop_id", "text"),
    5: ("schedule_relationship", "int"),
}
_POSITION = {
    1: ("latitude", "float"),
    2: ("longitude", "float"),
    3: ("bearing", "float"),
    5: ("speed", "float"),
}
_VEHICLE = {
    1: ("trip", _TRIP),
    2: ("position", _POSITION),
    3: ("current_stop_sequence", "int"),
    4: ("current_status", "int"),
    5: ("timestamp", "int"),
    8: ("vehicle", {1: ("id", "text"), 2: ("label", "text")}),
    9: ("occupancy_status", "int"),
}
_ALERT = {
    5: ("informed_entity", [{2: ("route_id", "text"), 4: ("trip", _TRIP)}]),
    6: ("cause", "int"),
    7: ("effect", "int"),
    10: ("header_text", _TRANSLATED_STRING),
    11: ("description_text", _TRANSLATED_STRING),
}
_ENTITY = {
    1: ("id", "text"),
    2: ("is_deleted", "int"),
    3: ("trip_update", {1: ("trip", _TRIP), 2: ("stop_time_update", [_STOP_UPDATE])}),
    4: ("vehicle", _VEHICLE),
    5: ("alert", _ALERT),
}
_HEADER = {
    1: ("gtfs_realtime_version", "text"),
    2: ("incrementality", "int"),
    3: ("timestamp", "int"),
}
_MESSAGE = {1: ("header", _HEADER), 2: ("entity", [_ENTITY])}


def encode(message: dict, schema: dict = _MESSAGE) -> bytes:
    """Serialize a nested dict to protobuf bytes, omitting fields set to None."""
    encoded = b""
    for field_number, (name, field_type) in schema.items():
        if message.get(name) is None:
            continue
        values, field_type = (
            (message[name], field_type[0])
            if type(field_type) is list
            else ([message[name]], field_type)
        )
        for value in values:
            if field_type == "int":
                encoded += _encode_varint(field_number << 3) + _encode_varint(
                    value % 2**64
                )
            elif field_type == "float":
                encoded += _encode_varint(field_number << 3 | 5) + struct.pack(
                    "<f", value
                )
            else:
                body = encode(value, field_type) if type(field_type) is dict else value
                body = body.encode() if type(body) is str else body
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(body))
                    + body
                )
    return encoded


def decode(payload: bytes) -> dict | None:
    """Deserialize a payload to a nested dict of the fields present, or return None if malformed."""
    try:
        return _decode(payload, _MESSAGE)
    except (IndexError, KeyError):
        return None


def get(message: dict | None, path: str, default=None):
    """Return the field at a dot-separated path, or `default` if it is missing or None."""
    for name in path.split("."):
        message = (message or {}).get(name)
    return default if message is None else message


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 128:
        value = value | (data[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _decode(data: bytes, schema: dict) -> dict:
    message, offset = {}, 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = data[offset : offset + size]
            offset = offset + size
        if offset > len(data) or tag < 8:
            raise IndexError
        if tag >> 3 not in schema:
            continue
        name, field_type = schema[tag >> 3]
        if type(field_type) is list:
            message.setdefault(name, []).append(_decode(value, field_type[0]))
        elif type(field_type) is dict:
            message[name] = _decode(value, field_type)
        elif field_type == "int":
            message[name] = value - 2**64 if value >= 2**63 else value
        else:
            message[name] = (
                value.decode()
                if field_type == "text"
                else struct.unpack("<f", value)[0]
            )
    return message
