"""Convert decoded GTFS-Realtime fields (null when unset) to their stored values."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    get,
    lit,
    nanvl,
    nullif,
    when,
)

from stopwise.functions import ColumnOrName, as_column


class FeedEnum(NamedTuple):
    """Enum names numbered consecutively from ``first``, with a default for unmatched values."""

    first: int
    default: str | None
    names: tuple[str, ...]


# Enums from the GTFS-Realtime specification, in numeric order.
SCHEDULE_RELATIONSHIP = FeedEnum(
    0, "SCHEDULED", ("SCHEDULED", "SKIPPED", "NO_DATA", "UNSCHEDULED")
)
STOP_STATUS = FeedEnum(
    0, "IN_TRANSIT_TO", ("INCOMING_AT", "STOPPED_AT", "IN_TRANSIT_TO")
)
OCCUPANCY = FeedEnum(
    0,
    None,
    (
        "EMPTY",
        "MANY_SEATS_AVAILABLE",
        "FEW_SEATS_AVAILABLE",
        "STANDING_ROOM_ONLY",
        "CRUSHED_STANDING_ROOM_ONLY",
        "FULL",
        "NOT_ACCEPTING_PASSENGERS",
        "NO_DATA_AVAILABLE",
        "NOT_BOARDABLE",
    ),
)
CAUSE = FeedEnum(
    1,
    "UNKNOWN_CAUSE",
    (
        "UNKNOWN_CAUSE",
        "OTHER_CAUSE",
        "TECHNICAL_PROBLEM",
        "STRIKE",
        "DEMONSTRATION",
        "ACCIDENT",
        "HOLIDAY",
        "WEATHER",
        "MAINTENANCE",
        "CONSTRUCTION",
        "POLICE_ACTIVITY",
        "MEDICAL_EMERGENCY",
    ),
)
EFFECT = FeedEnum(
    1,
    "UNKNOWN_EFFECT",
    (
        "NO_SERVICE",
        "REDUCED_SERVICE",
        "SIGNIFICANT_DELAYS",
        "DETOUR",
        "ADDITIONAL_SERVICE",
        "MODIFIED_SERVICE",
        "OTHER_EFFECT",
        "UNKNOWN_EFFECT",
        "STOP_MOVED",
        "NO_EFFECT",
        "ACCESSIBILITY_ISSUE",
    ),
)


def field_or_default(field: ColumnOrName, default: str | int | float) -> Column:
    """Return the field, or ``default`` if it or a parent message is unset."""
    return coalesce(field, lit(default))


def float_field_as_double(field: ColumnOrName) -> Column:
    """Cast a 32-bit float losslessly to a double, mapping unset to 0 and NaN to null."""
    double_value = field_or_default(as_column(field).cast("double"), 0.0)
    return nanvl(double_value, lit(None))


def enum_name(number: ColumnOrName, enum: FeedEnum) -> Column:
    """Map an enum number to its name, or to the enum's default if it is null or unknown."""
    names = array(*map(lit, enum.names))
    index = (as_column(number).cast("long") - enum.first).try_cast("int")
    return coalesce(get(names, index), lit(enum.default))


def occupancy_or_null(number: ColumnOrName) -> Column:
    """Return the occupancy name or null. There is no default, as an explicit 0 means ``EMPTY``."""
    return enum_name(number, OCCUPANCY)


def vehicle_id_or_entity_id(
    vehicle_id: ColumnOrName, entity_id: ColumnOrName
) -> Column:
    """Return the vehicle id, or the entity id if it is null or empty. Whitespace is a valid id."""
    return coalesce(nullif(vehicle_id, lit("")), entity_id, lit(""))


def first_translation(translated_string: ColumnOrName) -> Column:
    """Return the first translation in any language: null if none, ``''`` if it has no text."""
    first = get(as_column(translated_string)["translation"], 0)
    return when(first.isNotNull(), field_or_default(first["text"], ""))


def affected_routes(selectors: ColumnOrName) -> Column:
    """Return the selectors' non-empty route ids, including duplicates, or ``[null]`` if none."""
    routes = F.filter(as_column(selectors)["route_id"], lambda route: route != "")
    return when(array_size(routes) > 0, routes).otherwise(array(lit(None)))
