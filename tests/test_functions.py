from datetime import date

import pytest
from pyspark.sql.functions import timestamp_micros

from stopwise.functions import feed, geo, times, timetable
from tests.compare import records
from tests.made_up import MIDNIGHT, at

LAST_SECOND = 253_402_300_799

CASES = {
    "clock": (
        timetable.clock_seconds,
        "string",
        {"25:10:00": 90_600, "0:00:01": 1, "999:59:59": 3_599_999},
        [
            "1000:00:00",
            "9:5:00",
            "9:60:00",
            "9:00:00\n",
            " 9:00:00",
            "-1:00:00",
            "9:00",
            "",
        ],
    ),
    "sequence": (
        timetable.sequence_number,
        "string",
        {"007": 7, "999999999": 999_999_999},
        ["1000000000", "+1", "1.0", "1 ", "٣", ""],
    ),
    "digits": (timetable.whole_number, "string", {"0" * 30 + "5": 5}, ["9" * 30, "-1"]),
    "decimal": (
        timetable.decimal_number,
        "string",
        {"-33.5": -33.5, "007": 7.0},
        ["1e2", "+1", ".5", "5.", "1,5", "NaN", "1d"],
    ),
    "date": (
        timetable.calendar_date,
        "string",
        {"20240229": date(2024, 2, 29), "00010101": date.min},
        ["20250229", "00000101", "2025031", "2025-03-10", "20251301"],
    ),
    "timestamp": (
        times.epoch_to_timestamp,
        "long",
        {0: at(0), LAST_SECOND: at(LAST_SECOND)},
        [LAST_SECOND + 1, -(2**63), 2**63 - 1],
    ),
    "hour": (
        times.epoch_hour,
        "long",
        {MIDNIGHT: 0, MIDNIGHT - 1: 23, -1: 23},
        [2**63 - 1],
    ),
    "day": (
        times.epoch_date,
        "long",
        {-1: date(1969, 12, 31), LAST_SECOND: date.max},
        [2**62],
    ),
    "cause": (
        lambda code: feed.enum_name(code, feed.CAUSE),
        "long",
        {
            12: "MEDICAL_EMERGENCY",
            **dict.fromkeys([None, 0, 13, -(2**31)], "UNKNOWN_CAUSE"),
        },
        [],
    ),
    "occupancy": (feed.occupancy_or_null, "long", {0: "EMPTY", 5: "FULL"}, [-1, 9]),
    "iso": (
        lambda micros: times.format_iso_timestamp(timestamp_micros(micros)),
        "long",
        {
            1_704_067_200_000_000: "2024-01-01T00:00:00+00:00",
            1_704_067_200_000_500: "2024-01-01T00:00:00.000500+00:00",
            1_741_487_400_100_000: "2025-03-09T02:30:00.100000+00:00",
            -1: "1969-12-31T23:59:59.999999+00:00",
        },
        [],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_converts_valid_values_and_returns_null_for_invalid(spark, name):
    func, input_type, valid_cases, invalid_inputs = CASES[name]
    expected = {**dict.fromkeys([None, *invalid_inputs]), **valid_cases}
    df = spark.createDataFrame([(value,) for value in expected], f"value {input_type}")
    converted = records(df.withColumn("result", func("value")))
    assert {row["value"]: row["result"] for row in converted} == expected


def test_valid_positions_must_be_in_range_and_not_at_origin(spark):
    valid = [(90.0, -180.0), (0.0, 1.0)]
    invalid = [(0.0, -0.0), (90.5, 0.0), (1.0, None), (float("nan"), 1.0)]
    positions = spark.createDataFrame(valid + invalid, "lat double, lon double")
    actual = [
        row["ok"]
        for row in records(positions.select(geo.is_valid_position().alias("ok")))
    ]
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_distance_handles_antipodes_and_antimeridian(spark):
    pairs = [
        (10.0, 20.0, -10.0, -160.0),
        (0.0, 179.5, 0.0, -179.5),
        (5.0, 5.0, 5.0, 5.0),
    ]
    distance = geo.metres_between(*"abcd").alias("m")
    actual = spark.createDataFrame(pairs, list("abcd")).select(distance)
    assert [row["m"] for row in records(actual)] == pytest.approx(
        [20_015_086.8, 111_194.93, 0]
    )
