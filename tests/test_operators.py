import math
import random
from bisect import bisect_left, bisect_right
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stopwise.operators import ordered
from stopwise.operators.joins import bloom_prefilter
from stopwise.operators.profiling import profile_epochs, sample_groups
from stopwise.operators.quantiles import quantile, ranked_values
from stopwise.operators.spatial import nearest_within, pairs_within
from stopwise.plans import lookups, predictions, profiles
from tests.compare import assert_same_rows, records
from tests.made_up import at, read_table
from tests.plain_feeds import group_by_key


@pytest.fixture(scope="module")
def series():
    """Return sorted (time, value) pairs per key, covering dense, single-row and empty slices."""
    rng = random.Random(0)
    span = 6 * ordered.SLICE_WIDTH
    sizes = {"hot": 900, "sparse": 7, "single": 1}
    times = {
        key: sorted(rng.sample(range(-span, span), size)) for key, size in sizes.items()
    }
    values = [None, *[1] * 9, 2]
    points = {
        key: [(time, rng.choice(values)) for time in ts] for key, ts in times.items()
    }
    return {**points, "steady": [(time, 1) for time in times["hot"]]}


@pytest.fixture
def rows(spark, series):
    data = [(key, *point) for key, points in series.items() for point in points]
    return spark.createDataFrame(data, "key string, time long, value long")


def by_time() -> ordered.Series:
    return ordered.Series.by_number(["key"], "time")


@pytest.mark.parametrize("back", [1, 3, 100])
def test_with_previous_finds_lagged_row_across_slices(rows, series, back):
    lagged_df = ordered.with_previous(rows, by_time(), back)
    actual = lagged_df.selectExpr("key", "time", "previous.time AS before")
    expected = [
        (key, point[0], previous[0])
        for key, points in series.items()
        for previous, point in zip([(None,)] * back + points, points)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("one_in", [2, 200])
def test_with_nearest_finds_matching_rows_across_slices(rows, series, one_in):
    nearest_df = ordered.with_nearest(
        rows, by_time(), lambda row: row["time"] % one_in == 0
    )
    columns = [
        f"{side}.{name}"
        for side in ("before", "after")
        for name in ("row_no", "row.time")
    ]
    expected = []
    for key, points in series.items():
        numbered = [(row_no, time) for row_no, (time, _) in enumerate(points, 1)]
        matches = [row for row in numbered if row[1] % one_in == 0]
        for row in numbered:
            before = max(
                (other for other in matches if other <= row), default=(None, None)
            )
            after = min(
                (other for other in matches if other >= row), default=(None, None)
            )
            expected.append((key, *row, *before, *after))
    assert_same_rows(
        nearest_df.select("key", "row_no", "time", *columns).collect(), expected
    )


def test_islands_are_numbered_across_slices(rows, series):
    actual = ordered.with_islands(
        rows, by_time(), lambda a, b: a["value"] == b["value"]
    )
    expected = []
    for key, points in series.items():
        starts = (
            b[1] is None or a[1] != b[1]
            for a, b in zip([(None, None), *points], points)
        )
        numbered = zip(points, enumerate(accumulate(map(int, starts)), 1))
        expected += [(key, *point, *numbers) for point, numbers in numbered]
    assert_same_rows(actual, expected)


def test_running_totals_accumulate_across_slices(rows, series):
    actual = ordered.with_running_totals(rows.fillna(0), by_time(), ["value"])
    expected = []
    for key, points in series.items():
        totals = list(accumulate(value or 0 for _, value in points))
        expected += [
            (key, point[0], total, totals[-1]) for point, total in zip(points, totals)
        ]
    assert_same_rows(
        actual.select("key", "time", "value_so_far", "value_total"), expected
    )


@pytest.mark.parametrize("reach", [1, 256, 20_000])
def test_with_recent_only_searches_lookback_window(rows, series, reach):
    match_time = when(col("value") == 1, col("time"))
    actual = ordered.with_recent(rows, ["key"], ["time"], reach, match_time, "recent")
    expected = [
        (
            key,
            time,
            value,
            max(
                (t for t, v in points if v == 1 and 0 < time - t <= reach), default=None
            ),
        )
        for key, points in series.items()
        for time, value in points
    ]
    assert_same_rows(actual, expected)


def test_rows_are_numbered_across_range_partitions(spark, rows, series, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual = ordered.with_row_numbers(rows, ["key"], ["time"], "number")
    expected = [
        (key, *row, n)
        for key, points in series.items()
        for n, row in enumerate(points, 1)
    ]
    assert_same_rows(actual, expected)


def test_quantiles_are_exact_across_slices(rows, series):
    fractions = [0.0, 0.1, 0.5, 0.9, 1.0]
    ranked_df = ranked_values(rows.union(rows.where("time > 0")), ["key"], "time")
    quantiles = [
        quantile("time", fraction).alias(f"q{n}")
        for n, fraction in enumerate(fractions)
    ]
    actual = ranked_df.groupBy("key").agg(*quantiles)
    expected = [
        (
            key,
            *np.quantile(
                [t for t, _ in points for _ in range(1 + (t > 0))], fractions
            ).tolist(),
        )
        for key, points in series.items()
    ]
    assert_same_rows(actual, expected)


def test_profile_epochs_includes_zeros_and_handles_empty_input(spark):
    epochs_df = spark.createDataFrame([(0,), (100,), (200,), (400,)], "t long")
    expected = (4, 1, at(0), at(400), 175.0, 75.0, 150.0, 250.0)
    assert_same_rows(profile_epochs(epochs_df, "t"), [expected])
    assert_same_rows(
        profile_epochs(epochs_df.where("t < 0"), "t"), [(0, 0, *[None] * 6)]
    )


def metres(a: tuple, b: tuple) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(*a[1:]), to_unit_vector(*b[1:])) / 2)
    )


def generate_random_points(seed: int, count: int, std_devs: list[float]) -> list[tuple]:
    rng, points = random.Random(seed), []
    for point_id in range(count):
        lat, lon = rng.choice(
            [(51.5, -0.1), (-17.0, 180.0), (90.0, rng.uniform(-180, 180))]
        )
        dlat, dlon = (
            round(rng.gauss(0, std_dev), 6) for std_dev in [rng.choice(std_devs)] * 2
        )
        points.append((point_id, lat - abs(dlat), (lon + dlon + 180) % 360 - 180))
    return points


def test_nearest_within_is_exact_in_subdivided_cells(spark):
    sites, points = generate_random_points(
        1, 500, [0.00001, 0.0002]
    ), generate_random_points(2, 400, [0.00002, 0.001])
    sites += [(site_id + 1000, *coords) for site_id, *coords in sites[:50]]
    actual = nearest_within(
        spark.createDataFrame(points, "point long, lat double, lon double"),
        ["point"],
        spark.createDataFrame(sites, "site_id long, lat double, lon double"),
        "site_id",
        radius=100,
        crowded_above=20,
    )
    rows_by_point = {row["point"]: row for row in records(actual)}
    sites_by_id = {site[0]: site for site in sites}
    assert len(rows_by_point) == actual.count() == len(points)
    for point in points:
        min_dist, row = (
            min(metres(point, site) for site in sites),
            rows_by_point[point[0]],
        )
        if min_dist > 100:
            assert (row["site_id"], row["metres"]) == (None, None)
        else:
            assert (
                row["metres"] == pytest.approx(min_dist, abs=1e-6)
                and row["site_id"] < 1000
            )
            assert metres(point, sites_by_id[row["site_id"]]) == pytest.approx(
                min_dist, abs=1e-6
            )


def test_salting_dense_cells_returns_each_pair_exactly_once(spark):
    sites = generate_random_points(3, 300, [0.00001, 0.003])
    sites_df = spark.createDataFrame(sites, "id long, lat double, lon double")
    actual = pairs_within(sites_df, "id", radius=250, sites_per_task=7)
    expected = [(a[0], b[0]) for a, b in combinations(sites, 2) if metres(a, b) <= 250]
    assert_same_rows(actual.drop("metres"), expected)


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    valid_updates = [
        row
        for row in read_table(data_dir, "trip_updates")
        if row["arrival_time"] > 0
        and row["schedule_relationship"] not in ("SKIPPED", "NO_DATA")
    ]
    groups = {
        **group_by_key(valid_updates, lambda row: row["route_id"]),
        None: valid_updates,
    }
    estimates = records(predictions.approx_delay_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        delays = sorted(row["arrival_delay"] for row in groups[estimate["route_id"]])
        assert estimate["predictions"] == len(delays)
        for percentile in (50, 90, 99):
            value = estimate[f"p{percentile}"]
            lower_rank = bisect_left(delays, value)
            upper_rank = bisect_right(delays, value)
            assert lower_rank < upper_rank
            assert lower_rank <= (percentile + 1) / 100 * len(delays)
            assert upper_rank >= (percentile - 1) / 100 * len(delays) - 1


def test_sample_runs_returns_complete_runs(spark, larger_sample_dir):
    def get_run_key(row: dict) -> tuple:
        return row["trip_id"], row["start_date"]

    runs = group_by_key(read_table(larger_sample_dir, "trip_updates"), get_run_key)
    sample = records(profiles.sample_runs(spark, larger_sample_dir))
    sampled_keys = set(map(get_run_key, sample))
    assert abs(len(sampled_keys) - 0.1 * len(runs)) <= 1.5 * math.sqrt(len(runs))
    assert_same_rows(sample, [row for key in sampled_keys for row in runs[key]])


def test_groups_are_sampled_independently(spark):
    small, large = (
        sample_groups(spark.range(n).repartition(3), ["id"], 0.1) for n in (500, 5000)
    )
    assert_same_rows(large.where("id < 500"), small)


def test_history_is_filtered_and_sorted_by_fetch_time(spark, awkward_dir):
    updates = [
        row for row in read_table(awkward_dir, "trip_updates") if row["trip_id"] == "T1"
    ]
    _, since, *_, until, _ = sorted({row["fetched_at"] for row in updates})
    history = records(
        lookups.trip_update_history(spark, awkward_dir, "T1", since, str(until))
    )
    assert_same_rows(
        history, [row for row in updates if since <= row["fetched_at"] < until]
    )
    assert history == sorted(
        history, key=lambda row: (row["fetched_at"], row["stop_sequence"])
    )
    assert lookups.vehicle_track(spark, awkward_dir, "unknown").isEmpty()


@pytest.mark.parametrize("table", ["vehicle_positions", "alerts"])
def test_latest_cycle_supports_any_realtime_table(spark, awkward_dir, table):
    cycles = group_by_key(read_table(awkward_dir, table), lambda row: row["fetched_at"])
    assert_same_rows(
        lookups.latest_cycle(spark, awkward_dir, table), cycles[max(cycles)]
    )


@pytest.mark.parametrize("bits, most", [(64, 1000), (1 << 24, 105)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(spark, bits, most):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key IS NULL OR key % 10 = 0")
    filtered_df = bloom_prefilter(df, keys_df, "key", bits)
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() <= most
