import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from stopwise.analytics import journeys
from stopwise.analytics.network import network_components
from stopwise.plans import network
from stopwise.plans.defaults import HUB, TRAVEL_DAY
from stopwise.plans.fragments import PLANNED_CALLS, active
from stopwise.plans.timetable import services_between
from stopwise.sources.tables import Tables
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_dataframe, read_table
from tests.plain_feeds import group_by_key


def read_scheduled_trips(data_dir: str) -> list[list[dict]]:
    sql = f"""WITH {PLANNED_CALLS}, {active(f"SELECT DATE '{TRAVEL_DAY}'")}
        SELECT *, trip_id IN (SELECT trip_id FROM trips JOIN active USING (service_id)) AS runs
        FROM planned ORDER BY number"""
    return list(
        group_by_key(
            run_sql(sql, data_dir).to_pylist(), lambda call: call["trip_id"]
        ).values()
    )


def group_rides_by_origin(trips: list[list[dict]]) -> dict[str, list[tuple]]:
    rides = [
        (
            boarding["stop_id"],
            boarding["departure"],
            alighting["stop_id"],
            alighting["arrival"],
        )
        for trip in trips
        for boarding, alighting in combinations(trip, 2)
        if boarding["runs"]
        and None not in (boarding["departure"], alighting["arrival"])
    ]
    return group_by_key(
        [ride for ride in rides if ride[1] <= ride[3]], lambda ride: ride[0]
    )


def earliest(
    rides_by_origin: dict, origin: str, start: int, end: int = 10**9
) -> dict[str, int]:
    arrivals, frontier = {origin: start}, [origin]
    while frontier:
        for stop, departure, target, arrival in rides_by_origin.get(frontier.pop(), []):
            if arrivals[stop] <= departure and arrival < arrivals.get(target, end + 1):
                arrivals[target] = arrival
                frontier.append(target)
    return arrivals


def compute_accessibility(data_dir: str) -> list[tuple]:
    trips = read_scheduled_trips(data_dir)
    rides_by_origin = group_rides_by_origin(trips)
    scores = []
    for origin in {call["stop_id"] for trip in trips for call in trip}:
        arrivals = earliest(rides_by_origin, origin, 62_100, 64_800)
        durations = [
            arrival - 62_100 for stop, arrival in arrivals.items() if stop != origin
        ]
        scores.append(
            (
                origin,
                len(durations),
                sum(durations) / len(durations) if durations else None,
            )
        )
    return scores


def test_connected_components_match_set_union_reference(spark, data_dir):
    rows = read_table(data_dir, "stop_times")
    calls = [row for row in rows if None not in (row["trip_id"], row["stop_id"])]
    components = []
    for trip in group_by_key(calls, lambda call: call["trip_id"]).values():
        stops = {call["stop_id"] for call in trip}
        merged = stops.union(
            *(component for component in components if component & stops)
        )
        components = [
            component for component in components if not component & stops
        ] + [merged]
    expected = [
        (stop, min(component), len(component))
        for component in components
        for stop in component
    ]
    assert_same_rows(network.network_components(spark, data_dir), expected)


def test_long_chain_across_many_partitions_is_one_component(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stops = [f"{number:04}" for number in random.Random(0).sample(range(600), 600)]
    calls = [
        {"trip_id": str(trip), "stop_id": stop}
        for trip, edge in enumerate(pairwise(stops))
        for stop in edge
    ]
    components_df = network_components(make_dataframe(spark, "stop_times", calls))
    assert_same_rows(components_df, [(stop, "0000", 600) for stop in stops])


def test_stop_pagerank_matches_power_iteration(spark, data_dir):
    trips = [
        [call["stop_id"] for call in trip] for trip in read_scheduled_trips(data_dir)
    ]
    edges = [(src, dst) for trip in trips for src, dst in pairwise(trip) if src != dst]
    out_degree = Counter(src for src, _ in edges)
    stops = {stop for trip in trips for stop in trip}
    ranks = dict.fromkeys(stops, 1 / len(stops))
    for _ in range(20):
        contribs = dict.fromkeys(
            stops, sum(ranks[s] for s in stops - set(out_degree)) / len(stops)
        )
        for src, dst in edges:
            contribs[dst] += ranks[src] / out_degree[src]
        ranks = {stop: 0.15 / len(stops) + 0.85 * contribs[stop] for stop in stops}
    assert_same_rows(network.stop_importance(spark, data_dir), ranks.items())


def test_fewest_rides_match_breadth_first_search(spark, data_dir):
    trips = [
        [call["stop_id"] for call in trip] for trip in read_scheduled_trips(data_dir)
    ]
    adjacency = group_by_key(
        {ride for trip in trips for ride in combinations(trip, 2)}, lambda r: r[0]
    )
    ride_counts, queue = {HUB: 0}, [HUB]
    for stop in queue:
        for _, target in adjacency[stop]:
            if target not in ride_counts:
                ride_counts[target] = ride_counts[stop] + 1
                queue.append(target)
    expected = {stop: ride_counts.get(stop) for trip in trips for stop in trip}
    assert_same_rows(network.fewest_rides(spark, data_dir), expected.items())


def test_earliest_arrival_matches_brute_force_search(spark, data_dir):
    expected = earliest(
        group_rides_by_origin(read_scheduled_trips(data_dir)), HUB, 18_000
    )
    assert len(expected) > 5
    assert_same_rows(network.earliest_arrival(spark, data_dir), expected.items())


def test_earliest_arrival_from_unserved_stop_returns_only_origin(spark, awkward_dir):
    arrivals_df = network.earliest_arrival(
        spark, awkward_dir, "nowhere", "2025-03-11", "25:00:01"
    )
    assert_same_rows(arrivals_df, [("nowhere", 90_001)])


def test_accessibility_matches_search_from_every_stop(spark, data_dir):
    assert_same_rows(
        network.stop_accessibility(spark, data_dir), compute_accessibility(data_dir)
    )


@pytest.mark.parametrize("hub_departures", [0, 3])
def test_accessibility_is_unaffected_by_shared_hub_searches(
    spark, awkward_dir, hub_departures
):
    tables = Tables(spark, awkward_dir)
    services_df = services_between(tables, TRAVEL_DAY, TRAVEL_DAY)
    actual_df = journeys.stop_accessibility(
        tables["trips"], tables["stop_times"], services_df, 62_100, 2700, hub_departures
    )
    assert_same_rows(actual_df, compute_accessibility(awkward_dir))


def test_search_prunes_converged_travellers_from_later_iterations(spark, monkeypatch):
    # One traveller needs four rides along a chain of stops, and twenty others can take only one.
    edges = [(f"c{n}", f"c{n + 1}") for n in range(4)] + [
        (f"a{n}", f"b{n}") for n in range(20)
    ]
    calls_df = spark.createDataFrame(
        [
            (edge[0], stop, sequence, 0, 0)
            for edge in edges
            for sequence, stop in enumerate(edge)
        ],
        "trip_id string, stop_id string, number long, arrival long, departure long",
    )
    origins = [(stop, stop, 0) for stop, _ in [edges[0], *edges[4:]]]
    origins_df = spark.createDataFrame(
        origins, "traveller string, stop_id string, time long"
    )
    state_row_counts = []
    original_one_more_ride = journeys._one_more_ride

    def spy_one_more_ride(calls_df, frontier_df, state_df):
        state_row_counts.append(state_df.count())
        return original_one_more_ride(calls_df, frontier_df, state_df)

    monkeypatch.setattr(journeys, "_one_more_ride", spy_one_more_ride)
    expected = [("c0", f"c{n}", 0, n) for n in range(5)]
    expected += [
        (edge[0], stop, 0, n) for edge in edges[4:] for n, stop in enumerate(edge)
    ]
    assert_same_rows(journeys.search(calls_df, origins_df), expected)
    assert state_row_counts == [21, 42, 3, 4, 5]
