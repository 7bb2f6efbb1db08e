"""Compare the network queries against brute-force reference implementations."""

import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import at, report, run_sql, table, values
from transitpulse.plans import network
from transitpulse.plans.calls import with_next_call
from transitpulse.queries import delays

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def feed(request):
    data_dir = request.getfixturevalue(request.param)
    return (
        data_dir,
        run_sql(
            data_dir, "SELECT * FROM stop_calls ORDER BY ingest_time, report_id"
        ).to_pylist(),
    )


def get_call_key(row):
    return (
        (row["journey_ref"], row["stop_order"])
        if row["journey_ref"] and row["stop_order"] is not None
        else None
    )


def final_reports(rows, *required_columns):
    latest_by_call = {get_call_key(row): row for row in rows if get_call_key(row)}
    return {
        call: row
        for call, row in latest_by_call.items()
        if all(row[name] for name in required_columns)
    }


def consecutive_call_pairs(by_call):
    pairs = [((journey, order), (journey, order + 1)) for journey, order in by_call]
    return [
        (by_call[call], by_call[next_call])
        for call, next_call in pairs
        if next_call in by_call
    ]


def test_calls_are_paired_once_across_blocks_of_long_journey(spark):
    orders = [
        -(2**31),
        *range(-1_002, 1_500),
        *range(1_501, 3_002),
        2**31 - 2,
        2**31 - 1,
    ]
    calls = spark.createDataFrame(
        [("j", order) for order in orders], "journey_ref string, stop_order int"
    )
    pairs = with_next_call(calls).select(
        "stop_order", F.col("next.stop_order").alias("next_order")
    )
    assert values(pairs) == [
        pair for pair in itertools.pairwise(orders) if pair[1] == pair[0] + 1
    ]


def test_stop_components(spark, feed):
    data_dir, rows = feed
    stops_by_call = defaultdict(set)
    for row in rows:
        if row["stop_ref"] and get_call_key(row):
            stops_by_call[get_call_key(row)].add(row["stop_ref"])
    edges = {
        (src, dst)
        for srcs, dsts in consecutive_call_pairs(stops_by_call)
        for src in srcs
        for dst in dsts
    }
    components = brute_force.components(
        edges, {row["stop_ref"] for row in rows if row["stop_ref"]}
    )
    expected = sorted(
        (stop, min(component), len(component))
        for component in components
        for stop in component
    )
    assert values(delays.stop_network_components(spark, data_dir)) == expected


def test_conflicting_stops_of_call_are_connected_only_through_adjacent_call(spark):
    visits = [
        ("lone", 1, "a"),
        ("lone", 1, "b"),
        ("lone", 3, "c"),
        ("j", 1, "x"),
        ("j", 2, "y"),
        ("j", 2, "z"),
    ]
    rows = [
        report(n, journey=journey, order=order, stop_ref=stop)
        for n, (journey, order, stop) in enumerate(visits)
    ]
    assert values(network.find_stop_components(table(spark, "stop_calls", rows))) == [
        *[(stop, stop, 1) for stop in "abc"],
        *[(stop, "x", 3) for stop in "xyz"],
    ]


def test_hub_travel_times(spark, feed):
    data_dir, rows = feed
    counts = Counter(row["stop_ref"] for row in rows if row["stop_ref"])
    edges = {
        (
            src["stop_ref"],
            dst["stop_ref"],
            (dst["aimed_departure"] - src["aimed_departure"]) // SECOND,
        )
        for src, dst in consecutive_call_pairs(
            final_reports(rows, "stop_ref", "aimed_departure")
        )
    }
    hub = min(counts, key=lambda stop: (-counts[stop], stop), default=None)
    routes = (
        brute_force.shortest_routes([edge for edge in edges if edge[2] >= 1], hub)
        if hub
        else {}
    )
    assert values(delays.hub_travel_times(spark, data_dir)) == sorted(
        (stop, *route) for stop, route in routes.items()
    )


def test_hub_without_valid_edges_reaches_only_itself(spark):
    rows = [report(1, order=1), report(2, order=2, aimed=at(minutes=30, seconds=0.9))]
    assert values(
        network.compute_hub_travel_times(table(spark, "stop_calls", rows))
    ) == [("stop 1", 0, 0)]


def test_delay_incidents(spark, feed):
    data_dir, rows = feed
    calls = final_reports(rows, "stop_ref", "aimed_departure", "expected_departure")
    by_cell = defaultdict(list)
    for call in calls.values():
        hour = call["aimed_departure"].replace(minute=0, second=0, microsecond=0)
        by_cell[hour, call["stop_ref"]].append(
            call["expected_departure"] - call["aimed_departure"]
        )
    cells = {
        cell: len(diffs)
        for cell, diffs in by_cell.items()
        if sum(diffs, timedelta()) > len(diffs) * HOUR / 12
    }
    neighbours = {
        (src["stop_ref"], dst["stop_ref"]) for src, dst in consecutive_call_pairs(calls)
    }
    adjacent_cells = [
        (src, dst)
        for src in cells
        for dst in cells
        if (src[0] + HOUR, src[1]) == dst
        or (src[0] == dst[0] and (src[1], dst[1]) in neighbours)
    ]
    expected = [
        (
            *min(group),
            max(group)[0],
            len(group),
            len({stop for _, stop in group}),
            sum(map(cells.get, group)),
        )
        for group in brute_force.components(adjacent_cells)
        if len(group) > 1
    ]
    assert expected or not rows
    assert values(delays.delay_incident_clusters(spark, data_dir)) == sorted(expected)
