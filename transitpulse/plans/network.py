"""Graph analysis of the stop network derived from reported journeys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import HOUR_S, period_number, seconds_between
from transitpulse.functions.text import ColumnOrName, non_empty
from transitpulse.operators.graph import connected_components, shortest_paths
from transitpulse.operators.lookup import join_lookup
from transitpulse.plans.calls import (
    CALL_KEY,
    DEPARTURE_TIMES,
    delay_s,
    get_final_reports,
    has_delay,
    is_call,
    with_next_call,
)
from transitpulse.plans.delays import LATE_THRESHOLD_S
from transitpulse.workspace import materialize


def find_stop_components(reports: DataFrame) -> DataFrame:
    """Return each stop with its connected component, labelled by its minimum `stop_ref`, and the component size."""
    stop_reports = reports.filter(non_empty("stop_ref"))
    labels = connected_components(_build_stop_edges(stop_reports)).toDF(
        "stop_ref", "leader"
    )
    stops = stop_reports.select("stop_ref").distinct().join(labels, "stop_ref", "left")
    members = materialize(stops.withColumn("leader", F.coalesce("leader", "stop_ref")))
    components = members.groupBy("leader").agg(
        F.min("stop_ref").alias("component"), F.count("*").alias("component_stops")
    )
    return join_lookup(members, components, ["leader"]).drop("leader")


def compute_hub_travel_times(reports: DataFrame) -> DataFrame:
    """Compute the shortest scheduled travel time from the most frequently reported stop to every reachable stop."""
    counts = reports.filter(non_empty("stop_ref")).groupBy("stop_ref").count()
    hub = counts.orderBy(F.desc("count"), "stop_ref").limit(1).select("stop_ref")
    calls = get_final_reports(reports, "stop_ref", "aimed_departure").filter(
        non_empty("stop_ref")
    )
    edges = with_next_call(calls).select(
        F.col("stop_ref").alias("src"),
        F.col("next.stop_ref").alias("dst"),
        F.floor(seconds_between("aimed_departure", "next.aimed_departure")).alias(
            "cost"
        ),
    )
    return shortest_paths(edges.filter(F.col("cost") >= 1), hub).toDF(
        "stop_ref", "travel_s", "hops"
    )


def find_delay_incidents(
    reports: DataFrame, threshold_s: float = LATE_THRESHOLD_S
) -> DataFrame:
    """Cluster (stop, hour) cells whose mean delay exceeds `threshold_s` into incidents of two or more cells.

    Cells are connected if they cover the same stop in consecutive hours or adjacent stops in the same hour.
    """
    calls = get_final_reports(reports, "stop_ref", *DEPARTURE_TIMES).filter(
        non_empty("stop_ref") & has_delay()
    )
    hour = period_number("aimed_departure", HOUR_S).alias("hour")
    calls = materialize(
        calls.select(*CALL_KEY, "stop_ref", hour, delay_s().alias("delay"))
    )
    cells = materialize(
        calls.groupBy("stop_ref", "hour")
        .agg(F.count("*").alias("calls"), F.avg("delay").alias("mean"))
        .filter(F.col("mean") > threshold_s)
        .withColumn("node", _cell_id("stop_ref", "hour"))
    )
    return (
        cells.join(
            connected_components(_build_cell_edges(cells, _build_adjacency(calls))),
            "node",
        )
        .groupBy("leader")
        .agg(
            F.timestamp_seconds(F.min("hour") * HOUR_S).alias("first_hour"),
            F.min_by("stop_ref", F.struct("hour", "stop_ref")).alias("first_stop"),
            F.timestamp_seconds(F.max("hour") * HOUR_S).alias("last_hour"),
            F.count("*").alias("cells"),
            F.count_distinct("stop_ref").alias("stops"),
            F.sum("calls").alias("calls"),
        )
        .drop("leader")
    )


def _build_stop_edges(reports: DataFrame) -> DataFrame:
    """Build edges that connect all stops reported for a call to all stops reported for the next call.

    Polls may report conflicting stops for a call. To avoid a Cartesian product, each call gets one anchor stop.
    Anchors of consecutive calls are linked, and the other stops of those calls are linked to their call's anchor.
    """
    visits = reports.filter(is_call()).select(*CALL_KEY, "stop_ref")
    calls = visits.groupBy(*CALL_KEY).agg(
        F.min("stop_ref").alias("anchor"), F.max("stop_ref").alias("rival")
    )
    endpoints = F.array(F.struct(*calls.columns), "next")
    anchor_edges = materialize(
        with_next_call(calls)
        .select(
            F.col("anchor").alias("src"),
            F.col("next.anchor").alias("dst"),
            F.filter(endpoints, lambda call: call["anchor"] != call["rival"]).alias(
                "disputed"
            ),
        )
        .distinct()
    )
    conflicting_calls = anchor_edges.select(F.inline("disputed")).distinct()
    conflict_edges = join_lookup(visits, conflicting_calls, CALL_KEY, "inner").select(
        "anchor", "stop_ref"
    )
    return anchor_edges.select("src", "dst").union(conflict_edges)


def _build_adjacency(calls: DataFrame) -> DataFrame:
    """Return each pair of adjacent stops once, directed from the lower-degree stop to the higher-degree stop.

    This avoids join fan-out at hubs, whose cells are matched from their neighbours' side instead.
    """
    src = F.col("stop_ref")
    dst = F.col("next.stop_ref")
    both_directions = F.stack(F.lit(2), src, dst, dst, src).alias(
        "stop_ref", "neighbour"
    )
    edges = materialize(with_next_call(calls).select(both_directions).distinct())
    ranks = edges.groupBy("stop_ref").agg(
        F.struct(F.count("*").alias("neighbours"), "stop_ref").alias("rank")
    )
    ranked = join_lookup(
        join_lookup(edges, ranks, ["stop_ref"]),
        ranks.toDF("neighbour", "other_rank"),
        ["neighbour"],
    )
    return ranked.filter(F.col("rank") < F.col("other_rank")).select(
        "stop_ref", "neighbour"
    )


def _build_cell_edges(cells: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Generate candidate edges to each cell's next hour and adjacent stops, keeping those whose target cell exists."""
    temporal_edges = cells.select(
        "node", _cell_id("stop_ref", F.col("hour") + 1).alias("dst")
    )
    spatial_edges = cells.join(adjacency, "stop_ref").select(
        "node", _cell_id("neighbour", "hour").alias("dst")
    )
    candidates = temporal_edges.unionByName(spatial_edges).withColumnRenamed(
        "node", "src"
    )
    return candidates.join(cells.select(F.col("node").alias("dst")), "dst", "left_semi")


def _cell_id(stop: ColumnOrName, hour: ColumnOrName) -> Column:
    return F.format_string("%d %s", hour, stop)
