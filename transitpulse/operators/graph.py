"""Connected components and shortest paths over an edge list.

Transport networks have a large diameter, so advancing one hop per Spark job would take hundreds of jobs. Both
algorithms therefore advance several hops per iteration. Every iteration ends with a reliable checkpoint.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.tasks.graph import find_component_representatives
from transitpulse.workspace import cached, materialize

EDGES_PER_SLICE = 100_000
HOPS_PER_STEP = 8


def connected_components(
    edges: DataFrame, edges_per_slice: int = EDGES_PER_SLICE
) -> DataFrame:
    """Label each non-isolated `node` of the undirected edges (`src`, `dst`) with its component's `leader`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the lowest-hash node
    reachable within a slice of `edges_per_slice` edges, and edges are remapped to these representatives. The graph
    shrinks by a constant factor per iteration, so the iteration count is logarithmic regardless of the diameter.
    """
    remaining = materialize(_to_undirected(edges))
    mappings = []
    while edge_count := remaining.count():
        slices = _sort_edges(remaining).coalesce(
            math.ceil(edge_count / edges_per_slice)
        )
        leaders = materialize(
            _choose_leaders(slices, edges_per_slice, seed=len(mappings))
        )
        mappings.append(leaders)
        for endpoint in ("src", "dst"):
            remaining = remaining.join(
                leaders.withColumnRenamed("node", endpoint), endpoint
            )
            remaining = remaining.withColumn(endpoint, F.col("leader")).drop("leader")
        remaining = materialize(_to_undirected(remaining))
    labels = mappings.pop() if mappings else remaining.toDF("node", "leader")
    for leaders in reversed(mappings):
        merged = leaders.join(labels.toDF("leader", "later_leader"), "leader", "left")
        labels = merged.select(
            "node", F.coalesce("later_leader", "leader").alias("leader")
        )
    return labels


def shortest_paths(
    edges: DataFrame, origins: DataFrame, hops_per_step: int = HOPS_PER_STEP
) -> DataFrame:
    """Return each `node` reachable from `origins` with its minimum `cost` and the fewest `hops` at that cost.

    `edges` are directed (`src`, `dst`, `cost`) with positive integer costs; `origins` has one column of nodes. Edges
    are partitioned once. Each iteration joins them to the frontier (nodes whose route just improved) until it is empty.
    """
    min_cost_edges = edges.groupBy(F.col("src").alias("node"), "dst").agg(
        F.min("cost").cast("long").alias("toll")
    )
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    initial_state = {
        "cost": F.lit(0).cast("long"),
        "hops": F.lit(0),
        "improved": F.lit(True),
    }
    best = materialize(origins.toDF("node").distinct().withColumns(initial_state))
    with cached(
        materialize(min_cost_edges)
        .repartition(partitions, "node")
        .sortWithinPartitions("node")
    ) as out_edges:
        while not best.filter("improved").isEmpty():
            frontier = best.filter("improved")
            for _ in range(hops_per_step):
                frontier = _relax_edges(frontier, out_edges)
            # False sorts first, so a candidate that ties with the current route is not marked as improved.
            current, candidates = best.withColumn(
                "improved", F.lit(False)
            ), frontier.withColumn("improved", F.lit(True))
            best = materialize(
                _select_best_routes(
                    current.unionByName(candidates), "cost", "hops", "improved"
                )
            )
    return best.drop("improved")


def _relax_edges(routes: DataFrame, out_edges: DataFrame) -> DataFrame:
    current_route = F.struct("node", "cost", "hops")
    extended_route = F.expr(
        "struct(dst AS node, cost + toll AS cost, hops + 1 AS hops)"
    )
    candidates = routes.join(out_edges, "node", "left").select(
        F.inline(F.array(current_route, extended_route))
    )
    return _select_best_routes(candidates.filter(F.isnotnull("node")), "cost", "hops")


def _select_best_routes(routes: DataFrame, *order: str) -> DataFrame:
    return (
        routes.groupBy("node")
        .agg(F.min(F.struct(*order)).alias("route"))
        .select("node", "route.*")
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("src") != F.col("dst"))
    return non_loop_edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _sort_edges(edges: DataFrame) -> DataFrame:
    """Range-partition and sort edges. Similarly named nodes tend to be close, so this yields well-connected slices."""
    return edges.repartitionByRange("src", "dst").sortWithinPartitions("src", "dst")


def _choose_leaders(edges: DataFrame, edges_per_slice: int, seed: int) -> DataFrame:
    hashed = edges.withColumns(
        {
            f"{endpoint}_lot": F.xxhash64(endpoint, F.lit(seed))
            for endpoint in ("src", "dst")
        }
    )
    schema = edges.select(
        F.col("src").alias("node"), F.col("dst").alias("leader")
    ).schema
    candidates = hashed.mapInArrow(
        lambda batches: find_component_representatives(batches, edges_per_slice), schema
    )
    hash_order = F.struct(F.xxhash64("leader", F.lit(seed)), "leader")
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_order).alias("leader")
    )
