"""Check that the skew-resistant operators match their naive equivalents."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import collect_dicts, values
from transitpulse.operators import hot_keys
from transitpulse.operators.graph import connected_components, shortest_paths
from transitpulse.operators.hot_keys import HotKeys
from transitpulse.operators.lookup import join_lookup
from transitpulse.operators.percentiles import summarize, summarize_columns
from transitpulse.operators.ranking import (
    latest_per_key,
    latest_with_totals,
    most_frequent,
)
from transitpulse.operators.sequences import collapse_runs, with_previous
from transitpulse.operators.shards import SHARD_COLUMN, KeyShards
from transitpulse.session import session_settings


def test_percentiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "whole": [float(rng.randint(-5, 40)) for _ in range(300)],
        "fractions": [rng.uniform(-3, 3) for _ in range(300)],
        "halves": [rng.randint(-8, 8) / 4 for _ in range(101)],
        "one band": [rng.random() for _ in range(50)],
        "one value": [2.5],
        "two values": [-86_400.0, 0.25],
        None: [0.5, 0.75, 1.0, None],
    }
    pairs = [(key, value) for key, group in groups.items() for value in group]
    df = spark.createDataFrame(pairs, "k string, v double")
    quantiles = {"least": 0.0, "median": 0.5, "p95": 0.95, "most": 1.0}
    actual = {
        row["k"]: row
        for row in collect_dicts(
            summarize(df, ["k"], "v", quantiles, {"positive": F.col("v") > 0})
        )
    }
    for key, group in groups.items():
        numbers = np.array([value for value in group if value is not None])
        expected = {
            name: np.quantile(numbers, quantile) for name, quantile in quantiles.items()
        }
        expected |= {
            "k": key,
            "mean": numbers.mean(),
            "value_count": len(numbers),
            "positive": (numbers > 0).sum(),
        }
        assert actual[key] == pytest.approx(expected)


def test_percentiles_match_with_and_without_sharding(spark):
    rng = random.Random(5)
    keys = [
        *["large"] * 3_000,
        *[None] * 20,
        *(str(rng.randrange(100)) for _ in range(2_000)),
    ]
    pairs = [
        (key, rng.choice([None, rng.randint(-30, 30) / 4, rng.randint(-9, 9) * 1.0]))
        for key in keys
    ]
    df = spark.createDataFrame(
        [*pairs, ("no values", None), ("one value", 2.5)], "k string, v double"
    )
    sharded = KeyShards(df, ["k"]).spread(df, ["v"])
    assert values(
        sharded.filter(F.isnotnull(SHARD_COLUMN)).select("k").distinct(), "k"
    ) == ["large"]
    args = (
        ["k"],
        "v",
        {"least": 0.0, "median": 0.5, "p95": 0.95},
        {"rows": F.lit(1), "positive": F.col("v") > 0},
    )
    assert values(summarize(sharded, *args, shard=SHARD_COLUMN)) == values(
        summarize(df, *args)
    )


def test_all_null_group_keeps_its_totals(spark):
    df = spark.createDataFrame([("a", None), ("a", None)], "k string, v double")
    assert collect_dicts(
        summarize(df, ["k"], "v", {"median": 0.5}, {"rows": F.lit(1)})
    ) == [{"k": "a", "rows": 2, "value_count": 0, "mean": None, "median": None}]


def test_per_column_percentiles_do_not_double_count_totals(spark):
    df = spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 20), ("a", 6, None), ("b", 4, None)],
        "k string, x int, y int",
    )
    summary = summarize_columns(
        df, ["k"], {"x": 0.5, "y": 0.9}, {"rows": F.lit(1), "large": F.col("x") > 1}
    )
    assert values(summary) == [
        ("a", 3, 2, {"percentile": 2, "mean": 3}, {"percentile": 19, "mean": 15}),
        ("b", 1, 1, {"percentile": 4, "mean": 4}, {"percentile": None, "mean": None}),
    ]


@pytest.fixture(scope="module")
def sequences(spark):
    rng = random.Random(5)
    by_key = {
        key: [
            (position, rng.choice(choices))
            for position in sorted(rng.sample(range(-50, 300), length))
        ]
        for key, length, choices in [
            ("mixed", 150, ["a", "a", "a", "b", None, None]),
            ("constant", 60, ["a"]),
            ("sparse", 80, [None] * 30 + ["a"]),
            ("single", 1, [None]),
        ]
    }
    rows = [(key, *row) for key, sequence in by_key.items() for row in sequence]
    return by_key, spark.createDataFrame(
        rng.sample(rows, len(rows)), "k string, p int, v string"
    )


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_previous_value_is_carried_across_blocks(sequences, block_size):
    by_key, df = sequences
    expected = []
    for key, sequence in by_key.items():
        previous = None
        for position, value in sequence:
            expected.append((key, position, previous))
            previous = value or previous
    actual = with_previous(
        df, ["k"], F.col("p"), F.floor(F.col("p") / block_size), F.col("v"), "previous"
    )
    assert values(actual, "k", "p", "previous") == sorted(expected)


@pytest.mark.parametrize("block_size", [1, 7, 1_000, None])
def test_runs_are_merged_across_blocks(sequences, block_size):
    by_key, df = sequences
    expected = []
    for key, sequence in by_key.items():
        runs = [
            (value, [row[0] for row in run])
            for value, run in itertools.groupby(sequence, lambda row: row[1])
        ]
        next_starts = [positions[0] for _, positions in runs[1:]] + [None]
        for run_no, ((value, positions), next_start) in enumerate(
            zip(runs, next_starts), start=1
        ):
            expected.append(
                (
                    key,
                    run_no,
                    value,
                    len(positions),
                    positions[0],
                    positions[-1],
                    next_start,
                )
            )
    block = F.floor(F.col("p") / block_size) if block_size else None
    actual = collapse_runs(df, ["k"], F.col("p"), block, F.col("v"))
    assert values(
        actual, "k", "run_no", "value", "length", "first", "last", "following"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("max_bytes", "strategy"), [(10_000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, max_bytes, strategy):
    keyed_rows = [(n, "hot" if n < 90 else f"k{n}") for n in range(100)]
    df = spark.createDataFrame([*keyed_rows, (100, None)], "n int, k string")
    lookup = spark.createDataFrame(
        [("hot", 1), ("k95", 2), ("unused", 3)], "k string, found int"
    )
    joined = join_lookup(df, lookup, ["k"], max_broadcast_bytes=max_bytes)
    assert strategy in joined._jdf.queryExecution().executedPlan().toString()
    assert values(joined, "n", "found") == [
        (n, 1 if n < 90 else 2 if n == 95 else None) for n in range(101)
    ]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame split equally between one hot key, null keys and unique keys."""
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(30 * hot_keys.MAX_KEY_ROWS).withColumn("k", key)


def test_join_distributes_hot_and_null_keys_across_partitions(spark, lopsided):
    lookup = spark.range(-1, 1_000).toDF("k").withColumn("found", F.lit(True))
    joined = (
        HotKeys(lopsided, ["k"])
        .join(lopsided, lookup, "left")
        .withColumn("task", F.spark_partition_id())
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        sizes, match_counts = zip(
            *values(
                joined.groupBy("task").agg(F.count("*"), F.count("found")).drop("task")
            )
        )
    assert (sum(sizes), sum(match_counts)) == (
        lopsided.count(),
        lopsided.filter("k < 1000").count(),
    )
    assert max(sizes) < sum(sizes) / 6


def test_only_hot_and_null_keys_are_sharded(lopsided):
    sharded = KeyShards(lopsided, ["k"]).spread(lopsided, ["id"])
    partition_stats = sharded.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*"), F.count(SHARD_COLUMN)
    )
    sizes, sharded_counts = zip(*values(partition_stats.drop("task")))
    assert (sum(sizes), sum(sharded_counts)) == (
        lopsided.count(),
        lopsided.count() * 2 / 3,
    )
    assert max(sizes) < sum(sizes) / 6


def test_gather_repartitions_only_without_hot_keys(lopsided):
    assert HotKeys(lopsided, ["k"]).gather(lopsided) is lopsided
    uniform = lopsided.filter("k > 0")
    assert (
        HotKeys(uniform, ["k"]).gather(uniform).sameSemantics(uniform.repartition("k"))
    )


def test_latest_row_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("k", 1, "old"), ("k", 2, None), ("k", 2, None)], "k string, t int, v string"
    )
    assert values(latest_per_key(df, ["k"], ["t"])) == [("k", 2, None)]
    assert values(latest_with_totals(df, ["k"], ["t"], rows_seen=F.count("*"))) == [
        ("k", 2, None, 3)
    ]


def test_most_frequent_ignores_nulls_and_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame(
        [("k", value) for value in ["🚋", "Ｎ", None, None]], "k string, v string"
    )
    assert values(most_frequent(df, ["k"], "v")) == [("k", "Ｎ")]


@pytest.mark.parametrize("slice_edges", [1, 25, 10_000])
def test_connected_components_are_independent_of_slice_size(spark, slice_edges):
    rng = random.Random(7)
    chain = [f"c{n}" for n in rng.sample(range(200), 200)]
    star = [("hub", f"leaf{n}") for n in range(100)]
    random_edges = [
        (f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(70)
    ]
    edges = [*itertools.pairwise(chain), *star, *star, *random_edges, ("loop", "loop")]
    members = defaultdict(set)
    graph = spark.createDataFrame(edges, "src string, dst string")
    for node, component_id in values(connected_components(graph, slice_edges)):
        members[component_id].add(node)
    expected = [
        component for component in brute_force.components(edges) if len(component) > 1
    ]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize(("hops_per_step", "chain_length"), [(1, 0), (8, 60)])
def test_shortest_paths_match_brute_force_regardless_of_chain_length(
    spark, hops_per_step, chain_length
):
    rng = random.Random(11)
    edges = [
        (f"n{rng.randrange(40)}", f"n{rng.randrange(45)}", rng.randint(1, 3))
        for _ in range(110)
    ]
    origin = edges[0][0]
    chain = [origin, *(rng.randbytes(8).hex() for _ in range(chain_length))]
    edges += [(*edge, 2) for edge in itertools.pairwise(chain)]
    graph = spark.createDataFrame(edges, "src string, dst string, cost int")
    actual = shortest_paths(graph, spark.createDataFrame([(origin,)]), hops_per_step)
    assert {
        node: (cost, hops) for node, cost, hops in values(actual)
    } == brute_force.shortest_routes(edges, origin)
