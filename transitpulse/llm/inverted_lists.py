"""Build inverted lists of hash values and use them to group candidate nodes into bounded-size blocks.

Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) indexes a node only by its rarer values, so a passage shared by
many documents does not make them candidates. A list can still be huge, so it is never collected. Instead it is
aggregated and joined back to the materialized aggregate, which lets Spark apply its skew join optimization.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.llm.bottom_k import SimilarityConfig
from transitpulse.workspace import Materializer


class BlockSize(NamedTuple):
    """Limits on the average block size. `shingles` bounds memory use and `texts` bounds the number of comparisons."""

    shingles: int = 200_000
    texts: int = 64


def build_inverted_lists(
    hash_sets: DataFrame, min_overlap: Column, keep: Materializer
) -> DataFrame:
    """Build (`value`, `node`, `n_shingles`) entries so that nodes with `min_overlap` common `hashes` share a list.

    An entry's `overlap` is the maximum number of values its node can share with another if this is the rarest of them.
    """
    postings = hash_sets.select(
        "node", "n_shingles", F.explode("hashes").alias("value")
    )
    list_lengths = keep(
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    )
    overlap = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("length"), "value"))
        .cast("long")
    )
    ranked = postings.join(list_lengths, "value").withColumn("overlap", overlap)
    return ranked.filter(F.col("overlap") >= min_overlap).drop("length")


def split_oversized_groups(
    nodes: DataFrame, group_col: str, block_size: BlockSize, keep: Materializer
) -> DataFrame:
    """Add a `part` id per `group_col` value, salting groups that exceed `block_size` into multiple parts."""
    n_parts = F.greatest(
        F.sum("n_shingles") / block_size.shingles, F.count("*") / block_size.texts
    )
    with_counts = nodes.join(
        keep(nodes.groupBy(group_col).agg(F.ceil(n_parts).alias("parts"))), group_col
    )
    return with_counts.withColumn(
        "part", F.xxhash64(group_col, F.pmod(F.xxhash64(group_col, "node"), "parts"))
    ).drop("parts")


def assign_primary_blocks(
    entries: DataFrame, block_size: BlockSize, keep: Materializer
) -> DataFrame:
    """Assign a `block` to each `node` that shares a list, setting `straddles` if any of its lists spans blocks.

    Nodes are grouped by the minimum node id in their lists, so a small cluster of near-duplicates lands in one block.
    """
    leaders = entries.groupBy("value").agg(
        F.min("node").alias("leader"), F.count("*").alias("length")
    )
    with_leaders = entries.join(keep(leaders.filter("length > 1")), "value")
    node_groups = keep(
        with_leaders.groupBy("node", "n_shingles").agg(F.min("leader").alias("home"))
    )
    node_blocks = split_oversized_groups(node_groups, "home", block_size, keep).select(
        "node", F.col("part").alias("block")
    )
    list_flags = (
        entries.join(node_blocks, "node")
        .groupBy("value")
        .agg((F.min("block") != F.max("block")).alias("straddles"))
    )
    cross_block_nodes = (
        entries.join(keep(list_flags.filter("straddles")), "value")
        .select("node", "straddles")
        .distinct()
    )
    return node_blocks.join(cross_block_nodes, "node", "left").fillna(
        False, ["straddles"]
    )


def visits_to_hubs(
    entries: DataFrame, likeness: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Route each entry to the block of its list's hub, the node with the smallest fraction of rarer shingles.

    In a large near-duplicate cluster the hub is the original, so one probe per duplicate resolves nearly all of them.
    """
    overlap_ratio = F.col("overlap") / F.col("n_shingles")
    hub = F.max(
        F.struct(overlap_ratio, "component", "block", "overlap", "n_shingles")
    ).alias("host")
    with_hubs = entries.join(keep(entries.groupBy("value").agg(hub)), "value")
    return _cross_block_probes(
        with_hubs.filter(F.col("component") != F.col("host.component")), likeness
    )


def remaining_visits(
    entries: DataFrame, likeness: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Route each entry to every block where its list has a potential match in a larger component."""
    component_sizes = keep(entries.groupBy("component").agg(F.count("*").alias("size")))
    ranked = keep(
        entries.join(component_sizes, "component").withColumn(
            "rank", F.struct("size", "component")
        )
    )
    bound_aggs = (
        F.max("rank").alias("rank"),
        F.max("overlap").alias("overlap"),
        F.min("n_shingles").alias("n_shingles"),
    )
    is_smaller = F.col("rank") < F.col("host.rank")
    # Prune entries against the best-case bounds of the whole list before comparing them with each of its blocks.
    list_bounds = keep(ranked.groupBy("value").agg(F.struct(*bound_aggs).alias("host")))
    candidates = keep(
        ranked.join(list_bounds, "value")
        .filter(is_smaller & _positional_filter(likeness))
        .drop("host")
    )
    block_bounds = (
        ranked.groupBy("value", "block")
        .agg(F.struct("block", *bound_aggs).alias("host"))
        .drop("block")
    )
    return _cross_block_probes(
        candidates.join(block_bounds, "value").filter(is_smaller), likeness
    )


def _cross_block_probes(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    probes = candidates.filter(
        (F.col("block") != F.col("host.block")) & _positional_filter(likeness)
    )
    return probes.select("node", "component", "n_shingles", "host.block").distinct()


def _positional_filter(likeness: SimilarityConfig) -> Column:
    """Build the positional filter (Xiao et al., 2008). Only valid for lists built from full sets, not sketches."""
    max_overlap = F.least("overlap", "host.overlap")
    return likeness.reached(
        max_overlap, F.col("n_shingles") + F.col("host.n_shingles") - max_overlap
    )
