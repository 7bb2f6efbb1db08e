"""Cluster near-duplicate documents with bottom-k MinHash sketches, verifying matches on the full shingle sets.

1. Exact duplicates are collapsed into one node, with one sketch, per distinct text.
2. Inverted lists over the sketch hashes identify candidate nodes and assign each to a primary block of bounded size.
   Within a block, sketch overlap generates candidate pairs, which are filtered on the union sketch and then verified
   on the full sets.
3. A large cluster spans many blocks. Its nodes probe other blocks and are matched there in the same way: first only
   the block of the cluster's hub, then every block where their rarest shingles still allow a match. This misses no
   links and avoids comparing an outlier with every other node in the cluster.

Document pairs are never materialized as rows: tasks emit only the edges that merge two components.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitpulse.llm.blocks import list_array, map_blocks, map_partitions, iter_rows
from transitpulse.llm.bottom_k import BlockIndex, SimilarityConfig, ComponentMember
from transitpulse.llm.corpus import select_id_and_text, join_by_text, text_key
from transitpulse.llm.inverted_lists import (
    BlockSize,
    split_oversized_groups,
    assign_primary_blocks,
    build_inverted_lists,
    remaining_visits,
    visits_to_hubs,
)
from transitpulse.operators.graph import connected_components
from transitpulse.workspace import Materializer, scratch_tables, materialize_as_table

_OUTPUT_ROWS = 10_000


def group_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and a `kept` flag for each row.

    A null or blank text has no shingles and forms its own group. Rows are grouped by their own text, so duplicate
    rows get identical results. `component_id` is null only if all ids in the group are null. Other columns are ignored.
    """
    rows = select_id_and_text(documents).select("doc_id", text_key())
    joined = rows.join(
        _groups_by_text(documents, likeness, block_size), "text_key", "left"
    )
    component_id = F.when(F.col("n_shingles").isNull(), F.col("doc_id")).otherwise(
        F.col("survivor.doc_id")
    )
    return joined.select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group, with all its columns, exactly once even if duplicated."""
    groups = _groups_by_text(documents, likeness, block_size)
    survivors = groups.filter("text_key = survivor.text_key").select(
        "survivor", F.lit(True).alias("stays")
    )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key()).alias(
        "survivor"
    )
    rows = documents.select(F.struct("*").alias("row"), join_key).dropDuplicates(
        ["survivor"]
    )
    is_blank = ~F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return (
        rows.join(survivors, "survivor", "left")
        .filter(F.col("stays") | is_blank)
        .select("row.*")
    )


def _groups_by_text(
    documents: DataFrame, likeness: SimilarityConfig, block_size: BlockSize
) -> DataFrame:
    """Return `text_key`, `n_shingles` and the group's `survivor` (id and text key) for each distinct non-blank text."""
    texts = select_id_and_text(documents).select("*", text_key())
    with scratch_tables(documents.sparkSession) as materialize:
        nodes = materialize(_build_sketch_nodes(texts, likeness))
        entries = materialize(
            build_inverted_lists(
                nodes,
                F.least(_min_shingle_overlap(likeness), F.lit(likeness.least_shared)),
                materialize,
            )
        )
        members = materialize(
            _with_texts(
                assign_primary_blocks(entries, block_size, materialize),
                nodes,
                texts,
                materialize,
            )
        )
        labels = materialize(_link_within_blocks(members, likeness))
        cross_block_texts = members.filter("straddles").select("node", "text")
        if not cross_block_texts.isEmpty():
            labels = _link_across_blocks(
                cross_block_texts, labels, likeness, block_size, materialize
            )
        return materialize_as_table(
            _with_survivors(nodes, labels, materialize), "near-duplicates"
        )


def _hash_shingles(
    texts: DataFrame, likeness: SimilarityConfig, max_hashes: int | None = None
) -> DataFrame:
    """Replace `text` with `n_shingles` and `hashes`: the smallest `max_hashes` shingle hashes, or all if None."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = likeness.hashed_sets(batch["text"])
        min_hashes = list_array([hashes[:max_hashes] for hashes in shingle_sets])
        return dict(
            zip(batch.schema.names, batch.columns),
            n_shingles=list(map(len, shingle_sets)),
            hashes=min_hashes,
        )

    added_fields = StructType.fromDDL("n_shingles long, hashes array<long>")
    return map_blocks(
        texts, hash_batch, StructType([*texts.drop("text").schema, *added_fields])
    )


def _build_sketch_nodes(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    sketches = _hash_shingles(texts, likeness, likeness.sketch_size).filter(
        "n_shingles > 0"
    )
    sketch_aggs = (F.first(name).alias(name) for name in ("n_shingles", "hashes"))
    nodes = sketches.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), *sketch_aggs
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _min_shingle_overlap(likeness: SimilarityConfig) -> Column:
    """Return the minimum number of shingles a document must share with any near duplicate."""
    ratio = likeness.threshold
    return F.expr(
        f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _with_texts(
    primary_blocks: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    candidates = materialize(
        primary_blocks.join(
            nodes.select("node", "text_key", F.col("doc_id").alias("first_id")), "node"
        )
    )
    matched = join_by_text(texts, candidates, "inner").filter(
        F.col("doc_id").eqNullSafe(F.col("first_id"))
    )
    return matched.select("node", "block", "straddles", "text").dropDuplicates(["node"])


def _link_within_blocks(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each `node` with its `block` and block-local `component`, labelled with one of the component's nodes."""

    def link_members(
        block: int,
        index: BlockIndex,
        block_members: list[ComponentMember],
        _: Iterator[ComponentMember],
    ) -> Iterator[tuple]:
        for i, member in enumerate(block_members):
            index.link(member, among=i)
        for member, component in zip(block_members, index.components.tolist()):
            yield member.component, block, component

    rows = members.select(
        "block",
        F.lit(False).alias("visiting"),
        F.col("node").alias("component"),
        "text",
    )
    return _in_blocks(
        rows, likeness, link_members, "node long, block long, component long"
    )


def _link_across_blocks(
    texts: DataFrame,
    labels: DataFrame,
    likeness: SimilarityConfig,
    block_size: BlockSize,
    materialize: Materializer,
) -> DataFrame:
    """Probe other blocks with the nodes in `texts` and return `labels` with the matching components merged."""
    entries = build_inverted_lists(
        _hash_shingles(texts, likeness), _min_shingle_overlap(likeness), materialize
    ).join(labels, "node")
    for plan_probes in (visits_to_hubs, remaining_visits):
        entries = materialize(entries)
        probes = materialize(plan_probes(entries, likeness, materialize))
        if not probes.isEmpty():
            edges = materialize(
                _link_probes(
                    texts,
                    entries,
                    split_oversized_groups(probes, "block", block_size, materialize),
                    likeness,
                )
            )
            merges = connected_components(edges).toDF("component", "leader")
            entries = _merge_components(entries, merges)
            labels = _merge_components(labels, merges)
    return materialize(labels)


def _link_probes(
    texts: DataFrame, entries: DataFrame, probes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Match probes against their target blocks, replicating each block per `part` of its probes to avoid skew."""

    def probe_block(
        _: int,
        index: BlockIndex,
        block_members: list[ComponentMember],
        block_probes: Iterator[ComponentMember],
    ) -> Iterator[tuple]:
        for probe in block_probes:
            yield from index.link(probe)

    members = entries.select("node", "component", "block").distinct()
    build_side = members.join(
        probes.select("block", "part").distinct(), "block"
    ).withColumn("visiting", F.lit(False))
    combined = build_side.unionByName(
        probes.drop("n_shingles").withColumn("visiting", F.lit(True))
    )
    rows = combined.join(texts, "node").select(
        F.col("part").alias("block"), "visiting", "component", "text"
    )
    return _in_blocks(rows, likeness, probe_block, "src long, dst long")


def _in_blocks(
    rows: DataFrame,
    likeness: SimilarityConfig,
    link: Callable[..., Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Call `link` once per block. Only the block's members are held in memory; its probes are streamed."""

    def iter_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bool, ComponentMember]]:
        for batch in batches:
            shingle_sets = likeness.hashed_sets(batch["text"])
            for (block, is_probe, component, text), hashes in zip(
                iter_rows(batch, *batch.schema.names), shingle_sets
            ):
                sketch = hashes[: likeness.sketch_size].tolist()
                yield block, is_probe, ComponentMember(
                    component, len(hashes), sketch, text, likeness.shingle_words
                )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block, block_rows in groupby(iter_members(batches), itemgetter(0)):
            sides = (
                map(itemgetter(2), side)
                for _, side in groupby(block_rows, itemgetter(1))
            )
            block_members = list(next(sides))
            yield from link(
                block,
                BlockIndex(block_members, likeness),
                block_members,
                next(sides, iter(())),
            )

    partitioned = rows.repartition("block").sortWithinPartitions(
        "block", "visiting", "component"
    )
    return map_partitions(
        partitioned,
        lambda batches: batched(link_partition(batches), _OUTPUT_ROWS),
        schema,
    )


def _merge_components(rows: DataFrame, merges: DataFrame) -> DataFrame:
    relabelled = rows.join(merges, "component", "left").withColumn(
        "component", F.coalesce("leader", "component")
    )
    return relabelled.drop("leader")


def _with_survivors(
    nodes: DataFrame, labels: DataFrame, materialize: Materializer
) -> DataFrame:
    doc_key = F.struct("doc_id", "text_key")
    labelled = nodes.drop("hashes").join(labels.drop("block"), "node", "left")
    min_doc_key = F.min_by(doc_key, F.struct(F.isnull("doc_id"), doc_key)).alias(
        "survivor"
    )
    survivors = materialize(
        labelled.filter("component IS NOT NULL").groupBy("component").agg(min_doc_key)
    )
    grouped = labelled.withColumn("component", F.coalesce("component", "node")).join(
        survivors, "component", "left"
    )
    return grouped.select(
        "text_key", "n_shingles", F.coalesce("survivor", doc_key).alias("survivor")
    )
