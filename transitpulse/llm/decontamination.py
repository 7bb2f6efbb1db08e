"""Detect benchmark items in a corpus using greedy string tiling, even if their sentences are reordered.

Tokens are lowercased runs of letters and digits, and a seed is an n-gram of `min_match` tokens. Texts and items are
joined on their seeds. Only pairs that share too few seeds to reach the threshold are pruned, so no match is missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.llm.blocks import list_array, map_blocks, iter_rows
from transitpulse.llm.corpus import join_by_text, text_key
from transitpulse.llm.hashing import (
    split_by_text,
    rolling_hashes,
    split_words,
    word_hashes,
)
from transitpulse.llm.tiling import find_greedy_tiles
from transitpulse.workspace import Materializer, scratch_tables, materialize_as_table

# A seed found in more items than this is template text, and is excluded from the join where recall is unaffected.
_TEMPLATE_ITEMS = 16
_MAX_FILTER_WORDS = 1 << 22
_LEAK_SCHEMA = """text_key binary, item_id long, coverage double,
    tiles array<struct<item_start: int, text_start: int, length: int>>"""


class ContaminationRule(NamedTuple):
    """An item has leaked if tiles of at least `min_match` tokens cover `min_coverage` of it, or one reaches `long_tile`."""

    min_match: int = 4
    min_coverage: float = 0.5
    long_tile: int = 13


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items` leaked, and its worst leak's `item_id`, `coverage` and `tiles`.

    The worst leak has the highest coverage, with ties broken by lowest item id; its columns are null for clean rows.
    In either table, a text that is null or shorter than `min_match` tokens matches nothing, and an empty benchmark
    leaves all rows clean. Results depend only on a row's text, not its id. Duplicate items count once, and other
    columns are ignored.
    """
    joined = join_by_text(
        documents.select("doc_id", text_key()),
        _find_leaks_by_text(documents, benchmark, rule),
        "left",
    )
    n_items = F.coalesce("n_items", F.lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "worst.*",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all columns."""
    leaks = _find_leaks_by_text(documents, benchmark, rule).drop("worst")
    joined = join_by_text(
        documents.select(F.struct("*").alias("row"), text_key()), leaks, "left"
    )
    return joined.filter(F.isnull("n_items")).select("row.*")


class SeedFilter:
    """A Bloom filter of at most 32 MB that drops nearly all corpus seeds before the shuffle.

    Every benchmark seed passes. The false positive rate grows with the benchmark; the join removes false positives.
    """

    def __init__(self, seeds: DataFrame):
        n_words = min(1 << (4 * seeds.count()).bit_length(), _MAX_FILTER_WORDS)
        bitmask = F.expr(
            "shiftleft(1L, int(shiftright(seed, 58) & 63)) | shiftleft(1L, int(shiftright(seed, 52) & 63))"
        )
        word_index = F.shiftright("seed", 24).bitwiseAND(n_words - 1).alias("place")
        nonzero_words = (
            seeds.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
        )
        self._words = np.zeros(n_words, np.int64)
        self._words[nonzero_words["place"].to_numpy()] = nonzero_words[
            "bits"
        ].to_numpy()

    def passes(self, seeds: np.ndarray) -> np.ndarray:
        words = self._words[(seeds >> 24) & (len(self._words) - 1)]
        return (words >> ((seeds >> 58) & 63)) & (
            words >> ((seeds >> 52) & 63)
        ) & 1 == 1


def _find_leaks_by_text(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    texts = documents.select(text_key(), "text")
    with scratch_tables(documents.sparkSession) as materialize:
        items = materialize(_tokenize_items(benchmark, rule))
        seeds = materialize(_item_seeds(items, rule))
        shared_seeds = (
            _text_seeds(texts, SeedFilter(seeds), rule).distinct().join(seeds, "seed")
        )
        pairs = shared_seeds.groupBy("text_key", "item", "needed").agg(
            F.sum("places").alias("places")
        )
        candidates = materialize(
            pairs.filter("places >= needed").select("text_key", "item")
        )
        candidate_texts = join_by_text(
            texts, candidates.select("text_key").distinct(), "inner"
        ).distinct()
        candidate_pairs = candidates.join(items.drop("seeds"), "item").join(
            candidate_texts, "text_key"
        )
        leaks = map_blocks(
            candidate_pairs,
            lambda batch: _tile_candidate_pairs(batch, rule),
            _LEAK_SCHEMA,
        )
        worst = F.min_by(
            F.struct("item_id", "coverage", "tiles"),
            F.struct(-F.col("coverage"), "item_id", "tiles"),
        )
        return materialize_as_table(
            leaks.groupBy("text_key").agg(
                F.count("*").alias("n_items"), worst.alias("worst")
            ),
            "leaks",
        )


def _tokenize_items(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    def tokenize(batch: pa.RecordBatch) -> dict:
        tokens = _tokenize_and_hash(batch["text"])
        seeds = rolling_hashes(tokens.values.to_numpy().view(np.uint64), rule.min_match)
        seeds = list_array(split_by_text(seeds, tokens, rule.min_match))
        return {"item_id": batch["item_id"], "tokens": tokens, "seeds": seeds}

    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    tokenized = map_blocks(
        items, tokenize, "item_id long, tokens array<long>, seeds array<long>"
    )
    return tokenized.withColumn("item", F.monotonically_increasing_id())


def _item_seeds(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return, per `item` and `seed`, the occurrence count (`places`) and the minimum matches for a leak (`needed`)."""
    min_for_coverage = F.ceil(
        F.floor(F.size("tokens") * rule.min_coverage) / rule.min_match
    )
    threshold = F.least(
        min_for_coverage, F.lit(rule.long_tile - rule.min_match + 1)
    ).alias("needed")
    occurrences = items.select("item", threshold, F.explode("seeds").alias("seed"))
    seeds = occurrences.groupBy("item", "needed", "seed").agg(
        F.count("*").alias("places")
    )
    with_item_counts = seeds.join(
        seeds.groupBy("seed").agg(F.count("*").alias("n_items")), "seed"
    )
    item_window = Window.partitionBy("item")
    running_total = F.sum("places").over(item_window.orderBy(F.desc("n_items"), "seed"))
    flagged = with_item_counts.withColumn(
        "spared",
        (F.col("n_items") > _TEMPLATE_ITEMS) & (running_total < F.col("needed")),
    )
    adjusted_threshold = F.col("needed") - F.sum(
        F.col("places") * F.col("spared").cast("int")
    ).over(item_window)
    return (
        flagged.withColumn("needed", adjusted_threshold)
        .filter("NOT spared")
        .select("seed", "item", "places", "needed")
    )


def _text_seeds(
    texts: DataFrame, seed_filter: SeedFilter, rule: ContaminationRule
) -> DataFrame:
    def extract_candidate_seeds(batch: pa.RecordBatch) -> dict:
        tokens = _tokenize_and_hash(batch["text"])
        seeds = rolling_hashes(tokens.values.to_numpy().view(np.uint64), rule.min_match)
        positions = np.flatnonzero(seed_filter.passes(seeds))
        text_ends = tokens.offsets.to_numpy()[1:]
        row_indices = np.searchsorted(text_ends, positions, side="right")
        in_bounds = positions + rule.min_match <= text_ends[row_indices]
        return {
            "text_key": batch["text_key"].take(row_indices[in_bounds]),
            "seed": seeds[positions[in_bounds]],
        }

    return map_blocks(texts, extract_candidate_seeds, "text_key binary, seed long")


def _tile_candidate_pairs(
    batch: pa.RecordBatch, rule: ContaminationRule
) -> Iterator[tuple]:
    for keys, *pair in zip(
        iter_rows(batch, "text_key", "item_id"),
        batch["tokens"],
        _tokenize_and_hash(batch["text"]),
    ):
        item_tokens, text_tokens = (
            tokens.values.to_numpy().view(np.uint64) for tokens in pair
        )
        tiles = find_greedy_tiles(item_tokens, text_tokens, rule.min_match)
        coverage = sum(tile.length for tile in tiles) / len(item_tokens)
        if tiles and (
            coverage >= rule.min_coverage or tiles[0].length >= rule.long_tile
        ):
            yield *keys, coverage, sorted(tiles)


def _tokenize_and_hash(texts: pa.Array) -> pa.ListArray:
    """Return the token hashes of each text. Case and punctuation are normalized once per distinct word."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    # Fold ß to "ss" because its uppercase form is SS.
    casefolded = pc.replace_substring(pc.utf8_lower(encoded.dictionary), "ß", "ss")
    tokens = split_words(pc.replace_substring_regex(casefolded, r"[^\pL\pM\pN]+", " "))
    hashed = pa.ListArray.from_arrays(
        tokens.offsets, word_hashes(tokens.values).view(np.int64)
    ).take(encoded.indices)
    return pa.ListArray.from_arrays(hashed.offsets.take(words.offsets), hashed.values)
