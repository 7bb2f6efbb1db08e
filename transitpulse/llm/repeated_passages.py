"""Substring deduplication: remove every passage that also appears in an earlier document.

1. Deduplicate identical texts and assign an anchor to each word window. About five consecutive windows share an
   anchor, so counting anchors shuffles a fifth of the data that counting windows would.
2. Group the fragments around repeated anchors by anchor, and verify the repeated passages word by word.
3. Shard the passages with the documents whose fragments matched them, as a whole corpus would not fit in one
   automaton. Each block of documents compiles its own Aho-Corasick automata and scans its full texts with them.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm import phrases
from transitpulse.llm.blocks import list_array, map_blocks, iter_rows
from transitpulse.llm.corpus import select_id_and_text, text_key
from transitpulse.llm.hashing import split_by_text, distinct, split_words, word_hashes
from transitpulse.workspace import Materializer, scratch_tables, materialize_as_table

WINDOW_WORDS = 13
HOT_ANCHOR_THRESHOLD = 2_000

_FRAGMENTS_PER_BUCKET = 10_000
_SCAN_BLOCK_BYTES = 128 << 10


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
    automaton_chars: int = phrases.AUTOMATON_CHARS,
) -> DataFrame:
    """Remove every run of `window` consecutive words that also appears in a document with a smaller `doc_id`.

    For each row, return `doc_id`, `n_words`, `n_removed`, the remaining `text` joined by single spaces, and `removed`
    word spans (end exclusive). Words are split on ASCII whitespace and matched exactly, always on the original input.

    Null text has no words. Repeats within a document or across rows with the same id are kept. Rows with a null id
    neither lose words nor cause removals. Other columns are ignored. The result is independent of `hot_threshold`
    (the text count above which an anchor is split) and `automaton_chars` (the size of each automaton).
    """
    texts = select_id_and_text(documents).select("*", text_key())
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    with scratch_tables(documents.sparkSession) as materialize:
        nodes = materialize(_build_anchored_nodes(texts_with_id, window))
        fragments = materialize(
            _build_fragments(texts_with_id, nodes, window, hot_threshold, materialize)
        )
        matches = fragments.drop("fragment").join(
            materialize(_find_repeated_passages(fragments, window)), "fragment_key"
        )
        passage_list = F.collect_list(F.struct("passage", "first_id")).alias("passages")
        passages = matches.filter("first_id < doc_id").groupBy("node").agg(passage_list)
        originals = nodes.select(
            "node", "text_key", F.col("doc_id").alias("original_id")
        )
        removal_plans = materialize_as_table(
            originals.join(passages, "node", "left").drop("node"), "passages"
        )
    schema = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: long, end: long>>"
    texts_with_plans = texts.join(removal_plans, "text_key", "left").drop("text_key")
    return map_blocks(
        texts_with_plans,
        lambda block: _remove_passages_in_block(block, automaton_chars),
        schema,
        _SCAN_BLOCK_BYTES,
    )


def _build_anchored_nodes(texts: DataFrame, window: int) -> DataFrame:
    """Build one `node` per distinct text of at least `window` words, with its lowest `doc_id` and unique `anchors`."""

    def compute_anchors(block: pa.RecordBatch) -> dict:
        words = split_words(block["text"])
        anchors = split_by_text(
            phrases.window_anchors(word_hashes(words.values), window), words, window
        )
        anchors = list_array([distinct(text_anchors) for text_anchors in anchors])
        return {
            "doc_id": block["doc_id"],
            "text_key": block["text_key"],
            "anchors": anchors,
        }

    anchored = map_blocks(
        texts, compute_anchors, "doc_id long, text_key binary, anchors array<long>"
    ).filter("size(anchors) > 0")
    nodes = anchored.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("anchors").alias("anchors")
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _build_fragments(
    texts: DataFrame,
    nodes: DataFrame,
    window: int,
    hot_threshold: int,
    materialize: Materializer,
) -> DataFrame:
    postings = nodes.select("node", F.explode("anchors").alias("anchor"))
    repeated_anchors = materialize(
        postings.groupBy("anchor")
        .agg(F.count("*").alias("n_texts"))
        .filter("n_texts > 1")
    )
    shared_anchors = F.sort_array(F.collect_list("anchor")).alias("shared")
    hot_anchors = F.sort_array(
        F.collect_list(F.when(F.col("n_texts") > hot_threshold, F.col("anchor")))
    ).alias("crowded")
    node_anchors = (
        postings.join(repeated_anchors, "anchor")
        .groupBy("node")
        .agg(shared_anchors, hot_anchors)
    )
    candidates = texts.join(
        materialize(node_anchors.join(nodes.drop("anchors"), "node")),
        ["text_key", "doc_id"],
    )
    schema = "node long, doc_id long, route long, fragment string"
    fragments = map_blocks(
        candidates, lambda block: phrases.extract_fragments(block, window), schema
    )
    return fragments.withColumn("fragment_key", text_key("fragment"))


def _find_repeated_passages(fragments: DataFrame, window: int) -> DataFrame:
    """Find repeated passages per bucket. Fragments are deduplicated first and bounded per route, which avoids skew."""
    num_buckets = max(1, math.ceil(fragments.count() / _FRAGMENTS_PER_BUCKET))
    id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    distinct_fragments = fragments.groupBy("fragment_key", "route", "fragment").agg(
        *id_bounds
    )
    return distinct_fragments.groupBy(
        F.pmod(F.xxhash64("route"), F.lit(num_buckets))
    ).applyInArrow(
        lambda bucket: phrases.confirm_passages(bucket, window),
        "fragment_key binary, passage string, first_id long",
    )


def _remove_passages_in_block(
    block: pa.RecordBatch, automaton_chars: int
) -> Iterator[tuple]:
    words = split_words(block["text"])
    texts = pc.binary_join(words, pa.scalar(" ", words.values.type)).to_pylist()
    doc_ids = block["doc_id"].to_pylist()
    duplicate_mask = pc.greater(block["doc_id"], block["original_id"])
    search_mask = pc.and_(block["passages"].is_valid(), pc.invert(duplicate_mask))
    spans_by_row = {row: [] for row in pc.indices_nonzero(search_mask).to_pylist()}
    passages = pa.RecordBatch.from_struct_array(
        block["passages"].filter(search_mask).flatten()
    )
    for automaton in phrases.compile_automata(
        dict(iter_rows(passages, "passage", "first_id")).items(), automaton_chars
    ):
        for row, spans in spans_by_row.items():
            matches = automaton.iter(f" {texts[row]} ")
            spans += [
                (end - length, end)
                for end, (length, first_id) in matches
                if first_id < doc_ids[row]
            ]
    for row, (n_words, is_duplicate) in enumerate(
        zip(words.value_lengths().to_pylist(), duplicate_mask.to_pylist())
    ):
        if is_duplicate:
            remaining_text, removed_spans = "", [(0, n_words)]
        elif row in spans_by_row:
            remaining_text, removed_spans = phrases.remove_spans(
                f" {texts[row]} ", spans_by_row[row]
            )
        else:
            remaining_text, removed_spans = texts[row], []
        yield doc_ids[row], n_words, sum(
            end - start for start, end in removed_spans
        ), remaining_text, removed_spans
