"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import values
from tests.llm.helpers import (
    assert_matches_sql,
    make_corpus,
    edge_case_rows,
    random_text,
    words,
)
from transitpulse.llm import near_duplicates, queries
from transitpulse.llm.bottom_k import SimilarityConfig
from transitpulse.llm.inverted_lists import BlockSize
from transitpulse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def brute_force_groups(rows: list[tuple], threshold: Fraction) -> Counter:
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]
    expected = Counter()
    for group in brute_force.components(edges, set(range(len(rows)))):
        min_doc_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        expected.update(
            (rows[n][0], len(shingle_sets[n]), min_doc_id, rows[n][0] == min_doc_id)
            for n in group
        )
    return expected


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


def make_skewed_corpus() -> list[tuple]:
    """Build a large cluster near the similarity threshold, a long edit chain, and texts sharing only a passage."""
    rng = random.Random(0)
    original = words(120, 1)
    chain_text = words(100, 2)
    texts = [
        original,
        *(apply_random_edits(original, rng.randint(0, 4), rng) for _ in range(120)),
    ]
    for _ in range(40):
        texts.append(chain_text := apply_random_edits(chain_text, 1, rng))
    texts += [words(60, 3) + words(rng.randint(1, 30), 100 + n) for n in range(60)]
    rng.shuffle(texts)
    return [(n, " ".join(text)) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("threshold", "block_size"),
    [
        ("0.85", BlockSize(texts=1_000)),
        ("0.85", BlockSize(shingles=600)),
        ("0.8", BlockSize(texts=1)),
    ],
)
def test_groups_match_brute_force_regardless_of_block_size(
    spark, threshold, block_size
):
    rows = make_skewed_corpus()
    groups_df = group_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(float(threshold)), block_size
    )
    assert Counter(values(groups_df)) == brute_force_groups(rows, Fraction(threshold))


def test_large_cluster_takes_linear_work_with_bounded_block_size(spark, monkeypatch):
    rng = random.Random(0)
    original = words(150, 1)
    block_row_counts = []
    texts = [
        original,
        *(apply_random_edits(original, rng.randint(1, 6), rng) for _ in range(1_000)),
    ]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    original_in_blocks = near_duplicates._in_blocks

    def spy_in_blocks(assignments_df, *args):
        block_row_counts.extend(
            values(assignments_df.groupBy("block").count(), "count")
        )
        return original_in_blocks(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_in_blocks", spy_in_blocks)
    groups_df = group_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(0.85), BlockSize(texts=20)
    )
    assert Counter(values(groups_df)) == brute_force_groups(rows, Fraction("0.85"))
    assert max(block_row_counts) < 80 and sum(block_row_counts) < 3 * len(rows)


def test_handles_edge_case_rows_short_texts_and_threshold_boundary(spark):
    short_text = words(24, 5)
    long_text = words(104, 6)
    boundary_cases = [short_text, short_text[:-3], long_text, long_text[:-16]]
    texts = [
        *map(" ".join, boundary_cases),
        "A b  C",
        "a B\nc",
        "a b c d",
        "É",
        "é",
        "",
        None,
        random_text(30, 904),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = values(
        group_near_duplicates(make_corpus(spark, rows), SimilarityConfig(0.85))
    )
    assert Counter(actual) == brute_force_groups(rows, Fraction("0.85"))
    assert [row[2] for row in actual[:13]] == [11, 0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10, 11]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(100, 1)
    documents_df = make_corpus(
        spark,
        [(2, text), (2, text), (5, f"{text} more"), (None, text), (7, None), (8, "")],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [(2, text), (7, None), (8, "")]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_corpus(spark, [])).count() == 0


def test_union_sketch_distinguishes_similar_from_dissimilar_sets():
    sketch = np.arange(64)
    candidates = np.array(
        [sketch, np.arange(10, 74), np.arange(45, 109), np.arange(0, 192, 3)]
    )
    assert SimilarityConfig(0.85).plausible(sketch, candidates).tolist() == [
        True,
        True,
        False,
        False,
    ]
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(0.5, sketch_size=8)


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_tables),
        "near_duplicate_groups",
        sample_tables,
    )
