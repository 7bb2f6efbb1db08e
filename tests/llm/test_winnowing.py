"""Tests for winnowing against a naive sliding-window implementation, and for its match detection guarantee."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import values
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    make_corpus,
    edge_case_rows,
    random_text,
)
from transitpulse.llm.hashing import rolling_hashes
from transitpulse.llm.winnowing import (
    NGRAM_SIZE,
    WINDOW_SIZE,
    fingerprint_digest,
    fingerprint_texts,
    jaccard_similarity,
    winnow,
)


def gram_hash(ngram: str) -> int:
    return int(
        rolling_hashes(np.array(list(map(ord, ngram)), np.uint64), len(ngram))[0]
    )


@given(st.text("ab😀", min_size=16, max_size=80), st.integers(1, 7), st.integers(1, 9))
def test_selects_rightmost_minimum_hash_per_window(text, ngram_size, window_size):
    hashes = [
        gram_hash(text[start : start + ngram_size])
        for start in range(len(text) - ngram_size + 1)
    ]
    windows = [
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    ]
    expected_positions = sorted(
        {
            min(window, key=lambda position: (hashes[position], -position))
            for window in windows
        }
    )
    actual_hashes, actual_positions = winnow(text, ngram_size, window_size)
    assert actual_positions.tolist() == expected_positions
    assert actual_hashes.tolist() == [
        hashes[position] for position in expected_positions
    ]


@given(
    st.text(
        min_size=NGRAM_SIZE + WINDOW_SIZE - 1, max_size=NGRAM_SIZE + WINDOW_SIZE - 1
    ),
    st.lists(st.text(), min_size=4, max_size=4),
)
def test_detects_shared_passage_of_guaranteed_length_at_correct_offset(
    passage, affixes
):
    def get_relative_fingerprints(prefix: str, suffix: str) -> set[tuple[int, int]]:
        hashes, positions = winnow(prefix + passage + suffix)
        return set(zip(hashes.tolist(), (positions - len(prefix)).tolist()))

    assert any(
        0 <= offset < WINDOW_SIZE
        for _, offset in get_relative_fingerprints(*affixes[:2])
        & get_relative_fingerprints(*affixes[2:])
    )


def test_fingerprints_edge_case_rows_and_preserves_columns(spark):
    rows = edge_case_rows()
    fingerprints_df = fingerprint_texts(make_corpus(spark, rows))
    assert fingerprints_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    actual = [(row.doc_id, row.text.hashes) for row in fingerprints_df.collect()]
    assert actual == [(doc_id, winnow(text or "")[0].tolist()) for doc_id, text in rows]
    assert [len(hashes) for _, hashes in actual[:4]] == [0, 0, 1, 1]
    assert fingerprint_texts(make_corpus(spark, [])).count() == 0


def test_jaccard_similarity_and_digest_reflect_text_overlap(spark):
    base_text, text_a, text_b = (random_text(500, seed) for seed in range(3))
    pairs = [
        (0, None, ""),
        (1, base_text, base_text),
        (2, base_text + text_a, base_text + text_b),
        (3, base_text, text_b),
        (4, base_text, ""),
    ]
    fingerprints_df = fingerprint_texts(
        spark.createDataFrame(pairs, "n int, a string, b string"), ["a", "b"]
    )
    left, right = F.col("a"), F.col("b")
    comparison_df = fingerprints_df.select(
        "n",
        F.round(jaccard_similarity(left, right), 1),
        fingerprint_digest(left) == fingerprint_digest(right),
    )
    assert values(comparison_df) == [
        (0, 1, True),
        (1, 1, True),
        (2, 0.3, False),
        (3, 0, False),
        (4, 0, False),
    ]
