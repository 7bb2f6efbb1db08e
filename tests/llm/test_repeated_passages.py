"""Tests for repeated-passage removal against a brute-force index of all sliding windows."""

import random
from collections import Counter

import pytest

from tests.helpers import values
from tests.llm.helpers import (
    assert_matches_sql,
    make_corpus,
    edge_case_rows,
    random_text,
    words,
)
from transitpulse.llm import queries
from transitpulse.llm.repeated_passages import remove_repeated_passages


def brute_force_passages(rows: list[tuple], window: int) -> Counter:
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window, expected = {}, Counter()
    for doc_id, tokens in sorted(tokenized_rows, key=lambda row: row[0] or 0):
        removed_positions = set()
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(
                    tuple(tokens[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        remaining_text = b" ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        ).decode()
        expected[doc_id, len(tokens), len(removed_positions), remaining_text] += 1
    return expected


@pytest.mark.parametrize(
    ("window", "crowd", "automaton_chars"),
    [(13, 1_000, 10**6), (13, 3, 200), (3, 10, 1_000)],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, window, crowd, automaton_chars
):
    rng = random.Random(0)
    sources = [
        words(80, n, vocab_size) for n, vocab_size in enumerate((2, 3, 50, 5_000))
    ]
    texts = [
        [
            word
            for _ in range(4)
            for word in rng.choice(sources)[rng.randint(0, 60) :][: rng.randint(1, 30)]
        ]
        for _ in range(150)
    ]
    rows = [
        (rng.randrange(-50, 200), rng.choice([" ", "\n ", "\t"]).join(text))
        for text in texts
    ]
    rows += [
        *edge_case_rows(),
        *edge_case_rows(2_000),
        (3_000, "same " * 20),
        (3_001, random_text(30, 904)),
    ]
    result_df = remove_repeated_passages(
        make_corpus(spark, rows), window, crowd, automaton_chars
    )
    assert Counter(values(result_df.drop("removed"))) == brute_force_passages(
        rows, window
    )


def test_spans_use_word_offsets_and_windows_match_against_original_text(spark):
    passage = words(13, 1)
    other_passage = words(20, 2)
    texts = [
        passage,
        ["a", "b", *passage, *other_passage],
        [*passage[5:], *other_passage[:5], "c", *passage],
        passage[1:],
    ]
    result_df = remove_repeated_passages(
        make_corpus(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    )
    assert [
        (row.removed, row.text) for row in result_df.orderBy("doc_id").collect()
    ] == [
        ([], " ".join(passage)),
        ([(2, 15)], " ".join(["a", "b", *other_passage])),
        ([(0, 13), (14, 27)], "c"),
        ([], " ".join(passage[1:])),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_tables):
    result_df = queries.repeated_passage_removal(spark, sample_tables)
    assert_matches_sql(result_df, "repeated_passage_removal", sample_tables)
