"""Test greedy string tiling against a brute-force reference, and contamination detection on synthetic text."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import values
from tests.llm.helpers import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from transitpulse.llm import queries
from transitpulse.llm.decontamination import drop_contaminated, flag_contamination
from transitpulse.llm.tiling import find_greedy_tiles


def brute_force_tiles(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []

    def match_length(item_start: int, text_start: int) -> int:
        pairs = [*zip(item[item_start:], text[text_start:]), (None, None)]
        return next(
            n for n, (left, right) in enumerate(pairs) if left is None or left != right
        )

    while True:
        matches = [
            (-match_length(m, n), m, n)
            for m in range(len(item))
            for n in range(len(text))
            if item[m] == text[n]
        ]
        neg_length, item_start, text_start = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((item_start, text_start, -neg_length))
        item[item_start : item_start - neg_length] = text[
            text_start : text_start - neg_length
        ] = [None] * -neg_length


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=50),
    st.lists(st.slices(50), max_size=5),
    st.integers(1, 5),
)
def test_running_karp_rabin_matches_brute_force(item, slices, min_match):
    text = [token for item_slice in slices for token in item[item_slice]]
    actual = find_greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == brute_force_tiles(item, text, min_match)


def test_detects_reordered_uppercased_and_partial_contamination(spark):
    item = words(24, 1)
    long_item = words(100, 2)
    filler = words(50, 3)
    texts = [
        filler + item,
        item[16:] + filler + item[8:16] + item[:8],
        [f"“{word.upper()}”," for word in item],
        item[:12],
        long_item[40:53],
        item[:11],
        item[:6] * 10,
        item[::-1],
    ]
    rows = [
        *((n, " ".join(text)) for n, text in enumerate(texts)),
        (None, " ".join(item)),
        *edge_case_rows(),
    ]
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (8, " ".join(long_item)),
        (9, None),
        (10, ""),
        (None, "one"),
    ]
    flagged_df = flag_contamination(
        make_corpus(spark, rows), make_benchmark(spark, items)
    ).cache()
    assert flagged_df.count() == len(rows)
    assert values(
        flagged_df.filter("contaminated"), "doc_id", "n_items", "item_id", "coverage"
    ) == [
        *[(doc_id, 1, 7, 1) for doc_id in (None, 0, 1, 2)],
        (3, 1, 7, 0.5),
        (4, 1, 8, 0.13),
    ]
    assert flagged_df.filter("doc_id = 1").first().tiles == [
        (0, 66, 8),
        (8, 58, 8),
        (16, 0, 8),
    ]


def test_candidate_join_finds_all_pairs_when_items_share_template(spark):
    rng, template = random.Random(0), words(5, 0)
    items = [
        template + words(rng.randint(2, 25), n, vocabulary=6) for n in range(1, 31)
    ]
    texts = [
        [
            word
            for item in rng.sample(items, 2)
            for word in item[rng.randint(0, 3) : rng.randint(4, 16)]
        ]
        for _ in range(60)
    ]

    def is_contaminated(item: list[str], text: list[str]) -> bool:
        lengths = [length for _, _, length in brute_force_tiles(item, text, 4)]
        return 2 * sum(lengths) >= len(item) or max(lengths, default=0) >= 13

    docs_df = make_corpus(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    flagged_df = flag_contamination(
        docs_df,
        make_benchmark(spark, [(n, " ".join(item)) for n, item in enumerate(items)]),
    )
    expected = [
        (n, sum(is_contaminated(item, text) for item in items))
        for n, text in enumerate(texts)
    ]
    assert values(flagged_df, "doc_id", "n_items") == expected


def test_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs_df = make_corpus(spark, [(1, random_text(20, 1)), (2, None), (2, None)])
    benchmark_df = make_benchmark(spark, [(0, random_text(20, 1))])
    assert values(drop_contaminated(docs_df, benchmark_df)) == values(
        docs_df.filter("doc_id = 2")
    )
    assert values(drop_contaminated(docs_df, make_benchmark(spark, []))) == values(
        docs_df
    )
    assert flag_contamination(make_corpus(spark, []), benchmark_df).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, sample_tables):
    items = [
        text.casefold()
        for text in values(
            queries.read_corpus_table(spark, sample_tables, "benchmark"), "text"
        )
    ]
    documents = values(
        queries.read_corpus_table(spark, sample_tables), "doc_id", "text"
    )
    expected_ids = [
        doc_id
        for doc_id, text in documents
        if any(item in text.casefold() for item in items)
    ]
    assert expected_ids
    assert (
        values(
            queries.benchmark_contamination(spark, sample_tables).filter(
                "contaminated"
            ),
            "doc_id",
        )
        == expected_ids
    )
