"""Test PPM against a byte-by-byte reference coder, and language identification on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import values
from tests.llm.helpers import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from transitpulse.llm import ppm, queries
from transitpulse.llm.language import (
    fit_languages,
    identify_languages,
    filter_known_languages,
)

# Two synthetic languages, plus a third that is indistinguishable from the second.
LABELLED = [
    ("ab", "abba baab abab " * 20),
    ("xy", "xyyx yxxy xyxy " * 20),
    (None, "qqq"),
    ("none", None),
]
DUPLICATE_LANGUAGE_SAMPLE = ("xz", LABELLED[1][1])


def build_context_tree(texts: list[str], order: int) -> ppm.ContextTree:
    ngrams, counts = map(np.concatenate, zip(*ppm.count_ngrams(pa.array(texts), order)))
    return ppm.ContextTree(ngrams, counts, order)


def coded_bits(train_texts: list[str], text: str, order: int) -> float:
    def iter_byte_contexts(sample: str):
        data = b"\xff" * order + sample.encode()
        for end in range(order, len(data)):
            yield [data[end - depth : end] for depth in range(order, -1, -1)], data[end]

    next_byte_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for sample in train_texts for pair in iter_byte_contexts(sample)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    for contexts, byte in iter_byte_contexts(text):
        excluded = set()
        for context in contexts:
            candidates = {
                symbol: count
                for symbol, count in next_byte_counts[context].items()
                if symbol not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None)
@given(
    st.lists(st.text("abé ", min_size=1), min_size=1),
    st.lists(st.text("abcé "), min_size=1),
    st.integers(0, 6),
)
def test_code_lengths_match_reference_coder(train_texts, texts, order):
    actual = ppm.compute_code_lengths(
        pa.array(texts), [build_context_tree(train_texts, order)], order
    )[:, 0]
    assert actual.tolist() == pytest.approx(
        [coded_bits(train_texts, text, order) for text in texts], abs=1e-5
    )


@pytest.mark.parametrize("context", [b"abr", b"zra", b"zzz"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(
        -build_context_tree(["abracadabra"], 3).bits(ngrams)
    ).sum() == pytest.approx(1)


def test_code_lengths_are_independent_of_block_size(monkeypatch):
    texts = pa.array([random_text(50, 1), None, random_text(9, 2)])
    trees = [build_context_tree([random_text(500, 3)], 3)]
    expected = ppm.compute_code_lengths(texts, trees, 3)
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 7)
    assert ppm.compute_code_lengths(texts, trees, 3).tolist() == expected.tolist()


def test_identifies_language_of_held_out_documents(spark, sample_tables):
    labels_df = queries.read_corpus_table(spark, sample_tables).select("doc_id", "lang")
    held_out_df = (
        queries.language_predictions(spark, sample_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    ).first()
    assert 280 < count < 390 and accuracy > 0.98


def test_handles_edge_case_rows_ties_and_empty_model(spark):
    model = fit_languages(
        with_conflicting_columns(
            spark.createDataFrame(
                [*LABELLED, DUPLICATE_LANGUAGE_SAMPLE], "lang string, text string"
            )
        )
    )
    rows = [(1, "ABBA"), (2, "xyyx yxxy"), (3, "12 + 7"), *edge_case_rows()]
    predictions = identify_languages(make_corpus(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [(row.lang_pred, round(row.score, 2)) for row in predictions[:6]] == [
        ("ab", 1),
        ("xy", 0.5),
        *[("und", 0)] * 4,
    ]
    assert all(
        row.lang_pred in model.trees and 0 < row.score <= 1 for row in predictions[6:]
    )
    assert identify_languages(make_corpus(spark, []), model).count() == 0

    empty_model = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert set(
        values(
            identify_languages(make_corpus(spark, rows), empty_model),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}


def test_filter_drops_non_alphabetic_ambiguous_and_unknown_language_texts(spark):
    model = fit_languages(
        spark.createDataFrame(
            [*LABELLED, DUPLICATE_LANGUAGE_SAMPLE], "lang string, text string"
        )
    )
    docs_df = make_corpus(
        spark,
        list(enumerate(["abba abab", None, "12", "xyyx", "abba 日本語の文章です"])),
    )
    assert filter_known_languages(docs_df, model).collect() == docs_df.take(1)
    assert values(filter_known_languages(docs_df.select("text"), model), "text") == [
        "abba abab"
    ]


def test_training_data_is_capped_by_byte_budget(spark):
    labelled_df = spark.createDataFrame(
        [("w", random_text(100, seed)) for seed in range(300)],
        "lang string, text string",
    )
    texts = pa.array([random_text(100, seed) for seed in range(300)])
    model = fit_languages(labelled_df, order=6, training_bytes=2_000)
    bits = ppm.compute_code_lengths(texts, [model.trees["w"]], 6)[:, 0]
    is_memorized = bits < 0.6 * np.median(bits)
    assert is_memorized.sum() == 4
