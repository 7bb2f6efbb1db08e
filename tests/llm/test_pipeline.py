"""Tests for each stage of the corpus pipeline, using synthetic documents."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import values
from tests.llm.helpers import edge_case_rows, random_text, with_conflicting_columns
from transitpulse.llm.tokenizing import get_tokenizer_path
from transitpulse.sources.tables import table_path
from transitpulse.workspace import materialize_as_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = random_text(200, 1)
ITEM = random_text(30, 2)
OTHER = random_text(40, 3)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        table_path(tmp_path, "benchmark")
    )
    return str(tmp_path)


def test_each_stage_filters_or_transforms_expected_documents(spark, data_dir):
    input_texts = [
        CLEAN,
        "12 34",
        CLEAN,
        f"{CLEAN} w1",
        f"{random_text(99, 4)} {ITEM}",
        f"{OTHER} w1@w2.w3",
    ]
    rows = [
        (doc_id, text, "w", None, None)
        for doc_id, text in [*enumerate(input_texts), *edge_case_rows()]
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(
            [*rows, (6, random_text(50, 5), None, None, None)], SCHEMA
        )
    )
    expected_dtypes = documents_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize_as_table(stage(spark, documents_df, data_dir), name)
        assert documents_df.dtypes == expected_dtypes
        doc_ids_by_stage.append(
            values(documents_df.filter("doc_id < 100 OR doc_id = 999"), "doc_id")
        )
    assert doc_ids_by_stage == [
        [0, 2, 3, 4, 5, 6, 999, 999],
        [0, 4, 5, 6, 999],
        [0, 5, 6, 999],
        [0, 5, 6, 999],
    ]
    assert values(documents_df.filter("doc_id = 5"), "text", "n_chars") == [
        (f"{OTHER} [EMAIL]", len(OTHER) + 8)
    ]

    packed_rows = (
        corpus_pipeline.pack(spark, documents_df, data_dir)
        .filter("doc_id IN (0, 5)")
        .orderBy("doc_id")
        .collect()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    decoded_texts = [
        tokenizer.decode(np.frombuffer(row.token_bytes, "<u4")[:-1].tolist())
        for row in packed_rows
    ]
    assert decoded_texts == [CLEAN, f"{OTHER} [EMAIL]"]


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(table_path(data_dir, "documents"))
    assert corpus_pipeline.run(spark, data_dir).count() == 0
