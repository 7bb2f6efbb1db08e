"""Tests for encoding, token files and sequence packing against whole-text tokenization."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.helpers import collect_dicts, values
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    make_corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from transitpulse.llm import packing, queries, tokenizing
from transitpulse.llm.token_files import read_token_files, write_token_files
from transitpulse.llm.tokenizing import ChunkEncoder, get_tokenizer_path
from transitpulse.session import session_settings
from transitpulse.sources.tables import table_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ07é!< \u0085 　\x1ćΣ日😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer(name).to_str())


def encode_whole(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(
    chunk_encoder: ChunkEncoder, texts: list[str | None]
) -> list[list[int]]:
    ids, offsets = chunk_encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    assert encoder(name).cuts_words
    assert encode_in_chunks(encoder(name), texts) == [
        encode_whole(name, text) for text in texts
    ]


def test_chunk_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    for seed in range(5):
        text = random_text(300, seed, vocabulary=200)
        assert encode_in_chunks(encoder(BYTE_BPE), [text]) == [
            encode_whole(BYTE_BPE, text)
        ]


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    prefix_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    prefix_tokenizer.normalizer = normalizers.Prepend("#")
    expected = prefix_tokenizer.encode("two words", add_special_tokens=False).ids
    assert encode_in_chunks(
        ChunkEncoder(prefix_tokenizer.to_str()), ["two words", None]
    ) == [expected, []]


def test_token_files_contain_all_rows_in_order(spark, root):
    rows = [*edge_case_rows(), *((n * 7 % 50, random_text(n, n)) for n in range(50))]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_corpus(spark, rows), root, get_tokenizer_path(WORD_BPE), end_id=1
        )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = [[*encode_whole(WORD_BPE, text), 1] for _, text in sorted_rows]
    expected = zip(
        (doc_id for doc_id, _ in sorted_rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert read_token_files(spark, root).orderBy("start").collect() == list(expected)
    files = sorted(Path(root).glob("*.orc"))
    assert len(files) > 1
    assert [
        row.ids for file in files for row in spark.read.orc(str(file)).collect()
    ] == ids


def test_token_files_have_stripes_indexes_and_bloom_filters(spark, root, capsys):
    documents_df = spark.createDataFrame(
        [(n, random_text(40, n)) for n in range(4_000)], "doc_id long, text string"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            documents_df,
            root,
            get_tokenizer_path(WORD_BPE),
            end_id=1,
            stripe_bytes=50_000,
        )
    (file,) = Path(root).glob("*.orc")
    orc = spark._jvm.org.apache.orc.OrcFile
    options = orc.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc.createReader(spark._jvm.org.apache.hadoop.fs.Path(str(file)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 1
    assert all(
        part in footer
        for part in ("ROW_INDEX", "BLOOM_FILTER_UTF8\n  column: 1", "DIRECT_V2")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        assert (
            spark.read.orc(root).selectExpr("spark_partition_id()").distinct().count()
            > 1
        )
    filtered_df = read_token_files(spark, root).filter("doc_id = 2500")
    filtered_df.explain("formatted")
    assert "EqualTo(doc_id,2500)" in capsys.readouterr().out
    assert values(filtered_df, "ids") == [
        [*encode_whole(WORD_BPE, random_text(40, 2_500)), 1]
    ]


def test_empty_corpus_produces_no_tokens_or_sequences(spark, root):
    empty_df = make_corpus(spark, [])
    write_token_files(empty_df, root, get_tokenizer_path(WORD_BPE), end_id=1)
    assert read_token_files(spark, root).count() == 0
    chunks_df = packing.tokenize_and_chunk(
        empty_df, get_tokenizer_path(BYTE_BPE), end_id=0
    )
    assert packing.pack_chunks(chunks_df, packing.shard_count(empty_df)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_packer_selects_open_sequence_minimizing_sum_of_squares(seed):
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    rng, packer, gaps = random.Random(seed), packing.SumOfSquaresPacker(20), [20]
    for length in (rng.randint(1, 20) for _ in range(300)):
        candidates = [
            [*gaps[:n], gap - length, *gaps[n + 1 :]]
            for n, gap in enumerate(gaps)
            if gap >= length
        ]
        candidates = candidates[:-1] or candidates
        sequence_id, offset = packer.place(length)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )
        gaps += [20] * (gaps[-1] < 20)


def test_packed_sequences_are_contiguous_and_contain_each_token_once(spark):
    rows = [
        *edge_case_rows(),
        *((n, " the" * n) for n in (62, 63, 64, 127, 128)),
        *((n, random_text(n, n)) for n in range(40)),
    ]
    chunks_df = packing.tokenize_and_chunk(
        make_corpus(spark, rows), get_tokenizer_path(BYTE_BPE), end_id=0, capacity=64
    )
    packed_rows = collect_dicts(
        packing.pack_chunks(with_conflicting_columns(chunks_df), shards=3, capacity=64)
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode_whole(BYTE_BPE, text), 0]
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                chunk_index,
                start,
                end - start,
                np.array(ids[start:end], "<u4").tobytes(),
            ] += 1
    assert (
        Counter(tuple(row[name] for name in chunks_df.columns) for row in packed_rows)
        == expected
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert (
            row["offset"] == sequence_lengths[row["sequence_id"]]
            and set(CONFLICTING_COLUMNS) <= row.keys()
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) == 64


def test_round_trip_and_packing_queries_on_sample_corpus(spark, sample_tables):
    texts = (
        pq.read_table(table_path(sample_tables, "documents"))
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    round_trip_rows = values(
        queries.token_file_round_trip(spark, sample_tables), "start", "ids_crc32"
    )
    assert [crc for _, crc in round_trip_rows] == [
        checksum([*encode_whole(WORD_BPE, text), 1]) for text in texts
    ]
    packed_rows = collect_dicts(queries.packed_sequences(spark, sample_tables))
    total_tokens = sum(len(encode_whole(BYTE_BPE, text)) + 1 for text in texts)
    assert sum(row["length"] for row in packed_rows) == total_tokens
    assert (
        len({row["sequence_id"] for row in packed_rows})
        <= 1.01 * total_tokens / packing.CAPACITY + 1
    )
