"""Predefined queries that run the corpus operators on a data directory. Each takes `(spark, data_dir)`."""

import zlib
from collections.abc import Iterable
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.llm import packing
from transitpulse.llm.blocks import map_blocks
from transitpulse.llm.bottom_k import SimilarityConfig
from transitpulse.llm.decontamination import flag_contamination
from transitpulse.llm.language import fit_languages, identify_languages
from transitpulse.llm.main_text import extract_main_text, fit_weights, label_by_markup
from transitpulse.llm.near_duplicates import group_near_duplicates
from transitpulse.llm.personal_data import (
    VALIDATED_KINDS,
    find_personal_data,
    fit_span_classifier,
)
from transitpulse.llm.pii_rules import ENTITY_TYPES
from transitpulse.llm.repeated_passages import remove_repeated_passages
from transitpulse.llm.token_files import read_token_files, write_token_files
from transitpulse.llm.tokenizing import get_tokenizer_path
from transitpulse.sources.tables import table_path
from transitpulse.workspace import new_scratch_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `conversations` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def get_equivalent_sql(query_name: str) -> str:
    """Return the DuckDB SQL equivalent of `near_duplicate_groups` or `repeated_passage_removal`."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's offset, token count and checksum."""

    def add_checksums(block: pa.RecordBatch) -> dict:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in block["ids"]
        ]
        return dict(zip(block.schema.names, block.columns), ids_crc32=checksums)

    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_blocks(read_token_files(spark, output_dir), add_checksums, schema)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    )
    documents = read_corpus_table(spark, data_dir).select(
        "doc_id", held_out, "text", "lang"
    )
    model = fit_languages(documents.filter("NOT held_out"))
    return identify_languages(documents.drop("lang"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking those that share 85% of their five-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its ids."""
    documents = read_corpus_table(spark, data_dir)
    chunks = packing.tokenize_and_chunk(
        documents, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("token_bytes")).drop(
        "token_bytes"
    )
    return packing.pack_chunks(checksummed, packing.shard_count(documents))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    return flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies the article."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents, returning word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: validated span counts by kind, their digest, and all spans as `kind:start:end`."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: Iterable[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_personal_data(documents, fit_span_classifier(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in VALIDATED_KINDS
        ),
        F.sha2(format_spans(VALIDATED_KINDS), 256).alias("base_sha256"),
        format_spans(entity_type.name for entity_type in ENTITY_TYPES).alias("spans"),
    )
