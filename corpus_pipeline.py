"""Corpus preprocessing pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous stage. Results are materialized to shared storage between stages,
so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.llm import packing
from transitpulse.llm.decontamination import drop_contaminated
from transitpulse.llm.language import fit_languages, filter_known_languages
from transitpulse.llm.near_duplicates import drop_near_duplicates
from transitpulse.llm.personal_data import fit_span_classifier, mask_personal_data
from transitpulse.llm.queries import read_corpus_table
from transitpulse.llm.tokenizing import get_tokenizer_path
from transitpulse.workspace import materialize_as_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labelled languages."""
    return filter_known_languages(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    masked_df = mask_personal_data(docs, fit_span_classifier(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a 2,048-token sequence."""
    chunks_df = packing.tokenize_and_chunk(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return packing.pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("token_bytes")),
        packing.shard_count(docs),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs
