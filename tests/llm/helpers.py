"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import values
from transitpulse.llm.queries import get_equivalent_sql
from transitpulse.sources.tables import table_path

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "row text_key node item seed offset score spans survivor n_items block lot shard formatted".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünïcode spaces and\x1cmarks é 😀 ﻿日本語\x00",
    "same " * 3_000,
    "x" * 50_000,
]


def words(count: int, seed: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count: int, seed: int, vocabulary: int = 5_000) -> str:
    return " ".join(words(count, seed, vocabulary))


def make_corpus(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("the caller's")))


def edge_case_rows(first_id: int = 1_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a duplicate row, two texts with the same id, and a null id."""
    duplicate_row = (first_id - 1, random_text(30, 901))
    shared_id = first_id - 2
    id_edge_cases = [
        (shared_id, random_text(30, 902)),
        (shared_id, random_text(30, 903)),
        (None, random_text(30, 904)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *id_edge_cases,
    ]


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(get_equivalent_sql(query_name))
        assert result_df.columns == expected.columns
        assert values(result_df) == sorted(expected.fetchall())
