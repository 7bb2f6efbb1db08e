"""Spark helpers shared by the corpus operators.

An operator selects the columns it needs, or wraps the input row in a struct, before adding its own columns.
This prevents name collisions with any extra input columns.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.operators.lookup import join_lookup

_MAX_BROADCAST_BYTES = 16 << 20


def text_key(column: str = "text") -> Column:
    """Return a 128-bit content hash, used as a key so that duplicate texts are processed once regardless of id."""
    return F.substring(
        F.unhex(F.sha2(F.coalesce(column, F.lit("")), 256)), 1, 16
    ).alias("text_key")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def join_by_text(
    df: DataFrame, lookup: DataFrame, how: Literal["left", "inner"]
) -> DataFrame:
    """Join on `text_key`, broadcasting `lookup` to avoid a shuffle if its measured size is small enough."""
    return join_lookup(df, lookup, ["text_key"], how, _MAX_BROADCAST_BYTES)
