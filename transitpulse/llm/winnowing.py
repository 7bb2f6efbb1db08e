"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Two texts that share a passage of `ngram_size + window - 1` code points are guaranteed to share a fingerprint within
it, located by the stored positions. Shared passages shorter than `ngram_size` code points are not detected.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from transitpulse.llm.blocks import list_array, map_blocks, run_boundaries
from transitpulse.llm.hashing import rolling_hashes, sliding_minimum

NGRAM_SIZE = 12
WINDOW_SIZE = 16

_POSITION_MASK = (1 << 31) - 1


def fingerprint_texts(
    df: DataFrame,
    columns: Sequence[str] = ("text",),
    ngram_size: int = NGRAM_SIZE,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Replace each of the text `columns` with its fingerprint, a struct of `hashes` and their `positions`.

    Rows map one-to-one without a shuffle, and other columns pass through. Positions are zero-based code point
    offsets. Null or empty text has no hashes; text too short for a full window or n-gram has exactly one.
    """
    fingerprint_type = StructType.fromDDL("hashes array<long>, positions array<int>")
    schema = StructType(
        [
            (
                StructField(field.name, fingerprint_type)
                if field.name in columns
                else field
            )
            for field in df.schema
        ]
    )

    def fingerprint_column(texts: pa.Array) -> pa.StructArray:
        hashes, positions = zip(
            *(winnow(text or "", ngram_size, window) for text in texts.to_pylist())
        )
        return pa.StructArray.from_arrays(
            [list_array(hashes), list_array(positions)], fingerprint_type.names
        )

    def fingerprint_block(block: pa.RecordBatch) -> dict[str, pa.Array]:
        return {
            name: fingerprint_column(block[name]) if name in columns else block[name]
            for name in schema.names
        }

    return map_blocks(df, fingerprint_block, schema)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def fingerprint_digest(fingerprint: Column) -> Column:
    """Return a 16-character hex digest of a fingerprint's hashes and positions."""
    return F.lower(F.lpad(F.hex(F.xxhash64(fingerprint)), 16, "0"))


def winnow(
    text: str, ngram_size: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum n-gram hash and its start position, choosing the rightmost on ties."""
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = rolling_hashes(code_points, min(ngram_size, len(code_points)))
    # Pack the hash into the high bits and the inverted position into the low bits, so one minimum finds both.
    sort_keys = (hashes | _POSITION_MASK) - np.arange(len(hashes))
    minima = sliding_minimum(sort_keys, min(window, len(hashes)))
    positions = _POSITION_MASK - (minima[run_boundaries(minima)[:-1]] & _POSITION_MASK)
    return hashes[positions], positions.astype(np.int32)
