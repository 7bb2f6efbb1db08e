"""Run NumPy and Arrow code over a DataFrame in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 64
# By default Spark sends 64 MB batches to Python, and each task holds several copies off-heap.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Either a mapping of column names to columns, or row tuples in schema order.
BlockOutput = Mapping[str, object] | Iterable[tuple]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[BlockOutput]],
    schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of blocks, each about `block_bytes` of text plus one row.

    Blocks are sliced from Arrow batches, whose size can only be limited per session. Sets that limit if it is unset.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output in func(_split_into_blocks(batches, block_bytes)):
            columns = (
                output
                if isinstance(output, Mapping)
                else dict(zip(arrow_schema.names, zip(*output)))
            )
            if columns:
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused across tasks, so the Arrow and system pools would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], BlockOutput],
    schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but apply `func` to one block at a time."""
    return map_partitions(df, lambda blocks: map(func, blocks), schema, block_bytes)


def iter_rows(block: pa.RecordBatch, *column_names: str) -> Iterator[tuple]:
    """Iterate over the given columns of a block as row tuples of Python values."""
    return zip(*(block[name].to_pylist() for name in column_names))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the final end index."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build a ListArray with one list per input array. Requires at least one array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(row_bytes)
        num_blocks = max(1, round(offsets[-1] / block_bytes))
        for start, end in pairwise(
            run_boundaries(offsets[:-1] * num_blocks // offsets[-1]).tolist()
        ):
            yield batch.slice(start, end - start)
