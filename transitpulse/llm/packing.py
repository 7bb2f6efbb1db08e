"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitpulse.llm.blocks import (
    map_blocks,
    map_partitions,
    lengths_to_offsets,
    iter_rows,
)
from transitpulse.llm.corpus import select_id_and_text
from transitpulse.llm.tokenizing import BroadcastTokenizer

CAPACITY = 2048
SHARD_DOCUMENTS = 8192


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append `end_id`, and chunk those longer than `capacity`, with the partial chunk first.

    Returns `doc_id`, `piece` (chunk index), `start` (token offset in the document), `length` and `token_bytes` (token
    ids as little-endian uint32). A null or empty text produces one chunk containing only `end_id`. Rows with a null
    or duplicate id are chunked like any other, and other columns are ignored.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = tokenizer.encode(batch["text"], end_id)
        chunk_counts = -(-np.diff(offsets) // capacity)
        row_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_idx = np.arange(len(row_idx)) - lengths_to_offsets(chunk_counts)[row_idx]
        boundaries = np.concatenate(
            [
                [0],
                offsets[row_idx + 1]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity,
            ]
        )
        buffers = [
            None,
            pa.py_buffer((4 * boundaries).astype(np.int32)),
            pa.py_buffer(token_ids.astype("<u4")),
        ]
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": chunk_idx,
            "start": boundaries[:-1] - offsets[row_idx],
            "length": np.diff(boundaries),
            "token_bytes": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
        }

    schema = "doc_id long, piece int, start long, length long, token_bytes binary"
    return map_blocks(select_id_and_text(documents), chunk_batch, schema)


def shard_count(documents: DataFrame, docs_per_shard: int = SHARD_DOCUMENTS) -> int:
    """Return the number of shards to pack independently.

    Each shard wastes about one sequence, which is negligible given the number of documents per shard.
    """
    return max(1, math.ceil(documents.count() / docs_per_shard))


def pack_chunks(chunks: DataFrame, shards: int, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, contiguous from 0. Other columns pass through.

    Chunks are hash-partitioned into `shards` on all columns and streamed through the packer longest first, so a task
    only tracks the free space of its open sequences. Ties are broken by `doc_id` and `piece` to keep task retries
    deterministic. Duplicate rows are packed separately, and empty input produces no sequences.
    """
    chunks = chunks.drop("sequence_id", "offset")
    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current_shard = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in iter_rows(batch, "sequence_id", "length"):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(capacity)
                sequence_idx, offset = packer.place(length)
                sequence_ids.append(sequence_idx * shards + shard)
                offsets.append(offset)
            yield dict(
                zip(batch.schema.names, batch.columns),
                sequence_id=sequence_ids,
                offset=offsets,
            )

    # Each shard is identified by the id of its first sequence.
    row_hash = F.xxhash64(F.struct(*(chunks[name] for name in chunks.columns)))
    num_partitions = min(
        shards, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = chunks.withColumn("sequence_id", F.pmod(row_hash, F.lit(shards)))
    partitioned = sharded.repartitionById(
        num_partitions, F.col("sequence_id").cast("int")
    )
    return map_partitions(
        partitioned.sortWithinPartitions(
            "sequence_id", F.desc("length"), "doc_id", "piece"
        ),
        pack_partition,
        schema,
    )


class SumOfSquaresPacker:
    """Bin packer that minimizes the sum of N(gap)^2, where N(gap) counts the open sequences with `gap` free tokens.

    This keeps a few sequences available at every gap size, so later chunks find exact fits. Ties resolve to the
    smallest gap. An unbounded stream would also benefit from opening sequences early, but finite input would leave
    them unfilled, so a new sequence is opened only when the chunk fits in no existing one.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not suit sequences of {self._capacity}"
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence_idx = self._started
            self._started += 1
        else:
            sequence_idx = self._open[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._open[gap - length].append(sequence_idx)
            self._counts[gap - length] += 1
        return sequence_idx, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        counts = self._counts
        residual_gaps = np.flatnonzero(counts[length:])
        if not len(residual_gaps):
            return self._capacity
        # Decrementing a gap's count n lowers the sum by 2n - 1. Incrementing one adds 2n + 1, unless the fit is exact.
        cost_deltas = (
            2 * counts[residual_gaps]
            + (residual_gaps > 0)
            - (2 * counts[residual_gaps + length] - 1)
        )
        return int(residual_gaps[cost_deltas.argmin()]) + length
