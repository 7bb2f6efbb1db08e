"""Read and write token ids as ORC files sorted by ascending `doc_id`.

ORC stores the ids with its integer run-length encoding, in stripes that tasks read in parallel. Every stripe has a
row index and a Bloom filter on `doc_id`, so predicates on that column can skip files, stripes and row groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitpulse.llm.blocks import map_partitions
from transitpulse.llm.corpus import select_id_and_text
from transitpulse.llm.tokenizing import ENCODING_BLOCK_BYTES, BroadcastTokenizer
from transitpulse.operators.lookup import join_lookup
from transitpulse.workspace import materialize

STRIPE_BYTES = 16 << 20
INDEX_STRIDE = 1_000

# `shard` is the file number, and `offset` is the document's token offset within that shard.
_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text, append `end_id`, and write one ORC file per `doc_id` range to a new `output_dir`.

    Null or empty text encodes to just `end_id`. Null ids sort first, ties are ordered by text, and duplicate rows are
    preserved. Other columns are ignored, and empty input produces a directory with no rows.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)

    def encode_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokens_written = 0
        for block in blocks:
            ids, offsets = tokenizer.encode(block["text"], end_id)
            yield {
                "doc_id": block["doc_id"],
                "shard": block["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
            tokens_written += len(ids)

    # Sort before encoding; otherwise the range partitioner's sampling pass would encode every text a second time.
    sorted_docs = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    encoded = map_partitions(
        sorted_docs.withColumn("shard", F.spark_partition_id()),
        encode_partition,
        _SCHEMA,
        ENCODING_BLOCK_BYTES,
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": INDEX_STRIDE,
        "orc.create.index": True,
        "orc.row.index.stride": INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded.write.options(**orc_options).orc(output_dir)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes. `start` uses per-file token totals, without reading `ids`.
    """
    df = spark.read.schema(_SCHEMA).orc(input_dir)
    shard_totals = df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = (
        F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    ).alias("before")
    with_offsets = join_lookup(
        df, materialize(shard_totals.select("shard", shard_offset)), ["shard"]
    )
    return with_offsets.select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )
