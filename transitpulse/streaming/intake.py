"""Populate the feed tables: poll the feeds into `feed_responses` and flatten the responses as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from transitpulse.settings import POLL_INTERVAL_S, require_settings
from transitpulse.sources.tables import (
    PARQUET_PAGE_CHECK_OPTIONS,
    DOCUMENT_TABLES,
    TABLE_SCHEMAS,
    table_path,
)
from transitpulse.streaming.job import build_stream_writer
from transitpulse.tasks.feed import Feed, poll_feeds


def poll_stream(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    """Return a stream of `feed_responses` rows. Each micro-batch polls every feed once, with one task per feed.

    A feed that fails or times out still produces a row, so it never stops the stream.
    """
    require_settings(feeds=feeds or None)
    schema = StructType.fromDDL(TABLE_SCHEMAS["feed_responses"])
    arrow_schema = to_arrow_schema(schema)
    rate_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=len(feeds), numPartitions=len(feeds)
    )
    response_ids = rate_stream.select(rate_stream["value"].alias("response_id"))
    return response_ids.mapInArrow(
        lambda batches: poll_feeds(batches, feeds, arrow_schema), schema
    )


def start_append_stream(
    df: DataFrame,
    data_dir: str,
    table_name: str,
    root: str,
    interval_s: int | None = POLL_INTERVAL_S,
) -> StreamingQuery:
    """Append a stream to a feed table. Spark's file sink commits each batch exactly once, even across restarts."""
    require_settings(tables=data_dir, output_root=root)
    writer = build_stream_writer(df, root, table_name, interval_s).options(
        **PARQUET_PAGE_CHECK_OPTIONS if table_name in DOCUMENT_TABLES else {}
    )
    return writer.start(table_path(data_dir, table_name), "parquet", compression="zstd")
