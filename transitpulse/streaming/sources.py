"""Streaming sources for the feed tables: read new files as they arrive, or replay a stored table."""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from transitpulse.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    scan_with_batch_size,
    table_path,
)
from transitpulse.storage import Folder
from transitpulse.workspace import new_scratch_path

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_MIN_FILES_PER_BATCH = 4


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream files from a table's directory as they arrive, at most `max_files` per micro-batch."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(TABLE_SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", max_files
        )
        return reader.parquet(table_path(data_dir, table_name))

    return scan_with_batch_size(spark, table_name, read_stream)


class IncrementalRowCounter:
    """Maintains a running row count across the given tables. Each call reads only the Parquet footers of new files."""

    def __init__(self, spark: SparkSession, data_dir: str, table_names: Sequence[str]):
        self._spark = spark
        self._paths = [table_path(data_dir, name) for name in table_names]
        self._files: set[str] = set()
        self._rows = 0

    def __call__(self) -> int:
        reader = self._spark.read.schema("unused int")
        if new_files := set(reader.parquet(*self._paths).inputFiles()) - self._files:
            self._rows += reader.parquet(*map(unquote, new_files)).count()
            self._files |= new_files
        return self._rows


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] = ("*",),
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of about `batches` micro-batches, or more if it is very large.

    A table with enough files is streamed in place. Spark cannot split a file across batches, so a table with too few
    is first rewritten as smaller files in the shared scratch directory, keeping only the requested `columns`.
    """
    target_file_count = batches * _MIN_FILES_PER_BATCH
    if _count_files(spark, data_dir, table_name) < target_file_count:
        df = read_table(spark, data_dir, table_name).select(*columns)
        data_dir = new_scratch_path(spark, "replay")
        rows_per_file = math.ceil(df.count() / target_file_count)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            table_path(data_dir, table_name)
        )
    files_per_batch = min(
        math.ceil(_count_files(spark, data_dir, table_name) / batches),
        MAX_FILES_PER_BATCH,
    )
    return stream_table(spark, data_dir, table_name, files_per_batch).select(*columns)


def _count_files(spark: SparkSession, data_dir: str, table_name: str) -> int:
    return Folder(spark, table_path(data_dir, table_name)).count("[^._]*")
