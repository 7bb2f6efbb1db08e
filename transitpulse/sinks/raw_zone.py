"""Write documents to the raw zone with exact file names, which Spark's built-in writers do not support."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.session import session_settings
from transitpulse.storage import Folder
from transitpulse.tasks.files import FileWriter, land_files, put_file
from transitpulse.workspace import materialize

# Limit memory use: Arrow batches default to 64 MB, and each task buffers several but writes one file at a time.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def land_documents(
    documents: DataFrame, root: str, write_file: FileWriter = put_file
) -> DataFrame:
    """Eagerly write each `content` to its `hdfs_path` under `root`. A failed write does not abort the others.

    Returns each `hdfs_path` with its `kept_id` and either the write latency (`hdfs_ms`) or a `landing_error`.
    Each task writes its own partition without a shuffle. Rows that share a path must be duplicates.
    Batches are limited to a few megabytes regardless of partition size, but a larger document is never split.
    """
    uri = Folder(documents.sparkSession, root).uri
    attempts = documents.select("hdfs_path", "kept_id", "content").mapInArrow(
        lambda batches: land_files(batches, uri, write_file),
        "hdfs_path string, kept_id long, hdfs_ms long, error string",
    )
    latency_ms = F.max("hdfs_ms")
    error = F.when(latency_ms.isNull(), F.max("error")).alias("landing_error")
    with session_settings(documents.sparkSession, _SMALL_BATCH_SETTINGS):
        return materialize(
            attempts.groupBy("hdfs_path", "kept_id").agg(
                latency_ms.alias("hdfs_ms"), error
            )
        )
