"""Read a raw-zone directory with the schemas of the `raw_files`, `raw_documents` and `raw_journeys` tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from transitpulse.functions.paths import (
    folder_dt,
    folder_hour_start,
    folder_hr,
    folder_source,
    landing_folders,
)
from transitpulse.operators.barrier import evaluate_once
from transitpulse.operators.lookup import join_lookup
from transitpulse.session import limit_listing_parallelism
from transitpulse.settings import FILE_PREFIX
from transitpulse.storage import Folder
from transitpulse.tasks.files import list_folders, read_files
from transitpulse.workspace import materialize, materialize_as_table

RECENT_HOURS = 24
MAX_DOCUMENTS_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_SCHEMA = (
    "path string, modification_time timestamp, length long, is_folder boolean"
)
_HIDDEN_FILE_PATTERN = r"/[._][^/]*\z|\._COPYING_\z"


def add_path_partitions(files: DataFrame, file_prefix: str = FILE_PREFIX) -> DataFrame:
    """Add `source`, `dt`, `hr` and `hour_start` parsed from `path`; all are null if it does not match the layout.

    `hr` is always zero-padded to two digits, and `padded_hour` indicates whether it was already padded in the path.
    """
    parsed_df = files.withColumn("_folders", landing_folders("path", file_prefix))
    with_hour_df = evaluate_once(parsed_df, "hour_start", folder_hour_start("_folders"))
    partition_columns = {
        "source": folder_source("_folders"),
        "dt": folder_dt("_folders"),
        "hr": F.lpad(folder_hr("_folders"), 2, "0"),
        "padded_hour": F.length(folder_hr("_folders")) == 2,
    }
    is_valid_path = F.col("hour_start").isNotNull()
    return with_hour_df.withColumns(
        {
            name: F.when(is_valid_path, value)
            for name, value in partition_columns.items()
        }
    ).drop("_folders")


def filter_valid_paths(df: DataFrame) -> DataFrame:
    """Keep rows whose path matches the raw-zone layout, accepting `hr=8` as well as `hr=08`."""
    return df.filter(F.col("hour_start").isNotNull())


def filter_valid_paths_strict(df: DataFrame) -> DataFrame:
    """Keep rows whose path matches the raw-zone layout with a two-digit hour, as written by the pollers."""
    return df.filter(F.col("padded_hour"))


def get_latest_hours(df: DataFrame, num_hours: int = RECENT_HOURS) -> list[datetime]:
    """Return `num_hours` consecutive hours up to the latest `hour_start`, oldest first; empty if no path is valid."""
    latest_hour_s = df.agg(F.unix_seconds(F.max("hour_start"))).first()[0]
    if latest_hour_s is None:
        return []
    latest_hour = datetime.fromtimestamp(latest_hour_s, timezone.utc)
    return [
        latest_hour - timedelta(hours=offset) for offset in reversed(range(num_hours))
    ]


def filter_by_hours(df: DataFrame, hours: Sequence[datetime]) -> DataFrame:
    """Keep rows from files in the given hourly partitions.

    The predicate is on the path itself, so it is pushed down to the scan: other files are not parsed and, when reading
    directly from a directory, not even opened.
    """
    partition_paths = {
        f"dt={hour.date()}/hr={hr}"
        for hour in hours
        for hr in (hour.hour, f"{hour:%H}")
    }
    file_partition = F.substring_index(F.substring_index("path", "/", -3), "/", 2)
    return filter_valid_paths(df).filter(file_partition.isin(sorted(partition_paths)))


def list_files(
    spark: SparkSession, base: str, dates: Sequence[str] | None = None
) -> DataFrame:
    """List the `path`, `modification_time` and `length` of every file under `base` without opening any.

    Spark's `binaryFile` source skips empty files, which are exactly the ones left by failed polls. The executors
    therefore list the directories directly: first the sources, then the dates, then each date partition recursively,
    restricted to `dates` if given.
    """
    uri = Folder(spark, base).uri
    entries = spark.sql(
        "SELECT '' AS path, TIMESTAMP(NULL) AS modification_time, BIGINT(NULL) AS length, TRUE AS is_folder"
    )
    for _ in ("sources", "days"):
        entries = entries.mapInArrow(
            lambda batches: list_folders(batches, uri, recursive=False), _LISTING_SCHEMA
        )
        entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
    full_path = F.concat(F.lit(unquote(urlsplit(uri).path)), "path")
    if dates is not None:
        entries = entries.filter(
            F.regexp_extract(full_path, ".*/dt=([^/]*)", 1).isin(list(dates))
        )
    entries = entries.mapInArrow(
        lambda batches: list_folders(batches, uri, recursive=True), _LISTING_SCHEMA
    )
    return entries.filter(~F.col("is_folder")).select(
        full_path.alias("path"), "modification_time", "length"
    )


def read_documents(
    spark: SparkSession,
    base: str,
    dates: Sequence[str] | None = None,
    with_empty_files: bool = False,
) -> DataFrame:
    """Read the `path`, `modification_time` and `content` of a single file or of every file under a directory.

    If `dates` is given, only those date partitions are listed. Empty files require a second listing, so they are
    included only when `with_empty_files` is set.
    """
    documents = _to_documents(
        _load(
            spark,
            spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA),
            base,
            dates,
        )
    )
    if not with_empty_files:
        return documents
    empty_files = list_files(spark, base, dates).filter(
        (F.col("length") == 0) & ~F.col("path").rlike(_HIDDEN_FILE_PATTERN)
    )
    return documents.unionByName(
        empty_files.select("path", "modification_time", F.lit("").alias("content"))
    )


def load_document_content(files: DataFrame, root: str) -> DataFrame:
    """Add `content` by reading each `path` under `root`, without listing directories or opening other files."""
    spark = files.sparkSession
    uri = Folder(spark, root).uri
    # Repartition explicitly: the path rows are so small that Spark would assign them all to one task.
    repartitioned_df = files.repartition(spark.sparkContext.defaultParallelism, "path")
    schema = StructType([*files.schema, StructField("content", StringType())])
    return repartitioned_df.mapInArrow(lambda batches: read_files(batches, uri), schema)


def stream_documents(
    spark: SparkSession, base: str, max_files: int = MAX_DOCUMENTS_PER_BATCH
) -> DataFrame:
    """Stream documents with the schema of `read_documents`. Each file is emitted once, shortly after it lands."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_documents(
        reader.load(base, recursiveFileLookup=True, maxFilesPerTrigger=max_files)
    )


def read_lines(
    spark: SparkSession, base: str, dates: Sequence[str] | None = None
) -> DataFrame:
    """Read each line's `path`, `content` and input split offset (`split_start`). Large files span several splits."""
    lines = _load(spark, spark.read.format("text"), base, dates)
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return lines.select(
        _normalized_path(), split_start, F.col("value").alias("content")
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` to the output of `read_lines`, which must be unshuffled and contain complete files."""
    split_keys = ["path", "split_start"]
    indexed_df = materialize_as_table(
        lines.withColumn("line_no", F.monotonically_increasing_id()), "lines"
    )
    split_stats = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("line_no").alias("last")
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("path").orderBy("split_start")
    ) - F.col("last")
    joined_df = join_lookup(
        indexed_df,
        materialize(split_stats.select(*split_keys, line_offset.alias("shift"))),
        split_keys,
        "inner",
    )
    return joined_df.withColumn("line_no", F.col("line_no") + F.col("shift")).drop(
        "split_start", "shift"
    )


def _load(
    spark: SparkSession, reader: DataFrameReader, base: str, dates: Sequence[str] | None
) -> DataFrame:
    with limit_listing_parallelism(spark):
        return reader.load(
            base if dates is None else _find_day_globs(spark, base, dates),
            recursiveFileLookup=True,
        )


def _find_day_globs(spark: SparkSession, base: str, dates: Sequence[str]) -> list[str]:
    """Return globs for the date partitions that exist. `base` may be the raw-zone root or one source's directory."""
    patterns = [f"{prefix}dt={date}" for date in dates for prefix in ("source=*/", "")]
    base_folder = Folder(spark, base)
    return [f"{base}/{pattern}" for pattern in patterns if base_folder.count(pattern)]


def _normalized_path() -> Column:
    """Return each row's input file path without scheme, host or percent-encoding."""
    encoded_path = F.regexp_replace("_metadata.file_path", r"^\w+:(//[^/]*)?", "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias("path")


def _to_documents(files: DataFrame) -> DataFrame:
    return files.select(
        _normalized_path(),
        F.col("modificationTime").alias("modification_time"),
        F.col("content").cast("string").alias("content"),
    )
