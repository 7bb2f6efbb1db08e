"""Compact the raw zone's small files into a few larger files per hour, leaving the input unchanged."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.text import utf8_size
from transitpulse.operators.lookup import join_lookup
from transitpulse.settings import require_settings
from transitpulse.sinks.tables import OutputTable
from transitpulse.sources.raw_zone import filter_valid_paths
from transitpulse.workspace import materialize

TARGET_CONTENT_BYTES = 512_000_000
_HOUR_COLUMNS = ["dt", "hr"]

# Shuffle lines in contiguous chunks so adjacent lines still compress well and very large files can still be split.
_LINES_PER_CHUNK = 1_000


class CopyMismatchError(RuntimeError):
    """The compacted copy's line or byte counts differ from the input, so it was not published."""


@dataclass(frozen=True)
class CompactionRun:
    """The compacted table, statistics for each hour written, and the invalid paths that were skipped."""

    copy: OutputTable
    hours: DataFrame
    skipped_paths: DataFrame


def compact_raw_zone(
    raw_lines: DataFrame, root: str, target_bytes: int = TARGET_CONTENT_BYTES
) -> CompactionRun:
    """Write each line with its path and line number into files holding about `target_bytes` of content.

    Affected hourly partitions are overwritten. Each is read back and validated against the input before publishing.
    """
    require_settings(output_root=root)
    spark = raw_lines.sparkSession
    lines = filter_valid_paths(raw_lines).select(
        "path", "line_no", "content", *_HOUR_COLUMNS
    )
    invalid_path = F.when(F.col("hour_start").isNull(), F.col("path"))
    sizes = materialize(
        _sizes(raw_lines.withColumn("path", invalid_path), *_HOUR_COLUMNS, "path")
    )
    expected = sizes.filter(F.col("path").isNull()).drop("path")
    compacted_table = OutputTable(spark, f"{root}/lines", _HOUR_COLUMNS, gather=False)
    with compacted_table.replacing_partitions(
        _arrange_in_files(lines, expected, target_bytes)
    ) as staged_lines:
        hourly_stats = materialize(_summarize_partitions(staged_lines))
        _verify_copy(hourly_stats.select(*expected.columns), expected)
    skipped_table = OutputTable(spark, f"{root}/skipped_paths")
    skipped_table.replace_all(sizes.select("path").dropna())
    return CompactionRun(compacted_table, hourly_stats, skipped_table.read())


def _sizes(lines: DataFrame, *keys: str) -> DataFrame:
    content_bytes = F.sum(utf8_size("content")).alias("content_bytes")
    return lines.groupBy(*keys).agg(F.count("*").alias("line_count"), content_bytes)


def _arrange_in_files(
    lines: DataFrame, sizes: DataFrame, target_bytes: int
) -> DataFrame:
    """Split each hour into shards based on its size, and repartition so each shard goes to one task."""
    total_bytes = sizes.agg(F.sum("content_bytes")).first()[0] or 0
    # Extra partitions reduce hash collisions that would put shards of the same hour in one file.
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        4 * math.ceil(total_bytes / target_bytes),
    )
    shard_counts = sizes.select(
        *_HOUR_COLUMNS,
        F.greatest(F.ceil(F.col("content_bytes") / target_bytes), F.lit(1)).alias(
            "shards"
        ),
    )
    shard_id = F.pmod(
        F.xxhash64("path", F.floor(F.col("line_no") / _LINES_PER_CHUNK)), "shards"
    )
    return (
        join_lookup(lines, shard_counts, _HOUR_COLUMNS)
        .repartition(num_partitions, *_HOUR_COLUMNS, shard_id)
        .select(*lines.columns)
    )


def _summarize_partitions(staged_lines: DataFrame) -> DataFrame:
    file_sizes = _sizes(
        staged_lines.withColumn("file", F.input_file_name()),
        *_HOUR_COLUMNS,
        "path",
        "file",
    )
    return file_sizes.groupBy(*_HOUR_COLUMNS).agg(
        F.count_distinct("path").alias("input_files"),
        F.sum("line_count").alias("line_count"),
        F.sum("content_bytes").alias("content_bytes"),
        F.count_distinct("file").alias("output_files"),
    )


def _verify_copy(actual: DataFrame, expected: DataFrame) -> None:
    mismatch = (
        actual.unionByName(expected)
        .groupBy(*expected.columns)
        .count()
        .filter("count <> 2")
        .first()
    )
    if mismatch:
        raise CopyMismatchError(
            f"the copy of dt={mismatch['dt']} hr={mismatch['hr']} differs from the input"
        )
