"""Queries for file counts and data volume in the raw zone."""

from pyspark.sql import DataFrame, SparkSession

from transitpulse.jobs.compaction import compact_raw_zone
from transitpulse.jobs.hourly_volume import publish_hourly_volume
from transitpulse.plans import dashboard, quality, volume
from transitpulse.queries.inputs import read_journeys, create_scratch_sink
from transitpulse.sources.tables import read_with_path_partitions, read_table
from transitpulse.workspace import new_scratch_path


def hourly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish file and byte counts per source and hour as points, latest hour first."""
    return publish_hourly_volume(
        read_with_path_partitions(spark, data_dir, "raw_files"),
        create_scratch_sink(spark),
    ).points


def path_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw file with the date and hour partitions from its path, using both strict and lenient parsing."""
    return volume.build_partition_inventory(read_table(spark, data_dir, "raw_files"))


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly file counts with the expected 30 per poller, zero-filling missing hours."""
    return volume.completeness(
        volume.compute_hourly_volume(
            read_with_path_partitions(spark, data_dir, "raw_files")
        )
    )


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose byte count is under half or over twice the source's recent median."""
    return volume.detect_volume_anomalies(
        volume.compute_hourly_volume(
            read_with_path_partitions(spark, data_dir, "raw_files")
        )
    )


def stale_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical documents from the same source."""
    return quality.find_stale_runs(
        read_with_path_partitions(spark, data_dir, "raw_documents")
    )


def raw_zone_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw journey files by hour and return a summary of the verified output."""
    return compact_raw_zone(
        read_with_path_partitions(spark, data_dir, "raw_journeys"),
        new_scratch_path(spark, "compacted"),
    ).hours


def dashboard_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per source and hour with file count, bytes, top line, top mode and delay."""
    files = read_with_path_partitions(spark, data_dir, "raw_files")
    return dashboard.build_hourly_overview(
        files, read_journeys(spark, data_dir), read_table(spark, data_dir, "stop_calls")
    )
