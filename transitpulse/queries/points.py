"""Queries that build, store, export and publish time-series points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.jobs.incremental import split_runs_by_arrival
from transitpulse.jobs.stored_points import (
    CurrentValues,
    Publisher,
    downsample_points,
    export_points,
)
from transitpulse.plans import activity, measurements, stored_points
from transitpulse.plans.polls import succeeded
from transitpulse.queries.inputs import read_journeys, create_scratch_sink
from transitpulse.sinks.points import StoreSink
from transitpulse.sources.tables import read_table
from transitpulse.storage import Folder
from transitpulse.tasks.store import Store
from transitpulse.workspace import materialize, new_scratch_path


def points_mode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each source's hourly mode activity as points without timestamps."""
    counts = activity.count_by_mode(
        read_journeys(spark, data_dir), ["source", "hour_start"]
    )
    points = _publish(measurements.build_untimed_mode_points(counts))
    return points.select("source", "dt", "hr", "mode", "events_count", "point")


def points_line_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten lines by distinct journey count per source and hour."""
    group_keys = ["source", "hour_start"]
    counts = activity.count_journeys_by_line(read_journeys(spark, data_dir), group_keys)
    top_lines = activity.rank_top_lines(
        counts, group_keys, measure="distinct_journeys"
    ).withColumns(
        {
            "kind": F.lit("line"),
            "name": F.col("line"),
            "journeys_count": F.col("distinct_journeys"),
        }
    )
    points = _publish(
        measurements.activity_points(
            top_lines, measurement=measurements.DISTINCT_JOURNEYS_MEASUREMENT
        )
    )
    return points.select(
        "source", "dt", "hr", "line_rank", "line", "journeys_count", "point"
    )


def points_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one health point for each successful poll in the poll log."""
    successful_polls = read_table(spark, data_dir, "poll_log").filter(succeeded())
    distinct_polls = successful_polls.select(
        "poll_id", "source", "ingest_time", *measurements.HEALTH_FIELDS
    ).distinct()
    return _publish(measurements.build_health_points(distinct_polls)).select(
        "poll_id", "point"
    )


def points_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert point writes into a current-values table in two batches, split at the mean `received_at`."""
    writes = read_table(spark, data_dir, "point_writes")
    cutoff_s = writes.agg(F.avg(F.unix_seconds("received_at"))).first()[0] or 0
    table = CurrentValues(spark, new_scratch_path(spark, "current-values"))
    for batch_no, batch_df in split_runs_by_arrival(
        writes, [F.timestamp_seconds(F.lit(int(cutoff_s)))], "received_at"
    ):
        table.merge(batch_df, f"batch {batch_no}")
    return table.read()


def points_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current points as line-protocol text, for backup or bulk loading."""
    return export_points(
        read_table(spark, data_dir, "point_writes"), new_scratch_path(spark, "export")
    )


def points_daily_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample stored hourly points to daily aggregates, deduplicating re-sent hours."""
    return downsample_points(
        read_table(spark, data_dir, "point_writes"),
        new_scratch_path(spark, "daily-points"),
    )


def points_publish_to_store(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the current points to `store` (a file-backed stub by default) and count acknowledgements."""
    store = store or Store(
        Folder(spark, new_scratch_path(spark, "store")).uri, "transit", "metrics"
    )
    points = stored_points.get_latest_points(
        read_table(spark, data_dir, "point_writes"), precision="ns"
    )
    return Publisher(
        spark, new_scratch_path(spark, "receipts"), StoreSink(store)
    ).publish(points)


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measurement's daily series cardinality with the minimum it requires."""
    return stored_points.compute_series_growth(
        read_table(spark, data_dir, "point_writes")
    )


def _publish(points: DataFrame) -> DataFrame:
    points = materialize(points)
    create_scratch_sink(points.sparkSession).write(points)
    return points
