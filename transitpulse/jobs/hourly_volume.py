"""Publish raw zone file counts and byte totals per source and hour."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.plans.measurements import build_volume_points
from transitpulse.plans.volume import compute_hourly_volume
from transitpulse.settings import FEED, require_settings
from transitpulse.sinks.points import PointSink
from transitpulse.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VolumeRun:
    """Published points and run statistics. `files_read` includes skipped files."""

    points: DataFrame
    files_read: int
    files_skipped: int
    points_written: int


def publish_hourly_volume(
    located_files: DataFrame, sink: PointSink, feed: str = FEED
) -> VolumeRun:
    """Aggregate a file listing in one pass, write one point per source and hour, and return them newest first."""
    require_settings(sink=sink, feed=feed)
    hourly_volume = materialize(compute_hourly_volume(located_files, keep_skipped=True))
    has_hour = F.col("hour_start").isNotNull()
    stats = hourly_volume.agg(
        F.sum("files_count"),
        F.sum(F.when(~has_hour, F.col("files_count"))),
        F.count_if(has_hour),
    )
    files_read, files_skipped, points_written = (value or 0 for value in stats.first())
    points = build_volume_points(hourly_volume.filter(has_hour), feed)
    if points_written:
        sink.write(points)
    log.info(
        "read %d files, skipped %d, wrote %d points",
        files_read,
        files_skipped,
        points_written,
    )
    output_df = points.select(
        "source",
        "dt",
        "hr",
        "feed",
        "files_count",
        "total_bytes",
        "hour_start",
        "point",
    )
    return VolumeRun(
        output_df.orderBy(F.desc("hour_start"), "source"),
        files_read,
        files_skipped,
        points_written,
    )
