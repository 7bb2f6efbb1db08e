"""Publish hourly journey counts for the busiest lines and all modes."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.plans.activity import count_lines_and_modes, top_lines_and_modes
from transitpulse.plans.measurements import activity_points
from transitpulse.settings import FEED, TOP_N, require_settings
from transitpulse.sinks.points import PointSink
from transitpulse.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ActivityRun:
    """The published points and the counts of rows read, rows with a line and rows skipped for an invalid path."""

    points: DataFrame
    rows_read: int
    rows_with_line: int
    rows_skipped: int


def publish_hourly_activity(
    journeys: DataFrame, sink: PointSink, feed: str = FEED, top_n: int = TOP_N
) -> ActivityRun:
    """Write a point for each of the `top_n` lines and for each mode, per source and hour.

    `journeys` may use any format from `plans.activity`. Rows without an hour come from invalid paths and are skipped.
    The input is scanned once: lines, modes and run statistics all come from the same small table of counts.
    """
    require_settings(sink=sink, feed=feed)
    counts = materialize(count_lines_and_modes(journeys))
    is_line = F.col("kind") == "line"
    has_valid_path = F.col("hour_start").isNotNull()
    is_named_line = is_line & has_valid_path & F.col("name").isNotNull()

    points = activity_points(
        top_lines_and_modes(counts.filter(has_valid_path), top_n), feed
    )
    sink.write(points)

    sum_exprs = [
        F.sum(F.when(condition, F.col("journeys_count")))
        for condition in (is_line, is_named_line, is_line & ~has_valid_path)
    ]
    rows_read, rows_with_line, rows_skipped = (
        total or 0 for total in counts.agg(*sum_exprs).first()
    )
    log.info(
        "read %d rows, %d with a line; skipped %d for their path",
        rows_read,
        rows_with_line,
        rows_skipped,
    )
    published_points = points.select(
        "source", "dt", "hr", "kind", "name", "journeys_count", "point"
    )
    return ActivityRun(published_points, rows_read, rows_with_line, rows_skipped)
