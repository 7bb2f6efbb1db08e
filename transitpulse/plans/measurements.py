"""Time-series measurements for the dashboard. Each function adds line protocol point columns to its input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import hour_of_day, utc_dt, utc_hr
from transitpulse.functions.line_protocol import (
    float_fields,
    point_columns,
    identity_mapping,
)
from transitpulse.settings import (
    FEED,
    HEALTH_MEASUREMENT,
    LINE_MEASUREMENT,
    MODE_MEASUREMENT,
    VOLUME_MEASUREMENT,
)

HEALTH_FIELDS = [
    "payload_bytes",
    "fetch_ms",
    "hdfs_ms",
    "kafka_partition",
    "kafka_offset",
]
DASHBOARD_MEASUREMENT = "pt_dashboard_hourly"
DELAY_MEASUREMENT = "pt_delay_hourly"
DISTINCT_JOURNEYS_MEASUREMENT = "pt_line_journeys_hourly"


def build_volume_points(volume: DataFrame, feed: str = FEED) -> DataFrame:
    """Build points with the file count and total bytes per `source` and `hour_start`."""
    tagged = volume.withColumns(
        {"feed": F.lit(feed), "dt": utc_dt("hour_start"), "hr": utc_hr("hour_start")}
    )
    tags = identity_mapping("source", "feed", "dt", "hr")
    fields = identity_mapping("files_count", "total_bytes")
    return tagged.withColumns(
        point_columns(VOLUME_MEASUREMENT, tags, fields, "hour_start")
    )


def activity_points(
    counts: DataFrame, feed: str = FEED, measurement: str = LINE_MEASUREMENT
) -> DataFrame:
    """Build `journeys_count` points with `name` as the line or mode tag, based on `kind`. `hr` is not zero-padded."""
    tagged = counts.withColumns(
        {"dt": utc_dt("hour_start"), "hr": hour_of_day("hour_start").cast("string")}
    )
    dimension_tags = {
        kind: F.when(F.col("kind") == kind, F.col("name")) for kind in ("line", "mode")
    }
    tags = {
        "feed": F.lit(feed),
        **identity_mapping("source", "dt", "hr"),
        **dimension_tags,
    }
    return tagged.withColumns(
        point_columns(
            measurement, tags, identity_mapping("journeys_count"), "hour_start"
        )
    )


def build_untimed_mode_points(counts: DataFrame) -> DataFrame:
    """Build mode activity points in a separate measurement. The hour is only a tag; the store sets the timestamp."""
    tagged = counts.withColumns(
        {"dt": utc_dt("hour_start"), "hr": utc_hr("hour_start")}
    )
    tags = identity_mapping("source", "dt", "hr", "mode")
    return tagged.withColumns(
        point_columns(MODE_MEASUREMENT, tags, identity_mapping("events_count"))
    )


def build_health_points(successful_polls: DataFrame, feed: str = FEED) -> DataFrame:
    """Build one point per successful poll, using the health fields present in the input."""
    fields = {
        **identity_mapping(
            *[name for name in HEALTH_FIELDS if name in successful_polls.columns]
        ),
        "success": F.lit(1),
    }
    tags = {"source": "source", "feed": F.lit(feed)}
    return successful_polls.withColumns(
        point_columns(HEALTH_MEASUREMENT, tags, fields, "ingest_time", precision="ns")
    )


def panel_points(figures: DataFrame, feed: str = FEED) -> DataFrame:
    """Build one point per dashboard metric, with `amount` as a floating-point field."""
    tags = {"feed": F.lit(feed), **identity_mapping("source", "panel", "name")}
    return figures.withColumns(
        point_columns(DASHBOARD_MEASUREMENT, tags, float_fields("amount"), "hour_start")
    )


def live_panel_points(figures: DataFrame, feed: str = FEED) -> DataFrame:
    """Build line and mode points with `activity_points`, and delay points in a separate measurement."""
    tags = {"feed": F.lit(feed), "source": "source"}
    fields = float_fields("avg_delay_s", "p95_delay_s")
    delays = figures.filter("kind = 'delay'").withColumns(
        point_columns(DELAY_MEASUREMENT, tags, fields, "hour_start")
    )
    return activity_points(figures.filter("kind <> 'delay'"), feed).unionByName(
        delays, allowMissingColumns=True
    )
