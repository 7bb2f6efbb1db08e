"""Raw zone volume metrics, computed from file paths and sizes only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.clock import DAY_S, HOUR_S, hour_from_parts
from transitpulse.functions.text import null_if_empty
from transitpulse.settings import POLL_INTERVAL_S
from transitpulse.sources.raw_zone import filter_valid_paths_strict

BASELINE_HOURS = 24
MIN_BASELINE_HOURS = 3
ALERT_FACTOR = 2

# Patterns that extract `dt=` and `hr=` partition values from anywhere in a path.
_PARTITION_PATTERNS = {
    "dt": r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})",
    "hr_strict": r"hr=([0-9]{2})",
    "hr_lenient": r"hr=([0-9]{1,2})",
}


def build_partition_inventory(files: DataFrame) -> DataFrame:
    """List every file, including those with invalid paths, with any date and hour parsed from its path."""
    partition_cols = {
        name: null_if_empty(F.regexp_extract("path", pattern, 1))
        for name, pattern in _PARTITION_PATTERNS.items()
    }
    return (
        files.select("path", "length")
        .withColumns(partition_cols)
        .withColumns(
            {
                "hr_int": F.col("hr_lenient").cast("int"),
                "hour_start": hour_from_parts("dt", "hr_lenient"),
            }
        )
    )


def compute_hourly_volume(
    raw_files: DataFrame, keep_skipped: bool = False
) -> DataFrame:
    """Compute `files_count`, `empty_files` and `total_bytes` for each source and hour that has files.

    Only paths with a two-digit hour are counted. With `keep_skipped`, the rest are grouped into one row with null keys.
    """
    keys = ["source", "hour_start"]
    if keep_skipped:
        files = raw_files.withColumns(
            {name: F.when(F.col("padded_hour"), F.col(name)) for name in keys}
        )
    else:
        files = filter_valid_paths_strict(raw_files)
    return files.groupBy(*keys).agg(
        F.count("*").alias("files_count"),
        F.count_if(F.col("length") == 0).alias("empty_files"),
        F.sum("length").alias("total_bytes"),
    )


def completeness(
    volume: DataFrame, poll_interval_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Compare each source's hourly file count with the expected number of polls, zero-filling missing hours."""
    hour_s = F.unix_seconds("hour_start")
    next_hour_s = F.lead(hour_s).over(
        Window.partitionBy("source").orderBy("hour_start")
    )
    spans = volume.withColumn("until_s", F.coalesce(next_hour_s - HOUR_S, hour_s))
    # Explode by day and then by hour, so a file with an outlier date cannot produce an oversized array.
    days = spans.withColumn(
        "day_s", F.explode(F.sequence(hour_s, "until_s", F.lit(DAY_S)))
    )
    day_end_s = F.least(F.col("day_s") + DAY_S - HOUR_S, "until_s")
    hours = days.withColumn(
        "filled_s", F.explode(F.sequence("day_s", day_end_s, F.lit(HOUR_S)))
    )
    has_files = F.col("filled_s") == hour_s
    filled = hours.select(
        "source",
        F.timestamp_seconds("filled_s").alias("hour_start"),
        *[
            F.when(has_files, F.col(name)).otherwise(0).alias(name)
            for name in ("files_count", "empty_files")
        ],
        F.col("hour_start").alias("last_data_hour"),
    )
    missing = F.greatest(
        HOUR_S // poll_interval_s - F.col("files_count") + F.col("empty_files"),
        F.lit(0),
    )
    return filled.select(
        *filled.columns[:-1], missing.alias("missing_files"), "last_data_hour"
    )


def detect_volume_anomalies(
    volume: DataFrame, factor: float = ALERT_FACTOR
) -> DataFrame:
    """Classify each hour's byte volume as low, high or normal against the source's trailing 24-hour median."""
    baseline_window = (
        Window.partitionBy("source")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-BASELINE_HOURS * HOUR_S, -HOUR_S)
    )
    has_history = F.count("*").over(baseline_window) >= MIN_BASELINE_HOURS
    baseline = F.when(
        has_history, F.percentile("total_bytes", 0.5).over(baseline_window)
    )
    state = (
        F.when(F.col("baseline_bytes").isNull(), "unknown")
        .when(F.col("total_bytes") < F.col("baseline_bytes") / factor, "low")
        .when(F.col("total_bytes") > F.col("baseline_bytes") * factor, "high")
        .otherwise("normal")
    )
    with_baseline = volume.select(
        "source", "hour_start", "total_bytes", baseline.alias("baseline_bytes")
    )
    return with_baseline.withColumn("state", state)
