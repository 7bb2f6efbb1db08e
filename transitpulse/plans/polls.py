"""Poller health metrics derived from the poll log. Duplicate log rows are counted once."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from transitpulse.functions.clock import (
    HOUR_S,
    period_number,
    seconds_between,
    start_of_hour,
)
from transitpulse.operators.sequences import with_previous
from transitpulse.settings import POLL_INTERVAL_S

OUTAGE_AFTER_S = 3 * POLL_INTERVAL_S
ALERT_AFTER_FAILURES = 3


def succeeded() -> Column:
    return F.col("outcome") == "ok"


def poll_position() -> Column:
    """Return the sort key that orders polls within a source."""
    return F.struct("ingest_time", "poll_id")


def compute_hourly_health(polls: DataFrame) -> DataFrame:
    """Count poll outcomes per source and hour, and aggregate bytes and latencies for successful polls."""
    metrics = [
        F.when(succeeded(), F.col(name)).alias(name)
        for name in ("payload_bytes", "fetch_ms", "hdfs_ms")
    ]
    hour_start = start_of_hour("ingest_time").alias("hour_start")
    distinct_polls = polls.select(
        "poll_id", "source", hour_start, "outcome", *metrics
    ).distinct()
    outcome_conditions = {
        "polls": F.lit(True),
        "ok_polls": succeeded(),
        "http_errors": F.col("outcome") == "http_error",
        "hdfs_errors": F.col("outcome") == "hdfs_error",
        "other_errors": ~F.col("outcome").isin("ok", "http_error", "hdfs_error"),
    }
    return distinct_polls.groupBy("source", "hour_start").agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        ],
        (F.count_if(succeeded()) / F.count("*")).alias("success_rate"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).alias("total_bytes"),
        F.avg("fetch_ms").alias("avg_fetch_ms"),
        F.percentile("fetch_ms", 0.95).alias("p95_fetch_ms"),
        F.percentile("hdfs_ms", 0.95).alias("p95_hdfs_ms"),
    )


def find_outages(polls: DataFrame, min_gap_s: float = OUTAGE_AFTER_S) -> DataFrame:
    """Find gaps longer than `min_gap_s` between a source's successful polls.

    The cause is `failing` if the gap contains failed polls and `stopped` otherwise.
    """
    polls_by_timestamp = (
        polls.select("poll_id", "source", "ingest_time", succeeded().alias("ok"))
        .groupBy("source", "ingest_time")
        .agg(F.bool_or("ok").alias("ok"), F.count_distinct("poll_id").alias("polls"))
    )
    success_time = F.when(F.col("ok"), F.col("ingest_time"))
    hour = period_number("ingest_time", HOUR_S)
    gaps = (
        with_previous(
            polls_by_timestamp,
            ["source"],
            F.col("ingest_time"),
            hour,
            success_time,
            "gap_start",
        )
        .groupBy("source", "gap_start")
        .agg(
            F.max(success_time).alias("gap_end"),
            seconds_between("gap_start", F.max(success_time)).alias("gap_s"),
            F.sum(F.when(F.col("ok"), 0).otherwise(F.col("polls"))).alias(
                "failed_polls"
            ),
        )
    )
    cause = F.when(F.col("failed_polls") == 0, "stopped").otherwise("failing")
    return gaps.filter(F.col("gap_s") > min_gap_s).withColumn("cause", cause)


def find_failure_runs(
    distinct_polls: DataFrame, alert_threshold: int = ALERT_AFTER_FAILURES
) -> DataFrame:
    """Find every maximal run of consecutive failed polls per source.

    `first` and `cleared` are the sort keys of the run's first poll and of the success that ends it. `raised_at` is
    the time the failure count reaches `alert_threshold`, or null for shorter runs.

    Partial runs are computed per hour, and only those at an hour boundary are merged per source. Regardless of
    its length, a run collects at most `alert_threshold` polls from each hour it spans.
    """
    enclosed_by = F.when(F.col("piece") > 0, F.col("cleared"))
    merge_window = Window.partitionBy("source", "enclosed_by").orderBy("hour", "piece")
    first_failures = F.col("opening")
    return (
        _build_hourly_partial_runs(distinct_polls, alert_threshold)
        .withColumn("enclosed_by", enclosed_by)
        .withColumn("run", _count_prior_successes(merge_window))
        .groupBy("source", "enclosed_by", "run")
        .agg(
            F.sum("failed_polls").alias("failed_polls"),
            F.max("cleared").alias("cleared"),
            F.sort_array(F.flatten(F.collect_list(first_failures))).alias("opening"),
        )
        .filter(F.col("failed_polls") > 0)
        .select(
            "source",
            F.get(first_failures, 0)["position"].alias("first"),
            F.get(first_failures, 0)["outcome"].alias("first_outcome"),
            F.get(first_failures, alert_threshold - 1)["position"]["ingest_time"].alias(
                "raised_at"
            ),
            "failed_polls",
            "cleared",
        )
    )


def _build_hourly_partial_runs(
    distinct_polls: DataFrame, max_collected_failures: int
) -> DataFrame:
    """Split each source's hourly polls into partial runs after every success.

    Each partial run stores its first failures in `opening` and the success that ends it in `cleared`.
    """
    hour = period_number("ingest_time", HOUR_S)
    polls = distinct_polls.withColumns(
        {
            "hour": hour,
            "position": poll_position(),
            "cleared": F.when(succeeded(), poll_position()),
        }
    )
    should_collect = ~succeeded() & (F.col("place") <= max_collected_failures)
    return (
        polls.withColumn(
            "piece",
            _count_prior_successes(
                Window.partitionBy("source", "hour").orderBy("position")
            ),
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("source", "hour", "piece").orderBy("position")
            ),
        )
        .groupBy("source", "hour", "piece")
        .agg(
            F.count_if(~succeeded()).alias("failed_polls"),
            F.max("cleared").alias("cleared"),
            F.collect_list(
                F.when(should_collect, F.struct("position", "outcome"))
            ).alias("opening"),
        )
        .filter((F.col("failed_polls") > 0) | (F.col("piece") == 0))
    )


def _count_prior_successes(window: WindowSpec) -> Column:
    return F.count("cleared").over(window.rowsBetween(Window.unboundedPreceding, -1))
