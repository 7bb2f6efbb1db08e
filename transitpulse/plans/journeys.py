"""Journey sessionization and status tracking. The merge functions can be reapplied to their own output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.clock import period_number, seconds_between
from transitpulse.operators.ranking import latest_with_totals
from transitpulse.plans.calls import delay_s, is_call

SESSION_GAP_S = 600


def aggregate_spans(journeys: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Pre-aggregate records into one span per journey and `gap_s` time bucket, which cannot contain a session gap.

    This bounds the rows per journey by the number of buckets, regardless of how often it is reported.
    """
    return (
        journeys.groupBy("journey", period_number("ingest_time", gap_s).alias("period"))
        .agg(
            F.min("ingest_time").alias("first_seen"),
            F.max("ingest_time").alias("last_seen"),
            F.count("*").alias("record_count"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Merge each journey's spans into sessions when they overlap or are at most `gap_s` apart."""
    journey_window = Window.partitionBy("journey").orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        journey_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "breaks", seconds_between(max_previous_end, "first_seen") > gap_s
        )
        .withColumn("session", F.count_if("breaks").over(journey_window))
        .groupBy("journey", "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("record_count").alias("record_count"),
        )
        .drop("session")
    )


def compute_statuses(reports: DataFrame) -> DataFrame:
    """Compute each journey's status: the next stop in its latest poll and its maximum delay."""
    return merge_statuses(
        reports.filter(is_call()).select(
            "journey_ref",
            F.col("ingest_time").alias("first_seen"),
            F.col("ingest_time").alias("last_seen"),
            (-F.col("stop_order").cast("long")).alias("nearness"),
            "report_id",
            "line_ref",
            F.col("stop_ref").alias("next_stop"),
            "departure_status",
            delay_s().alias("delay_s"),
            delay_s().alias("max_delay_s"),
        )
    )


def merge_statuses(partial: DataFrame) -> DataFrame:
    """Merge partial statuses into one per journey. The result is independent of processing order."""
    return latest_with_totals(
        partial,
        ["journey_ref"],
        ["last_seen", "nearness", "report_id"],
        first_seen=F.min("first_seen"),
        max_delay_s=F.max("max_delay_s"),
    )
