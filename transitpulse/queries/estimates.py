"""Approximate queries based on sketches, sampling and ML models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from transitpulse.models import (
    delay,
    line_modes,
    line_profiles,
    poll_anomalies,
    volume_forecast,
)
from transitpulse.plans import sampling, sketches
from transitpulse.plans.volume import compute_hourly_volume
from transitpulse.queries.inputs import TRAINING_CUTOFF, read_journeys
from transitpulse.sinks.tables import OutputTable
from transitpulse.sources.tables import read_with_path_partitions, read_table
from transitpulse.workspace import new_scratch_path

log = logging.getLogger(__name__)


def approx_distinct_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per line and hour, then use them to estimate distinct journeys at four aggregation levels."""
    table = OutputTable(spark, new_scratch_path(spark, "journey-sketches"), ["dt"])
    table.replace_partitions(
        sketches.build_journey_sketches(read_journeys(spark, data_dir))
    )
    return sketches.estimate_distinct_journeys(table.read())


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of delay per day and line."""
    return sketches.estimate_delay_percentiles(
        read_table(spark, data_dir, "stop_calls")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines and stops that account for at least 0.5% of all reports."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "stop_calls"))


def sampled_line_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each line's activity from a reproducible 10% sample."""
    return sampling.estimated_line_counts(read_journeys(spark, data_dir))


def hourly_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five records per source and hour."""
    return sampling.hourly_sample(read_journeys(spark, data_dir))


def delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical delays and predict delays for later departures from timetable features."""
    return delay.backtest(read_table(spark, data_dir, "stop_calls"), TRAINING_CUTOFF)


def line_mode_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's vehicle mode from its service patterns and log the accuracy on labelled lines."""
    predictions = line_modes.classify_lines(
        read_journeys(spark, data_dir), read_table(spark, data_dir, "stop_calls")
    )
    log.info(
        "leave-one-out accuracy on lines with a stated mode: %s",
        line_modes.compute_accuracy(predictions),
    )
    return predictions


def line_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines into three clusters by daily activity profile."""
    return line_profiles.cluster_lines(
        line_profiles.build_daily_profiles(read_journeys(spark, data_dir))
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each source's hourly raw bytes from its historical volume."""
    return volume_forecast.backtest(
        compute_hourly_volume(read_with_path_partitions(spark, data_dir, "raw_files")),
        TRAINING_CUTOFF,
    )


def volume_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast raw bytes per source and hour over the next week for storage capacity planning."""
    return volume_forecast.forecast_storage(
        compute_hourly_volume(read_with_path_partitions(spark, data_dir, "raw_files"))
    )


def ingest_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each successful poll by how far its size and latencies deviate from the source's baseline."""
    return poll_anomalies.score_polls(read_table(spark, data_dir, "poll_log"))
