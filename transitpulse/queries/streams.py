"""Queries that run each streaming job to completion on a replay of its input table."""

from pyspark.sql import DataFrame, SparkSession

from transitpulse.plans.calls import CALL_KEY, DEPARTURE_TIMES, REPORT_ORDER
from transitpulse.queries.inputs import create_scratch_sink
from transitpulse.sources.tables import read_table
from transitpulse.streaming.activity import DistinctJourneys, ModeActivity, TopLines
from transitpulse.streaming.health import RunHealthMonitor
from transitpulse.streaming.journeys import (
    JourneySessions,
    JourneyStatus,
    SlidingDelays,
)
from transitpulse.streaming.landing import RawLanding, SilverStream
from transitpulse.streaming.monitoring import FailureAlerts, UnannouncedFiles
from transitpulse.streaming.panels import LivePanels
from transitpulse.streaming.sources import replay_table
from transitpulse.streaming.volume import HourlyVolume
from transitpulse.workspace import new_scratch_path

_JOURNEY_COLUMNS = [
    "record_id",
    "ingest_time",
    "line_ref",
    "vehicle_mode",
    "journey_ref",
]


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into the raw zone and count successes, failures and bytes per hour."""
    return RawLanding(spark, _root(spark)).drain(
        replay_table(spark, data_dir, "feed_responses")
    )


def stream_silver_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten documents into the journeys table as they arrive."""
    journeys = SilverStream(spark, _root(spark)).drain(
        replay_table(spark, data_dir, "raw_documents")
    )
    return journeys.drop("source", "delays")


def stream_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top-line, mode and delay panel metrics in the point sink from streaming records and estimates."""
    records = replay_table(
        spark, data_dir, "journey_records", ["source", *_JOURNEY_COLUMNS]
    )
    reports = replay_table(
        spark, data_dir, "stop_calls", ["source", "ingest_time", *DEPARTURE_TIMES]
    )
    return LivePanels(spark, _root(spark), create_scratch_sink(spark)).drain(
        records, reports
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly file and byte counts from the summary topic."""
    job = HourlyVolume(spark, _root(spark), create_scratch_sink(spark))
    return job.drain(replay_table(spark, data_dir, "summary_messages"))


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly mode activity, separating out records that exceed the two-hour allowed lateness."""
    return ModeActivity(spark, _root(spark)).drain(
        replay_table(spark, data_dir, "journey_records")
    )


def stream_top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ten busiest lines per hour as records arrive."""
    return TopLines(spark, _root(spark)).drain(_replay_journey_records(spark, data_dir))


def stream_distinct_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact count of distinct journeys per hour and line."""
    return DistinctJourneys(spark, _root(spark)).drain(
        _replay_journey_records(spark, data_dir)
    )


def stream_journey_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session durations per journey, starting a new session after a gap of more than ten minutes."""
    return JourneySessions(spark, _root(spark)).drain(
        _replay_journey_records(spark, data_dir)
    )


def stream_delay_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay per line over a one-hour window that slides every 15 minutes."""
    reports = replay_table(
        spark, data_dir, "stop_calls", ["line_ref", "ingest_time", *DEPARTURE_TIMES]
    )
    return SlidingDelays(spark, _root(spark)).drain(reports)


def stream_journey_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each journey's next stop and delay from a stream of out-of-order estimates."""
    columns = [
        *CALL_KEY,
        *REPORT_ORDER,
        "line_ref",
        "stop_ref",
        *DEPARTURE_TIMES,
        "departure_status",
    ]
    return JourneyStatus(spark, _root(spark)).drain(
        replay_table(spark, data_dir, "stop_calls", columns)
    )


def stream_unannounced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files with no matching summary message within ten minutes."""
    files, messages = (
        replay_table(spark, data_dir, name)
        for name in ("raw_files", "summary_messages")
    )
    return UnannouncedFiles(spark, _root(spark)).drain(files, messages)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a source fails three consecutive polls, and clear it on the next success."""
    polls = replay_table(
        spark, data_dir, "poll_log", ["poll_id", "source", "ingest_time", "outcome"]
    )
    return FailureAlerts(spark, _root(spark)).drain(polls)


def stream_run_health_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish row count, duration, backlog and status points for each micro-batch of the distinct-journeys stream."""
    root = _root(spark)
    total_rows = read_table(spark, data_dir, "journey_records").count()
    monitor = RunHealthMonitor(
        spark,
        root,
        "distinct_journeys",
        create_scratch_sink(spark),
        rows_available=lambda: total_rows,
    )
    monitor.watch(
        DistinctJourneys(spark, root).start(
            _replay_journey_records(spark, data_dir), interval_s=None
        )
    )
    return monitor.read()


def _replay_journey_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "journey_records", _JOURNEY_COLUMNS)


def _root(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
