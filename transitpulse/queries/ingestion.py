"""Queries for ingestion, the summary topic and poller health."""

from pyspark.sql import DataFrame, SparkSession

from transitpulse.jobs.dashboard import FeedToDashboard
from transitpulse.jobs.fault_drill import simulate_outages
from transitpulse.jobs.ingest import Ingestion
from transitpulse.jobs.replay import replay_summaries
from transitpulse.jobs.validation import validate_summaries
from transitpulse.plans import flat_tables, messages, polls
from transitpulse.queries.inputs import create_scratch_sink
from transitpulse.settings import SUMMARY_TOPIC
from transitpulse.sinks.topic import FolderTopic
from transitpulse.sources.tables import (
    read_for_parsing,
    read_with_path_partitions,
    read_table,
)
from transitpulse.workspace import new_scratch_path


def ingest_polls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each valid response, publish its summary message and health point, and return one row per success."""
    root = new_scratch_path(spark, "ingestion")
    ingestion = Ingestion(
        spark,
        root,
        FolderTopic(spark, root, SUMMARY_TOPIC),
        health_sink=create_scratch_sink(spark),
    )
    return ingestion.run(read_for_parsing(spark, data_dir, "feed_responses")).successes


def ingest_faults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with simulated five-minute storage and topic outages every hour and return each poll's actual outcome."""
    responses = read_for_parsing(spark, data_dir, "feed_responses")
    return simulate_outages(
        responses, new_scratch_path(spark, "drill"), create_scratch_sink(spark)
    )


def summary_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish summaries for landed files that have no valid summary message."""
    topic = FolderTopic(spark, new_scratch_path(spark, "replayed"), SUMMARY_TOPIC)
    files = read_with_path_partitions(spark, data_dir, "raw_files")
    existing_messages = read_for_parsing(spark, data_dir, "summary_messages")
    return replay_summaries(files, topic, earlier_messages=existing_messages).summaries


def feed_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses into the raw zone and publish hourly metrics for all six dashboard panels."""
    pipeline = FeedToDashboard(
        spark, new_scratch_path(spark, "dashboard"), create_scratch_sink(spark)
    )
    return pipeline.run(read_for_parsing(spark, data_dir, "feed_responses"))


def response_journey_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten feed responses into the journey records used by the activity queries."""
    return flat_tables.journey_records(
        read_for_parsing(spark, data_dir, "feed_responses")
    )


def response_stop_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten feed responses into the stop call reports used by the delay queries."""
    return flat_tables.stop_calls(read_for_parsing(spark, data_dir, "feed_responses"))


def response_poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert feed responses into the poll log used by the outage and alert queries."""
    return flat_tables.poll_log(read_for_parsing(spark, data_dir, "feed_responses"))


def ingest_summary_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each summary message into typed columns and quarantine the invalid ones."""
    validated = validate_summaries(
        read_table(spark, data_dir, "summary_messages"),
        new_scratch_path(spark, "summaries"),
    )
    return validated.everything().drop("message")


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw files with summary messages to find missing messages, missing files and size mismatches."""
    files = read_with_path_partitions(spark, data_dir, "raw_files")
    return messages.reconcile(
        files, read_for_parsing(spark, data_dir, "summary_messages")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the summary topic."""
    return messages.find_offset_gaps(read_table(spark, data_dir, "summary_messages"))


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods without a successful poll, and whether the poller was failing or stopped."""
    return polls.find_outages(read_table(spark, data_dir, "poll_log"))


def ingest_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rate, errors, bytes and latencies per poller and hour."""
    return polls.compute_hourly_health(read_table(spark, data_dir, "poll_log"))
