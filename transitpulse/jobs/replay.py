"""Backfill the summary topic from the raw zone when messages were never sent or the topic was recreated."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import iso_instant
from transitpulse.functions.paths import stamped_time
from transitpulse.plans.messages import decode_summaries, encode_summary
from transitpulse.settings import FEED, FILE_PREFIX, require_settings
from transitpulse.sinks.topic import Topic
from transitpulse.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplayRun:
    """Summaries acknowledged by the topic, and file counts by outcome."""

    summaries: DataFrame
    files_skipped: int
    already_announced: int
    announced_now: int
    refused: int


def replay_summaries(
    located_files: DataFrame,
    topic: Topic,
    feed: str = FEED,
    earlier_messages: DataFrame | None = None,
    file_prefix: str = FILE_PREFIX,
) -> ReplayRun:
    """Publish a summary for each landed file that has no valid message, using only its path and size.

    The topic itself tracks progress, so rerunning an interrupted run sends only the remaining summaries.
    `earlier_messages`, such as a topic archive, also count as already published.
    """
    require_settings(topic=topic, feed=feed)
    existing_messages = topic.read().select("message")
    if earlier_messages is not None:
        existing_messages = existing_messages.union(earlier_messages.select("message"))
    published_paths = (
        decode_summaries(existing_messages)
        .filter("is_valid")
        .selectExpr("hdfs_path", "TRUE AS announced")
        .distinct()
    )
    polled_at = F.when(F.col("padded_hour"), stamped_time("path", file_prefix)).alias(
        "polled_at"
    )
    files = located_files.select(
        F.col("path").alias("hdfs_path"), "source", "length", polled_at
    )
    files = materialize(files.join(published_paths, "hdfs_path", "left"))

    summary_fields = {
        "feed": F.lit(feed),
        "ingest_time_utc": iso_instant("polled_at"),
        "payload_bytes": F.col("length"),
    }
    pending_files = files.filter(
        "polled_at IS NOT NULL AND announced IS NULL"
    ).withColumns(summary_fields)
    pending_files = pending_files.withColumns(
        {"summary": encode_summary(), "message_id": F.col("hdfs_path")}
    )
    send_results = topic.send(
        pending_files.selectExpr(
            "message_id", "hdfs_path AS key", "summary AS message", "TRUE AS is_current"
        )
    )

    has_poll_time = F.isnotnull("polled_at")
    skipped_count, existing_count = files.agg(
        F.count_if(~has_poll_time), F.count_if(has_poll_time & F.col("announced"))
    ).first()
    sent_count, failed_count = send_results.agg(
        F.count("kafka_offset"), F.count("send_error")
    ).first()
    log.info(
        "skipped %d files; %d were announced already, %d now; %d were refused",
        skipped_count,
        existing_count,
        sent_count,
        failed_count,
    )
    summaries = pending_files.join(
        send_results.filter("send_error IS NULL"), "message_id", "left_semi"
    )
    output_df = summaries.selectExpr(
        "hdfs_path AS path", "source", "ingest_time_utc", "payload_bytes", "summary"
    )
    return ReplayRun(output_df, skipped_count, existing_count, sent_count, failed_count)
