"""Ingestion: land each fetched document, publish its summary, and record poll health metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import iso_instant
from transitpulse.operators.lookup import join_lookup
from transitpulse.plans.measurements import build_health_points
from transitpulse.plans.messages import encode_summary
from transitpulse.plans.responses import (
    document_text,
    has_success_status,
    deduplicate_documents,
    extract_outcomes,
)
from transitpulse.settings import FEED, require_settings
from transitpulse.sinks.points import PointSink
from transitpulse.sinks.raw_zone import land_documents
from transitpulse.sinks.tables import Batch, collect_distinct_dates
from transitpulse.sinks.topic import POSITION_COLUMNS, Topic
from transitpulse.sinks.upserts import KeyedTable
from transitpulse.tasks.files import FileWriter, put_file
from transitpulse.workspace import materialize

log = logging.getLogger(__name__)

_STAGE_COLUMNS = [
    "landed",
    "hdfs_ms",
    *POSITION_COLUMNS,
    "outcome",
    "failed_stage",
    "error_text",
]


@dataclass(frozen=True)
class IngestRun:
    """Result of an ingestion run: one row per response, with its outcome at each stage."""

    polls: DataFrame

    @property
    def successes(self) -> DataFrame:
        """Responses with a valid document, with the path, summary and whether it was `kept` after deduplication."""
        columns = [
            "response_id",
            "source",
            "feed",
            "ingest_time_utc",
            "payload_bytes",
            "hdfs_path",
            "kept",
            "summary",
        ]
        return self.polls.filter("ok").select(*columns)


class Ingestion:
    """Ingests responses into the raw zone under `root`, in one or more runs.

    A ledger of processed responses makes runs order-independent: each summary is published once, and an older
    document never overwrites a newer one at the same path. The ledger is written last, so an interrupted run can
    be rerun, which also retries failed storage writes and topic sends. Bodies are read twice, for validation and
    for landing, which is far cheaper than shuffling them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topic: Topic,
        feed: str = FEED,
        health_sink: PointSink | None = None,
        write_file: FileWriter = put_file,
    ):
        require_settings(output_root=root, topic=topic, feed=feed)
        if health_sink is None:
            log.info(
                "no points sink is configured, so no health points will be written"
            )
        self.root = root.rstrip("/")
        self.ledger = KeyedTable(
            spark, f"{self.root}/responses", ["response_id"], ["dt"]
        )
        self._topic = topic
        self._feed = feed
        self._health_sink = health_sink
        self._write_file = write_file

    def run(self, responses: DataFrame, batch: Batch = None) -> IngestRun:
        """Land documents, publish summaries, then record outcomes. A failed response does not block the others."""
        outcomes = materialize(extract_outcomes(responses).distinct())
        candidates = outcomes
        polls = outcomes.withColumn("settled", F.lit(False))
        if self.ledger.exists:
            already_landed = self.ledger.read(collect_distinct_dates(outcomes)).filter(
                "landed"
            )
            candidates = outcomes.unionByName(already_landed.select(*outcomes.columns))
            completion_flags = already_landed.select(
                "response_id", (F.col("outcome") == "ok").alias("settled")
            )
            polls = outcomes.join(completion_flags, "response_id", "left").fillna(
                False, ["settled"]
            )

        polls = self._described(
            polls.join(
                self._land(responses, deduplicate_documents(candidates)),
                "hdfs_path",
                "left",
            )
        )
        polls = materialize(
            _with_outcomes(
                polls.join(self._announce(polls, batch), "message_id", "left")
            )
        )
        updates = polls.filter("NOT settled")
        if self._health_sink is not None:
            self._health_sink.write(
                build_health_points(updates.filter("outcome = 'ok'"), self._feed)
            )
        self.ledger.upsert(updates.select(*outcomes.columns, *_STAGE_COLUMNS), batch)
        return IngestRun(polls)

    def failures(self) -> DataFrame:
        """Return all failed responses with the failed stage, the error text and an excerpt of any invalid body."""
        columns = [
            "response_id",
            "source",
            "ingest_time",
            "http_status",
            "failed_stage",
            "error_text",
            "body_excerpt",
        ]
        return self.ledger.read().filter("outcome <> 'ok'").select(*columns)

    def poll_log(self) -> DataFrame:
        """Return the ledger in the `poll_log` table schema, for outage and health reports."""
        columns = [
            "source",
            "ingest_time",
            "outcome",
            "http_status",
            "payload_bytes",
            "fetch_ms",
            "hdfs_ms",
            *POSITION_COLUMNS,
        ]
        return self.ledger.read().select(
            F.col("response_id").alias("poll_id"), *columns, "error_text"
        )

    def _land(self, responses: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
        bodies = responses.select(F.col("response_id").alias("kept_id"), "body")
        target_paths = deduplicated_df.select(
            F.col("response_id").alias("kept_id"), "hdfs_path"
        )
        documents = join_lookup(bodies, target_paths, ["kept_id"], "inner").withColumn(
            "content", document_text()
        )
        return land_documents(documents, self.root, self._write_file)

    def _described(self, polls: DataFrame) -> DataFrame:
        derived_columns = {
            "kept": F.col("response_id").eqNullSafe(F.col("kept_id")),
            "landed": F.col("ok") & F.isnull("landing_error"),
            "message_id": F.col("response_id").cast("string"),
            "feed": F.lit(self._feed),
            "ingest_time_utc": iso_instant("ingest_time"),
        }
        return polls.withColumns(derived_columns).withColumn(
            "summary", F.when(F.col("ok"), encode_summary())
        )

    def _announce(self, polls: DataFrame, batch: Batch) -> DataFrame:
        """Publish pending summaries. Responses superseded by an earlier run changed no file and are skipped."""
        pending_polls = polls.filter("landed AND kept_id IS NOT NULL AND NOT settled")
        messages = pending_polls.selectExpr(
            "message_id", "hdfs_path AS key", "summary AS message", "kept AS is_current"
        )
        return self._topic.send(messages, batch)


def _with_outcomes(polls: DataFrame) -> DataFrame:
    failure_rules = [
        (
            ~has_success_status(),
            "http_error",
            "fetch",
            F.format_string("the feed answered %d", "http_status"),
        ),
        (F.isnull("http_status"), "error", "fetch", "the feed did not answer"),
        (~F.col("ok"), "error", "check", "the body is not well-formed JSON"),
        (~F.col("landed"), "hdfs_error", "land", F.col("landing_error")),
        (F.isnotnull("send_error"), "error", "announce", F.col("send_error")),
    ]
    first_failure = F.coalesce(
        *(
            F.when(condition, F.array(*map(F.lit, details)))
            for condition, *details in failure_rules
        )
    )
    outcome = F.coalesce(first_failure[0], F.lit("ok"))
    return polls.withColumns(
        {
            "outcome": outcome,
            "failed_stage": first_failure[1],
            "error_text": first_failure[2],
        }
    )
