"""Ingestion monitoring: detect files with no notification message and sources with consecutive poll failures.

Late data can update or retract published results, which Spark's stateful operators do not support. These jobs keep
their state in date-partitioned tables instead, and each batch reads only the partitions it can affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import period_number, seconds_between, utc_dt
from transitpulse.operators.lookup import join_lookup
from transitpulse.plans.messages import extract_announced_paths
from transitpulse.plans.polls import (
    ALERT_AFTER_FAILURES,
    find_failure_runs,
    poll_position,
)
from transitpulse.sinks.tables import OutputTable, StreamBatch, collect_distinct_dates
from transitpulse.sinks.upserts import KeyedTable
from transitpulse.sources.raw_zone import add_path_partitions, filter_valid_paths_strict
from transitpulse.streaming.job import StreamJob
from transitpulse.workspace import materialize

ANNOUNCE_WITHIN_S = 600

_NOTICE_COLUMNS = ["path", "first_sent", "last_sent", "dt"]

# Partition value for failure runs not yet cleared by a successful poll. It sorts after every date.
_OPEN_MARKER = "open"


class UnannouncedFiles(StreamJob):
    """Flags landed files with no notification within `tolerance_s` seconds of their modification time.

    A file is flagged as soon as it is seen without a matching notification, and retracted if one arrives later.
    """

    def __init__(
        self, spark: SparkSession, root: str, tolerance_s: int = ANNOUNCE_WITHIN_S
    ):
        super().__init__(
            root, KeyedTable(spark, f"{root}/unannounced_files", ["path"], ["dt"])
        )
        self.notices = OutputTable(spark, f"{root}/file_notices", ["dt"])
        self._within_s = tolerance_s

    def plan(self, files: DataFrame, messages: DataFrame) -> DataFrame:
        """Union files (with their size) and notifications (with their `sent_at`) into one stream of path events."""
        return filter_valid_paths_strict(
            add_path_partitions(
                files.unionByName(
                    extract_announced_paths(messages), allowMissingColumns=True
                )
            )
        )

    def apply(self, events: DataFrame, batch: StreamBatch) -> None:
        """Upsert the batch's files that have no matching notification, and delete flagged files that now have one."""
        file_columns = ["path", "source", "modification_time", "length", "dt"]
        # Buckets are as wide as the tolerance, so if any message in a bucket matches, its first or last does too.
        time_buckets = events.groupBy(
            *file_columns, period_number("sent_at", self._within_s).alias("period")
        )
        aggregated = materialize(
            time_buckets.agg(
                F.min("sent_at").alias("first_sent"),
                F.max("sent_at").alias("last_sent"),
            )
        )
        files = aggregated.filter(F.col("period").isNull()).select(*file_columns)
        self.notices.append(
            aggregated.filter(F.col("period").isNotNull()).select(*_NOTICE_COLUMNS),
            batch,
        )
        dates = collect_distinct_dates(aggregated)
        notifications = (
            self.notices.read(dates)
            .drop("dt")
            .withColumnRenamed("path", "announced_path")
        )
        join_condition = (F.col("path") == F.col("announced_path")) & (
            self._near("first_sent") | self._near("last_sent")
        )
        retracted_files = (
            self.table.read(dates).join(notifications, join_condition, "left_semi")
            if self.table.exists
            else None
        )
        self.table.upsert(
            files.join(notifications, join_condition, "left_anti"),
            batch,
            removing=retracted_files,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("dt")

    def _near(self, sent_column: str) -> Column:
        return (
            F.abs(seconds_between("modification_time", sent_column)) <= self._within_s
        )


class FailureAlerts(StreamJob):
    """Raises an alert when a source fails `failure_threshold` consecutive polls, and clears it on the next success.

    Shorter failure runs are stored too, since a late poll may extend one. Each source in a batch is recomputed
    from the start of the run that contains its earliest poll in that batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        failure_threshold: int = ALERT_AFTER_FAILURES,
    ):
        super().__init__(
            root,
            KeyedTable(
                spark, f"{root}/failure_runs", ["source", "first"], ["cleared_dt"]
            ),
        )
        self.polls = OutputTable(spark, f"{root}/polls", ["dt"])
        self._alert_after = failure_threshold

    def plan(self, poll_log: DataFrame) -> DataFrame:
        return poll_log.select(
            "source",
            "ingest_time",
            "poll_id",
            "outcome",
            utc_dt("ingest_time").alias("dt"),
        )

    def apply(self, polls: DataFrame, batch: StreamBatch) -> None:
        self.polls.append(polls, batch)
        restart_positions = polls.groupBy("source").agg(
            F.min(poll_position()).alias("restart")
        )
        stale_runs = None
        if self.table.exists:
            recent_runs = self.table.read_since(_earliest_dt(restart_positions))
            is_affected = F.col("cleared").isNull() | (
                F.col("cleared") > F.col("restart")
            )
            stale_runs = materialize(
                recent_runs.join(restart_positions, "source").filter(is_affected)
            )
            candidates = restart_positions.union(stale_runs.select("source", "first"))
            restart_positions = candidates.groupBy("source").agg(
                F.min("restart").alias("restart")
            )
        restart_positions = materialize(restart_positions)
        stored_polls = self.polls.read_since(_earliest_dt(restart_positions))
        polls_to_reprocess = join_lookup(
            stored_polls, restart_positions, ["source"], "inner"
        ).filter(poll_position() >= F.col("restart"))
        runs = find_failure_runs(
            polls_to_reprocess.drop("restart", "dt").distinct(), self._alert_after
        )
        cleared_dt = F.coalesce(utc_dt("cleared.ingest_time"), F.lit(_OPEN_MARKER))
        self.table.upsert(
            runs.withColumn("cleared_dt", cleared_dt), batch, removing=stale_runs
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter(F.col("raised_at").isNotNull())
            .select(
                "source",
                F.col("first.poll_id").alias("first_poll_id"),
                F.col("first.ingest_time").alias("started_at"),
                "first_outcome",
                "raised_at",
                "failed_polls",
                F.col("cleared.ingest_time").alias("cleared_at"),
            )
        )


def _earliest_dt(restart_positions: DataFrame) -> str | None:
    return restart_positions.agg(utc_dt(F.min("restart.ingest_time"))).first()[0]
