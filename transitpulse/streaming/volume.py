"""Streaming hourly file and byte counts from the summary topic.

A later message for the same file can reduce its size or move it to another hour, and a streaming aggregation cannot
retract earlier input. Files are therefore tracked by date partition, and each batch reads only those it can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import start_of_hour, utc_dt
from transitpulse.functions.paths import folder_hour_start, landing_folders
from transitpulse.operators.ranking import latest_per_key
from transitpulse.plans.measurements import build_volume_points
from transitpulse.plans.messages import SENDING_ORDER, decode_summaries
from transitpulse.settings import FEED, require_settings
from transitpulse.sinks.points import PointSink
from transitpulse.sinks.tables import StreamBatch, collect_distinct_dates
from transitpulse.sinks.upserts import MergingTable, add_up
from transitpulse.streaming.job import StreamJob
from transitpulse.workspace import materialize

_FILE_COLUMNS = [
    "path_dt",
    "hdfs_path",
    *SENDING_ORDER,
    "source",
    "hour_start",
    "payload_bytes",
]


class HourlyVolume(StreamJob):
    """Counts files and bytes per source and hour from the summary topic, using only the latest message per path."""

    def __init__(
        self, spark: SparkSession, root: str, sink: PointSink, feed: str = FEED
    ):
        require_settings(sink=sink)
        super().__init__(
            root,
            MergingTable(
                spark, f"{root}/announced_files", _get_latest_per_file, ["path_dt"]
            ),
        )
        self.hours = MergingTable(spark, f"{root}/hourly_volume", _sum_by_hour, ["dt"])
        self.quarantine = MergingTable(
            spark, f"{root}/invalid_messages", lambda df: df.distinct(), ["dt"]
        )
        self._sink = sink
        self._feed = feed

    def plan(self, messages: DataFrame) -> DataFrame:
        """Decode each message, keeping the raw text only for invalid ones.

        Files are partitioned by the date in their path, so all messages for a file map to the same partition.
        """
        derived_columns = {
            "message": F.when(~F.col("is_valid"), F.col("message")),
            "path_dt": F.coalesce(
                utc_dt(folder_hour_start(landing_folders("hdfs_path"))), F.lit("stray")
            ),
            "hour_start": start_of_hour("ingest_time"),
        }
        return (
            decode_summaries(messages)
            .withColumns(derived_columns)
            .select(*_FILE_COLUMNS, "is_valid", "message")
        )

    def apply(self, decoded: DataFrame, batch: StreamBatch) -> None:
        """Update and publish hourly totals. Files are committed last, so a replay yields the same deltas and points."""
        invalid_messages = decoded.filter("NOT is_valid").select(
            *SENDING_ORDER, "message", utc_dt("sent_at").alias("dt")
        )
        self.quarantine.upsert(invalid_messages.distinct(), batch)
        incoming_files = decoded.filter("is_valid").select(*_FILE_COLUMNS)
        deltas = materialize(self._changes_to_hours(incoming_files))
        self.hours.upsert(deltas, batch)
        changed_hours = self.hours.read(collect_distinct_dates(deltas)).join(
            deltas, ["source", "hour_start"], "left_semi"
        )
        self._sink.write(build_volume_points(changed_hours, self._feed))
        self.table.upsert(_get_latest_per_file(incoming_files), batch)

    def result(self) -> DataFrame:
        return self.hours.read().filter("files_count > 0").drop("dt")

    def _changes_to_hours(self, incoming_files: DataFrame) -> DataFrame:
        """Compute hourly deltas: add each file's latest version and subtract its stored one, whose hour may differ."""
        stored_files = incoming_files.limit(0)
        if self.table.exists:
            paths = incoming_files.select("hdfs_path").distinct()
            stored_files = materialize(
                self.table.read(collect_distinct_dates(incoming_files, "path_dt")).join(
                    paths, "hdfs_path", "left_semi"
                )
            )
        latest_files = _get_latest_per_file(incoming_files.unionByName(stored_files))
        file_deltas = latest_files.withColumn("files_count", F.lit(1)).unionByName(
            stored_files.withColumn("files_count", F.lit(-1))
        )
        derived_columns = {
            "total_bytes": F.col("files_count") * F.col("payload_bytes"),
            "dt": utc_dt("hour_start"),
        }
        return _sum_by_hour(file_deltas.withColumns(derived_columns))


def _get_latest_per_file(files: DataFrame) -> DataFrame:
    return latest_per_key(files, ["path_dt", "hdfs_path"], SENDING_ORDER)


def _sum_by_hour(amounts: DataFrame) -> DataFrame:
    keys = ["dt", "source", "hour_start"]
    return add_up(amounts.select(*keys, "files_count", "total_bytes"), keys)
