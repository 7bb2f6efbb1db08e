"""Streaming ingestion: land responses in the raw zone and load landed documents into the journeys table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from transitpulse.jobs.ingest import Ingestion
from transitpulse.jobs.silver import (
    SOURCE_HOUR_COLUMNS,
    SilverJourneys,
    flatten_documents,
)
from transitpulse.plans.responses import compute_hourly_counts
from transitpulse.settings import FEED, FILE_PREFIX, SUMMARY_TOPIC
from transitpulse.sinks.points import PointSink
from transitpulse.sinks.tables import StreamBatch, collect_distinct_dates
from transitpulse.sinks.topic import FolderTopic, Topic
from transitpulse.sinks.upserts import KeyedTable
from transitpulse.sources.raw_zone import add_path_partitions
from transitpulse.sources.tables import (
    PARQUET_PAGE_CHECK_OPTIONS,
    read_table,
    table_path,
)
from transitpulse.streaming.job import StreamJob
from transitpulse.workspace import passing_folder


class RawLanding(StreamJob):
    """Runs the ingestion job on each batch and maintains hourly counts of responses, failures, documents and bytes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topic: Topic | None = None,
        feed: str = FEED,
        health_sink: PointSink | None = None,
    ):
        super().__init__(
            root,
            KeyedTable(spark, f"{root}/hourly_landings", SOURCE_HOUR_COLUMNS, ["dt"]),
        )
        self.topic = topic or FolderTopic(spark, root, SUMMARY_TOPIC)
        self.ingestion = Ingestion(spark, root, self.topic, feed, health_sink)

    @contextmanager
    def holding(self, responses: DataFrame) -> Iterator[DataFrame]:
        """Stage the batch as Parquet: rows hold whole documents, and Spark's cache buffers dozens regardless of size."""
        with passing_folder(responses.sparkSession) as staging_dir:
            responses.write.options(**PARQUET_PAGE_CHECK_OPTIONS).parquet(
                table_path(staging_dir, "feed_responses")
            )
            yield read_table(responses.sparkSession, staging_dir, "feed_responses")

    def apply(self, responses: DataFrame, batch: StreamBatch) -> None:
        polls = self.ingestion.run(responses, batch).polls
        affected_hour_polls = self.ingestion.ledger.read(
            collect_distinct_dates(polls)
        ).join(polls, SOURCE_HOUR_COLUMNS, "left_semi")
        self.table.upsert(compute_hourly_counts(affected_hour_polls), batch)


class SilverStream(StreamJob):
    """Appends the entries of each landed document to the journeys table, exactly once."""

    def __init__(self, spark: SparkSession, root: str, file_prefix: str = FILE_PREFIX):
        self.silver = SilverJourneys(spark, root)
        super().__init__(root, self.silver.journeys)
        self._file_prefix = file_prefix

    def plan(self, documents: DataFrame) -> DataFrame:
        return flatten_documents(add_path_partitions(documents, self._file_prefix))

    def apply(self, flattened: DataFrame, batch: StreamBatch) -> None:
        self.silver.append(flattened, batch)
