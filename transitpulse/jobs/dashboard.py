"""End-to-end pipeline: land responses, flatten the documents, then compute and publish panel metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from transitpulse.functions.clock import hour_from_parts
from transitpulse.jobs.ingest import Ingestion
from transitpulse.jobs.panels import PublishedMetrics
from transitpulse.jobs.silver import SOURCE_HOUR_COLUMNS, SilverJourneys
from transitpulse.plans.dashboard import compute_panel_metrics
from transitpulse.plans.measurements import panel_points
from transitpulse.settings import FEED, SUMMARY_TOPIC, require_settings
from transitpulse.sinks.points import PointSink
from transitpulse.sinks.tables import collect_distinct_dates
from transitpulse.sinks.topic import FolderTopic, Topic
from transitpulse.sinks.upserts import KeyedTable
from transitpulse.sources.raw_zone import load_document_content


class FeedToDashboard:
    """Incremental pipeline that reads only unprocessed documents and recomputes only their sources and hours.

    Each stage reads the previous stage's stored output, and documents are marked as processed in `shown` last. A run
    interrupted at any stage can therefore be retried, and produces the same points without duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sink: PointSink,
        feed: str = FEED,
        topic: Topic | None = None,
    ):
        require_settings(output_root=root, sink=sink)
        self.ingestion = Ingestion(
            spark, root, topic or FolderTopic(spark, root, SUMMARY_TOPIC), feed
        )
        self.silver = SilverJourneys(spark, root)
        to_points = partial(panel_points, feed=feed)
        self.figures = PublishedMetrics(
            spark, f"{root}/panel_figures", ["panel", "name"], sink, to_points
        )
        self.shown = KeyedTable(spark, f"{root}/shown_documents", ["path"], ["dt"])

    def run(self, responses: DataFrame) -> DataFrame:
        """Run all stages and return the metrics for the sources and hours that changed."""
        new_files = self.land(responses)
        files = self.flatten(new_files)
        metrics = self.publish(files, self.measure(files))
        self.shown.upsert(files.join(new_files.select("path", "response_id"), "path"))
        return metrics.select("source", "hour_start", "panel", "name", "amount")

    def land(self, responses: DataFrame) -> DataFrame:
        """Ingest the responses into the raw zone and return the landed files not yet processed."""
        landed_polls = self.ingestion.run(responses).polls.filter("kept AND landed")
        files = landed_polls.selectExpr(
            "hdfs_path AS path", "response_id", *SOURCE_HOUR_COLUMNS
        )
        if not self.shown.exists:
            return files
        return files.join(
            self.shown.read(collect_distinct_dates(files)),
            ["path", "response_id"],
            "left_anti",
        )

    def flatten(self, files: DataFrame) -> DataFrame:
        """Parse the landed files into the journeys table and return them with their sizes."""
        return self.silver.load(load_document_content(files, self.ingestion.root)).drop(
            "has_entries"
        )

    def measure(self, files: DataFrame) -> DataFrame:
        """Compute metrics for the sources and hours in `files`, including previously processed documents."""
        entries = self.silver.entries_of(files)
        if self.shown.exists:
            processed_files = (
                self.shown.read(collect_distinct_dates(files))
                .join(files, SOURCE_HOUR_COLUMNS, "left_semi")
                .join(files, "path", "left_anti")
            )
            files = files.unionByName(processed_files.drop("response_id"))
        return compute_panel_metrics(
            files.withColumn("hour_start", hour_from_parts("dt", "hr")), entries
        )

    def publish(self, files: DataFrame, metrics: DataFrame) -> DataFrame:
        """Write the metrics to the sink as points and retract stale points for the hours in `files`."""
        return self.figures.refresh(files, metrics)
