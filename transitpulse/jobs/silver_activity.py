"""Load newly landed documents into the journeys table and publish line and mode metrics for the affected hours."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.jobs.panels import PublishedMetrics
from transitpulse.jobs.silver import SOURCE_HOUR_COLUMNS, SilverJourneys
from transitpulse.operators.lookup import join_lookup
from transitpulse.plans.activity import count_lines_and_modes, top_lines_and_modes
from transitpulse.plans.measurements import activity_points
from transitpulse.settings import FEED, TOP_N, require_settings
from transitpulse.sinks.points import PointSink
from transitpulse.sinks.tables import OutputTable, collect_distinct_dates
from transitpulse.sources.raw_zone import filter_valid_paths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshRun:
    """Metrics published by a run, with counts of documents parsed and (source, hour) pairs refreshed."""

    figures: DataFrame
    documents_parsed: int
    hours_refreshed: int


class SilverActivity:
    """Incremental activity job. Documents are marked as `loaded` last, so retries and reruns are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sink: PointSink,
        feed: str = FEED,
        top_n: int = TOP_N,
    ):
        require_settings(output_root=root, sink=sink, feed=feed)
        self.silver = SilverJourneys(spark, root)
        as_points = partial(activity_points, feed=feed)
        self.figures = PublishedMetrics(
            spark, f"{root}/activity_figures", ["kind", "name"], sink, as_points
        )
        self.loaded = OutputTable(spark, f"{root}/loaded_documents", ["dt"])
        self._top_n = top_n

    def run(self, located_documents: DataFrame) -> RefreshRun:
        """Parse documents that are not yet loaded and refresh metrics for (source, hour) pairs with new entries."""
        new_documents = filter_valid_paths(located_documents)
        if self.loaded.exists:
            loaded_paths = self.loaded.read(
                collect_distinct_dates(new_documents)
            ).selectExpr("path", "TRUE AS known")
            new_documents = join_lookup(new_documents, loaded_paths, ["path"]).filter(
                "known IS NULL"
            )
        files = self.silver.load(new_documents)
        files_with_entries = files.filter("has_entries")
        counts = count_lines_and_modes(self.silver.entries_of(files_with_entries))
        metrics = self.figures.refresh(
            files_with_entries, top_lines_and_modes(counts, self._top_n)
        )
        self.loaded.append(files.select("path", "dt"))
        refreshed_key = F.when(F.col("has_entries"), F.struct(*SOURCE_HOUR_COLUMNS))
        documents_parsed, hours_refreshed = files.agg(
            F.count("*"), F.count_distinct(refreshed_key)
        ).first()
        log.info(
            "parsed %d documents and refreshed %d hours",
            documents_parsed,
            hours_refreshed,
        )
        return RefreshRun(metrics, documents_parsed, hours_refreshed)
