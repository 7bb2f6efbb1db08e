"""Live dashboard metrics: top lines, modes and delays, published as records and estimates stream in."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import dt_and_hr, start_of_hour
from transitpulse.jobs.panels import PublishedMetrics
from transitpulse.jobs.silver import SOURCE_HOUR_COLUMNS
from transitpulse.operators.lookup import join_lookup
from transitpulse.operators.percentiles import summarize
from transitpulse.plans.activity import (
    from_records,
    explode_lines_and_modes,
    top_lines_and_modes,
)
from transitpulse.plans.calls import delay_s, has_delay
from transitpulse.plans.measurements import live_panel_points
from transitpulse.settings import FEED, TOP_N, require_settings
from transitpulse.sinks.points import PointSink
from transitpulse.sinks.tables import OutputTable, StreamBatch
from transitpulse.streaming.job import StreamJob
from transitpulse.workspace import materialize

_METRIC_KEYS = ["source", "hour_start", "kind", "name"]


class LivePanels(StreamJob):
    """Appends per-batch counts by line, mode and delay, and republishes metrics for the affected sources and hours.

    `counts` is an hour-partitioned table used in place of Spark's state store, so late data is always counted, each
    batch reads only the partitions it affects, and no state accumulates in executor memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sink: PointSink,
        feed: str = FEED,
        top_n: int = TOP_N,
    ):
        require_settings(output_root=root, sink=sink, feed=feed)
        build_points = partial(live_panel_points, feed=feed)
        self.figures = PublishedMetrics(
            spark, f"{root}/live_figures", ["kind", "name"], sink, build_points
        )
        self.counts = OutputTable(spark, f"{root}/live_counts", ["dt", "hr"])
        super().__init__(root, self.figures.table)
        self._top_n = top_n

    def plan(self, records: DataFrame, reports: DataFrame) -> DataFrame:
        delay_key_columns = {
            "hour_start": start_of_hour("ingest_time"),
            "kind": F.lit("delay"),
            "name": F.lit(""),
        }
        delays = (
            reports.filter(has_delay())
            .withColumns(delay_key_columns)
            .select(*_METRIC_KEYS, delay_s().alias("delay"))
        )
        events = explode_lines_and_modes(from_records(records)).filter(
            F.isnotnull("name")
        )
        return events.unionByName(delays, allowMissingColumns=True)

    def apply(self, events: DataFrame, batch: StreamBatch) -> None:
        batch_counts = materialize(
            events.groupBy(*_METRIC_KEYS, "delay")
            .count()
            .select("*", *dt_and_hr("hour_start"))
        )
        self.counts.append(batch_counts, batch)
        source_hours = materialize(batch_counts.select(*SOURCE_HOUR_COLUMNS).distinct())
        counts = join_lookup(
            self.counts.read(self.counts.partitions_of(source_hours)),
            source_hours,
            SOURCE_HOUR_COLUMNS,
            "inner",
        )
        totals = (
            counts.filter("kind <> 'delay'")
            .groupBy(*_METRIC_KEYS)
            .agg(F.sum("count").alias("journeys_count"))
        )
        delay_stats = summarize(
            counts.filter("kind = 'delay'"),
            _METRIC_KEYS,
            "delay",
            {"p95_delay_s": 0.95},
            copies="count",
        )
        delay_stats = delay_stats.select(
            *_METRIC_KEYS, F.col("mean").alias("avg_delay_s"), "p95_delay_s"
        )
        metrics = top_lines_and_modes(totals, self._top_n).unionByName(
            delay_stats, allowMissingColumns=True
        )
        self.figures.refresh(source_hours, metrics, batch)

    def result(self) -> DataFrame:
        return self.table.read().drop("dt", "hr")
