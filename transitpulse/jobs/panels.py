"""Refresh the hourly metrics in a sink and retract stale ones."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from transitpulse.functions.clock import dt_and_hr
from transitpulse.jobs.silver import SOURCE_HOUR_COLUMNS
from transitpulse.sinks.points import PointSink
from transitpulse.sinks.tables import Batch, OutputTable, collect_distinct_dates
from transitpulse.workspace import materialize


class PublishedMetrics:
    """A sink and a `table` that tracks its metrics. `key_columns` identify a metric within a source and hour."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_columns: Sequence[str],
        sink: PointSink,
        as_points: Callable[[DataFrame], DataFrame],
    ):
        self.table = OutputTable(spark, path, ["dt"])
        self._names = list(key_columns)
        self._sink = sink
        self._as_points = as_points

    def refresh(
        self, source_hours: DataFrame, metrics: DataFrame, batch: Batch = None
    ) -> DataFrame:
        """Replace all metrics for the given (`source`, `dt`, `hr`) keys with `metrics`, and return the new metrics.

        The table is written after the sink, so retrying a run that failed in between retracts the same points again.
        """
        current_df = materialize(metrics.select("*", *dt_and_hr("hour_start")))
        output_df = current_df
        dates = []
        retractions = None
        if self.table.exists:
            dates = collect_distinct_dates(source_hours)
            stored_df = self.table.read(dates)
            source_hours = source_hours.select(*SOURCE_HOUR_COLUMNS).distinct()
            stale_df = stored_df.join(
                source_hours, SOURCE_HOUR_COLUMNS, "left_semi"
            ).join(current_df, [*SOURCE_HOUR_COLUMNS, *self._names], "left_anti")
            output_df = current_df.unionByName(
                stored_df.join(source_hours, SOURCE_HOUR_COLUMNS, "left_anti")
            )
            retractions = self._as_points(stale_df)
        self._sink.write(self._as_points(current_df), retractions)
        self.table.replace_partitions(output_df, batch, clearing=dates)
        return current_df.drop("dt", "hr")
