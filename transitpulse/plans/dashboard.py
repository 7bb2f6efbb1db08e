"""Metrics for the dashboard's six panels: files, bytes, mean and p95 delay, top lines and modes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.text import non_empty
from transitpulse.operators.percentiles import summarize
from transitpulse.operators.ranking import most_frequent, top_per_group
from transitpulse.plans import activity
from transitpulse.plans.delays import compute_hourly_delays
from transitpulse.plans.volume import compute_hourly_volume
from transitpulse.settings import TOP_N
from transitpulse.workspace import materialize

_KEYS = ["source", "hour_start"]


def build_hourly_overview(
    files: DataFrame, journeys: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build one wide row per source and hour found in any input. Inputs are aggregated before being combined."""
    aggregates = [
        compute_hourly_volume(files).select(*_KEYS, "files_count", "total_bytes"),
        journeys.groupBy(*_KEYS).agg(F.count("*").alias("events_count")),
        most_frequent(
            journeys.filter(non_empty("line")), _KEYS, "line"
        ).withColumnRenamed("line", "top_line"),
        most_frequent(
            activity.explode_modes(journeys), _KEYS, "mode"
        ).withColumnRenamed("mode", "top_mode"),
        compute_hourly_delays(reports, ["source"]).select(
            *_KEYS, "avg_delay_s", "p95_delay_s"
        ),
    ]
    # A union followed by one groupBy replaces four full outer joins with a single shuffle.
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    metrics = [F.max(name).alias(name) for name in unioned.columns if name not in _KEYS]
    return (
        unioned.groupBy(*_KEYS)
        .agg(*metrics)
        .fillna(0, ["files_count", "total_bytes", "events_count"])
    )


def compute_panel_metrics(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute `amount` per source, hour, `panel` and `name` from `file_bytes` and the journeys table.

    `entries` is scanned once: all panels derived from it share one small table of counts.
    """
    counts = materialize(
        _explode_panel_events(entries).groupBy(*_KEYS, "panel", "name", "delay").count()
    )
    volume = files.groupBy(*_KEYS).agg(
        F.count("*").alias("files"), F.sum("file_bytes").alias("bytes")
    )
    delays = summarize(
        counts.filter("panel = 'delay'"),
        _KEYS,
        "delay",
        {"p95_delay": 0.95},
        copies="count",
    )
    panel_counts = counts.select(
        *_KEYS, "name", "panel", F.col("count").cast("double").alias("amount")
    )
    lines = panel_counts.filter("panel = 'top_line' AND name <> ''")
    metrics = [
        _unpivot_metrics(volume, files="files", bytes="bytes"),
        _unpivot_metrics(delays, avg_delay="mean", p95_delay="p95_delay"),
        top_per_group(lines, _KEYS, [F.desc("amount"), "name"], TOP_N, "rank"),
        panel_counts.filter("panel = 'mode'"),
    ]
    return reduce(DataFrame.union, (df.select(*panel_counts.columns) for df in metrics))


def _explode_panel_events(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row for its line, one per mode and one per delay."""

    def make_event(
        panel: str, name: Column | None = None, delay: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(panel).alias("panel"),
            F.lit(name).alias("name"),
            F.lit(delay).alias("delay"),
        )

    events = F.concat(
        F.array(make_event("top_line", F.col("line"))),
        F.transform(
            F.coalesce(activity.normalize_modes("modes"), F.array()),
            lambda mode: make_event("mode", mode),
        ),
        F.transform("delays", lambda delay: make_event("delay", delay=delay)),
    )
    return entries.select(*_KEYS, F.inline(events))


def _unpivot_metrics(df: DataFrame, **panels: str) -> DataFrame:
    metric_cols = [
        F.col(column).cast("double").alias(panel) for panel, column in panels.items()
    ]
    wide_df = df.select(*_KEYS, F.lit("").alias("name"), *metric_cols)
    return wide_df.unpivot([*_KEYS, "name"], list(panels), "panel", "amount")
