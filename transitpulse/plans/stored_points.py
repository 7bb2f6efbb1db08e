"""Reconstruct the state of the time-series store from its write log.

A point is identified by its measurement, tags and timestamp, which defaults to the time the write was received.
Each field of a point follows last-write-wins semantics, even if the later value is lower.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.clock import utc_date
from transitpulse.functions.line_protocol import (
    Precision,
    integer_field,
    point_columns,
    identity_mapping,
)
from transitpulse.operators.ranking import latest_per_key, latest_with_totals

TAGS = ["source", "feed", "dt", "hr", "line", "mode"]
SERIES_KEY = ["measurement", *TAGS]
POINT_KEY = [*SERIES_KEY, "point_time"]
_FIELD_KEY = ["point_time", *SERIES_KEY, "field_name"]
_WRITE_ORDER = ["received_at", "write_id"]
_SERIES_KEY_WITHOUT_TIME_TAGS = [
    name for name in SERIES_KEY if name not in ("dt", "hr")
]


def normalize_writes(writes: DataFrame) -> DataFrame:
    """Fill null tags with '' and default a null `point_time` to `received_at`."""
    return writes.fillna("", TAGS).withColumn(
        "point_time", F.coalesce("point_time", "received_at")
    )


def get_latest_values(fields: DataFrame) -> DataFrame:
    """Return the latest write for each point and field."""
    return latest_per_key(fields, _FIELD_KEY, _WRITE_ORDER)


def merge_values(fields_with_counts: DataFrame) -> DataFrame:
    """Return the latest write for each point and field, with the sum of `writes`. Results can be merged again."""
    return latest_with_totals(
        fields_with_counts, _FIELD_KEY, _WRITE_ORDER, writes=F.sum("writes")
    )


def get_latest_points(writes: DataFrame, precision: Precision = "s") -> DataFrame:
    """Return one row per point, with its `field_count` and its latest field values encoded as line protocol."""
    sorted_fields = F.sort_array(F.collect_list(F.struct("field_name", "field_value")))
    points = (
        get_latest_values(normalize_writes(writes))
        .groupBy(*POINT_KEY)
        .agg(sorted_fields.alias("fields"))
    )
    fields = F.transform(
        "fields", lambda field: integer_field(field["field_name"], field["field_value"])
    )
    encoded = point_columns(
        F.col("measurement"), identity_mapping(*TAGS), fields, "point_time", precision
    )
    return points.withColumns({**encoded, "field_count": F.array_size("fields")}).drop(
        "fields"
    )


def compute_daily_metrics(writes: DataFrame) -> DataFrame:
    """Compute the daily sum and peak per series and field, ignoring dt and hr tags and writes with no `point_time`."""
    values = get_latest_values(
        normalize_writes(writes.filter(F.col("point_time").isNotNull()))
    )
    earliest_peak = F.max_by(
        "point_time", F.struct("field_value", -F.unix_micros("point_time"))
    )
    return values.groupBy(
        *_SERIES_KEY_WITHOUT_TIME_TAGS,
        "field_name",
        utc_date("point_time").alias("day")
    ).agg(
        F.count("*").alias("points"),
        F.sum("field_value").alias("total"),
        F.max("field_value").alias("peak"),
        earliest_peak.alias("peak_time"),
    )


def compute_series_growth(writes: DataFrame) -> DataFrame:
    """Compute series cardinality per measurement and write date: active, new, cumulative, and without dt and hr."""
    keys = ["measurement", "day"]
    series_days = (
        writes.fillna("", TAGS)
        .groupBy(*SERIES_KEY, utc_date("received_at").alias("day"))
        .count()
    )
    is_new = F.col("day") == F.min("day").over(Window.partitionBy(*SERIES_KEY))
    daily_counts = (
        series_days.withColumn("is_new", is_new)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("writes"),
            F.count("*").alias("active_series"),
            F.count_if("is_new").alias("new_series"),
            F.count_distinct(*_SERIES_KEY_WITHOUT_TIME_TAGS[1:]).alias("lean_series"),
        )
    )
    total_series = (
        F.sum("new_series")
        .over(Window.partitionBy("measurement").orderBy("day"))
        .alias("total_series")
    )
    return daily_counts.select(
        *keys, "writes", "active_series", "new_series", total_series, "lean_series"
    )
