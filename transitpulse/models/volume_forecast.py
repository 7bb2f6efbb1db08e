"""Forecast hourly raw bytes using seasonal medians of each source's history.

History is grouped by hour of day and day type (weekday or weekend). With too few samples, the forecast falls back to
the same hour across all days, then to the source's mean. Medians are robust to the outages and periods of oversized
files in the history. Each seasonal group has at most one row per day.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.clock import HOUR_S, hour_of_day, utc_date
from transitpulse.workspace import materialize

MIN_SEASONAL_SAMPLES = 3
FORECAST_HORIZON_HOURS = 7 * 24
STOPPED_AFTER_HOURS = 7 * 24
_SATURDAY = 5


def forecast(history: DataFrame, target_hours: DataFrame) -> DataFrame:
    """Add `baseline_bytes` and `predicted_bytes` to `target_hours`, keeping only sources with an hourly `history`."""
    features = _with_calendar_features(history)
    median = F.median("total_bytes")
    baselines = features.groupBy("source").agg(
        F.avg("total_bytes").alias("baseline_bytes")
    )
    by_hour = features.groupBy("source", "hour").agg(median.alias("any_day"))
    by_day_type = features.groupBy("source", "hour", "weekend").agg(
        F.when(F.count("*") >= MIN_SEASONAL_SAMPLES, median).alias("like_days")
    )
    predicted_bytes = F.greatest(
        F.coalesce("like_days", "any_day", "baseline_bytes"), F.lit(0.0)
    )
    return (
        _with_calendar_features(target_hours)
        .join(baselines, "source")
        .join(by_hour, ["source", "hour"], "left")
        .join(by_day_type, ["source", "hour", "weekend"], "left")
        .select(
            *target_hours.columns,
            "baseline_bytes",
            predicted_bytes.alias("predicted_bytes")
        )
    )


def forecast_storage(
    volume: DataFrame,
    horizon_hours: int = FORECAST_HORIZON_HOURS,
    stopped_after_hours: int = STOPPED_AFTER_HOURS,
) -> DataFrame:
    """Forecast `horizon_hours` past the latest hour of any source. `added_bytes` is the cumulative storage needed.

    Sources with no data for more than `stopped_after_hours` as of that hour are considered inactive and excluded.
    """
    volume = materialize(volume.select("source", "hour_start", "total_bytes"))
    latest_hour_s = volume.agg(F.unix_seconds(F.max("hour_start"))).first()[0] or 0
    active_sources = volume.filter(
        F.unix_seconds("hour_start") >= latest_hour_s - stopped_after_hours * HOUR_S
    ).select("source")
    steps = active_sources.distinct().withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours), F.lit(1)))
    )
    hour_start = F.timestamp_seconds(
        F.col("step").cast("long") * HOUR_S + latest_hour_s
    ).alias("hour_start")
    cumulative_window = Window.partitionBy("source").orderBy("hour_start")
    predictions = forecast(volume, steps.select("source", hour_start))
    return predictions.withColumn(
        "added_bytes", F.sum("predicted_bytes").over(cumulative_window)
    )


def backtest(volume: DataFrame, split_at: datetime) -> DataFrame:
    """Train on the hours before `split_at` and return predicted and actual bytes for the rest."""
    volume = materialize(volume.select("source", "hour_start", "total_bytes"))
    is_train = F.col("hour_start") < F.lit(split_at)
    return forecast(
        volume.filter(is_train),
        volume.filter(~is_train).withColumnRenamed("total_bytes", "actual_bytes"),
    )


def _with_calendar_features(df: DataFrame) -> DataFrame:
    is_weekend = F.weekday(utc_date("hour_start")) >= _SATURDAY
    return df.withColumns({"hour": hour_of_day("hour_start"), "weekend": is_weekend})
