"""Delay metrics for dashboard panels, drill-downs and alerting. All percentiles are exact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.clock import (
    HOUR_S,
    period_number,
    seconds_between,
    start_of_hour,
    utc_date,
)
from transitpulse.functions.text import non_empty
from transitpulse.operators.hot_keys import HotKeys
from transitpulse.operators.percentiles import summarize
from transitpulse.operators.ranking import latest_per_key, top_per_group
from transitpulse.operators.shards import SHARD_COLUMN, KeyShards
from transitpulse.plans.calls import (
    CALL_KEY,
    DEPARTURE_TIMES,
    delay_s,
    get_final_reports,
    has_delay,
    is_call,
    is_cancelled,
    with_next_call,
)
from transitpulse.settings import TOP_N, UNKNOWN_MODE
from transitpulse.workspace import materialize

EARLY_THRESHOLD_S = -60
LATE_THRESHOLD_S = 300
MIN_STOP_CALLS = 5
MIN_ALERT_REPORTS = 5
MIN_ALERT_HOURS = 2

_P95 = {"p95_delay_s": 0.95}


def compute_hourly_delays(reports: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and 95th-percentile delay over all reports in each ingestion hour."""
    hourly = reports.withColumn("hour_start", start_of_hour("ingest_time"))
    summary = summarize(
        hourly, [*keys, "hour_start"], delay_s(), _P95, {"reports": F.lit(1)}
    )
    return summary.withColumnsRenamed(
        {"value_count": "with_delay", "mean": "avg_delay_s"}
    )


def get_departed_calls(reports: DataFrame, *columns: str) -> DataFrame:
    """Return non-cancelled final reports with a non-null `delay`, including `aimed_departure` and `columns`.

    Only the derived delay is shuffled, rather than the estimate and status. Nulls are filtered after deduplication,
    so a report without a delay still supersedes older reports.
    """
    with_delay = reports.withColumn(
        "delay", F.when(has_delay() & ~is_cancelled(), delay_s())
    )
    return get_final_reports(with_delay, *columns, "aimed_departure", "delay").filter(
        F.col("delay").isNotNull()
    )


def compute_daily_delay_by_mode(reports: DataFrame, journeys: DataFrame) -> DataFrame:
    """Aggregate delays by day and vehicle mode, using each journey's latest reported mode."""
    mode_records = journeys.select(
        F.col("journey").alias("journey_ref"),
        "ingest_time",
        "record_id",
        F.get(F.filter("modes", lambda mode: non_empty(mode)), 0).alias("mode"),
    ).filter(non_empty("journey_ref", "mode"))
    modes = latest_per_key(
        mode_records, ["journey_ref"], ["ingest_time", "record_id"]
    ).select("journey_ref", "mode")
    departed = get_departed_calls(reports).select(
        *CALL_KEY, utc_date("aimed_departure").alias("day"), "delay"
    )
    hot_journeys = HotKeys(reports.filter(is_call()), ["journey_ref"])
    calls = materialize(
        hot_journeys.join(departed, modes, "left").fillna(UNKNOWN_MODE, ["mode"])
    )
    keys = ["day", "mode"]
    journey_counts = calls.groupBy(*keys).agg(
        F.count_distinct("journey_ref").alias("journeys")
    )
    return (
        summarize(calls, keys, "delay", _P95)
        .join(journey_counts, keys)
        .select(
            *keys,
            F.col("value_count").alias("calls"),
            "journeys",
            F.col("mean").alias("avg_delay_s"),
            *_P95,
        )
    )


def compute_daily_punctuality(reports: DataFrame) -> DataFrame:
    """Count calls per line and day by outcome: cancelled, no estimate, early, late or on time."""
    outcome = (
        F.when(is_cancelled(), "cancelled")
        .when(F.col("expected_departure").isNull(), "no_estimate")
        .when(delay_s() < EARLY_THRESHOLD_S, "early")
        .when(delay_s() > LATE_THRESHOLD_S, "late")
        .otherwise("on_time")
    )
    calls = (
        get_final_reports(reports, "line_ref", *DEPARTURE_TIMES, "departure_status")
        .filter(non_empty("line_ref") & F.col("aimed_departure").isNotNull())
        .withColumns({"day": utc_date("aimed_departure"), "outcome": outcome})
    )
    outcomes = ("cancelled", "no_estimate", "early", "late", "on_time")
    totals = {
        "calls": F.lit(1),
        **{name: F.col("outcome") == name for name in outcomes},
    }
    return summarize(
        calls, ["line_ref", "day"], F.when(~is_cancelled(), delay_s()), _P95, totals
    ).select(
        "line_ref",
        "day",
        *totals,
        F.try_divide("on_time", "value_count").alias("on_time_share"),
        F.col("mean").alias("avg_delay_s"),
        *_P95,
    )


def rank_stops_by_delay(reports: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each day's `top_n` stops by median delay, among stops with at least `MIN_STOP_CALLS` calls."""
    calls = get_departed_calls(reports, "stop_ref").filter(non_empty("stop_ref"))
    daily = calls.withColumn("day", utc_date("aimed_departure"))
    stop_stats = summarize(daily, ["day", "stop_ref"], "delay", {"median_delay_s": 0.5})
    eligible_stops = stop_stats.withColumnRenamed("value_count", "calls").filter(
        F.col("calls") >= MIN_STOP_CALLS
    )
    ranked = top_per_group(
        eligible_stops,
        ["day"],
        [F.desc("median_delay_s"), "stop_ref"],
        top_n,
        "stop_rank",
    )
    return ranked.select("day", "stop_rank", "stop_ref", "calls", "median_delay_s")


def compute_segment_delay_gains(reports: DataFrame) -> DataFrame:
    """Compute the change in delay between consecutive stops on each line.

    Calls are partitioned by line for pairing, so the same task can rank a segment's gains. Only large lines are sharded.
    """
    calls = get_departed_calls(reports, "line_ref", "stop_ref").filter(
        non_empty("line_ref", "stop_ref")
    )
    shards = KeyShards(reports, ["line_ref"])
    pairs = with_next_call(
        calls.select(*CALL_KEY, "line_ref", "stop_ref", "aimed_departure", "delay"),
        within=shards,
    )
    traversals = pairs.select(
        *shards.columns,
        F.col("stop_ref").alias("from_stop"),
        F.col("next.stop_ref").alias("to_stop"),
        seconds_between("aimed_departure", "next.aimed_departure").alias("planned"),
        (F.col("next.delay") - F.col("delay")).alias("gain"),
    )
    keys = ["line_ref", "from_stop", "to_stop"]
    percentiles = {"median_gain_s": 0.5, "p95_gain_s": 0.95}
    return summarize(
        traversals,
        keys,
        "gain",
        percentiles,
        {"planned_sum": F.col("planned")},
        shard=SHARD_COLUMN,
    ).select(
        *keys,
        F.col("value_count").alias("passages"),
        (F.col("planned_sum") / F.col("value_count")).alias("avg_planned_s"),
        *percentiles,
    )


def find_alert_episodes(
    reports: DataFrame, threshold_s: float = LATE_THRESHOLD_S
) -> DataFrame:
    """Find runs of consecutive hours in which a line's mean delay exceeds `threshold_s`."""
    hour = period_number("ingest_time", HOUR_S).alias("hour")
    breaching_hours = (
        reports.filter(non_empty("line_ref") & has_delay())
        .select("report_id", "line_ref", hour, delay_s().alias("delay"))
        .distinct()
        .groupBy("line_ref", "hour")
        .agg(F.count("*").alias("reports"), F.avg("delay").alias("mean"))
        .filter((F.col("reports") >= MIN_ALERT_REPORTS) & (F.col("mean") > threshold_s))
    )
    # Gaps and islands: hour - row_number is constant within a run. The window input is one row per line and hour.
    episode_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("line_ref").orderBy("hour")
    )
    return (
        breaching_hours.withColumn("spell", episode_id)
        .groupBy("line_ref", "spell")
        .agg(
            F.timestamp_seconds(F.min("hour") * HOUR_S).alias("first_hour"),
            F.timestamp_seconds(F.max("hour") * HOUR_S).alias("last_hour"),
            F.count("*").alias("bad_hours"),
            F.sum("reports").alias("reports"),
            F.max("mean").alias("peak_avg_delay_s"),
        )
        .filter(F.col("bad_hours") >= MIN_ALERT_HOURS)
        .drop("spell")
    )
