"""Service metrics for riders and planners: headways, peak concurrent journeys and departure boards."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from transitpulse.functions.clock import (
    HOUR_S,
    QUARTER_HOUR_S,
    period_number,
    seconds_between,
    utc_date,
)
from transitpulse.functions.text import non_empty
from transitpulse.operators.ranking import latest_per_key, top_per_group
from transitpulse.plans.calls import (
    CALL_KEY,
    REPORT_ORDER,
    get_final_reports,
    is_call,
    is_cancelled,
)

BUNCHING_THRESHOLD_S = 60
BOARD_SLOTS = 3


def compute_headways(reports: DataFrame) -> DataFrame:
    """Summarize the gaps between consecutive departures per line, direction, stop and day.

    Gaps are computed within each quarter hour and then across quarter-hour boundaries, so a single task never has
    to sort all departures of a very busy stop.
    """
    refs = ["line_ref", "direction_ref", "stop_ref"]
    keys = [*refs, "day"]
    time = F.col("expected_departure")
    departures = (
        get_final_reports(reports, *refs, "expected_departure", "departure_status")
        .filter(non_empty(*refs) & time.isNotNull() & ~is_cancelled())
        .select(
            *refs,
            time,
            utc_date(time).alias("day"),
            period_number(time, QUARTER_HOUR_S).alias("quarter")
        )
    )
    gap = F.col("gap")
    quarter_hour_stats = (
        departures.withColumn(
            "gap",
            _gap_since(time, time, Window.partitionBy(*keys, "quarter").orderBy(time)),
        )
        .groupBy(*keys, "quarter")
        .agg(
            F.count("*").alias("departures"),
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            F.max(gap).alias("longest"),
            F.count_if(gap < BUNCHING_THRESHOLD_S).alias("bunched"),
            _sum_of_squares(gap).alias("squares"),
        )
    )
    span = seconds_between(F.min("first"), F.max("last"))
    day_window = Window.partitionBy(*keys).orderBy("first")
    return (
        quarter_hour_stats.withColumn(
            "gap", _gap_since(F.col("last"), F.col("first"), day_window)
        )
        .groupBy(*keys)
        .agg(
            F.sum("departures").alias("departures"),
            F.try_divide(span, F.sum("departures") - 1).alias("avg_headway_s"),
            F.max(F.greatest("longest", gap)).alias("max_headway_s"),
            (F.sum("bunched") + F.count_if(gap < BUNCHING_THRESHOLD_S)).alias(
                "bunched"
            ),
            F.try_divide(F.sum("squares") + _sum_of_squares(gap), 2 * span).alias(
                "mean_wait_s"
            ),
        )
        .filter(F.col("departures") > 1)
    )


def compute_peak_concurrency(reports: DataFrame) -> DataFrame:
    """Compute each line's peak number of concurrent journeys and the time it is first reached.

    Uses a sweep line over start (+1) and end (-1) events. Running totals are computed within each hour, so the
    per-line window only adds the journeys already running at the start of each hour.
    """
    journeys = (
        get_final_reports(reports, "line_ref", "aimed_departure", "departure_status")
        .filter(non_empty("line_ref") & ~is_cancelled())
        .groupBy("line_ref", "journey_ref")
        .agg(
            F.min("aimed_departure").alias("start"),
            F.max("aimed_departure").alias("end"),
        )
        .filter(F.col("start") < F.col("end"))
    )
    events = (
        journeys.select(
            "line_ref",
            F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias(
                "time", "change"
            ),
        )
        .groupBy("line_ref", "time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("journeys"),
        )
        .withColumn("hour", period_number("time", HOUR_S))
    )
    earliest_peak = F.min_by("time", F.struct(-F.col("level"), "time"))
    hourly_peaks = (
        events.withColumn(
            "level",
            F.sum("change").over(
                Window.partitionBy("line_ref", "hour").orderBy("time")
            ),
        )
        .groupBy("line_ref", "hour")
        .agg(
            F.sum("journeys").alias("journeys"),
            F.sum("change").alias("change"),
            F.max("level").alias("level"),
            earliest_peak.alias("time"),
        )
    )
    already_running = F.sum("change").over(
        Window.partitionBy("line_ref").orderBy("hour")
    ) - F.col("change")
    return (
        hourly_peaks.withColumn("level", F.col("level") + already_running)
        .groupBy("line_ref")
        .agg(
            F.sum("journeys").alias("journeys"),
            F.max("level").alias("peak_running"),
            earliest_peak.alias("peak_at"),
        )
    )


def build_departure_boards(reports: DataFrame, slots: int = BOARD_SLOTS) -> DataFrame:
    """Reconstruct each stop's departure board at every quarter hour, using only polls from the preceding 15 minutes.

    Both rankings shuffle, so rows are kept narrow. Reports that cannot be displayed keep only the fields needed to
    supersede older ones, and departure times are encoded as offsets from the board time. Keys start with the journey
    or stop, so adjacent rows share string values and compress well.
    """
    board_time = F.timestamp_seconds(F.col("quarter") * QUARTER_HOUR_S)
    is_displayable = (
        non_empty("stop_ref")
        & (F.col("expected_departure") >= board_time)
        & ~is_cancelled()
    )
    wait_us = F.unix_micros("expected_departure") - F.unix_micros(board_time)
    display_cols = {
        "line_ref": F.col("line_ref"),
        "stop_ref": F.col("stop_ref"),
        "wait_us": wait_us,
    }
    call_reports = (
        reports.filter(is_call())
        .withColumn("quarter", period_number("ingest_time", QUARTER_HOUR_S) + 1)
        .withColumns(
            {
                name: F.when(is_displayable, value)
                for name, value in display_cols.items()
            }
        )
        .select(
            "line_ref",
            "journey_ref",
            "stop_ref",
            "stop_order",
            "wait_us",
            "report_id",
            "ingest_time",
            "quarter",
        )
    )
    latest = latest_per_key(
        call_reports, ["journey_ref", "quarter", "stop_order"], REPORT_ORDER
    )
    upcoming = latest.filter(F.col("wait_us").isNotNull())
    return top_per_group(
        upcoming, ["stop_ref", "quarter"], ["wait_us", *CALL_KEY], slots, "slot"
    ).select(
        "stop_ref",
        board_time.alias("board_time"),
        "slot",
        "line_ref",
        "journey_ref",
        F.timestamp_micros(F.unix_micros(board_time) + F.col("wait_us")).alias(
            "expected_departure"
        ),
    )


def _gap_since(previous_time: Column, time: Column, window: WindowSpec) -> Column:
    return seconds_between(F.lag(previous_time).over(window), time)


def _sum_of_squares(gap: Column) -> Column:
    return F.coalesce(F.sum(gap * gap), F.lit(0.0))
