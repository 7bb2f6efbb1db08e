"""Stop calls and their departure estimates.

A call is one journey's departure from one stop, identified by a non-empty `journey_ref` and a `stop_order`. Every
poll reports the upcoming calls, so `stop_calls` holds several reports per call. The latest is the call's final report.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.clock import MINUTE_S, period_number, seconds_between
from transitpulse.functions.text import non_empty
from transitpulse.operators.hot_keys import HotKeys
from transitpulse.operators.percentiles import summarize
from transitpulse.operators.ranking import latest_per_key
from transitpulse.operators.sequences import collapse_runs
from transitpulse.operators.shards import KeyShards

CALL_KEY = ["journey_ref", "stop_order"]
REPORT_ORDER = ["ingest_time", "report_id"]
DEPARTURE_TIMES = ["aimed_departure", "expected_departure"]

HORIZON_STEP_MIN = 5
MAX_HORIZON_MIN = 30

_CALLS_PER_BLOCK = 1_000


def is_call() -> Column:
    return non_empty("journey_ref") & F.col("stop_order").isNotNull()


def is_cancelled(status_col: str = "departure_status") -> Column:
    return F.col(status_col).eqNullSafe("cancelled")


def has_delay() -> Column:
    return (
        F.col("aimed_departure").isNotNull() & F.col("expected_departure").isNotNull()
    )


def delay_s() -> Column:
    """Return expected minus aimed departure in seconds, or null if either is missing."""
    return seconds_between(*DEPARTURE_TIMES)


def get_final_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return one row per call with `columns` from its final report. Apply filters to the result, never the input."""
    call_reports = reports.filter(is_call()).select(*CALL_KEY, *REPORT_ORDER, *columns)
    return latest_per_key(call_reports, CALL_KEY, REPORT_ORDER)


def with_final_report(reports: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reports and add `columns` from each call's final report as `final_<name>`.

    This takes one sort per call. If any call is a hot key, final reports are computed separately and added with a
    salted join.
    """
    hot_calls = HotKeys(reports, CALL_KEY)
    if hot_calls.found:
        renamed = [F.col(name).alias(f"final_{name}") for name in columns]
        final_reports = latest_per_key(reports, CALL_KEY, REPORT_ORDER).select(
            *CALL_KEY, *renamed
        )
        return hot_calls.join(reports.distinct(), final_reports)
    window = Window.partitionBy(*CALL_KEY).orderBy(*map(F.desc, REPORT_ORDER))
    is_duplicate = F.lag("report_id").over(window).eqNullSafe(F.col("report_id"))
    final_cols = {f"final_{name}": F.first(name).over(window) for name in columns}
    return (
        reports.withColumns({**final_cols, "_is_copy": is_duplicate})
        .filter(~F.col("_is_copy"))
        .drop("_is_copy")
    )


def with_next_call(calls: DataFrame, within: KeyShards | None = None) -> DataFrame:
    """Add the journey's next call as the struct `next`, dropping calls without an immediate successor.

    Journeys are split into blocks so that a long journey never ends up in a single task. The first call of each
    block is replicated into the previous block.

    If `within` is given, the next call must match on its keys, and the result is sharded by them for downstream reuse.
    """
    stop_order = F.col("stop_order").cast("long")
    block_ids = F.sequence(
        F.floor((stop_order - 1) / _CALLS_PER_BLOCK),
        F.floor(stop_order / _CALLS_PER_BLOCK),
    )
    df = calls.withColumn("_stretch", F.explode(block_ids))
    partition_cols = ["journey_ref", "_stretch"]
    if within is not None:
        df = within.spread(df, partition_cols)
        partition_cols = [*within.columns, *partition_cols]
    window = Window.partitionBy(*partition_cols).orderBy("stop_order")
    next_call = F.struct(
        *[F.lead(name).over(window).alias(name) for name in calls.columns]
    )
    return (
        df.withColumn("next", next_call)
        .filter(F.col("next.stop_order") == stop_order + 1)
        .drop("_stretch")
    )


def build_estimate_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each call's estimate and status, with a validity interval per version."""
    tracked_cols = ["expected_departure", "departure_status"]
    call_reports = reports.filter(is_call()).select(
        *CALL_KEY, *REPORT_ORDER, *tracked_cols
    )
    hot_calls = HotKeys(call_reports, CALL_KEY)
    versions = collapse_runs(
        latest_per_key(
            hot_calls.gather(call_reports), [*CALL_KEY, "ingest_time"], ["report_id"]
        ),
        keys=CALL_KEY,
        position=F.col("ingest_time"),
        block=period_number("ingest_time", MINUTE_S) if hot_calls.found else None,
        value=F.struct(*tracked_cols),
    )
    return versions.select(
        *CALL_KEY,
        F.col("run_no").cast("int").alias("version_no"),
        "value.*",
        F.col("first").alias("valid_from"),
        F.col("following").alias("valid_to"),
        F.col("length").alias("polls"),
    )


def compute_estimate_errors(reports: DataFrame) -> DataFrame:
    """Compute error metrics against each call's final estimate, by source and forecast horizon in minutes."""
    estimate_reports = reports.filter(
        is_call() & F.col("expected_departure").isNotNull()
    )
    cancelled = is_cancelled().alias("cancelled")
    estimates = estimate_reports.select(
        *CALL_KEY, *REPORT_ORDER, "source", "expected_departure", cancelled
    )
    minutes_ahead = seconds_between("ingest_time", "expected_departure") / MINUTE_S
    horizon_bucket = F.floor(minutes_ahead / HORIZON_STEP_MIN) * HORIZON_STEP_MIN
    errors = (
        with_final_report(estimates, "ingest_time", "expected_departure", "cancelled")
        .filter(
            ~F.col("final_cancelled")
            & (F.col("ingest_time") < F.col("final_ingest_time"))
        )
        .select(
            "source",
            F.least(F.greatest(horizon_bucket, F.lit(0)), F.lit(MAX_HORIZON_MIN))
            .cast("int")
            .alias("horizon_min"),
            seconds_between("final_expected_departure", "expected_departure").alias(
                "error"
            ),
        )
    )
    totals = {"error_sum": F.col("error"), "close": F.abs("error") <= MINUTE_S}
    summary = summarize(
        errors,
        ["source", "horizon_min"],
        F.abs("error"),
        {"median_abs_error_s": 0.5},
        totals,
    )
    return summary.select(
        "source",
        "horizon_min",
        F.col("value_count").alias("estimates"),
        (F.col("error_sum") / F.col("value_count")).alias("bias_s"),
        "median_abs_error_s",
        (F.col("close") / F.col("value_count")).alias("within_minute"),
    )
