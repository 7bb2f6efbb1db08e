"""Data quality metrics for the feed: completeness, freshness and stale content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import HOUR_S, seconds_between, utc_date
from transitpulse.functions.paths import file_name
from transitpulse.functions.text import non_empty, utf8_size
from transitpulse.operators.percentiles import summarize_columns
from transitpulse.operators.sequences import collapse_runs
from transitpulse.settings import FILE_PREFIX
from transitpulse.sources.raw_zone import filter_valid_paths

STALE_AFTER_S = 600
LATE_AFTER_S = HOUR_S


def compute_completeness(journeys: DataFrame) -> DataFrame:
    """Return one row of missing-value and duplicate counts, which explain why line and mode totals differ."""
    mode_count = F.array_size("modes")
    null_mode_count = mode_count - F.array_size(F.array_compact("modes"))
    counts = {
        "rows_read": F.count("*"),
        "non_null_lines": F.count("line"),
        "empty_lines": F.count_if(F.col("line") == ""),
        "null_modes": F.count_if(F.col("modes").isNull()),
        "empty_modes": F.count_if(mode_count == 0),
        "mode_elements": F.sum(mode_count),
        "null_mode_elements": F.sum(null_mode_count),
        "without_journey": F.count_if(~non_empty("journey")),
    }
    # Compute the distinct count separately so its shuffle carries only ids, not a set of counters per id.
    base_counts = journeys.agg(*[count.alias(name) for name, count in counts.items()])
    distinct_count = journeys.agg(F.count_distinct("record_id").alias("records"))
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts]
    duplicates = (F.sum("rows_read") - F.sum("records")).alias("repeated_rows")
    return base_counts.unionByName(distinct_count, allowMissingColumns=True).agg(
        totals[0], duplicates, *totals[1:]
    )


def compute_freshness(records: DataFrame) -> DataFrame:
    """Summarize record age at poll time and poll-to-arrival lag per source and day."""
    latencies = records.select(
        "record_id",
        "source",
        utc_date("ingest_time").alias("day"),
        seconds_between("recorded_at", "ingest_time").alias("age"),
        seconds_between("ingest_time", "arrived_at").alias("lag"),
    ).distinct()
    counts = {
        "record_count": F.lit(1),
        "stale_records": F.col("age") > STALE_AFTER_S,
        "future_records": F.col("age") < 0,
        "late_records": F.col("lag") > LATE_AFTER_S,
    }
    return summarize_columns(
        latencies, ["source", "day"], {"age": 0.5, "lag": 0.99}, counts
    ).select(
        "source",
        F.col("day").cast("string").alias("dt"),
        *counts,
        F.col("age.percentile").alias("median_age_s"),
        F.col("lag.percentile").alias("p99_lag_s"),
    )


def find_stale_runs(
    raw_documents: DataFrame, file_prefix: str = FILE_PREFIX
) -> DataFrame:
    """Find runs of two or more consecutive files with identical content for each source.

    Contents are compared by the SHA-256 of the whole text, so only paths and digests are shuffled.
    """
    files = filter_valid_paths(raw_documents).withColumn("name", file_name("path"))
    runs = collapse_runs(
        files,
        keys=["source"],
        position=F.struct("name", "path"),
        block=F.left("name", F.lit(len(f"{file_prefix}yyyyMMddTHH"))),
        value=F.struct(
            F.sha2("content", 256).alias("digest"), utf8_size("content").alias("bytes")
        ),
    )
    return runs.filter(F.col("length") > 1).select(
        "source",
        F.col("first.path").alias("first_path"),
        F.col("last.path").alias("last_path"),
        F.col("length").alias("documents"),
        (F.col("value.bytes") * (F.col("length") - 1)).alias("wasted_bytes"),
    )
