"""Approximate aggregations using mergeable, bounded-size sketches, for volumes where exact results are too costly.

Sketches are first merged into a fixed number of shards to avoid sending every task's sketch to a single reducer.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import utc_date
from transitpulse.functions.text import non_empty
from transitpulse.plans.activity import aggregate_grouping_sets, with_dt_and_hr
from transitpulse.plans.calls import delay_s, has_delay

SKETCH_LOG2_ENTRIES = 13
QUANTILE_SKETCH_SIZE = 4_096
HEAVY_HITTER_SHARE = 0.005
COUNT_ERROR_SHARE = 0.001
MERGE_SHARDS = 256

_QUANTILES = {"p50_delay_s": 0.5, "p95_delay_s": 0.95, "p99_delay_s": 0.99}


def build_journey_sketches(journeys: DataFrame) -> DataFrame:
    """Build a theta `sketch` of journey ids per line and hour.

    A sketch keeps the 8,192 smallest hashes (at most 64 kB). It is exact below that size and has about 1% error
    above it. Duplicates and row order do not affect it.
    """
    sketch = F.theta_sketch_agg("journey", SKETCH_LOG2_ENTRIES).alias("sketch")
    return with_dt_and_hr(
        journeys.filter(non_empty("line", "journey"))
        .groupBy("hour_start", "line")
        .agg(sketch)
    )


def estimate_distinct_journeys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct journeys per line and hour, line and day, day, and in total, using only the sketches."""
    union = F.theta_union_agg("sketch", SKETCH_LOG2_ENTRIES)
    line_days = aggregate_grouping_sets(
        sketches, {"line_day": ["dt", "line"]}, sketch=union
    )
    shard = F.pmod(F.hash("line"), F.lit(MERGE_SHARDS)).cast("string").alias("line")
    shards = line_days.groupBy("dt", "hr", shard).agg(union.alias("sketch"))
    totals = aggregate_grouping_sets(shards, {"day": ["dt"], "total": []}, sketch=union)
    levels = totals.unionByName(line_days).unionByName(
        sketches.withColumn("level", F.lit("line_hour"))
    )
    return levels.withColumn("approx_journeys", F.theta_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_delay_percentiles(
    reports: DataFrame, sketch_size: int = QUANTILE_SKETCH_SIZE
) -> DataFrame:
    """Estimate p50, p95 and p99 delay per day and line, plus a daily rollup with an empty `line_ref`.

    Uses KLL sketches, which have a rank error below 0.1% at the default size.
    """
    line_keys = F.when(non_empty("line_ref"), F.array("line_ref", F.lit(""))).otherwise(
        F.array(F.lit(""))
    )
    delays = reports.filter(has_delay()).select(
        utc_date("ingest_time").alias("day"),
        F.explode(line_keys).alias("line_ref"),
        delay_s().alias("delay"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in _QUANTILES.items()
    ]
    return (
        delays.withColumn("shard", _task_shard())
        .groupBy("day", "line_ref", "shard")
        .agg(
            F.count("*").alias("reports"),
            F.kll_sketch_agg_double("delay", sketch_size).alias("sketch"),
        )
        .groupBy("day", "line_ref")
        .agg(
            F.sum("reports").alias("reports"),
            F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .select(
            F.col("day").cast("string").alias("dt"), "line_ref", "reports", *quantiles
        )
    )


def find_heavy_hitters(
    reports: DataFrame,
    share: float = HEAVY_HITTER_SHARE,
    error_share: float = COUNT_ERROR_SHARE,
) -> DataFrame:
    """Find all lines and stops with at least `share` of the reports, and none below `share - error_share`.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is sized for half the
    allowed error, so a threshold midway through the tolerance band gives no false negatives or positives outside it.
    """
    threshold = share - error_share / 2
    num_counters = math.ceil(3.5 / (error_share / 2))
    max_items = math.ceil(1 / (share - error_share))
    refs = reports.select(
        F.col("line_ref").alias("line"), F.col("stop_ref").alias("stop")
    )
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("name"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(max_items))
    candidates = (
        refs.unpivot([], ["line", "stop"], "kind", "name")
        .filter(non_empty("name"))
        .withColumn("shard", _task_shard())
        .groupBy("kind", "shard")
        .agg(F.count("*").alias("total"), partial_sketch.alias("sketch"))
        .groupBy("kind")
        .agg(F.sum("total").alias("total"), top_k.alias("top"))
    )
    frequent = candidates.select("kind", "total", F.inline("top")).filter(
        F.col("count") >= threshold * F.col("total")
    )
    return frequent.select(
        "kind", F.col("item").alias("name"), F.col("count").alias("approx_count")
    )


def _task_shard() -> Column:
    return F.spark_partition_id() % MERGE_SHARDS
