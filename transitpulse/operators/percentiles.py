"""Exact percentiles computed without collecting a group's values in a single task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.text import ColumnOrName, as_column
from transitpulse.operators.lookup import join_lookup
from transitpulse.workspace import materialize


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    percentiles: Mapping[str, float],
    totals: Mapping[str, Column] | None = None,
    copies: str | None = None,
    shard: str | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated `percentiles` of `value` per group, along with `value_count` and `mean`.

    Null values are ignored; a group with only nulls is kept, with null statistics. `totals` are conditions to
    count or numbers to sum over all of the group's rows in the same pass. For pre-aggregated input, `copies`
    names the column that holds each value's frequency.

    Spark's `percentile` holds every distinct value of a group in one task's memory. This function first builds a
    histogram with one band (bucket) per integer and one per open interval between consecutive integers. The number
    of bands is bounded by the group's value range (e.g. seconds of delay) rather than its row count. Cumulative
    counts identify the bands that contain the target ranks. If those are all integer bands, one pass over `rows` is
    enough; otherwise a second pass sorts only the values inside the target intervals.

    If `KeyShards` has partitioned the rows by some of the keys, pass its shard column as `shard`. Unsharded groups
    are then ranked within their existing partition and contribute only a few bands to the shuffles.
    """
    totals = dict(totals or {})
    numeric_value = as_column(value).cast("double")
    banded = rows.select(
        *keys,
        *([shard] if shard else []),
        numeric_value.alias("_value"),
        (F.floor(numeric_value) + F.ceil(numeric_value)).alias("_band"),
        F.when(numeric_value.isNotNull(), F.col(copies) if copies else 1)
        .otherwise(0)
        .alias("_copies"),
        *[total.alias(name) for name, total in totals.items()],
    )
    positions = {
        name: (F.col("value_count") - 1) * quantile
        for name, quantile in percentiles.items()
    }
    target_conditions = [
        (F.col("_below") <= F.ceil(position))
        & (F.col("_below") + F.col("_size") > F.floor(position))
        for position in positions.values()
    ]
    is_target = reduce(operator.or_, target_conditions, F.col("value_count") == 0)
    merged = _merge_unwanted_bands(banded, keys, shard, is_target) if shard else banded
    bands = _rank_bands(merged, keys, list(totals)).filter(is_target)
    return (
        _count_values_in_bands(materialize(bands), banded, keys)
        .groupBy(*keys)
        .agg(
            *[F.max(name).alias(name) for name in (*totals, "value_count", "mean")],
            *[
                _interpolate(position).alias(name)
                for name, position in positions.items()
            ],
        )
    )


def summarize_columns(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Apply `summarize` to several columns at once, each at its own quantile.

    Each column is returned as a struct of its `percentile` and `mean`.
    """
    projected = rows.select(
        *keys, *quantiles, *[total.alias(name) for name, total in totals.items()]
    )
    unpivoted = projected.unpivot(
        [*keys, *totals], list(quantiles), "_column", "_number"
    )
    summary = summarize(
        unpivoted,
        [*keys, "_column"],
        "_number",
        quantiles,
        {name: F.col(name) for name in totals},
    )
    stats = {
        c: F.when(F.col("_column") == c, F.struct(F.col(c).alias("percentile"), "mean"))
        for c in quantiles
    }
    return (
        summary.withColumns(stats)
        .groupBy(*keys)
        .agg(*[F.max(name).alias(name) for name in (*totals, *quantiles)])
    )


def _merge_unwanted_bands(
    banded: DataFrame, keys: Sequence[str], shard: str, is_target: Column
) -> DataFrame:
    """Merge consecutive non-target bands in groups with a null `shard`, preserving the ranks of target bands."""
    band = F.col("_band")
    window = Window.partitionBy(*keys, shard).orderBy("_band")
    count_below = F.coalesce(
        F.sum("_copies").over(window.rangeBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    total = F.sum("_copies").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    counts = {
        "_below": count_below,
        "_size": F.sum("_copies").over(window) - count_below,
        "value_count": total,
    }
    keep_band = is_target | F.col(shard).isNotNull()
    run_start = F.coalesce(
        F.max(F.when(keep_band, band)).over(window) + 1, F.min(band).over(window)
    )
    return (
        banded.withColumns(counts)
        .withColumn("_band", F.when(keep_band, band).otherwise(run_start))
        .drop(*counts)
    )


def _rank_bands(
    banded: DataFrame, keys: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Return one row per group and band with its size, the number of values below it and group-level aggregates."""
    dtypes = dict(banded.dtypes)
    total_aggs = [
        (F.count_if(name) if dtypes[name] == "boolean" else F.sum(name)).alias(name)
        for name in totals
    ]
    size = F.sum("_copies").alias("_size")
    weighted_sum = F.sum(F.col("_value") * F.col("_copies")).alias("_sum")
    bands = banded.groupBy(*keys, "_band").agg(size, weighted_sum, *total_aggs)
    window = Window.partitionBy(*keys).orderBy("_band")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bands.select(
        *keys,
        "_band",
        "_size",
        (F.sum("_size").over(running_window) - F.col("_size")).alias("_below"),
        F.sum("_size").over(full_window).alias("value_count"),
        F.try_divide(
            F.sum("_sum").over(full_window), F.sum("_size").over(full_window)
        ).alias("mean"),
        *[
            F.coalesce(F.sum(name).over(full_window), F.lit(0)).alias(name)
            for name in totals
        ],
    )


def _count_values_in_bands(
    bands: DataFrame, banded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per distinct value in `bands`, with its inclusive cumulative count in the group as `_up_to`."""
    is_interval = F.col("_band") % 2 != 0
    integer_cols = {
        "_value": F.col("_band") / 2,
        "_up_to": F.col("_below") + F.col("_size"),
    }
    integer_values = bands.filter(~is_interval.eqNullSafe(True)).withColumns(
        integer_cols
    )
    # Struct equality is null-safe, so groups with a null key join like any other.
    join_key = F.struct(*keys, "_band").alias("_place")
    intervals = bands.filter(is_interval).select("*", join_key)
    if intervals.isEmpty():
        return integer_values
    fractional_rows = banded.filter(is_interval).select(join_key, "_value", "_copies")
    matched = join_lookup(
        fractional_rows, intervals.select("_place"), ["_place"], "inner"
    )
    value_counts = matched.groupBy("_place", "_value").agg(
        F.sum("_copies").alias("_copies")
    )
    window = (
        Window.partitionBy("_place")
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_count = F.col("_below") + F.sum("_copies").over(window)
    fractional_values = intervals.join(value_counts.hint("merge"), "_place").withColumn(
        "_up_to", cumulative_count
    )
    return integer_values.unionByName(fractional_values.drop("_place", "_copies"))


def _interpolate(position: Column) -> Column:
    lower = F.min(F.when(F.col("_up_to") > F.floor(position), F.col("_value")))
    upper = F.min(F.when(F.col("_up_to") > F.ceil(position), F.col("_value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
