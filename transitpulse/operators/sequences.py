"""Ordered operations on keys too large for one task.

A regular window sorts all rows of a key in a single task. These operators split each key's sequence into blocks,
process the blocks in parallel, and pass only one summary row per block through the per-key window. `block` can be any
expression that is non-decreasing in `position`, such as a timestamp truncated to the hour. Keys and blocks must not
be null, and `position` must be unique within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` containing the last non-null `value` among the key's preceding rows."""
    with_blocks = df.withColumns(
        {"_block": block, "_position": position, "_value": value}
    )
    last_values = with_blocks.groupBy(*keys, "_block").agg(
        F.max_by(
            "_value", F.when(F.col("_value").isNotNull(), F.col("_position"))
        ).alias("_value")
    )
    carry_forward = last_values.select(
        *keys, "_block", _last_value_before(keys, "_block").alias("_carried")
    )
    return (
        with_blocks.withColumn(name, _last_value_before([*keys, "_block"], "_position"))
        .join(carry_forward, [*keys, "_block"])
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_block", "_position", "_value", "_carried")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block: Column | None,
    value: Column,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same `value`, using null-safe equality.

    The output has the keys, a 1-based `run_no`, the `value`, the run's `length` in rows, its `first` and `last`
    positions, and `following`, the start position of the next run. `block` can be None if keys are known to be small.
    """
    columns = [*keys, position.alias("first"), value.alias("value")]
    if block is None:
        return _runs_within(df.select(*columns), keys).withColumnRenamed(
            "_piece", "run_no"
        )
    partial_runs = _runs_within(
        df.select(*columns, block.alias("_block")), [*keys, "_block"]
    )
    return (
        partial_runs.join(
            _compute_block_boundaries(partial_runs, keys), [*keys, "_block"], "left"
        )
        .groupBy(
            *keys,
            (F.coalesce("_runs_before", F.lit(0)) + F.col("_piece")).alias("run_no"),
            "value",
        )
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by(F.coalesce("following", "_next_block_start"), "last").alias(
                "following"
            ),
        )
    )


def _last_value_before(partition_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last("_value", ignorenulls=True).over(window)


def _runs_within(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Keep the first row of each run in a group, deriving the run's end from the start of the next run."""
    window = Window.partitionBy(*partition_cols).orderBy("first")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = df.select(
        "*",
        F.row_number().over(window).alias("_row"),
        F.lag("value").over(window).alias("_previous_value"),
        F.lag("first").over(window).alias("_previous_position"),
        F.count("*").over(full_window).alias("_block_rows"),
        F.last("first").over(full_window).alias("_block_end"),
    ).filter(
        (F.col("_row") == 1) | ~F.col("value").eqNullSafe(F.col("_previous_value"))
    )
    return run_starts.select(
        *df.columns,
        F.row_number().over(window).alias("_piece"),
        (
            F.coalesce(F.lead("_row").over(window), F.col("_block_rows") + 1)
            - F.col("_row")
        ).alias("length"),
        F.coalesce(F.lead("_previous_position").over(window), "_block_end").alias(
            "last"
        ),
        F.lead("first").over(window).alias("following"),
    )


def _compute_block_boundaries(
    partial_runs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For multi-block keys, return the number of runs completed before each block and the next block's start."""
    blocks = partial_runs.groupBy(*keys, "_block").agg(
        F.count("*").alias("_pieces"),
        F.min("first").alias("_start"),
        F.min_by("value", "_piece").alias("_opening"),
        F.max_by("value", "_piece").alias("_closing"),
    )
    window = Window.partitionBy(*keys).orderBy("_block")
    has_previous = F.row_number().over(window) > 1
    boundaries = blocks.select(
        "*",
        has_previous.alias("_has_earlier"),
        (has_previous & F.col("_opening").eqNullSafe(F.lag("_closing").over(window)))
        .cast("int")
        .alias("_continues"),
        F.lead("_start").over(window).alias("_next_block_start"),
    ).filter(F.col("_has_earlier") | F.col("_next_block_start").isNotNull())
    run_count = F.sum(F.col("_pieces") - F.col("_continues")).over(window)
    return boundaries.select(
        *keys,
        "_block",
        (run_count - F.col("_pieces")).alias("_runs_before"),
        "_next_block_start",
    )
