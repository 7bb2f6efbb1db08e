"""Top-N rows, latest record and most frequent value per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.text import ColumnOrName
from transitpulse.operators.hot_keys import HotKeys


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each task emits at most `limit`
    rows per group regardless of group size.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` for each key. Tied rows must be exact duplicates."""
    return top_per_group(rows, keys, [F.desc(name) for name in order], 1, "_rank").drop(
        "_rank"
    )


def latest_with_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the greatest `order` for each key, with `totals` aggregated over all of the key's rows."""
    payload_cols = [
        name for name in rows.columns if name not in (*keys, *order, *totals)
    ]
    latest = F.max(F.struct(*order, *payload_cols)).alias("_latest")
    aggregated = rows.groupBy(*keys).agg(
        latest, *[total.alias(name) for name, total in totals.items()]
    )
    return aggregated.select(*keys, "_latest.*", *totals)


def latest_with_count(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: str
) -> DataFrame:
    """Return the row with the greatest `order` for each key, with the key's distinct row count in column `count`.

    A single sort computes both unless a key is hot. Tied rows must be exact duplicates, and `order` must not be null.
    """
    if HotKeys(rows, keys).found:
        return latest_with_totals(
            rows.distinct(), keys, order, **{count: F.count("*")}
        ).select(*rows.columns, count)
    window = Window.partitionBy(*keys).orderBy(*order)
    window_cols = {
        count: F.dense_rank().over(window).cast("long"),
        "_is_last": F.lead(order[0]).over(window).isNull(),
    }
    return rows.withColumns(window_cols).filter("_is_last").drop("_is_last")


def most_frequent(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value of `value_col` per key, breaking ties by the smallest value."""
    counts = rows.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    return top_per_group(counts, keys, [F.desc("count"), value_col], 1, "_rank").select(
        *keys, value_col
    )
