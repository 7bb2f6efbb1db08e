"""Deterministic sampling for validating a full run.

Records are selected by a seeded hash of their id. The sample is therefore independent of row order and partitioning
and stable across task retries, and duplicates of a record are either all included or all excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.text import non_empty
from transitpulse.operators.ranking import top_per_group

SAMPLE_FRACTION = 0.1
CHECK_SAMPLE_SIZE = 5
DEFAULT_SEED = 0


def estimated_line_counts(
    journeys: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the record count per line from a sample. Only the sampled rows are shuffled."""
    sampled = journeys.filter(non_empty("line") & (_uniform_value(seed) < fraction))
    counts = sampled.groupBy("line").agg(
        F.count_distinct("record_id").alias("sampled_records")
    )
    return counts.withColumn(
        "estimated_events", F.round(F.col("sampled_records") / fraction).cast("long")
    )


def hourly_sample(
    journeys: DataFrame, size: int = CHECK_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample `size` records per source and hour, and add each group's `population` size."""
    keys = ["source", "hour_start"]
    records = journeys.select(*keys, "record_id", "line", "journey").distinct()
    populations = records.groupBy(*keys).agg(F.count("*").alias("population"))
    sampled = top_per_group(
        records, keys, [_uniform_value(seed), "record_id"], size, "sample_no"
    )
    return sampled.join(populations, keys).select(
        *keys, "sample_no", "population", "record_id", "line", "journey"
    )


def _uniform_value(seed: int) -> Column:
    """Hash `record_id` to a value uniformly distributed between 0 and 1."""
    return F.xxhash64("record_id", F.lit(seed)) / 2.0**64 + 0.5
