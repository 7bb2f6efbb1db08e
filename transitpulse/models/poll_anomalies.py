"""Score successful polls by how far their payload size and latencies deviate from the source's baseline.

Sizes and latencies vary multiplicatively and by time of day, so they are compared on a log scale against the source's
polls in the same hour of day, falling back to all its polls if that hour has too few. Location and scale are
estimated from quartiles, which are robust to the anomalies themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import hour_of_day
from transitpulse.operators.lookup import join_lookup
from transitpulse.plans.polls import succeeded
from transitpulse.workspace import materialize

MEASURES = {"payload": "payload_bytes", "fetch": "fetch_ms", "landing": "hdfs_ms"}
ALERT_SCORE_THRESHOLD = 5.0
MIN_POLLS_PER_HOUR = 20

# Floor on the spread, so that a change of a few percent never alerts, even for a very stable source.
MIN_SPREAD = 0.05

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def compute_baselines(polls: DataFrame) -> DataFrame:
    """Compute log-scale quartiles of each measure per source and `hour` of day, given deduplicated polls."""
    quartiles = [
        F.percentile_approx(F.log1p(column), [0.25, 0.5, 0.75]).alias(name)
        for name, column in MEASURES.items()
    ]
    baseline = F.struct(*quartiles)
    all_day = polls.groupBy("source").agg(baseline.alias("all_day"))
    hourly = polls.groupBy("source", "hour").agg(
        F.when(F.count("*") >= MIN_POLLS_PER_HOUR, baseline).alias("hourly")
    )
    return hourly.join(all_day, "source").select(
        "source", "hour", F.coalesce("hourly", "all_day").alias("normal")
    )


def score_polls(
    poll_log: DataFrame, alert_threshold: float = ALERT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each successful poll's robust z-scores, their L2 norm as `score`, and the `cause` of any anomaly."""
    poll_columns = ["poll_id", "source", "ingest_time", *MEASURES.values()]
    polls = (
        poll_log.filter(succeeded())
        .select(*poll_columns)
        .distinct()
        .withColumn("hour", hour_of_day("ingest_time"))
    )
    z_scores = {
        f"{name}_z": _robust_z_score(column, F.col("normal")[name])
        for name, column in MEASURES.items()
    }
    scored = join_lookup(
        polls, materialize(compute_baselines(polls)), ["source", "hour"]
    ).withColumns(z_scores)
    abs_z_scores = {
        name: F.coalesce(F.abs(f"{name}_z"), F.lit(0.0)) for name in MEASURES
    }
    score = F.sqrt(sum(z * z for z in abs_z_scores.values()))
    top_measure = F.greatest(
        *[
            F.struct(z.alias("size"), F.lit(name).alias("name"))
            for name, z in abs_z_scores.items()
        ]
    )
    return scored.select(
        *poll_columns,
        *z_scores,
        score.alias("score"),
        (score > alert_threshold).alias("is_anomaly"),
        F.when(score > alert_threshold, top_measure["name"]).alias("cause"),
    )


def _robust_z_score(measure: str, quartiles: Column) -> Column:
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(MIN_SPREAD)
    )
    return (F.log1p(measure) - quartiles[1]) / spread
