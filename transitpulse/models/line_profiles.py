"""Cluster lines by their daily activity profile, such as commuter, all-day and night service."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import hour_of_day
from transitpulse.functions.text import non_empty
from transitpulse.workspace import materialize

NUM_CLUSTERS = 3
MIN_RECORDS = 20
_HOURS = range(24)


def build_daily_profiles(
    journeys: DataFrame, min_records: int = MIN_RECORDS
) -> DataFrame:
    """Compute each line's `profile` (the fraction of its records in each hour of the day) and `peak_hour`."""
    records = journeys.filter(non_empty("line")).select(
        "record_id", "line", hour_of_day("hour_start").alias("hour")
    )
    hourly_counts = F.array(*[F.count_if(F.col("hour") == hour) for hour in _HOURS])
    lines = (
        records.distinct()
        .groupBy("line")
        .agg(F.count("*").alias("record_count"), hourly_counts.alias("by_hour"))
    )
    return lines.filter(F.col("record_count") >= min_records).select(
        "line",
        "record_count",
        (F.array_position("by_hour", F.array_max("by_hour")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform(
            "by_hour", lambda records_in_hour: records_in_hour / F.col("record_count")
        ).alias("profile"),
    )


def cluster_lines(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Replace each `profile` with its k-means `cluster` and its `distance` from the cluster centroid."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)}).drop(
            "profile"
        )
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster"
    ).fit(vectors)
    clustered = model.transform(vectors).drop("features")
    mean_profile = F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS])
    centroids = clustered.groupBy("cluster").agg(mean_profile.alias("mean"))
    # One row per cluster, so the broadcast is bounded.
    with_distance = clustered.join(F.broadcast(centroids), "cluster").withColumn(
        "distance", _euclidean_distance("profile", "mean")
    )
    return with_distance.select(
        *[name for name in profiles.columns if name != "profile"], "cluster", "distance"
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = F.zip_with(left_col, right_col, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
