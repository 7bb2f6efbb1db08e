"""Persist, export, downsample and deliver the points written to the time-series store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import utc_date
from transitpulse.functions.line_protocol import point_identity, escape_newlines
from transitpulse.plans.stored_points import (
    POINT_KEY,
    get_latest_points,
    compute_daily_metrics,
    normalize_writes,
    merge_values,
)
from transitpulse.settings import require_settings
from transitpulse.sinks.points import StoreSink
from transitpulse.sinks.tables import OutputTable, collect_distinct_dates
from transitpulse.sinks.upserts import KeyedTable, MergingTable
from transitpulse.workspace import materialize

DAYS_PER_DELIVERY = 7


class CurrentValues:
    """The current value of each point's fields. Batches may arrive in any order, and each is applied once."""

    def __init__(self, spark: SparkSession, path: str):
        require_settings(output_root=path)
        self.table = MergingTable(spark, path, _merge_by_day, ["day"])

    def merge(self, writes: DataFrame, batch_name: str) -> None:
        """Upsert a batch of writes, unless `batch_name` has already been merged."""
        self.table.upsert(
            _merge_by_day(normalize_writes(writes).withColumn("writes", F.lit(1))),
            batch_name,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *POINT_KEY, "field_name", "field_value", "write_id", "writes"
        )


def export_points(writes: DataFrame, path: str) -> DataFrame:
    """Export the latest points as line protocol, partitioned by measurement, overwriting any previous export."""
    require_settings(output_root=path)
    points = materialize(
        get_latest_points(writes).select(
            "measurement", "point_time", "field_count", "point"
        )
    )
    export_table = OutputTable(
        writes.sparkSession, path, ["measurement"], file_format="text"
    )
    export_table.replace_all(
        points.select(escape_newlines("point").alias("point"), "measurement")
    )
    return points


def downsample_points(writes: DataFrame, path: str) -> DataFrame:
    """Write daily metrics, overwriting the partitions covered by `writes`, and return the full table."""
    require_settings(output_root=path)
    table = OutputTable(writes.sparkSession, path, ["day"])
    table.replace_partitions(compute_daily_metrics(writes))
    return table.read()


class Publisher:
    """Delivers points to a store and records its responses as delivery receipts.

    Only points without a confirmed receipt for their current value are sent. Receipts are saved after each batch
    of days, so the next run resumes with the remaining points after an outage or a crash.
    """

    def __init__(self, spark: SparkSession, receipts_path: str, sink: StoreSink):
        require_settings(output_root=receipts_path, sink=sink)
        self.receipts = KeyedTable(spark, receipts_path, ["identity"], ["day"])
        self._sink = sink

    def publish(
        self, points: DataFrame, days_per_delivery: int = DAYS_PER_DELIVERY
    ) -> DataFrame:
        """Deliver unconfirmed points and return confirmed and pending counts per measurement and day."""
        day = utc_date("point_time").alias("day")
        lines = materialize(
            points.select(
                "measurement", "precision", day, escape_newlines("point").alias("point")
            )
        )
        dates = collect_distinct_dates(lines, "day")
        for start in range(0, len(dates), days_per_delivery):
            pending_lines = self._with_confirmation(
                lines, dates[start : start + days_per_delivery]
            ).filter("NOT confirmed")
            delivery_results = self._sink.deliver(pending_lines.drop("confirmed"))
            self.receipts.upsert(
                delivery_results.withColumn("identity", point_identity("point"))
            )
        return (
            self._with_confirmation(lines, dates)
            .groupBy("measurement", "day")
            .agg(
                F.count("*").alias("points"),
                F.count_if("confirmed").alias("confirmed"),
                F.count_if(~F.col("confirmed")).alias("pending"),
            )
        )

    def _with_confirmation(self, lines: DataFrame, dates: list[str]) -> DataFrame:
        lines = lines.filter(F.col("day").cast("string").isin(dates))
        if not self.receipts.exists:
            return lines.withColumn("confirmed", F.lit(False))
        joined_df = lines.join(
            self.receipts.read(dates).select("point", "confirmed"), "point", "left"
        )
        return joined_df.fillna(False, ["confirmed"])


def _merge_by_day(fields: DataFrame) -> DataFrame:
    return merge_values(fields.drop("day")).withColumn("day", utc_date("point_time"))
