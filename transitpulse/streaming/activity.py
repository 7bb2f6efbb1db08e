"""Streaming hourly activity aggregations over journey records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import (
    HOUR_S,
    dt_and_hr,
    seconds_between,
    start_of_hour,
    utc_dt,
)
from transitpulse.functions.text import non_empty
from transitpulse.plans.activity import (
    rank_top_lines,
    with_dt_and_hr,
    from_records,
    count_by_line,
    explode_modes,
)
from transitpulse.settings import TOP_N
from transitpulse.sinks.tables import OutputTable, StreamBatch
from transitpulse.sinks.upserts import MergingTable, add_up
from transitpulse.streaming.first_sightings import FirstSeenKeys
from transitpulse.streaming.job import StreamJob

GRACE_PERIOD_S = 2 * HOUR_S
_HOUR_COLUMNS = ["dt", "hr"]


class ModeActivity(StreamJob):
    """Count events per hour and mode. Records past the grace period are counted separately and saved to `late_records`.

    Lateness is based on each record's `arrived_at` rather than a watermark, so replays are deterministic.
    """

    def __init__(
        self, spark: SparkSession, root: str, grace_period_s: int = GRACE_PERIOD_S
    ):
        counts_table = MergingTable(
            spark,
            f"{root}/mode_activity",
            partial(add_up, keys=[*_HOUR_COLUMNS, "mode"]),
            ["dt"],
        )
        super().__init__(root, counts_table)
        self.late_records = OutputTable(spark, f"{root}/late_records", ["dt"])
        self._sightings = FirstSeenKeys(
            spark, f"{root}/counted_records", "ingest_time", "record_id"
        )
        self._grace_s = grace_period_s

    def plan(self, records: DataFrame) -> DataFrame:
        """Keep all columns only for late records, so that the shuffle contains little more than IDs and modes."""
        is_late = (
            seconds_between(start_of_hour("ingest_time"), "arrived_at")
            >= HOUR_S + self._grace_s
        )
        flagged_df = records.withColumn(
            "late_record", F.when(is_late, F.struct(*records.columns))
        )
        return flagged_df.select(
            "record_id",
            "ingest_time",
            F.col("vehicle_mode").alias("modes"),
            "late_record",
        )

    def apply(self, records: DataFrame, batch: StreamBatch) -> None:
        is_late = F.col("late_record").isNotNull()
        records = self._sightings.news(records, batch)
        late_df = records.filter(is_late).select(
            "late_record.*", utc_dt("ingest_time").alias("dt")
        )
        self.late_records.append(late_df, batch)
        grouped_events = explode_modes(records).groupBy(
            start_of_hour("ingest_time").alias("hour_start"), "mode"
        )
        counts = grouped_events.agg(
            F.count_if(~is_late).alias("events_count"),
            F.count_if(is_late).alias("late_count"),
        )
        self.table.upsert(with_dt_and_hr(counts), batch)


class TopLines(StreamJob):
    """Rank each hour's busiest lines. The state store tracks all lines, so late top-N entrants have full counts."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, top_n: int = TOP_N):
        super().__init__(
            root, MergingTable(spark, f"{root}/top_lines", self._merge_rankings, ["dt"])
        )
        self._top_n = top_n

    def plan(self, records: DataFrame) -> DataFrame:
        counts = count_by_line(
            from_records(records), [F.window("ingest_time", "1 hour")]
        )
        return counts.select(*dt_and_hr("window.start"), "line", "events_count")

    def apply(self, updated_counts: DataFrame, batch: StreamBatch) -> None:
        self.table.upsert(
            rank_top_lines(updated_counts, _HOUR_COLUMNS, self._top_n), batch
        )

    def _merge_rankings(self, candidates: DataFrame) -> DataFrame:
        """Re-rank the previous top N together with the updated lines. This suffices because counts never decrease."""
        counts = candidates.groupBy(*_HOUR_COLUMNS, "line").agg(
            F.max("events_count").alias("events_count")
        )
        return rank_top_lines(counts, _HOUR_COLUMNS, self._top_n)


class DistinctJourneys(StreamJob):
    """Maintain an exact distinct count of journeys per hour and line. Each batch adds only unseen journeys."""

    def __init__(self, spark: SparkSession, root: str):
        counts_table = MergingTable(
            spark,
            f"{root}/distinct_journeys",
            partial(add_up, keys=[*_HOUR_COLUMNS, "line"]),
            ["dt"],
        )
        super().__init__(root, counts_table)
        self._sightings = FirstSeenKeys(
            spark, f"{root}/counted_journeys", "hour_start", "line", "journey"
        )

    def plan(self, records: DataFrame) -> DataFrame:
        return (
            from_records(records)
            .filter(non_empty("line", "journey"))
            .select("hour_start", "line", "journey")
        )

    def apply(self, journeys: DataFrame, batch: StreamBatch) -> None:
        grouped_journeys = self._sightings.news(journeys, batch).groupBy(
            "hour_start", "line"
        )
        self.table.upsert(
            with_dt_and_hr(
                grouped_journeys.agg(F.count("*").alias("distinct_journeys"))
            ),
            batch,
        )
