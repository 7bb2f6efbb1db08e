"""Live views of journeys and their delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import utc_date, utc_dt
from transitpulse.functions.text import non_empty
from transitpulse.plans.activity import from_records
from transitpulse.plans.calls import delay_s, has_delay
from transitpulse.plans.delays import LATE_THRESHOLD_S
from transitpulse.plans.journeys import (
    SESSION_GAP_S,
    merge_spans,
    merge_statuses,
    aggregate_spans,
    compute_statuses,
)
from transitpulse.sinks.tables import StreamBatch
from transitpulse.sinks.upserts import KeyedTable
from transitpulse.streaming.first_sightings import FirstSeenKeys
from transitpulse.streaming.job import StreamJob
from transitpulse.workspace import materialize


class SlidingDelays(StreamJob):
    """Aggregates delays per line over 60-minute windows that slide every 15 minutes."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        table = KeyedTable(
            spark, f"{root}/delay_windows", ["line_ref", "window_start"], ["day"]
        )
        super().__init__(root, table)

    def plan(self, reports: DataFrame) -> DataFrame:
        aggregations = {
            "reports": F.count("*"),
            "delayed_reports": F.count_if(delay_s() > LATE_THRESHOLD_S),
            "avg_delay_s": F.avg(delay_s()),
            "max_delay_s": F.max(delay_s()),
        }
        return (
            reports.filter(non_empty("line_ref") & has_delay())
            .groupBy("line_ref", F.window("ingest_time", "60 minutes", "15 minutes"))
            .agg(*[expr.alias(name) for name, expr in aggregations.items()])
            .select(
                "line_ref", F.col("window.start").alias("window_start"), *aggregations
            )
        )

    def apply(self, changed_windows: DataFrame, batch: StreamBatch) -> None:
        self.table.upsert(
            changed_windows.withColumn("day", utc_date("window_start")), batch
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


class JourneySessions(StreamJob):
    """Sessionizes each journey's feed records using an inactivity gap.

    Spark's session windows need a watermark to emit results and cannot retract a session. Instead, each batch is
    merged with the stored sessions it can affect and replaces them, so a late record can merge two sessions.
    """

    def __init__(self, spark: SparkSession, root: str, gap_s: int = SESSION_GAP_S):
        table = KeyedTable(
            spark, f"{root}/journey_sessions", ["journey", "first_seen"], ["end_dt"]
        )
        super().__init__(root, table)
        self._sightings = FirstSeenKeys(
            spark, f"{root}/session_records", "ingest_time", "record_id"
        )
        self._gap_s = gap_s

    def plan(self, records: DataFrame) -> DataFrame:
        return (
            from_records(records)
            .filter(non_empty("journey"))
            .select("record_id", "ingest_time", "journey")
        )

    def apply(self, journeys: DataFrame, batch: StreamBatch) -> None:
        spans = aggregate_spans(self._sightings.news(journeys, batch), self._gap_s)
        affected_sessions = None
        if self.table.exists:
            spans = materialize(spans)
            affected_sessions = materialize(self._sessions_near(spans))
            spans = spans.unionByName(affected_sessions.drop("end_dt"))
        sessions = merge_spans(spans, self._gap_s).withColumn(
            "end_dt", utc_dt("last_seen")
        )
        self.table.upsert(sessions, batch, removing=affected_sessions)

    def result(self) -> DataFrame:
        return self.table.read().drop("end_dt")

    def _sessions_near(self, spans: DataFrame) -> DataFrame:
        """Read the stored sessions for this batch's journeys, pruning partitions too old to be affected."""
        cutoff_time = F.timestamp_seconds(
            F.unix_seconds(F.min("first_seen")) - self._gap_s
        )
        cutoff_dt = spans.agg(utc_dt(cutoff_time)).first()[0]
        return self.table.read_since(cutoff_dt).join(spans, "journey", "left_semi")


class JourneyStatus(StreamJob):
    """Tracks each journey's next stop and delay. The merge is order-independent, so no Spark state is needed.

    Journeys are partitioned by last-seen date, so completed ones are not rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            root, KeyedTable(spark, f"{root}/journey_status", ["journey_ref"], ["dt"])
        )

    def apply(self, reports: DataFrame, batch: StreamBatch) -> None:
        self.table.merge(
            compute_statuses(reports).withColumn("dt", utc_dt("last_seen")),
            merge_statuses,
            batch,
        )

    def result(self) -> DataFrame:
        status_columns = [
            "line_ref",
            "next_stop",
            "departure_status",
            "delay_s",
            "max_delay_s",
        ]
        return self.table.read().select(
            "journey_ref", "first_seen", "last_seen", *status_columns
        )
