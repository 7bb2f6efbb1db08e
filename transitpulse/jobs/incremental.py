"""Incrementally loaded tables, where each run processes only newly arrived rows.

Each table tracks its applied runs, so reruns are idempotent and a restart resumes with the next run.
Duplicate rows share an arrival time and therefore always fall in the same run.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import utc_dt
from transitpulse.functions.text import non_empty, null_if_empty
from transitpulse.operators.ranking import latest_with_count, latest_with_totals
from transitpulse.plans.activity import with_dt_and_hr, from_records
from transitpulse.plans.calls import CALL_KEY, DEPARTURE_TIMES, REPORT_ORDER, is_call
from transitpulse.settings import require_settings
from transitpulse.sinks.tables import OutputTable
from transitpulse.sinks.upserts import KeyedTable
from transitpulse.workspace import materialize

log = logging.getLogger(__name__)


def split_runs_by_arrival(
    df: DataFrame,
    cutoffs: Sequence[datetime | Column],
    arrival_column: str = "arrived_at",
) -> Iterator[tuple[int, DataFrame]]:
    """Split rows at the cutoffs into runs numbered from 1, each covering arrival times in [start, end)."""
    bounds = [None, *cutoffs, None]
    for run_no, (start, end) in enumerate(zip(bounds, bounds[1:]), start=1):
        run_df = (
            df if start is None else df.filter(F.col(arrival_column) >= F.lit(start))
        )
        yield run_no, (
            run_df if end is None else run_df.filter(F.col(arrival_column) < F.lit(end))
        )


class HourlyLineTable:
    """Event and distinct journey counts per hour and line, with support for late-arriving records.

    Distinct counts are not additive, so each run also appends its journeys to `sightings`. Affected hours are
    recomputed from that table; all other partitions are left untouched.
    """

    def __init__(self, spark: SparkSession, root: str):
        require_settings(output_root=root)
        self.sightings = OutputTable(spark, f"{root}/line_sightings", ["dt"])
        self.table = OutputTable(spark, f"{root}/line_activity", ["dt", "hr"])

    def load(self, run_no: int, records: DataFrame) -> None:
        """Merge a run's records, unless the run has already been applied."""
        batch = f"run {run_no}"
        if self.table.has_applied(batch):
            return
        new_sightings = materialize(_sightings(records, run_no))
        self.sightings.append(new_sightings, batch)
        affected_partitions = self.table.partitions_of(new_sightings)
        stored_sightings = self.sightings.read([dt for dt, _ in affected_partitions])
        hourly_counts = (
            stored_sightings.filter(
                F.concat("dt", "hr").isin([dt + hr for dt, hr in affected_partitions])
            )
            .groupBy("dt", "hr", "line")
            .agg(
                F.sum("records").alias("events_count"),
                F.count_distinct("journey").alias("distinct_journeys"),
                F.min("run_no").alias("first_run"),
                F.max("run_no").alias("last_run"),
            )
        )
        self.table.replace_partitions(hourly_counts, batch)

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentCalls:
    """The latest report for each call. A late-arriving older report only increments the call's `reports` count.

    Calls are partitioned by the date of their latest report, so a run rewrites only the partitions of its own calls.
    """

    _COLUMNS = [
        *CALL_KEY,
        "report_id",
        "ingest_time",
        "line_ref",
        "stop_ref",
        *DEPARTURE_TIMES,
        "departure_status",
    ]

    def __init__(self, spark: SparkSession, root: str):
        require_settings(output_root=root)
        self.table = KeyedTable(spark, f"{root}/current_calls", CALL_KEY, ["dt"])

    def load(self, run_no: int, reports: DataFrame) -> int:
        """Upsert a run's reports and return the number of rows skipped because they do not identify a call."""
        calls = reports.filter(is_call()).select(*self._COLUMNS)
        latest_reports = latest_with_count(
            calls, CALL_KEY, REPORT_ORDER, "reports"
        ).withColumn("dt", utc_dt("ingest_time"))
        self.table.merge(latest_reports, _get_latest_reports, f"run {run_no}")
        skipped_count = reports.filter(~is_call()).count()
        log.info(
            "run %d left out %d rows that belong to no call", run_no, skipped_count
        )
        return skipped_count

    def read(self) -> DataFrame:
        return self.table.read().select(*self._COLUMNS, "reports")


def _sightings(records: DataFrame, run_no: int) -> DataFrame:
    journeys = from_records(records).filter(non_empty("line"))
    counts = journeys.groupBy(
        "hour_start", "line", null_if_empty("journey").alias("journey")
    ).agg(F.count_distinct("record_id").alias("records"))
    return with_dt_and_hr(counts).withColumn("run_no", F.lit(run_no))


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    return latest_with_totals(reports, CALL_KEY, REPORT_ORDER, reports=F.sum("reports"))
