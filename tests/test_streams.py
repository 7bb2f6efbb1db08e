"""Tests for streaming recovery from commit failures and for late data updating published results."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_feed
from tests.helpers import (
    START_S,
    arrow_table,
    assert_matches_sql,
    at,
    data_file_mtimes,
    raw_path,
    record,
    report,
    values,
)
from transitpulse.queries.streams import stream_run_health_points
from transitpulse.sinks.points import FolderSink
from transitpulse.sinks.tables import OutputTable
from transitpulse.sources.tables import table_path
from transitpulse.streaming.activity import DistinctJourneys, ModeActivity, TopLines
from transitpulse.streaming.health import RunHealthMonitor
from transitpulse.streaming.journeys import (
    JourneySessions,
    JourneyStatus,
    SlidingDelays,
)
from transitpulse.streaming.landing import RawLanding, SilverStream
from transitpulse.streaming.monitoring import FailureAlerts, UnannouncedFiles
from transitpulse.streaming.panels import LivePanels
from transitpulse.streaming.sources import (
    IncrementalRowCounter,
    stream_table,
    replay_table,
)
from transitpulse.streaming.volume import HourlyVolume


def hourly_volume(spark, root):
    return HourlyVolume(spark, root, FolderSink(spark, root))


def live_panels(spark, root):
    return LivePanels(spark, root, FolderSink(spark, root))


JOBS = {
    "stream_panels_job": (live_panels, ["journey_records", "stop_calls"]),
    "stream_raw_landing": (RawLanding, ["feed_responses"]),
    "silver_journeys_job": (SilverStream, ["raw_documents"]),
    "stream_hourly_volume": (hourly_volume, ["summary_messages"]),
    "stream_hourly_activity": (ModeActivity, ["journey_records"]),
    "stream_top_lines": (TopLines, ["journey_records"]),
    "stream_distinct_journeys": (DistinctJourneys, ["journey_records"]),
    "stream_journey_sessions": (JourneySessions, ["journey_records"]),
    "stream_delay_sliding": (SlidingDelays, ["stop_calls"]),
    "stream_journey_status": (JourneyStatus, ["stop_calls"]),
    "stream_unannounced_files": (UnannouncedFiles, ["raw_files", "summary_messages"]),
    "stream_failure_alerts": (FailureAlerts, ["poll_log"]),
}


@pytest.fixture(scope="module")
def other_tables(spark, tmp_path_factory):
    return awkward_feed.write_tables(
        tmp_path_factory.mktemp("other"), awkward_feed.make_rows(seed=2)
    )


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a function that appends rows to a table as a new Parquet file and returns the table's stream."""

    def append_rows(table_name, *rows):
        table_dir = Path(table_path(tmp_path, table_name))
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(table_name, list(rows)),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return stream_table(spark, tmp_path, table_name)

    return append_rows


def inject_commit_failure(patch, job, failing_batch_id: int, committed: bool):
    """Make the job fail just before the given batch's final commit, or just after it if `committed` is true."""
    original_commit = OutputTable._commit

    def failing_commit(table, before, staging, schema, batch, replaced):
        should_fail = table.path == job.table.path and batch.number == failing_batch_id
        if committed or not should_fail:
            original_commit(table, before, staging, schema, batch, replaced)
        if should_fail:
            raise InterruptedError("stopped by the test")

    patch.setattr(OutputTable, "_commit", failing_commit)


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, root, other_tables, monkeypatch, name
):
    new_job, table_names = JOBS[name]
    sources = [
        replay_table(spark, other_tables, table_name, batches=4)
        for table_name in table_names
    ]
    for batch_id, committed in ((1, False), (2, True)):
        job = new_job(spark, root)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            inject_commit_failure(patch, job, batch_id, committed)
            job.drain(*sources)
    assert_matches_sql(
        new_job(spark, root).drain(*sources).drop("delays"), name, other_tables
    )


def test_late_records_are_stored_separately_and_deduplicated(spark, root, arriving):
    on_time = record(1, vehicle_mode=["bus"], arrived_at=at(hours=3, microseconds=-1))
    late = record(2, vehicle_mode=["bus"], arrived_at=at(hours=3))
    job = ModeActivity(spark, root)
    job.drain(arriving("journey_records", late, on_time))
    assert values(
        job.drain(arriving("journey_records", late)), "events_count", "late_count"
    ) == [(1, 1)]
    assert values(job.late_records.read(), "record_id") == [2]


def test_top_lines_are_ranked_by_cumulative_count(spark, root, arriving):
    job = TopLines(spark, root, top_n=1)
    first_df = arriving(
        "journey_records", *[record(n, line=line) for n, line in enumerate("AAB")]
    )
    assert values(job.drain(first_df), "line", "events_count") == [("A", 2)]
    second_df = arriving("journey_records", record(3, line="B"), record(4, line="B"))
    assert values(job.drain(second_df), "line", "events_count") == [("B", 3)]


def test_late_record_merges_sessions_across_midnight(spark, root, arriving):
    midnight_s = 16 * 3_600
    job = JourneySessions(spark, root)
    assert (
        job.drain(
            arriving(
                "journey_records",
                record(1, midnight_s - 600),
                record(2, midnight_s + 600),
            )
        ).count()
        == 2
    )
    assert values(job.drain(arriving("journey_records", record(3, midnight_s)))) == [
        ("j", at(hours=16, minutes=-10), at(hours=16, minutes=10), 3)
    ]


def test_late_polls_raise_clear_and_retract_alert(spark, root, arriving):
    def process_polls(outcome, *days):
        polls = [
            {
                "poll_id": day,
                "source": "north",
                "ingest_time": at(days=day),
                "outcome": outcome,
            }
            for day in days
        ]
        alerts_df = FailureAlerts(spark, root).drain(arriving("poll_log", *polls))
        return values(
            alerts_df, "first_poll_id", "raised_at", "failed_polls", "cleared_at"
        )

    assert process_polls("error", 2, 4) == []
    assert process_polls("error", 1, 4) == [(1, at(days=4), 3, None)]
    assert process_polls("ok", 9) == [(1, at(days=4), 3, at(days=9))]
    assert process_polls("ok", 3) == []


def test_latest_summary_moves_file_to_new_hour(spark, root, arriving):
    def make_message(offset, hour, size):
        ingest_time = at(hours=hour).isoformat()
        summary = json.dumps(
            {
                "source": "s",
                "hdfs_path": raw_path(),
                "payload_bytes": size,
                "ingest_time_utc": ingest_time,
            }
        )
        return {
            "topic": "t",
            "kafka_partition": 0,
            "kafka_offset": offset,
            "sent_at": at(),
            "message": summary,
        }

    sink = FolderSink(spark, f"{root}/points")
    job = HourlyVolume(spark, root, sink, feed="f")
    invalid_message = make_message(9, 0, "not a number")
    for message in (
        make_message(2, 0, 10),
        make_message(3, 1, 30),
        make_message(1, 0, 99),
    ):
        result_df = job.drain(arriving("summary_messages", message, invalid_message))
    assert values(result_df) == [("s", at(hours=1), 1, 30)]
    assert [point.split(" ", 1)[1] for point in values(sink.read(), "point")] == [
        f"files_count=0i,total_bytes=0i {START_S}",
        f"files_count=1i,total_bytes=30i {START_S + 3600}",
    ]
    assert values(job.quarantine.read(), "kafka_offset") == [9]


def test_late_summary_retracts_unannounced_file(spark, root, arriving):
    job = UnannouncedFiles(spark, root)
    raw_file = {"path": raw_path(), "modification_time": at(), "length": 1}
    assert values(
        job.drain(arriving("raw_files", raw_file), arriving("summary_messages")), "path"
    ) == [raw_path()]
    late_message = {
        "sent_at": at(minutes=10),
        "message": json.dumps({"hdfs_path": raw_path()}),
    }
    assert (
        job.drain(
            arriving("raw_files"), arriving("summary_messages", late_message)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "new_job", [ModeActivity, TopLines, DistinctJourneys, JourneySessions]
)
def test_record_one_year_late_is_not_dropped(spark, root, arriving, new_job):
    for day in (365, 0):
        records_df = arriving(
            "journey_records", record(day, day * 86_400, vehicle_mode=["bus"])
        )
        result_df = new_job(spark, root).drain(records_df)
    assert result_df.count() == 2


def test_new_checkpoint_fails_instead_of_skipping_batches(spark, root, arriving):
    JourneyStatus(spark, root).drain(arriving("stop_calls", report(1)))
    restarted_job = JourneyStatus(spark, root)
    restarted_job.name = "another checkpoint"
    with pytest.raises(
        StreamingQueryException, match="was filled from another checkpoint"
    ):
        restarted_job.drain(arriving("stop_calls", report(2, journey="new")))


def test_live_panels_retract_outranked_line_without_rewriting_other_hours(
    spark, root, arriving
):
    sink = FolderSink(spark, f"{root}/points")
    job = LivePanels(spark, root, sink, feed="f", top_n=1)
    job.drain(
        arriving("journey_records", record(1), record(2, 3_600)),
        arriving("stop_calls", report(1, delay=0.5)),
    )
    other_hour_mtimes = {
        name: mtime
        for name, mtime in data_file_mtimes(sink.table.path).items()
        if "hr=09" in name
    }
    line_b_record = record(3, line="B", vehicle_mode=[None])
    job.drain(
        arriving("journey_records", line_b_record, line_b_record),
        arriving("stop_calls", report(2, delay=100.5)),
    )
    assert values(sink.read().filter("hr = '08'"), "point") == [
        f"pt_delay_hourly,feed=f,source=north avg_delay_s=50.5,p95_delay_s=95.5 {START_S}",
        f"pt_line_hourly,dt=2026-03-30,feed=f,hr=8,line=B,source=north journeys_count=2i {START_S}",
        f"pt_line_hourly,dt=2026-03-30,feed=f,hr=8,mode=UNKNOWN,source=north journeys_count=2i {START_S}",
    ]
    assert (
        other_hour_mtimes
        and other_hour_mtimes.items() < data_file_mtimes(sink.table.path).items()
    )


def test_incremental_row_counter_counts_each_file_once(spark, tmp_path, arriving):
    row_counter = IncrementalRowCounter(spark, tmp_path, ["journey_records"])
    for total_rows in (2, 4):
        arriving("journey_records", record(1), record(2))
        assert row_counter() == row_counter() == total_rows


def test_health_query_accounts_for_all_rows(spark, other_tables):
    batches = values(
        stream_run_health_points(spark, other_tables),
        "batch_id",
        "input_rows",
        "backlog_rows",
    )
    total_rows = pq.read_metadata(table_path(other_tables, "journey_records")).num_rows
    assert [backlog for *_, backlog in batches] == [
        total_rows - batches[0][1],
        batches[2][1],
        0,
    ]
    assert sum(input_rows for _, input_rows, _ in batches) == total_rows


def test_health_points_cover_failed_and_resumed_runs(
    spark, root, other_tables, monkeypatch
):
    total_rows = pq.read_metadata(table_path(other_tables, "stop_calls")).num_rows
    reports_df = replay_table(spark, other_tables, "stop_calls")
    sink = FolderSink(spark, f"{root}/points")
    job = JourneyStatus(spark, root)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, job, 1, committed=False)
        RunHealthMonitor(spark, root, "status", sink, lambda: total_rows).watch(
            job.start(reports_df, interval_s=None)
        )
    monitor = RunHealthMonitor(spark, root, "status", sink, lambda: total_rows)
    monitor.watch(job.start(reports_df, interval_s=None))

    assert values(monitor.read(), "batch_id", "success") == [
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 1),
    ]
    successful_batches = values(
        monitor.read().filter("success = 1"), "batch_id", "input_rows", "backlog_rows"
    )
    assert sum(row[1] for row in successful_batches) == total_rows
    assert [row[2] for row in successful_batches] == [
        total_rows - successful_batches[0][1],
        successful_batches[2][1],
        0,
    ]
    assert values(sink.read(), "point") == values(monitor.read(), "point")
