"""Streaming job commands. Each watches its input table's folder and resumes from checkpoints in `--output`."""

from pyspark.sql import DataFrame

from transitpulse.cli.options import (
    SINK_OPTIONS,
    STORE_OPTIONS,
    TOPIC_OPTIONS,
    Command,
    Invocation,
)
from transitpulse.plans.flat_tables import FLAT_TABLES
from transitpulse.sinks.points import FolderSink
from transitpulse.sources.raw_zone import stream_documents, read_documents
from transitpulse.streaming.activity import DistinctJourneys, ModeActivity, TopLines
from transitpulse.streaming.health import RowCounter, RunHealthMonitor
from transitpulse.streaming.intake import poll_stream, start_append_stream
from transitpulse.streaming.job import StreamJob
from transitpulse.streaming.journeys import (
    JourneySessions,
    JourneyStatus,
    SlidingDelays,
)
from transitpulse.streaming.landing import RawLanding, SilverStream
from transitpulse.streaming.monitoring import FailureAlerts, UnannouncedFiles
from transitpulse.streaming.panels import LivePanels
from transitpulse.streaming.sources import IncrementalRowCounter
from transitpulse.streaming.volume import HourlyVolume


def stream_fetch(call: Invocation) -> None:
    """Poll the feeds and append their responses to the feed_responses table."""
    _stream_to_table(
        call, "feed_responses", poll_stream(call.spark, call.arguments.feeds)
    )


def stream_table(call: Invocation) -> None:
    """Flatten incoming responses into journey_records, stop_calls or poll_log."""
    name = call.arguments.table
    _stream_to_table(
        call,
        name,
        FLAT_TABLES[name](call.table("feed_responses", streaming=True)),
        _input_row_counter(call, "feed_responses"),
    )


def stream_landing(call: Invocation) -> None:
    """Land incoming responses in the raw zone."""
    job = RawLanding(
        call.spark,
        call.arguments.output,
        call.topic(),
        call.arguments.feed,
        call.sink(required=False),
    )
    _run_stream_job(call, job, "feed_responses")


def stream_flatten(call: Invocation) -> None:
    """Flatten documents into the journeys table as they land."""
    job = SilverStream(call.spark, call.arguments.output, call.arguments.file_prefix)
    base_path = call.arguments.raw_zone
    if not base_path:
        return _run_stream_job(call, job, "raw_documents")
    documents = stream_documents(call.spark, base_path, call.arguments.batch_files)
    _run_and_monitor(
        call,
        job,
        [documents],
        lambda: len(read_documents(call.spark, base_path).inputFiles()),
    )


def stream_panels(call: Invocation) -> None:
    """Publish live top lines, modes and delays per hour."""
    sink = call.sink()
    job = LivePanels(
        call.spark,
        call.arguments.output,
        sink,
        call.arguments.feed,
        call.arguments.top_n,
    )
    _run_stream_job(call, job, "journey_records", "stop_calls")


def stream_volume(call: Invocation) -> None:
    """Publish live file and byte counts per hour from the summary topic."""
    sink = call.sink()
    job = HourlyVolume(call.spark, call.arguments.output, sink, call.arguments.feed)
    _run_stream_job(call, job, "summary_messages")


def stream_modes(call: Invocation) -> None:
    """Count mode activity per hour, quarantining late records."""
    job = ModeActivity(call.spark, call.arguments.output)
    _run_stream_job(call, job, "journey_records")


def stream_top_lines(call: Invocation) -> None:
    """Track the busiest lines per hour."""
    job = TopLines(call.spark, call.arguments.output, call.arguments.top_n)
    _run_stream_job(call, job, "journey_records")


def stream_journeys(call: Invocation) -> None:
    """Count distinct journeys per hour and line."""
    job = DistinctJourneys(call.spark, call.arguments.output)
    _run_stream_job(call, job, "journey_records")


def stream_sessions(call: Invocation) -> None:
    """Track how long each journey stays in the feed."""
    job = JourneySessions(call.spark, call.arguments.output)
    _run_stream_job(call, job, "journey_records")


def stream_delays(call: Invocation) -> None:
    """Track each line's delay over a one-hour sliding window."""
    job = SlidingDelays(call.spark, call.arguments.output)
    _run_stream_job(call, job, "stop_calls")


def stream_status(call: Invocation) -> None:
    """Track each journey's next stop and delay."""
    _run_stream_job(
        call, JourneyStatus(call.spark, call.arguments.output), "stop_calls"
    )


def stream_unannounced(call: Invocation) -> None:
    """List landed files with no matching summary message."""
    _run_stream_job(
        call,
        UnannouncedFiles(call.spark, call.arguments.output),
        "raw_files",
        "summary_messages",
    )


def stream_alerts(call: Invocation) -> None:
    """Raise and clear alerts for failing pollers."""
    _run_stream_job(call, FailureAlerts(call.spark, call.arguments.output), "poll_log")


def _run_stream_job(call: Invocation, job: StreamJob, *tables: str) -> None:
    """Run a streaming job on the given tables. Kafka reports its own backlog; file sources need a row counter."""
    sources = [
        call.messages(True) if name == "summary_messages" else call.table(name, True)
        for name in tables
    ]
    from_kafka = "summary_messages" in tables and call.arguments.kafka
    _run_and_monitor(
        call, job, sources, None if from_kafka else _input_row_counter(call, *tables)
    )


def _run_and_monitor(
    call: Invocation,
    job: StreamJob,
    sources: list[DataFrame],
    row_counter: RowCounter | None,
) -> None:
    """Run the job until stopped (or, with `--once`, until the input is exhausted), then show its output."""
    _build_health_monitor(call, job.name, row_counter).watch(
        job.start(*sources, interval_s=call.interval_s)
    )
    if job.table.exists:
        call.present(job.result())


def _stream_to_table(
    call: Invocation, name: str, df: DataFrame, row_counter: RowCounter | None = None
) -> None:
    args = call.arguments
    _build_health_monitor(call, name, row_counter).watch(
        start_append_stream(df, args.tables, name, args.output, call.interval_s)
    )


def _input_row_counter(call: Invocation, *tables: str) -> RowCounter:
    return IncrementalRowCounter(call.spark, call.arguments.tables, tables)


def _build_health_monitor(
    call: Invocation, name: str, row_counter: RowCounter | None
) -> RunHealthMonitor:
    """Build a monitor that writes health metrics to the store if configured, otherwise to a per-stream folder."""
    args = call.arguments
    sink = (
        call.store()
        if args.store_url
        else FolderSink(call.spark, f"{args.output}/run_health_points/{name}")
    )
    return RunHealthMonitor(call.spark, args.output, name, sink, row_counter)


_TRIGGER_OPTIONS = ("--tables", "--output", "--interval", "--once")
_STREAM_OPTIONS = (*_TRIGGER_OPTIONS, "--batch-files")

COMMANDS = [
    Command(stream_fetch, [*_TRIGGER_OPTIONS, "--poll", *STORE_OPTIONS]),
    Command(stream_table, [*_STREAM_OPTIONS, "--table", *STORE_OPTIONS]),
    Command(
        stream_landing, [*_STREAM_OPTIONS, "--feed", *TOPIC_OPTIONS, *SINK_OPTIONS]
    ),
    Command(
        stream_flatten,
        [*_STREAM_OPTIONS, "--raw-zone", "--file-prefix", *STORE_OPTIONS],
    ),
    Command(stream_panels, [*_STREAM_OPTIONS, "--feed", "--top-n", *SINK_OPTIONS]),
    Command(stream_volume, [*_STREAM_OPTIONS, "--feed", *TOPIC_OPTIONS, *SINK_OPTIONS]),
    Command(stream_modes, [*_STREAM_OPTIONS, *STORE_OPTIONS]),
    Command(stream_top_lines, [*_STREAM_OPTIONS, "--top-n", *STORE_OPTIONS]),
    Command(stream_journeys, [*_STREAM_OPTIONS, *STORE_OPTIONS]),
    Command(stream_sessions, [*_STREAM_OPTIONS, *STORE_OPTIONS]),
    Command(stream_delays, [*_STREAM_OPTIONS, *STORE_OPTIONS]),
    Command(stream_status, [*_STREAM_OPTIONS, *STORE_OPTIONS]),
    Command(stream_unannounced, [*_STREAM_OPTIONS, *TOPIC_OPTIONS, *STORE_OPTIONS]),
    Command(stream_alerts, [*_STREAM_OPTIONS, *STORE_OPTIONS]),
]
