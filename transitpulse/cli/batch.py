"""CLI commands for batch jobs."""

from transitpulse.cli.options import (
    PERIOD_OPTIONS,
    RAW_INPUT_OPTIONS,
    RUN_OPTIONS,
    SINK_OPTIONS,
    STORE_OPTIONS,
    TOPIC_OPTIONS,
    Command,
    Invocation,
)
from transitpulse.jobs import stored_points, validation
from transitpulse.jobs.backfill import JourneyArchive
from transitpulse.jobs.compaction import compact_raw_zone
from transitpulse.jobs.dashboard import FeedToDashboard
from transitpulse.jobs.hourly_activity import publish_hourly_activity
from transitpulse.jobs.hourly_volume import publish_hourly_volume
from transitpulse.jobs.incremental import CurrentCalls, HourlyLineTable
from transitpulse.jobs.ingest import Ingestion
from transitpulse.jobs.probe import probe_documents
from transitpulse.jobs.replay import replay_summaries
from transitpulse.jobs.silver import SilverJourneys
from transitpulse.jobs.silver_activity import SilverActivity
from transitpulse.models import delay, volume_forecast
from transitpulse.plans.activity import with_dt_and_hr, count_journeys_by_line
from transitpulse.plans.stored_points import get_latest_points
from transitpulse.plans.volume import compute_hourly_volume
from transitpulse.queries.catalog import get_all_queries
from transitpulse.settings import MissingSetting, require_settings
from transitpulse.sinks.points import PointsNotConfirmedError
from transitpulse.sinks.tables import list_output_tables
from transitpulse.sources.raw_zone import filter_valid_paths


def list_queries(call: Invocation) -> None:
    """List the built-in queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name:28}{query_fn.__doc__}")


def query(call: Invocation) -> None:
    """Run a built-in query on the feed tables."""
    require_settings(tables=call.arguments.tables)
    query_fn = get_all_queries().get(call.arguments.name)
    if query_fn is None:
        raise MissingSetting(f"there is no query called {call.arguments.name}")
    call.present(query_fn(call.spark, call.arguments.tables))


def ingest(call: Invocation) -> None:
    """Write feed responses to the raw zone, publish summary messages and record health metrics."""
    health_sink = call.sink(required=False)
    responses_df = call.arrivals("feed_responses", "ingest_time")
    ingestion = Ingestion(
        call.spark,
        call.arguments.output,
        call.topic(),
        call.arguments.feed,
        health_sink,
    )
    ingestion.run(responses_df)
    call.present(
        ingestion.failures().groupBy("source", "failed_stage", "http_status").count()
    )


def announce_missing(call: Invocation) -> None:
    """Publish a summary message for each raw file missing from the topic."""
    args = call.arguments
    replay_summaries(
        call.raw("raw_files"), call.topic(), args.feed, file_prefix=args.file_prefix
    )


def volume(call: Invocation) -> None:
    """Publish file counts and total bytes per source and hour."""
    sink = call.sink()
    publish_hourly_volume(call.raw("raw_files"), sink, call.arguments.feed)


def activity(call: Invocation) -> None:
    """Publish hourly activity for the top N lines and all vehicle modes."""
    sink = call.sink()
    publish_hourly_activity(
        call.journeys(), sink, call.arguments.feed, call.arguments.top_n
    )


def load_activity(call: Invocation) -> None:
    """Flatten new documents into the journeys table and publish line and mode activity for the affected hours."""
    sink, args = call.sink(), call.arguments
    SilverActivity(call.spark, args.output, sink, args.feed, args.top_n).run(
        call.raw("raw_documents")
    )


def lines(call: Invocation) -> None:
    """Count raw journey records and distinct journeys per hour and line."""
    call.present(
        with_dt_and_hr(count_journeys_by_line(filter_valid_paths(call.journeys())))
    )


def dashboard(call: Invocation) -> None:
    """Ingest, flatten and aggregate feed responses, then publish metrics for all dashboard panels."""
    sink = call.sink()
    responses_df = call.arrivals("feed_responses", "ingest_time")
    FeedToDashboard(
        call.spark, call.arguments.output, sink, call.arguments.feed, call.topic()
    ).run(responses_df)


def probe(call: Invocation) -> None:
    """Show the schema, branches and sample journeys of raw documents."""
    report = probe_documents(call.raw("raw_documents"), call.arguments.output)
    call.present(report.top_level_members)
    for row in report.schema_tree.toLocalIterator():
        print(row["node"])
    call.present(report.branches)
    call.present(report.samples)


def flatten(call: Invocation) -> None:
    """Flatten raw documents into the journeys table, overwriting the affected hours."""
    SilverJourneys(call.spark, call.arguments.output).rebuild_hours(
        call.raw("raw_documents")
    )


def validate_journeys(call: Invocation) -> None:
    """Parse raw journey lines into typed records and quarantine invalid ones."""
    validated = validation.validate_journeys(
        call.numbered_lines(), call.arguments.output
    )
    call.present(validated.everything().groupBy("verdict").count())


def validate_documents(call: Invocation) -> None:
    """Validate raw documents and quarantine invalid ones."""
    validated = validation.validate_documents(
        call.raw("raw_documents"), call.arguments.output
    )
    call.present(validated.everything().groupBy("verdict").count())


def decode_summaries(call: Invocation) -> None:
    """Decode the summary topic into typed columns and quarantine invalid messages."""
    validated = validation.validate_summaries(call.messages(), call.arguments.output)
    call.present(validated.everything().groupBy("is_valid").count())


def compact(call: Invocation) -> None:
    """Compact small raw journey files into a few large files per hour, keeping the originals."""
    result = compact_raw_zone(call.numbered_lines(), call.arguments.output)
    call.present(result.hours)
    call.present(result.skipped_paths)


def archive(call: Invocation) -> None:
    """Append a run's journey records to the archive table, partitioned by date and hour."""
    records_df = call.arrivals("journey_records")
    JourneyArchive(call.spark, call.arguments.output).store(
        records_df, f"run {call.arguments.run_no}"
    )


def backfill(call: Invocation) -> None:
    """Backfill one day of cleaned journey records from the archive."""
    JourneyArchive(call.spark, call.arguments.output).backfill(call.arguments.day)


def load_lines(call: Invocation) -> None:
    """Merge a run's journey records into the hourly line table."""
    HourlyLineTable(call.spark, call.arguments.output).load(
        call.arguments.run_no, call.arrivals("journey_records")
    )


def load_calls(call: Invocation) -> None:
    """Merge a run's stop call reports into the table of current estimates."""
    CurrentCalls(call.spark, call.arguments.output).load(
        call.arguments.run_no, call.arrivals("stop_calls")
    )


def load_points(call: Invocation) -> None:
    """Merge a run's point writes into the table of current values."""
    writes_df = call.arrivals("point_writes", "received_at")
    stored_points.CurrentValues(call.spark, call.arguments.output).merge(
        writes_df, f"run {call.arguments.run_no}"
    )


def export_points(call: Invocation) -> None:
    """Export the latest points as line protocol, one directory per measurement."""
    stored_points.export_points(call.table("point_writes"), call.arguments.output)


def downsample_points(call: Invocation) -> None:
    """Downsample hourly points and store the daily aggregates."""
    stored_points.downsample_points(call.table("point_writes"), call.arguments.output)


def publish_points(call: Invocation) -> None:
    """Publish the latest points to a time-series store. Fails if any remain pending; rerun to retry only those."""
    store = call.store()
    points_df = get_latest_points(call.table("point_writes"), precision="ns")
    report_df = stored_points.Publisher(
        call.spark, call.arguments.output, store
    ).publish(points_df)
    call.present(report_df)
    if not report_df.filter("pending > 0").isEmpty():
        raise PointsNotConfirmedError("some points are still pending")


def forecast_volume(call: Invocation) -> None:
    """Forecast each source's raw data volume in bytes for the next week."""
    call.present(
        volume_forecast.forecast_storage(compute_hourly_volume(call.raw("raw_files")))
    )


def backtest_delays(call: Invocation) -> None:
    """Train the delay model on earlier departures and evaluate its predictions on later ones."""
    call.present(delay.backtest(call.table("stop_calls"), call.arguments.train_until))


def list_unused(call: Invocation) -> None:
    """List staging directories orphaned by interrupted jobs. They are safe to delete while no job is running."""
    for table in list_output_tables(call.spark, call.arguments.output):
        for folder in table.unused_folders():
            print(folder)


COMMANDS = [
    Command(list_queries, []),
    Command(query, ["name", "--tables", "--save-to"]),
    Command(
        ingest,
        [
            "--tables",
            "--output",
            "--feed",
            *PERIOD_OPTIONS,
            *TOPIC_OPTIONS,
            *SINK_OPTIONS,
        ],
    ),
    Command(
        announce_missing, [*RAW_INPUT_OPTIONS, "--output", "--feed", *TOPIC_OPTIONS]
    ),
    Command(volume, [*RAW_INPUT_OPTIONS, "--feed", *SINK_OPTIONS]),
    Command(
        activity,
        [
            *RAW_INPUT_OPTIONS,
            "--nested",
            "--flattened",
            "--feed",
            "--top-n",
            *SINK_OPTIONS,
        ],
    ),
    Command(
        load_activity,
        [*RAW_INPUT_OPTIONS, "--output", "--feed", "--top-n", *SINK_OPTIONS],
    ),
    Command(lines, [*RAW_INPUT_OPTIONS, "--nested", "--flattened", "--save-to"]),
    Command(
        dashboard,
        [
            "--tables",
            "--output",
            "--feed",
            *PERIOD_OPTIONS,
            *TOPIC_OPTIONS,
            *SINK_OPTIONS,
        ],
    ),
    Command(probe, [*RAW_INPUT_OPTIONS, "--output"]),
    Command(flatten, [*RAW_INPUT_OPTIONS, "--output"]),
    Command(validate_journeys, [*RAW_INPUT_OPTIONS, "--output"]),
    Command(validate_documents, [*RAW_INPUT_OPTIONS, "--output"]),
    Command(decode_summaries, ["--tables", "--output", *TOPIC_OPTIONS]),
    Command(compact, [*RAW_INPUT_OPTIONS, "--output"]),
    Command(archive, RUN_OPTIONS),
    Command(backfill, ["--output", "--day"]),
    Command(load_lines, RUN_OPTIONS),
    Command(load_calls, RUN_OPTIONS),
    Command(load_points, RUN_OPTIONS),
    Command(export_points, ["--tables", "--output"]),
    Command(downsample_points, ["--tables", "--output"]),
    Command(publish_points, ["--tables", "--output", *STORE_OPTIONS]),
    Command(forecast_volume, [*RAW_INPUT_OPTIONS, "--save-to"]),
    Command(backtest_delays, ["--tables", "--train-until", "--save-to"]),
    Command(list_unused, ["--output"]),
]
