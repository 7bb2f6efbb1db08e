"""Tests for batch job outputs, including reruns and interruptions. Malformed inputs are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    START_S,
    at,
    data_file_mtimes,
    document_text,
    journey_json,
    read_landed_files,
    raw_path,
    record,
    report,
    response,
    table,
    values,
)
from transitpulse.jobs import compaction, stored_points, validation
from transitpulse.jobs.backfill import JourneyArchive
from transitpulse.jobs.dashboard import FeedToDashboard
from transitpulse.jobs.fault_drill import FailingTopic, simulate_outages
from transitpulse.jobs.hourly_activity import publish_hourly_activity
from transitpulse.jobs.hourly_volume import publish_hourly_volume
from transitpulse.jobs.incremental import CurrentCalls, HourlyLineTable
from transitpulse.jobs.ingest import Ingestion
from transitpulse.jobs.probe import probe_documents
from transitpulse.jobs.replay import replay_summaries
from transitpulse.jobs.silver import SilverJourneys
from transitpulse.jobs.silver_activity import SilverActivity
from transitpulse.plans.activity import from_raw_lines
from transitpulse.settings import SUMMARY_TOPIC, MissingSetting
from transitpulse.sinks.points import FolderSink
from transitpulse.sinks.tables import OutputTable
from transitpulse.sinks.topic import POSITION_COLUMNS, FolderTopic
from transitpulse.sources.raw_zone import add_path_partitions

FIRST_FILE = raw_path(name="feed_20260330T080000Z.json")
SECOND_FILE = raw_path(name="feed_20260330T080200Z.json")


def make_documents(spark, contents: dict[str, str]):
    return add_path_partitions(
        table(
            spark,
            "raw_documents",
            [{"path": path, "content": text} for path, text in contents.items()],
        )
    )


def make_text_lines(spark, files: dict[str, list[str]]):
    rows = [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return add_path_partitions(
        spark.createDataFrame(rows, "path string, line_no long, content string")
    )


def write(write_id: int, value: int, measurement: str = "m", day: int = 0) -> dict:
    point = {
        "measurement": measurement,
        "point_time": at(days=day),
        "field_name": "n",
        "field_value": value,
    }
    return {"write_id": write_id, "received_at": at(days=5, seconds=write_id), **point}


class TestIngestion:
    @pytest.fixture
    def responses(self, spark):
        valid = [
            response(1, 0.1, '{"n": 1}'),
            response(2, 0.2, '{\r\n"n": "é"}'),
            *[response(3, 120, "[]")] * 3,
        ]
        invalid = [
            response(4, 240, "x" * 400, status=503),
            response(5, 360, '{"n":'),
            response(6, 480, None, status=None),
        ]
        return table(spark, "feed_responses", valid + invalid)

    def test_rerun_is_idempotent(self, spark, root, responses):
        topic = FolderTopic(spark, root, "summaries")
        sink = FolderSink(spark, f"{root}/points")
        for _ in range(2):
            ingestion = Ingestion(spark, root, topic, health_sink=sink)
            successes_df = ingestion.run(responses).successes
            assert values(successes_df, "response_id", "kept") == [
                (1, False),
                (2, True),
                (3, True),
            ]
            assert read_landed_files(root) == {
                FIRST_FILE: '{"n": "é"}',
                SECOND_FILE: "[]",
            }
            assert values(topic.read(), "message") == values(successes_df, "summary")
            assert [point.split(",")[0] for point in values(sink.read(), "point")] == [
                "pipeline_health"
            ] * 3
            failures = values(
                ingestion.failures(), "response_id", "http_status", "body_excerpt"
            )
            assert failures == [(4, 503, "x" * 300), (5, 200, '{"n":'), (6, None, None)]
            Path(root + FIRST_FILE).write_text("damaged")

    def test_files_are_written_before_summaries_are_published(
        self, spark, root, responses
    ):
        class UnreachableTopic:
            def send(self, messages, batch=None):
                raise ConnectionError

        with pytest.raises(ConnectionError):
            Ingestion(spark, root, UnreachableTopic()).run(responses)
        assert len(read_landed_files(root)) == 2
        topic = FolderTopic(spark, root, "summaries")
        Ingestion(spark, root, topic).run(responses)
        assert topic.read().count() == 3

    def test_late_arriving_response_does_not_overwrite_newer_file(self, spark, root):
        topic = FolderTopic(spark, root, "summaries")
        for row in (response(2, 0.2, '"newer"'), response(1, 0.1, '"older one"')):
            Ingestion(spark, root, topic).run(table(spark, "feed_responses", [row]))
        assert read_landed_files(root) == {FIRST_FILE: '"newer"'}
        assert [
            json.loads(message)["payload_bytes"]
            for message in values(topic.read(), "message")
        ] == [7]

    def test_published_paths_exist_for_any_source_name(self, spark, root):
        accepted = ["", "a/b", "city:north", "50%"]
        rejected = ["../../x", "nul\0", "long" * 100]
        rows = [
            response(n, 0, "{}", source=source)
            for n, source in enumerate(accepted + rejected)
        ]
        topic = FolderTopic(spark, root, "summaries")
        ingestion = Ingestion(spark, root, topic)
        ingestion.run(table(spark, "feed_responses", rows))
        published = {
            json.loads(message)["hdfs_path"]
            for message in values(topic.read(), "message")
        }
        assert (
            published
            == set(read_landed_files(root))
            == {FIRST_FILE.replace("north", source) for source in accepted}
        )
        failures = values(ingestion.failures(), "source", "failed_stage")
        assert failures == [(source, "land") for source in sorted(rejected)]

    def test_outage_failures_are_isolated_and_recovered_on_next_run(self, spark, root):
        polls = [
            response(minute, 60 * minute, "{}") for minute in (0, 9, 10, 14, 15, 40, 45)
        ]
        polls += [
            response(1, 0.5, "[]"),
            response(2, 600, "{}", status=400),
            response(3, 2_400, "{"),
        ]
        responses_df = table(spark, "feed_responses", polls * 2)
        sink = FolderSink(spark, f"{root}/points")
        result_df = simulate_outages(responses_df, root, sink)
        failed = {
            2: "http_error",
            3: "error",
            10: "hdfs_error",
            14: "hdfs_error",
            40: "error",
        }
        outcomes = dict.fromkeys([0, 1, 9, 15, 45], "ok") | failed
        assert values(result_df, "response_id", "outcome") == sorted(outcomes.items())
        assert values(result_df.filter("hdfs_path IS NULL"), "response_id") == [
            2,
            3,
            10,
            14,
        ]
        assert set(values(result_df, "hdfs_path")) == {None, *read_landed_files(root)}

        topic = FolderTopic(spark, root, SUMMARY_TOPIC)
        published = values(
            result_df.join(topic.read(), POSITION_COLUMNS),
            "hdfs_path",
            "message",
            "point",
            *POSITION_COLUMNS,
        )
        assert len(published) == topic.read().count() == 5
        for path, message, point, partition, offset in published:
            assert json.loads(message)["hdfs_path"] == path
            assert (
                f"kafka_offset={offset}i,kafka_partition={partition}i" in point
                and ",hdfs_ms=" in point
            )
        assert values(sink.read(), "point") == values(result_df.dropna(), "point")

        ingestion = Ingestion(spark, root, topic)
        assert values(
            ingestion.failures().filter("response_id > 10"),
            "failed_stage",
            "error_text",
        ) == [
            ("announce", "the topic refuses messages"),
            ("land", "OSError: the storage refuses writes"),
        ]
        ingestion.run(responses_df)
        assert values(ingestion.poll_log().filter("outcome <> 'ok'"), "poll_id") == [
            2,
            3,
        ]
        assert ingestion.poll_log().dtypes == table(spark, "poll_log", []).dtypes
        assert (
            len(set(values(topic.read(), *POSITION_COLUMNS)))
            == topic.read().count()
            == 8
        )


def test_replay_sends_only_unpublished_summaries(spark, root):
    invalid_paths = [
        raw_path(),
        FIRST_FILE.replace("hr=08", "hr=8"),
        raw_path(name="feed_20260230T080000Z.json"),
    ]
    paths = [FIRST_FILE, SECOND_FILE, *invalid_paths]
    files_df = add_path_partitions(
        table(spark, "raw_files", [{"path": path, "length": 0} for path in paths])
    )
    topic = FolderTopic(spark, root, "summaries")

    def replay(target_topic):
        result = replay_summaries(files_df, target_topic)
        return (
            values(result.summaries, "path"),
            result.files_skipped,
            result.already_announced,
            result.announced_now,
            result.refused,
        )

    assert replay(FailingTopic(topic, [2])) == ([FIRST_FILE], 3, 0, 1, 1)
    assert replay(topic) == ([SECOND_FILE], 3, 1, 1, 0)
    assert replay(topic) == ([], 3, 2, 0, 0)


@pytest.mark.parametrize(
    "stopped_table", ["journeys", "points", "activity_figures", "loaded_documents"]
)
def test_silver_activity_refreshes_incrementally_and_recovers_from_interruption(
    spark, root, monkeypatch, stopped_table
):
    def run(contents):
        job = SilverActivity(
            spark, root, FolderSink(spark, f"{root}/points"), "f", top_n=1
        )
        result = job.run(make_documents(spark, contents))
        return result.documents_parsed, result.hours_refreshed

    def failing_commit(output_table, *args, commit=OutputTable._commit, **kwargs):
        if output_table.path.endswith(stopped_table):
            raise InterruptedError
        commit(output_table, *args, **kwargs)

    initial_files = {
        FIRST_FILE: document_text("A"),
        raw_path(hr="09"): document_text("Z"),
        raw_path(hr="10"): "{",
    }
    all_files = {**initial_files, SECOND_FILE: document_text("B", "B")}
    assert run(initial_files) == (3, 2)
    original_mtimes = {
        name: mtime for name, mtime in data_file_mtimes(root).items() if "hr=09" in name
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputTable, "_commit", failing_commit)
        run(all_files)
    assert (run(all_files), run(all_files)) == ((1, 1), (0, 0))
    assert (
        len(original_mtimes) == 2
        and original_mtimes.items() < data_file_mtimes(root).items()
    )
    assert values(spark.read.parquet(f"{root}/journeys"), "line") == [
        "A",
        "B",
        "B",
        "Z",
    ]
    assert values(spark.read.text(f"{root}/points").filter("hr = 8"), "value") == [
        f"pt_line_hourly,dt=2026-03-30,feed=f,hr=8,line=B,source=north journeys_count=2i {START_S}",
        f"pt_line_hourly,dt=2026-03-30,feed=f,hr=8,mode=bus,source=north journeys_count=3i {START_S}",
    ]


@pytest.mark.parametrize(
    "start",
    [
        lambda: publish_hourly_volume(None, sink=None),
        lambda: publish_hourly_activity(None, sink=None),
        lambda: Ingestion(None, root="", topic=object()),
        lambda: Ingestion(None, root="somewhere", topic=None),
        lambda: FeedToDashboard(None, "somewhere", sink=None),
    ],
)
def test_missing_setting_raises_before_reading_input(start):
    with pytest.raises(MissingSetting):
        start()


def test_volume_job_reports_counts_and_overwrites_points(spark, root):
    def run(*paths):
        files_df = table(
            spark, "raw_files", [{"path": path, "length": 5} for path in paths]
        )
        result = publish_hourly_volume(add_path_partitions(files_df), sink, feed="f")
        hours = [row.hr for row in result.points.collect()]
        return result.files_read, result.files_skipped, result.points_written, hours

    sink = FolderSink(spark, root)
    assert run(raw_path(hr="8")) == (1, 1, 0, []) and not Path(root).exists()
    assert run(FIRST_FILE, raw_path(hr="09"), raw_path(hr="24")) == (
        3,
        1,
        2,
        ["09", "08"],
    )
    assert run(FIRST_FILE, SECOND_FILE) == (2, 0, 1, ["08"])
    assert values(sink.read(), "point") == [
        f"pt_analytics_hourly,dt=2026-03-30,feed=f,hr=08,source=north files_count=2i,total_bytes=10i {START_S}",
        f"pt_analytics_hourly,dt=2026-03-30,feed=f,hr=09,source=north files_count=1i,total_bytes=5i {START_S + 3600}",
    ]


def test_activity_job_reports_counts_and_publishes_idempotently(spark, root):
    journeys = [
        journey_json("B", "bus"),
        journey_json("A", None),
        journey_json("", "bus", ""),
    ]
    payloads = [json.dumps(journey) for journey in journeys]
    lines_df = make_text_lines(
        spark, {raw_path(): [*payloads, "{"], raw_path(hr="24"): payloads[:1]}
    )
    sink = FolderSink(spark, root)
    for _ in range(2):
        result = publish_hourly_activity(from_raw_lines(lines_df), sink, top_n=1)
        assert (result.rows_read, result.rows_with_line, result.rows_skipped) == (
            5,
            2,
            1,
        )
        assert values(result.points, "name", "journeys_count") == [
            ("A", 1),
            ("UNKNOWN", 1),
            ("bus", 2),
        ]
        assert values(sink.read(), "point") == values(result.points, "point")


@pytest.mark.parametrize("stopped_at", ["flatten", "measure", "publish"])
def test_dashboard_pipeline_recovers_from_interruption_at_any_stage(
    spark, root, monkeypatch, stopped_at
):
    def interrupt(*args):
        raise InterruptedError

    sink = FolderSink(spark, f"{root}/points")
    earlier_df, later_df = (
        table(spark, "feed_responses", [response(n, n, document_text("A"))])
        for n in (1, 2)
    )
    FeedToDashboard(spark, root, sink, feed="f").run(earlier_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeedToDashboard, stopped_at, interrupt)
        FeedToDashboard(spark, root, sink, feed="f").run(later_df)
    FeedToDashboard(spark, root, sink, feed="f").run(later_df)
    size = len(document_text("A"))
    metrics = {
        "name=A,panel=top_line": 2,
        "name=bus,panel=mode": 2,
        "panel=bytes": 2 * size,
        "panel=files": 2,
    }
    assert values(sink.read(), "point") == [
        f"pt_dashboard_hourly,feed=f,{tags},source=north amount={amount}.0 {START_S}"
        for tags, amount in metrics.items()
    ]


def test_dashboard_rerun_reads_only_new_documents(spark, root):
    sink = FolderSink(spark, f"{root}/points")
    pipeline = FeedToDashboard(spark, root, sink)
    polls = [
        response(1, 0, document_text("A")),
        response(2, 120, document_text("B")),
        response(3, 3_600, "{}"),
    ]
    pipeline.run(table(spark, "feed_responses", polls))
    Path(root + FIRST_FILE).write_text("damaged, which only opening it would show")
    update_df = table(spark, "feed_responses", [response(4, 120.5, document_text("C"))])
    metrics_df = pipeline.run(update_df).filter("panel <> 'bytes'")
    assert values(metrics_df, "name", "amount") == [
        ("", 2),
        ("A", 1),
        ("C", 1),
        ("bus", 2),
    ]
    assert sink.read().count() == 7 and not any(
        "name=B" in point for point in values(sink.read(), "point")
    )
    assert pipeline.run(update_df).isEmpty()


def test_dashboard_pipeline_preserves_unusual_source_names(spark, root):
    sources = ["", "a/b", "city:north", "x*{y}"]
    rows = [response(n, 0, "{}", source=source) for n, source in enumerate(sources)]
    pipeline = FeedToDashboard(spark, root, FolderSink(spark, f"{root}/points"))
    metrics_df = pipeline.run(table(spark, "feed_responses", rows))
    assert values(metrics_df.filter("panel = 'files'"), "source", "amount") == [
        (source, 1) for source in sources
    ]


def test_probe_reports_schema_and_samples_despite_missing_fields(spark, root):
    result = probe_documents(
        make_documents(
            spark, {"a": document_text(*"ABCDEFG"), "b": '{"error": [1]}', "c": "{"}
        ),
        root,
    )
    assert values(result.branches) == [
        ("ETD", 3, 2, 0, 0),
        ("SMD", 3, 2, 0, 0),
        ("VMD", 3, 2, 1, 7),
    ]
    assert values(result.top_level_members, "field_path") == ["Siri", "error"]
    assert [row.node for row in result.schema_tree.tail(2)] == [
        "error: array",
        "  []: number",
    ]
    assert values(result.samples, "line") == list("ABCDE")


def test_silver_rerun_overwrites_affected_partitions_and_updates_quarantine(
    spark, root
):
    silver = SilverJourneys(spark, root)
    other_hour_path = raw_path(hr="09")
    contents = {
        FIRST_FILE: document_text("A"),
        SECOND_FILE: "{",
        other_hour_path: document_text("Z"),
    }
    result = silver.rebuild_hours(
        make_documents(spark, {**contents, "stray": document_text("S")})
    )
    assert (values(result.journeys, "line"), result.files_skipped) == (["A", "Z"], 1)
    assert values(silver.quarantine.read(), "path") == [SECOND_FILE]

    result = silver.rebuild_hours(
        make_documents(
            spark, {FIRST_FILE: document_text("A"), SECOND_FILE: document_text("B")}
        )
    )
    assert values(result.journeys, "line") == ["A", "B", "Z"]
    assert silver.quarantine.read().count() == 0
    assert values(spark.read.parquet(silver.journeys.path), "line") == ["A", "B", "Z"]
    partitions = sorted(
        name.split("/")[:-1] for name in data_file_mtimes(silver.journeys.path)
    )
    assert partitions == [["dt=2026-03-30", f"hr={hr}"] for hr in ("08", "09")]

    assert values(
        silver.rebuild_hours(make_documents(spark, {other_hour_path: "{"})).journeys,
        "line",
    ) == ["A", "B"]


def test_validation_quarantines_rejected_records_with_raw_content(spark, root):
    lines_df = make_text_lines(
        spark,
        {
            raw_path(): [
                json.dumps(journey_json("A", "bus")),
                '{"a": NaN}',
                '{"LineRef": "A"}',
            ]
        },
    )
    journeys = validation.validate_journeys(lines_df, f"{root}/journeys")
    assert values(journeys.accepted(), "line_no", "line", "modes") == [
        (1, "A", ["bus"])
    ]
    assert values(journeys.quarantined(), "verdict", "content") == [
        ("malformed", '{"a": NaN}'),
        ("wrong_type", '{"LineRef": "A"}'),
    ]

    files = validation.validate_documents(
        make_documents(spark, {"a": document_text("A"), "b": "[]"}), f"{root}/documents"
    )
    assert values(files.quarantined(), "path", "verdict", "content") == [
        ("b", "no_root", "[]")
    ]

    ping = {"topic": "t", "kafka_partition": 1, "kafka_offset": 9, "message": "ping"}
    messages = validation.validate_summaries(
        table(spark, "summary_messages", [ping, ping]), f"{root}/messages"
    )
    assert values(messages.quarantined(), *ping) == [tuple(ping.values())]


class TestCompaction:
    @pytest.fixture
    def lines(self, spark):
        large_partition = {
            raw_path(hr="10", name=f"feed_{n}.json"): ["x" * 50] * 2 for n in range(40)
        }
        return make_text_lines(
            spark,
            {
                raw_path(hr="8"): ["", "é"],
                raw_path(): ["{", "{"],
                "stray": ["a", "b"],
                **large_partition,
            },
        )

    def test_preserves_rows_and_splits_only_large_partitions(self, root, lines):
        for _ in range(2):
            result = compaction.compact_raw_zone(lines, root, target_bytes=1_000)
            columns = ["path", "line_no", "content"]
            compacted_df = lines.sparkSession.read.parquet(result.copy.path)
            assert values(compacted_df, *columns) == values(
                lines.filter("path <> 'stray'"), *columns
            )
            small_partition, large_partition = values(result.hours)
            assert (
                small_partition == ("2026-03-30", "08", 2, 4, 4, 1)
                and 1 < large_partition[-1] <= 4
            )
            assert values(result.skipped_paths, "path") == ["stray"]

    def test_output_with_missing_rows_is_not_committed(
        self, spark, root, lines, monkeypatch
    ):
        monkeypatch.setattr(
            compaction,
            "_arrange_in_files",
            lambda df, *sizes: df.filter(F.col("content") != ""),
        )
        with pytest.raises(compaction.CopyMismatchError, match="hr=08"):
            compaction.compact_raw_zone(lines, root)
        assert not OutputTable(spark, f"{root}/lines").exists


def test_backfill_is_idempotent_and_rewrites_only_target_date(spark, root):
    first_day_rows = [
        record(1),
        record(1),
        record(2, line=""),
        record(3, 3_600, line=None),
    ]
    next_day_rows = [record(4, 86_400, line=None)] * 2
    archive = JourneyArchive(spark, root)
    archive.store(
        table(spark, "journey_records", first_day_rows + next_day_rows), "load"
    )
    original_mtimes = data_file_mtimes(f"{root}/dt=2026-03-31")
    for target_date in (date(2026, 3, 30), date(2026, 3, 30), date(2026, 1, 1)):
        archive.backfill(target_date)
        assert values(archive.hourly_contents()) == [
            ("2026-03-30", "08", 1, 1, 0),
            ("2026-03-31", "08", 2, 1, 2),
        ]
        assert data_file_mtimes(f"{root}/dt=2026-03-31") == original_mtimes


def test_line_table_rewrites_only_affected_partitions(spark, root):
    initial_df = table(
        spark, "journey_records", [record(1), record(1), record(2, 3_600)]
    )
    late_df = table(
        spark, "journey_records", [record(3, 10), record(4, 20, journey="other")]
    )
    HourlyLineTable(spark, root).load(1, initial_df)
    original_mtimes = data_file_mtimes(f"{root}/line_activity/dt=2026-03-30/hr=09")
    for run_no, batch_df in [
        (1, initial_df),
        (2, initial_df.limit(0)),
        (3, late_df),
        (3, late_df),
    ]:
        HourlyLineTable(spark, root).load(run_no, batch_df)
    line_table = HourlyLineTable(spark, root)
    assert values(line_table.read()) == [
        ("2026-03-30", "08", "A", 3, 2, 1, 3),
        ("2026-03-30", "09", "A", 1, 1, 1, 1),
    ]
    assert (
        original_mtimes
        and data_file_mtimes(f"{root}/line_activity/dt=2026-03-30/hr=09")
        == original_mtimes
    )


def test_current_calls_keep_latest_report_and_count_each_run_once(spark, root):
    newer_df = table(
        spark, "stop_calls", [report(1, 120), report(1, 120), report(2, journey="")]
    )
    older_df = table(spark, "stop_calls", [report(3, 0)])
    assert [
        CurrentCalls(spark, root).load(*run)
        for run in [(1, newer_df), (2, older_df), (2, older_df)]
    ] == [1, 0, 0]
    assert values(CurrentCalls(spark, root).read(), "report_id", "reports") == [(1, 2)]


def test_current_values_are_independent_of_batch_order(spark, root):
    batches = {"early": [write(1, 9), write(2, 8)], "late": [write(3, 1)]}
    current = stored_points.CurrentValues(spark, root)
    for name in ("late", "early", "late", "early"):
        current.merge(table(spark, "point_writes", batches[name]), name)
    assert values(current.read(), "field_value", "write_id", "writes") == [(1, 3, 3)]


def test_export_fully_overwrites_previous_output(spark, root):
    stored_points.export_points(
        table(spark, "point_writes", [write(1, 1, "gone"), write(2, 1)]), root
    )
    stored_points.export_points(table(spark, "point_writes", [write(2, 5)]), root)
    assert values(spark.read.text(root)) == [(f"m n=5i {START_S}", "m")]
    assert (
        "".join(file.read_text() for file in Path(root).rglob("*.txt"))
        == f"m n=5i {START_S}\n"
    )


def test_downsampling_overwrites_only_affected_days(spark, root):
    stored_points.downsample_points(
        table(spark, "point_writes", [write(1, 1), write(2, 2, day=1)]), root
    )
    daily_df = stored_points.downsample_points(
        table(spark, "point_writes", [write(3, 7, day=1)]), root
    )
    assert values(daily_df, "day", "total") == [
        (date(2026, 3, 30), 1),
        (date(2026, 3, 31), 7),
    ]
