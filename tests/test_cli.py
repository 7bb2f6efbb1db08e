"""Tests that each CLI command runs using only its command-line options."""

import json
import os
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from tests.helpers import (
    START_S,
    document_text,
    journey_json,
    raw_path,
    values,
    write_raw_zone,
)
from transitpulse.cli import batch, main, streams
from transitpulse.jobs.backfill import JourneyArchive
from transitpulse.sinks.points import FolderSink
from transitpulse.sources.tables import TABLE_SCHEMAS, table_path

# These two commands write to the other commands' input directory, and are tested together in test_intake.
FEED_TABLE_COMMANDS = ("stream-fetch", "stream-table")
WRITING_COMMANDS = [
    command
    for command in (*batch.COMMANDS, *streams.COMMANDS)
    if {"--tables", "--output"} <= set(command.options)
    and command.name not in FEED_TABLE_COMMANDS
]
STREAM_SOURCE_TABLES = {
    "stream-landing": ["feed_responses"],
    "stream-flatten": ["raw_documents"],
    "stream-panels": ["journey_records", "stop_calls"],
    "stream-volume": ["summary_messages"],
    "stream-delays": ["stop_calls"],
    "stream-status": ["stop_calls"],
    "stream-unannounced": ["raw_files", "summary_messages"],
    "stream-alerts": ["poll_log"],
}


@pytest.fixture(scope="module")
def table_folders(data_root, tmp_path_factory) -> str:
    """Copy each table at the smallest scale factor into its own directory so streaming jobs can also read it."""
    data_dir = tmp_path_factory.mktemp("folders")
    for name in TABLE_SCHEMAS:
        Path(table_path(data_dir, name)).mkdir()
        shutil.copyfile(
            table_path(data_root / "sf0.001", name),
            f"{table_path(data_dir, name)}/0.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("command", WRITING_COMMANDS, ids=lambda command: command.name)
def test_command_writes_output_tables(spark, table_folders, root, tmp_path, command):
    option_values = {
        "--tables": [table_folders],
        "--output": [root],
        "--store-url": [(tmp_path / "store").as_uri()],
        "--store-org": ["transit"],
        "--store-bucket": ["metrics"],
        "--run": ["1"],
        "--since": ["2026-01-01"],
        "--until": ["2026-03-31T00:00:00+00:00"],
        "--once": [],
    }
    args = [
        arg
        for option in command.options
        if option in option_values
        for arg in (option, *option_values[option])
    ]
    assert main([command.name, *args]) == 0
    assert list(Path(root).rglob("_commits/*.json"))
    for health_path in Path(root).glob("run_health/*"):
        source_tables = STREAM_SOURCE_TABLES.get(command.name, ["journey_records"])
        total_rows = sum(
            spark.read.parquet(table_path(table_folders, name)).count()
            for name in source_tables
        )
        assert values(
            spark.read.parquet(str(health_path)), "input_rows", "backlog_rows"
        ) == [(total_rows, 0)]


def test_volume_and_activity_read_raw_zone_with_custom_file_prefix(
    spark, root, tmp_path
):
    text = json.dumps(journey_json("A", "bus"))
    files = {"city_1.json": text, "city_2.json": "", "feed_3.json": text}
    raw_zone = write_raw_zone(
        tmp_path, {raw_path(name=name): content for name, content in files.items()}
    )
    args = [
        "--raw-zone",
        f"{raw_zone}/source=north",
        "--file-prefix",
        "city_",
        "--feed",
        "f",
        "--points-folder",
        root,
    ]
    for command in ("volume", "activity"):
        main([command, *args])
    volume_fields = f"files_count=2i,total_bytes={len(text)}i"
    assert values(FolderSink(spark, root).read(), "point") == [
        f"pt_analytics_hourly,dt=2026-03-30,feed=f,hr=08,source=north {volume_fields} {START_S}",
        f"pt_line_hourly,dt=2026-03-30,feed=f,hr=8,line=A,source=north journeys_count=1i {START_S}",
        f"pt_line_hourly,dt=2026-03-30,feed=f,hr=8,mode=bus,source=north journeys_count=1i {START_S}",
    ]


def test_lines_reads_only_latest_hours(spark, root, tmp_path):
    raw_zone = write_raw_zone(
        tmp_path,
        {
            raw_path(hr=hr): json.dumps(journey_json(f"at {hr}"))
            for hr in ("06", "7", "08")
        },
    )
    main(["lines", "--raw-zone", raw_zone, "--hours", "2", "--save-to", root])
    assert values(spark.read.parquet(root), "line") == ["at 08", "at 7"]


def test_lines_reads_flattened_table_without_raw_json(spark, root, tmp_path):
    raw_zone = write_raw_zone(
        tmp_path,
        {raw_path(hr=hr): document_text(f"at {hr}") for hr in ("06", "7", "08")},
    )
    main(["flatten", "--raw-zone", raw_zone, "--output", root])
    main(["lines", "--flattened", root, "--hours", "2", "--save-to", f"{root}/lines"])
    assert values(spark.read.parquet(f"{root}/lines"), "line") == ["at 08", "at 7"]


def test_probe_prints_full_schema_of_single_file(spark, root, tmp_path, capsys):
    file = tmp_path / "document.json"
    file.write_text(
        json.dumps(
            json.loads(document_text("Night line"))
            | {f"member{n}": n for n in range(1_500)}
        )
    )
    main(["probe", "--raw-zone", str(file), "--output", root])
    stdout = capsys.readouterr().out
    assert "\n  ServiceDelivery: object\n" in stdout and "Night line" in stdout
    assert stdout.count(": number\n") == 1_500


def test_backfill_runs_after_archive_and_only_interrupted_write_leaves_orphan_directory(
    spark, table_folders, root, capsys
):
    main(["archive", "--tables", table_folders, "--output", root, "--run", "1"])
    main(["backfill", "--output", root, "--day", "2026-03-30"])
    assert len(list(Path(root).glob("_commits/*.json"))) == 2
    archive = JourneyArchive(spark, root).table
    with pytest.raises(InterruptedError), archive.replacing_partitions(archive.read()):
        raise InterruptedError
    main(["list-unused", "--output", str(Path(root).parent)])
    (orphan_dir,) = capsys.readouterr().out.splitlines()
    assert Path(orphan_dir).parent == Path(root, "_staging")


def test_queries_can_be_listed_and_run(spark, table_folders, root, capsys):
    main(["list-queries"])
    assert "top_lines " in capsys.readouterr().out
    main(["query", "top_lines", "--tables", table_folders, "--save-to", root])
    assert spark.read.parquet(root).count() > 0


@pytest.mark.parametrize(
    "command",
    [["forecast-volume"], ["backtest-delays", "--train-until", "2026-03-30T23:00"]],
)
def test_model_commands_save_predictions(spark, table_folders, root, command):
    main([*command, "--tables", table_folders, "--save-to", root])
    assert spark.read.parquet(root).count() > 0


def test_job_fails_when_jvm_encoding_is_not_utf8(table_folders):
    command = [
        sys.executable,
        "-m",
        "transitpulse",
        "query",
        "journey_sample",
        "--tables",
        table_folders,
    ]
    environment = {**os.environ, "JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"}
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        env=environment,
        capture_output=True,
        timeout=300,
    )
    assert result.returncode != 0 and b"-Dfile.encoding=UTF-8" in result.stderr


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["volume", "--raw-zone", "nowhere"], "no points sink"),
        (
            [
                "activity",
                "--store-url",
                "https://store.example",
                "--store-org",
                "o",
                "--store-bucket",
                "b",
            ],
            "token",
        ),
        (["ingest", "--tables", "nowhere"], "--output"),
        (
            [
                "stream-fetch",
                "--output",
                "nowhere",
                "--poll",
                "https://feed.example?line=all",
            ],
            "expected SOURCE=URL",
        ),
        (["query", "no_such_query", "--tables", "nowhere"], "no query called"),
    ],
)
def test_error_message_identifies_missing_or_invalid_setting(
    capsys, monkeypatch, arguments, complaint
):
    monkeypatch.delenv("TRANSITPULSE_STORE_TOKEN", raising=False)
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
