"""Shared CLI options, and the inputs and sinks built from them."""

import argparse
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.jobs.silver import SilverJourneys
from transitpulse.plans.activity import from_documents, from_raw_lines
from transitpulse.plans.flat_tables import FLAT_TABLES
from transitpulse.session import build_session
from transitpulse.settings import (
    FEED,
    FILE_PREFIX,
    POLL_INTERVAL_S,
    SUMMARY_TOPIC,
    TOP_N,
    MissingSetting,
    require_settings,
)
from transitpulse.sinks.points import (
    MAX_STORE_CONNECTIONS,
    FolderSink,
    PointSink,
    StoreSink,
)
from transitpulse.sinks.topic import FolderTopic, KafkaTopic, Topic
from transitpulse.sources import raw_zone
from transitpulse.sources.tables import read_table
from transitpulse.sources.topic import read_topic
from transitpulse.streaming.sources import MAX_FILES_PER_BATCH, stream_table
from transitpulse.tasks.feed import Feed
from transitpulse.tasks.store import Store

TOKEN_ENV_VAR = "TRANSITPULSE_STORE_TOKEN"
FEED_KEY_ENV_VAR = "TRANSITPULSE_FEED_KEY_{source}"
MAX_DISPLAY_ROWS = 50

Dates = Sequence[str] | None
FolderReader = Callable[[SparkSession, str, Dates], DataFrame]

_FOLDER_READERS: dict[str, FolderReader] = {
    "raw_files": raw_zone.list_files,
    "raw_documents": partial(raw_zone.read_documents, with_empty_files=True),
    "raw_journeys": raw_zone.read_lines,
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _feed(text: str) -> Feed:
    source, _, url = text.partition("=")
    if not source or "/" in source or "://" not in url:
        raise argparse.ArgumentTypeError("expected SOURCE=URL")
    env_var = FEED_KEY_ENV_VAR.format(source=re.sub(r"\W", "_", source).upper())
    return Feed(source, url, os.environ.get(env_var, ""))


_OPTIONS = {
    "name": {"help": "a name from the list-queries command"},
    "--tables": {"help": "folder that holds the feed tables"},
    "--table": {
        "required": True,
        "choices": list(FLAT_TABLES),
        "help": "the flat table to fill",
    },
    "--poll": {
        "type": _feed,
        "action": "append",
        "required": True,
        "dest": "feeds",
        "metavar": "SOURCE=URL",
        "help": f"a feed to poll, with its key in {FEED_KEY_ENV_VAR.format(source='<SOURCE>')}; may be repeated",
    },
    "--raw-zone": {
        "help": "raw-zone folder, or one file, to read in place of the tables"
    },
    "--file-prefix": {
        "default": FILE_PREFIX,
        "help": "how the names of landed files begin",
    },
    "--hours": {
        "type": int,
        "help": f"read only this many of the newest hours, such as {raw_zone.RECENT_HOURS}",
    },
    "--nested": {
        "action": "store_true",
        "help": "the files hold nested documents, not one journey to a line",
    },
    "--flattened": {
        "help": "output folder of flatten, load-activity or dashboard, to read in place of any JSON"
    },
    "--output": {
        "required": True,
        "help": "folder for the job's tables and checkpoints",
    },
    "--save-to": {
        "help": "new folder to write the result to as Parquet, instead of showing its first rows"
    },
    "--feed": {"default": FEED, "help": "name of the feed in messages and points"},
    "--top-n": {"type": int, "default": TOP_N, "help": "lines to keep per hour"},
    "--topic": {"default": SUMMARY_TOPIC, "help": "name of the summary topic"},
    "--kafka": {
        "help": "bootstrap servers; without them a folder or table stands in for the topic"
    },
    "--points-folder": {"help": "write points as line-protocol files here"},
    "--store-url": {
        "help": f"write points to this time-series store, with the token in {TOKEN_ENV_VAR}"
    },
    "--store-org": {"help": "organisation in the store"},
    "--store-bucket": {"help": "bucket in the store"},
    "--store-connections": {
        "type": int,
        "default": MAX_STORE_CONNECTIONS,
        "help": "most tasks that talk to the store",
    },
    "--day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "UTC date, yyyy-MM-dd",
    },
    "--run": {
        "type": int,
        "required": True,
        "dest": "run_no",
        "help": "number of this run; each is applied once",
    },
    "--since": {
        "type": _instant,
        "help": "take rows that arrived at or after this instant",
    },
    "--until": {"type": _instant, "help": "take rows that arrived before this instant"},
    "--train-until": {
        "type": _instant,
        "required": True,
        "help": "learn from departures aimed before this instant",
    },
    "--interval": {
        "type": int,
        "default": POLL_INTERVAL_S,
        "help": "seconds between batches",
    },
    "--batch-files": {
        "type": int,
        "default": MAX_FILES_PER_BATCH,
        "help": "files to a batch; more wait for the next",
    },
    "--once": {"action": "store_true", "help": "process what is there and stop"},
}

RAW_INPUT_OPTIONS = ("--tables", "--raw-zone", "--file-prefix", "--hours")
STORE_OPTIONS = ("--store-url", "--store-org", "--store-bucket", "--store-connections")
SINK_OPTIONS = ("--points-folder", *STORE_OPTIONS)
TOPIC_OPTIONS = ("--topic", "--kafka")
PERIOD_OPTIONS = ("--since", "--until")
RUN_OPTIONS = ("--tables", "--output", "--run", *PERIOD_OPTIONS)


def add_options(parser: argparse.ArgumentParser, options: Sequence[str]) -> None:
    for option in options:
        parser.add_argument(option, **_OPTIONS[option])


class Invocation:
    """Settings for one command. Spark starts lazily, so a job with a missing setting fails before startup."""

    def __init__(self, arguments: argparse.Namespace):
        self.arguments = arguments

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def interval_s(self) -> int | None:
        return None if self.arguments.once else self.arguments.interval

    def table(self, name: str, streaming: bool = False) -> DataFrame:
        require_settings(tables=self.arguments.tables)
        if streaming:
            return stream_table(
                self.spark, self.arguments.tables, name, self.arguments.batch_files
            )
        return read_table(self.spark, self.arguments.tables, name)

    def arrivals(self, name: str, arrival_column: str = "arrived_at") -> DataFrame:
        """Read a table, filtering `arrival_column` from `--since` (inclusive) to `--until` (exclusive)."""
        df = self.table(name)
        if self.arguments.since:
            df = df.filter(F.col(arrival_column) >= F.lit(self.arguments.since))
        return (
            df.filter(F.col(arrival_column) < F.lit(self.arguments.until))
            if self.arguments.until
            else df
        )

    def messages(self, streaming: bool = False) -> DataFrame:
        if self.arguments.kafka:
            return read_topic(
                self.spark, self.arguments.kafka, self.arguments.topic, streaming
            )
        return self.table("summary_messages", streaming)

    def raw(self, name: str, read_folder: FolderReader | None = None) -> DataFrame:
        """Read a `raw_` table or its raw-zone equivalent, with path partition columns, limited to `--hours`."""
        if self.arguments.hours is None:
            return self._located(name, read_folder)
        listing = self._located("raw_files" if self.arguments.raw_zone else name)
        hours = raw_zone.get_latest_hours(listing, self.arguments.hours)
        dates = sorted({hour.date().isoformat() for hour in hours})
        return raw_zone.filter_by_hours(self._located(name, read_folder, dates), hours)

    def journeys(self) -> DataFrame:
        """Read journeys from the flattened table, nested documents or raw lines, limited to `--hours`."""
        if self.arguments.flattened:
            return SilverJourneys(self.spark, self.arguments.flattened).newest(
                self.arguments.hours
            )
        if self.arguments.nested:
            return from_documents(self.raw("raw_documents", raw_zone.read_documents))
        return from_raw_lines(self.raw("raw_journeys"))

    def numbered_lines(self) -> DataFrame:
        """Read raw journey lines, adding `line_no` for raw-zone input (the table already has it)."""
        lines = self.raw("raw_journeys")
        return raw_zone.add_line_numbers(lines) if self.arguments.raw_zone else lines

    def store(self) -> StoreSink:
        args = self.arguments
        token = os.environ.get(TOKEN_ENV_VAR, "")
        return StoreSink(
            Store(args.store_url, args.store_org, args.store_bucket, token),
            args.store_connections,
        )

    def sink(self, required: bool = True) -> PointSink | None:
        """Return the store sink if configured, otherwise the points folder sink."""
        if self.arguments.store_url:
            return self.store()
        if self.arguments.points_folder:
            return FolderSink(self.spark, self.arguments.points_folder)
        if required:
            raise MissingSetting(
                "no points sink is configured: give --points-folder or --store-url"
            )
        return None

    def topic(self) -> Topic:
        if self.arguments.kafka:
            return KafkaTopic(self.spark, self.arguments.kafka, self.arguments.topic)
        return FolderTopic(self.spark, self.arguments.output, self.arguments.topic)

    def present(self, result: DataFrame) -> None:
        """Write the result as Parquet if `--save-to` is set, otherwise show its first rows."""
        if getattr(self.arguments, "save_to", None):
            result.write.parquet(self.arguments.save_to)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)

    def _located(
        self, name: str, read_folder: FolderReader | None = None, dates: Dates = None
    ) -> DataFrame:
        base_path = self.arguments.raw_zone
        read_folder = read_folder or _FOLDER_READERS[name]
        df = (
            read_folder(self.spark, base_path, dates) if base_path else self.table(name)
        )
        return raw_zone.add_path_partitions(df, self.arguments.file_prefix)


@dataclass(frozen=True)
class Command:
    """A CLI handler and its options. The handler's name and docstring become the command name and help text."""

    run: Callable[[Invocation], None]
    options: Sequence[str]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        return self.run.__doc__
