"""Flatten nested documents into a journeys table once, so downstream metrics do not need to reparse them."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import hour_from_parts
from transitpulse.functions.json_values import decode_document
from transitpulse.functions.text import utf8_size
from transitpulse.operators.barrier import evaluate_once
from transitpulse.operators.lookup import join_lookup
from transitpulse.plans.documents import (
    extract_all_numbered_journeys,
    call_delays,
    extract_calls,
    journey_columns,
)
from transitpulse.settings import require_settings
from transitpulse.sinks.tables import Batch, OutputTable, Period
from transitpulse.sinks.upserts import KeyedTable
from transitpulse.sources.json_schemas import CALL_LISTS, build_document_schema
from transitpulse.sources.raw_zone import get_latest_hours
from transitpulse.workspace import materialize

log = logging.getLogger(__name__)

SOURCE_HOUR_COLUMNS = ["source", "dt", "hr"]


@dataclass(frozen=True)
class SilverRun:
    """Contents of the journeys table after a run, and the number of files skipped for an invalid path."""

    journeys: DataFrame
    files_skipped: int


class SilverJourneys:
    """The `journeys` table, one row per entry and partitioned by dt and hr, and a `quarantine` of unreadable files.

    Each entry has everything the dashboard panels need: its line, modes, journey and call `delays`.
    """

    def __init__(self, spark: SparkSession, root: str):
        require_settings(output_root=root)
        self.journeys = OutputTable(spark, f"{root}/journeys", ["dt", "hr"])
        self.quarantine = KeyedTable(
            spark, f"{root}/unreadable_documents", ["path"], ["dt"]
        )

    def rebuild_hours(self, located_documents: DataFrame) -> SilverRun:
        """Overwrite the documents' hourly partitions. The input must include every source's files for those hours.

        Files repaired since an earlier run are removed from the quarantine.
        """
        flattened_df = materialize(flatten_documents(located_documents))
        files_by_hour = {
            (dt, hr): count
            for dt, hr, count in _files(flattened_df)
            .groupBy("dt", "hr")
            .count()
            .collect()
        }
        files_skipped = files_by_hour.pop((None, None), 0)
        self.quarantine.upsert(
            _select_unreadable_files(flattened_df), removing=_files(flattened_df)
        )
        self.journeys.replace_partitions(
            _select_entries(flattened_df), clearing=list(files_by_hour)
        )
        log.info(
            "rebuilt %d hours; skipped %d files for their path",
            len(files_by_hour),
            files_skipped,
        )
        return SilverRun(self.journeys.read(), files_skipped)

    def append(self, flattened_df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch of new documents from `flatten_documents`, including to existing partitions."""
        self.quarantine.append(_select_unreadable_files(flattened_df), batch)
        self.journeys.append(_select_entries(flattened_df), batch)

    def load(self, located_documents: DataFrame) -> DataFrame:
        """Upsert documents by path and return `file_bytes` and `has_entries` for each one.

        Only partitions that already contain one of the paths are rewritten; the others are appended to.
        """
        flattened_df = materialize(flatten_documents(located_documents))
        files = _files(flattened_df)
        if self.journeys.exists:
            self._remove(files)
        self.quarantine.upsert(_select_unreadable_files(flattened_df), removing=files)
        self.journeys.append(_select_entries(flattened_df))
        return files.select(
            "path",
            *SOURCE_HOUR_COLUMNS,
            "file_bytes",
            F.isnotnull("branch").alias("has_entries"),
        )

    def entries_of(self, source_hours: DataFrame) -> DataFrame:
        """Return entries for the given (`source`, `dt`, `hr`) keys, with `hour_start`. Other partitions are pruned."""
        stored_df = self.journeys.read(self.journeys.partitions_of(source_hours))
        entries = join_lookup(
            stored_df,
            source_hours.select(*SOURCE_HOUR_COLUMNS).distinct(),
            SOURCE_HOUR_COLUMNS,
            "inner",
        )
        return entries.withColumn("hour_start", hour_from_parts("dt", "hr"))

    def newest(self, hours: int | None = None) -> DataFrame:
        """Return entries for the latest `hours` clock hours (all entries if None), with `hour_start`."""
        entries = self.journeys.read().withColumn(
            "hour_start", hour_from_parts("dt", "hr")
        )
        return (
            entries
            if hours is None
            else entries.filter(
                F.col("hour_start").isin(get_latest_hours(entries, hours))
            )
        )

    def _remove(self, files: DataFrame) -> None:
        def flag_outdated(partitions: list[Period]) -> DataFrame:
            return join_lookup(
                self.journeys.read(partitions),
                files.selectExpr("path", "TRUE AS outdated"),
                ["path"],
            )

        if partitions := self.journeys.partitions_of(
            flag_outdated(self.journeys.partitions_of(files)).filter("outdated")
        ):
            self.journeys.replace_partitions(
                flag_outdated(partitions).filter("outdated IS NULL").drop("outdated"),
                clearing=partitions,
            )


def flatten_documents(located_documents: DataFrame) -> DataFrame:
    """Return one row per entry, or a null-branch row for a file with none. Files with invalid paths are not parsed."""
    has_valid_path = F.col("dt").isNotNull()
    document = F.col("document")
    decoded = F.when(
        has_valid_path, decode_document("content", build_document_schema(*CALL_LISTS))
    )
    files = evaluate_once(
        located_documents.withColumn("file_bytes", utf8_size("content")),
        "document",
        decoded,
    )
    is_unreadable = (has_valid_path & document.isNull()).alias("unreadable")
    entries = F.posexplode_outer(extract_all_numbered_journeys(document)).alias(
        "place", "item"
    )
    entry = F.col("item.entry")
    return files.select(
        "path", *SOURCE_HOUR_COLUMNS, "file_bytes", is_unreadable, entries
    ).select(
        "path",
        "item.branch",
        "item.entry_no",
        *SOURCE_HOUR_COLUMNS,
        *journey_columns(entry),
        call_delays(extract_calls(F.col("item.branch"), entry)).alias("delays"),
        "unreadable",
        F.when(F.coalesce("place", F.lit(0)) == 0, F.col("file_bytes")).alias(
            "file_bytes"
        ),
    )


def _files(flattened_df: DataFrame) -> DataFrame:
    """Return the first row of each file, the only one with `file_bytes` set."""
    return flattened_df.filter(F.col("file_bytes").isNotNull())


def _select_entries(flattened_df: DataFrame) -> DataFrame:
    return flattened_df.filter(F.col("branch").isNotNull()).drop(
        "unreadable", "file_bytes"
    )


def _select_unreadable_files(flattened_df: DataFrame) -> DataFrame:
    return flattened_df.filter("unreadable").select("path", *SOURCE_HOUR_COLUMNS)
