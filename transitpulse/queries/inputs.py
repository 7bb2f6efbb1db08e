"""Input readers and dates shared by the built-in queries."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from transitpulse.plans.activity import from_records
from transitpulse.sinks.points import FolderSink
from transitpulse.sources.raw_zone import add_path_partitions
from transitpulse.sources.tables import read_for_parsing, read_table
from transitpulse.workspace import new_scratch_path

# Jobs and models take these as arguments; the built-in queries need fixed values.
LOAD_CUTOFFS = [
    datetime(2026, 3, 30, 22, 30, tzinfo=timezone.utc),
    datetime(2026, 3, 31, 0, 30, tzinfo=timezone.utc),
]
TRAINING_CUTOFF = datetime(2026, 3, 31, tzinfo=timezone.utc)
BACKFILL_DAY = date(2026, 3, 30)


def read_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_records(read_table(spark, data_dir, "journey_records"))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_path_partitions(read_for_parsing(spark, data_dir, "raw_journeys"))


def read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "raw_documents")


def create_scratch_sink(spark: SparkSession) -> FolderSink:
    """Create a point sink in a new subdirectory of the session's shared scratch directory."""
    return FolderSink(spark, new_scratch_path(spark, "points"))
