"""Queries that profile, validate and flatten raw JSON."""

from pyspark.sql import DataFrame, SparkSession

from transitpulse.jobs.probe import probe_documents
from transitpulse.jobs.silver import SilverJourneys
from transitpulse.jobs.validation import validate_documents, validate_journeys
from transitpulse.plans import documents, profiling
from transitpulse.queries.inputs import read_raw_documents, read_raw_lines
from transitpulse.sources.raw_zone import add_path_partitions
from transitpulse.workspace import new_scratch_path


def schema_probe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all documents and return the document count per delivery branch."""
    return probe_documents(
        read_raw_documents(spark, data_dir), new_scratch_path(spark, "probe")
    ).branches


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in the documents with its JSON types and their frequencies."""
    return profiling.profile_members(read_raw_documents(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect journey fields and types added to or removed from each source's feed day over day."""
    return profiling.detect_schema_drift(read_raw_lines(spark, data_dir))


def journey_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five journeys from each of the vehicle-monitoring and stop-monitoring branches."""
    return profiling.get_first_journeys(
        profiling.summarize_documents(read_raw_documents(spark, data_dir))
    )


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each document and quarantine the invalid ones."""
    validated = validate_documents(
        read_raw_documents(spark, data_dir), new_scratch_path(spark, "documents")
    )
    return validated.everything().drop("content")


def journey_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw journey lines, parsing valid ones into typed records and quarantining the rest."""
    validated = validate_journeys(
        read_raw_lines(spark, data_dir), new_scratch_path(spark, "journeys")
    )
    return validated.everything().select("path", "line_no", "verdict", "line")


def silver_journeys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all three delivery branches into the partitioned journeys table and return its rows."""
    silver = SilverJourneys(spark, new_scratch_path(spark, "silver"))
    return silver.rebuild_hours(
        add_path_partitions(read_raw_documents(spark, data_dir))
    ).journeys.drop("delays")


def vehicle_activity_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle activity, with line, modes, journey and position."""
    return documents.vehicle_activities(read_raw_documents(spark, data_dir))


def stop_visit_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop visit, with line, modes, journey and departure times."""
    return documents.stop_visits(read_raw_documents(spark, data_dir))


def estimated_call_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop call in the estimated timetable, with its delay."""
    return documents.estimated_calls(read_raw_documents(spark, data_dir))
