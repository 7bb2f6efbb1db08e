"""Line and mode activity queries, and data quality checks on the underlying journey records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.jobs.backfill import JourneyArchive
from transitpulse.jobs.hourly_activity import publish_hourly_activity
from transitpulse.jobs.incremental import HourlyLineTable, split_runs_by_arrival
from transitpulse.jobs.silver_activity import SilverActivity
from transitpulse.plans import activity, quality
from transitpulse.plans.activity import with_dt_and_hr
from transitpulse.queries.inputs import (
    BACKFILL_DAY,
    LOAD_CUTOFFS,
    read_journeys,
    read_raw_documents,
    read_raw_lines,
    create_scratch_sink,
)
from transitpulse.sources.raw_zone import (
    filter_valid_paths,
    add_path_partitions,
    get_latest_hours,
    filter_by_hours,
)
from transitpulse.sources.tables import read_with_path_partitions, read_table
from transitpulse.workspace import new_scratch_path


def line_mode_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly activity for each source's top ten lines and all modes from raw JSON journeys."""
    journeys = activity.from_raw_lines(read_raw_lines(spark, data_dir))
    return publish_hourly_activity(journeys, create_scratch_sink(spark)).points


def document_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly line and mode points directly from the raw nested documents written by the pollers."""
    journeys = activity.from_documents(
        add_path_partitions(read_raw_documents(spark, data_dir))
    )
    return publish_hourly_activity(journeys, create_scratch_sink(spark)).points


def silver_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the journeys table in three runs, publishing line and mode activity for the hours each run affects."""
    job = SilverActivity(
        spark, new_scratch_path(spark, "silver-activity"), create_scratch_sink(spark)
    )
    runs = split_runs_by_arrival(
        add_path_partitions(read_raw_documents(spark, data_dir)),
        LOAD_CUTOFFS,
        "modification_time",
    )
    run_results = [
        job.run(batch_df).figures.select(F.lit(run_no).alias("run_no"), "*")
        for run_no, batch_df in runs
    ]
    return reduce(DataFrame.union, run_results)


def line_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count journey records per hour and line."""
    return with_dt_and_hr(activity.count_by_line(read_journeys(spark, data_dir)))


def line_activity_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw journeys per hour and line for the raw zone's latest 24 hours, without parsing older files."""
    hours = get_latest_hours(read_with_path_partitions(spark, data_dir, "raw_journeys"))
    raw_lines = filter_by_hours(read_raw_lines(spark, data_dir), hours)
    return with_dt_and_hr(activity.count_by_line(activity.from_raw_lines(raw_lines)))


def line_distinct_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw journey records and distinct journeys per hour and line."""
    journeys = activity.from_raw_lines(
        filter_valid_paths(read_raw_lines(spark, data_dir))
    )
    return with_dt_and_hr(activity.count_journeys_by_line(journeys))


def top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest lines per hour."""
    return with_dt_and_hr(
        activity.rank_top_lines(activity.count_by_line(read_journeys(spark, data_dir)))
    )


def top_lines_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's ten busiest lines and how much of their volume the hourly top-ten rankings cover."""
    return activity.rank_top_lines_overall(read_journeys(spark, data_dir))


def mode_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and vehicle mode, excluding records with a missing mode."""
    return with_dt_and_hr(activity.count_by_mode(read_journeys(spark, data_dir)))


def mode_activity_keep_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and vehicle mode, treating missing modes as UNKNOWN."""
    return with_dt_and_hr(
        activity.count_by_mode_including_missing(read_journeys(spark, data_dir))
    )


def mode_fill_from_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing vehicle modes with the line's most frequent mode."""
    return activity.fill_missing_modes(read_journeys(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, lines and exact distinct journeys at each dashboard aggregation level."""
    return activity.rollup(read_journeys(spark, data_dir))


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and duplicates in the journey records."""
    return quality.compute_completeness(read_journeys(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record age at poll time and delivery latency per source and day."""
    return quality.compute_freshness(read_table(spark, data_dir, "journey_records"))


def line_activity_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly line table in three runs, merging late-arriving records into previously published hours."""
    table = HourlyLineTable(spark, new_scratch_path(spark, "line-activity"))
    for run_no, batch_df in split_runs_by_arrival(
        read_table(spark, data_dir, "journey_records"), LOAD_CUTOFFS
    ):
        table.load(run_no, batch_df)
    return table.read()


def journeys_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all records, backfill one day in place with cleaned records, and return hourly counts."""
    archive = JourneyArchive(spark, new_scratch_path(spark, "journey-archive"))
    archive.store(read_table(spark, data_dir, "journey_records"), "initial load")
    archive.backfill(BACKFILL_DAY)
    return archive.hourly_contents().withColumn(
        "backfilled", F.col("dt") == BACKFILL_DAY.isoformat()
    )
