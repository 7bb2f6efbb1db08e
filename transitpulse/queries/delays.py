"""Queries for departure delays, estimates, service levels and the stop network."""

from pyspark.sql import DataFrame, SparkSession

from transitpulse.jobs.incremental import CurrentCalls, split_runs_by_arrival
from transitpulse.plans import calls, delays, network, service
from transitpulse.plans.activity import with_dt_and_hr
from transitpulse.queries.inputs import LOAD_CUTOFFS, read_journeys
from transitpulse.sources.tables import read_table
from transitpulse.workspace import new_scratch_path


def delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average and 95th-percentile delay per hour."""
    return with_dt_and_hr(delays.compute_hourly_delays(_read_reports(spark, data_dir)))


def delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delay per vehicle mode over deduplicated departures."""
    return delays.compute_daily_delay_by_mode(
        _read_reports(spark, data_dir), read_journeys(spark, data_dir)
    )


def line_punctuality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's daily share of early, on-time, late and cancelled departures."""
    return delays.compute_daily_punctuality(_read_reports(spark, data_dir))


def worst_delay_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stops with the highest median delay per day."""
    return delays.rank_stops_by_delay(_read_reports(spark, data_dir))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in delay between consecutive stops for each line."""
    return delays.compute_segment_delay_gains(_read_reports(spark, data_dir))


def delay_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least two consecutive hours in which a line's average delay exceeds five minutes."""
    return delays.find_alert_episodes(_read_reports(spark, data_dir))


def latest_call_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports in three incremental runs, keeping the latest estimate for each stop call."""
    table = CurrentCalls(spark, new_scratch_path(spark, "calls"))
    for run_no, batch_df in split_runs_by_arrival(
        _read_reports(spark, data_dir), LOAD_CUTOFFS
    ):
        table.load(run_no, batch_df)
    return table.read()


def call_estimate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a departure's estimate with its validity interval (SCD Type 2)."""
    return calls.build_estimate_history(_read_reports(spark, data_dir))


def estimate_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error relative to the final estimate, grouped by forecast horizon."""
    return calls.compute_estimate_errors(_read_reports(spark, data_dir))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways between consecutive departures per line, direction, stop and day."""
    return service.compute_headways(_read_reports(spark, data_dir))


def peak_running_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent journeys per line."""
    return service.compute_peak_concurrency(_read_reports(spark, data_dir))


def next_departures_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time snapshots of each stop's next three departures at 15-minute intervals."""
    return service.build_departure_boards(_read_reports(spark, data_dir))


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop graph built from reported journeys."""
    return network.find_stop_components(_read_reports(spark, data_dir))


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest scheduled in-vehicle time from the busiest stop to every reachable stop."""
    return network.compute_hub_travel_times(_read_reports(spark, data_dir))


def delay_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster severe delays that are adjacent in location and time into incidents."""
    return network.find_delay_incidents(_read_reports(spark, data_dir))


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_calls")
