"""Tests that models beat their baselines on held-out data, avoid data leakage and handle small datasets."""

import math
from collections import Counter
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import at, collect_dicts, record, report, run_sql, table, values
from transitpulse.models import (
    delay,
    line_modes,
    line_profiles,
    poll_anomalies,
    volume_forecast,
)
from transitpulse.plans.activity import from_records
from transitpulse.queries import estimates
from transitpulse.queries.inputs import TRAINING_CUTOFF, read_journeys
from transitpulse.sources.tables import read_table

FINAL_DELAYS_SQL = """
    SELECT journey_ref, stop_order, aimed_departure,
           (epoch_us(expected_departure) - epoch_us(aimed_departure)) / 1e6 AS delay
    FROM stop_calls WHERE journey_ref <> '' AND stop_order IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY journey_ref, stop_order ORDER BY ingest_time DESC, report_id DESC) = 1
        AND delay IS NOT NULL"""


def error_ratio(rows, suffix):
    """Return the ratio of the model's median absolute error to the baseline's."""
    model_error, baseline_error = (
        median(abs(row[f"{prefix}_{suffix}"] - row[f"actual_{suffix}"]) for row in rows)
        for prefix in ("predicted", "baseline")
    )
    return model_error / baseline_error


@pytest.mark.parametrize(
    "query",
    [
        estimates.delay_prediction,
        estimates.line_mode_classifier,
        estimates.line_profile_clusters,
        estimates.hourly_volume_forecast,
        estimates.ingest_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_delay_model_beats_median_baseline(spark, request, tables):
    assert (
        error_ratio(
            collect_dicts(
                estimates.delay_prediction(spark, request.getfixturevalue(tables))
            ),
            "delay_s",
        )
        <= 0.9
    )


def test_every_holdout_call_has_finite_prediction(spark, awkward_tables):
    calls = run_sql(awkward_tables, FINAL_DELAYS_SQL).to_pylist()
    holdout_calls = [
        call for call in calls if call["aimed_departure"] >= TRAINING_CUTOFF
    ]
    baseline = median(
        call["delay"] for call in calls if call["aimed_departure"] < TRAINING_CUTOFF
    )
    actual = values(estimates.delay_prediction(spark, awkward_tables))
    expected = [
        (call["journey_ref"], call["stop_order"], call["delay"], baseline)
        for call in holdout_calls
    ]
    assert [row[:4] for row in actual] == sorted(expected)
    assert all(math.isfinite(row[4]) for row in actual)


def test_delay_predictions_have_no_target_leakage(spark, awkward_tables):
    reports_df = read_table(spark, awkward_tables, "stop_calls")
    shift = F.when(F.col("aimed_departure") >= F.lit(TRAINING_CUTOFF), 5_000).otherwise(
        0
    )
    delayed_df = reports_df.withColumn(
        "expected_departure",
        F.col("expected_departure") + F.make_dt_interval(secs=shift),
    )
    columns = ["journey_ref", "stop_order", "predicted_delay_s"]
    before, after = (
        values(delay.backtest(df, TRAINING_CUTOFF), *columns)
        for df in (reports_df, delayed_df)
    )
    assert before == after


def test_delay_prediction_defaults_to_zero_without_training_data(spark):
    reports_df = table(spark, "stop_calls", [report(1, delay=45, line_ref=None)])
    assert values(delay.backtest(reports_df, at())) == [("j", 1, 45.0, 0.0, 0.0)]


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_mode_classifier_beats_majority_class_baseline(spark, request, tables):
    classified_df = estimates.line_mode_classifier(
        spark, request.getfixturevalue(tables)
    )
    label_counts = Counter(
        mode for mode in values(classified_df, "stated_mode") if mode
    )
    assert (
        line_modes.compute_accuracy(classified_df)
        >= max(label_counts.values()) / label_counts.total() + 0.1
    )
    assert set(values(classified_df, "predicted_mode")) <= set(label_counts)


def test_line_mode_prediction_excludes_own_label(spark, sample_tables):
    journeys_df = read_journeys(spark, sample_tables)
    reports_df = read_table(spark, sample_tables, "stop_calls")
    is_trunk = F.col("line") == "TRUNK:Line:A"
    relabelled_df = journeys_df.withColumn(
        "modes", F.when(is_trunk, F.array(F.lit("airship"))).otherwise(F.col("modes"))
    )
    before = line_modes.classify_lines(journeys_df, reports_df).filter(is_trunk).first()
    after = (
        line_modes.classify_lines(relabelled_df, reports_df).filter(is_trunk).first()
    )
    assert (after["stated_mode"], after["predicted_mode"]) == (
        "airship",
        before["predicted_mode"],
    )


def test_sole_labelled_line_has_null_prediction(spark):
    rows = [
        record(
            1, line="A", vehicle_mode=["tram", "bus", "UNKNOWN", "UNKNOWN", "", None]
        ),
        record(2, line="B", vehicle_mode=["UNKNOWN"]),
        record(3, line="", vehicle_mode=["ferry"]),
    ]
    journeys_df = from_records(table(spark, "journey_records", rows))
    classified_df = line_modes.classify_lines(
        journeys_df, table(spark, "stop_calls", [])
    )
    assert values(classified_df) == [("A", "bus", None), ("B", None, "bus")]


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables", "awkward_tables"])
def test_line_clusters_are_compact_and_consistent_with_centroids(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    hours_by_line_sql = """
        SELECT line, list(hour) AS hours
        FROM (SELECT DISTINCT record_id, line_ref.value AS line, hour(timezone('UTC', ingest_time)) AS hour
              FROM journey_records)
        WHERE line <> '' GROUP BY line HAVING count(*) >= 20 ORDER BY line"""
    lines = run_sql(data_dir, hours_by_line_sql).to_pydict()
    counts = np.array([np.bincount(hours, minlength=24) for hours in lines["hours"]])
    profiles = counts / counts.sum(axis=1, keepdims=True)
    actual = values(estimates.line_profile_clusters(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(lines["line"], counts.sum(axis=1), counts.argmax(axis=1))
    )

    clusters = np.array([row[3] for row in actual])
    distances = np.array([row[4] for row in actual])
    assert set(clusters) == {0, 1, 2}
    centroid_distances = np.array(
        [
            np.linalg.norm(profiles - profiles[clusters == i].mean(axis=0), axis=1)
            for i in range(3)
        ]
    )
    assert distances == pytest.approx(np.choose(clusters, centroid_distances))
    assert np.mean(distances <= centroid_distances.min(axis=0) + 1e-12) >= 0.95
    if len(actual) >= 100:
        assert (distances**2).sum() <= 0.8 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("lines_by_hour", [{3: 1}, {3: 4, 9: 2}, {3: 400, 9: 1, 17: 1}])
def test_few_distinct_profiles_form_separate_clusters(spark, lines_by_hour):
    hours = [
        hour for hour, line_count in lines_by_hour.items() for _ in range(line_count)
    ]
    rows = [
        (f"line {n}", hour, [float(hour == other) for other in range(24)])
        for n, hour in enumerate(hours)
    ]
    clustered_df = line_profiles.cluster_lines(
        spark.createDataFrame(rows, "line string, hour int, profile array<double>")
    )
    assignments = values(clustered_df.select("hour", "cluster", "distance").distinct())
    assert sorted(row[1:] for row in assignments) == [
        (cluster, 0.0) for cluster in range(len(lines_by_hour))
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_volume_forecast_beats_mean_baseline(spark, request, tables):
    assert (
        error_ratio(
            collect_dicts(
                estimates.hourly_volume_forecast(spark, request.getfixturevalue(tables))
            ),
            "bytes",
        )
        < 1
    )


def test_volume_forecast_falls_back_to_mean_and_skips_unseen_sources(spark):
    training_rows = [("old", at(days=-1), 10), ("old", at(days=-1, hours=1), 30)]
    holdout_rows = [("old", at(), 11), ("old", at(hours=5), 99), ("new", at(), 7)]
    volume_df = spark.createDataFrame(
        training_rows + holdout_rows,
        "source string, hour_start timestamp, total_bytes long",
    )
    assert values(volume_forecast.backtest(volume_df, at())) == [
        ("old", at(), 11, 20.0, 10.0),
        ("old", at(hours=5), 99, 20.0, 20.0),
    ]


def test_detects_injected_anomalies_and_reports_cause(spark):
    def make_poll(poll_id, source="small", **overrides):
        defaults = {
            "payload_bytes": 1_000 + poll_id % 50,
            "fetch_ms": 100 + poll_id % 30,
            "hdfs_ms": 40 + poll_id % 9,
        }
        base_row = {
            "poll_id": poll_id,
            "source": source,
            "ingest_time": at(minutes=poll_id),
            "outcome": "ok",
        }
        return base_row | defaults | overrides

    normal = [make_poll(n) for n in range(100)] + [
        make_poll(n, "large", payload_bytes=90_000) for n in range(100, 200)
    ]
    anomalies = [
        make_poll(200, payload_bytes=90_000),
        make_poll(201, fetch_ms=9_000),
        make_poll(202, hdfs_ms=2_000, fetch_ms=None),
    ]
    ignored = [
        make_poll(203, outcome="error", fetch_ms=90_000),
        make_poll(204, payload_bytes=None, fetch_ms=None, hdfs_ms=None),
    ]
    scored_df = poll_anomalies.score_polls(
        table(spark, "poll_log", normal + anomalies * 2 + ignored)
    )
    assert scored_df.count() == 204
    causes = values(scored_df.filter("is_anomaly"), "poll_id", "cause")
    assert causes == [(200, "payload"), (201, "fetch"), (202, "landing")]


def test_anomaly_rate_is_low_for_typical_poll_log(spark, large_tables):
    assert (
        0
        < np.mean(
            values(estimates.ingest_anomaly_scores(spark, large_tables), "is_anomaly")
        )
        < 0.1
    )
