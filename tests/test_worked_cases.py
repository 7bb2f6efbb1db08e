"""Boundary tests for each business rule, using small inputs and hand-computed results."""

import json
from datetime import date

import pytest

from tests.helpers import at, raw_path, record, report, table, values
from transitpulse.models import volume_forecast
from transitpulse.plans import (
    activity,
    delays,
    messages,
    polls,
    profiling,
    quality,
    service,
    stored_points,
    volume,
)
from transitpulse.sources.raw_zone import add_path_partitions

DAY, DT = date(2026, 3, 30), "2026-03-30"
CANCELLED = {"departure_status": "cancelled"}


@pytest.fixture
def calls(spark):
    """Return a `stop_calls` DataFrame factory. Each report gets a sequential ID and, by default, a unique journey."""

    def make_stop_calls(*rows: dict):
        return table(
            spark,
            "stop_calls",
            [report(n, **{"journey": f"j{n}", **row}) for n, row in enumerate(rows)],
        )

    return make_stop_calls


def poll(poll_id: int, seconds: float, outcome: str = "ok", **overrides) -> dict:
    return {
        "poll_id": poll_id,
        "source": "north",
        "ingest_time": at(seconds=seconds),
        "outcome": outcome,
        **overrides,
    }


def message(offset: int, path: str = "", size: object = 0, partition: int = 0) -> dict:
    summary = {
        "source": "north",
        "hdfs_path": path,
        "payload_bytes": size,
        "ingest_time_utc": at().isoformat(),
    }
    kafka_metadata = {
        "topic": "t",
        "kafka_partition": partition,
        "kafka_offset": offset,
    }
    return {
        **kafka_metadata,
        "sent_at": at(seconds=offset),
        "message": json.dumps(summary),
    }


def hourly_bytes(spark, *rows: tuple[str, int, int]):
    timestamped_rows = [(source, at(hours=hour), size) for source, hour, size in rows]
    return spark.createDataFrame(
        timestamped_rows, "source string, hour_start timestamp, total_bytes long"
    )


def test_on_time_thresholds_are_inclusive(calls):
    rows = [{"delay": delay} for delay in (-60.5, -60, 300, 300.5, 0)]
    reports_df = calls(*rows, {"delay": 900, **CANCELLED}, {"expected_departure": None})
    assert values(delays.compute_daily_punctuality(reports_df)) == [
        ("A", DAY, 7, 1, 1, 1, 1, 3, 0.6, 96, pytest.approx(300.4))
    ]


def test_hourly_delay_counts_all_reports_and_interpolates_percentile(calls):
    reports_df = calls(
        {"delay": 0},
        {"delay": 100, "seconds": 3_599.9},
        {"expected_departure": None},
        {"seconds": 3_600},
    )
    assert values(delays.compute_hourly_delays(reports_df)) == [
        (at(), 3, 2, 50, 95),
        (at(hours=1), 1, 1, 0, 0),
    ]


def test_delay_by_mode_uses_latest_non_empty_journey_mode(spark, calls):
    records = [
        record(n + 1, n, vehicle_mode=modes)
        for n, modes in enumerate([["bus"], ["", "tram"], []])
    ]
    reports_df = calls(
        {"journey": "j", "delay": 999},
        {"journey": "j", "delay": 20},
        {"journey": "j", "order": 2},
        {},
    )
    result_df = delays.compute_daily_delay_by_mode(
        reports_df, activity.from_records(table(spark, "journey_records", records))
    )
    assert values(result_df) == [
        (DAY, "UNKNOWN", 1, 1, 0, 0),
        (DAY, "tram", 2, 1, 10, 19),
    ]


def test_stop_ranking_requires_five_calls_and_breaks_ties_by_stop_ref(calls):
    delays_by_stop = {"b": [0, 0, 30, 40, 50], "a": [30] * 5, "too few": [900] * 4}
    reports_df = calls(
        *(
            {"stop_ref": stop, "delay": delay}
            for stop, stop_delays in delays_by_stop.items()
            for delay in stop_delays
        )
    )
    assert values(delays.rank_stops_by_delay(reports_df)) == [
        (DAY, 1, "a", 5, 30),
        (DAY, 2, "b", 5, 30),
    ]


def test_segment_delay_gain_uses_only_consecutive_stops(calls):
    stops = [(1, 0, 10), (2, 2, 40), (4, 9, 500)]
    reports_df = calls(
        *(
            {"journey": "j", "order": n, "aimed": at(minutes=m), "delay": delay}
            for n, m, delay in stops
        )
    )
    assert values(delays.compute_segment_delay_gains(reports_df)) == [
        ("A", "stop 1", "stop 2", 1, 120, 30, 30)
    ]


def test_segment_requires_two_valid_final_reports_on_same_line_and_ignores_duplicates(
    calls,
):
    null_overrides = [
        {name: None}
        for name in ("line_ref", "stop_ref", "aimed_departure", "expected_departure")
    ]
    final_reports = [
        *null_overrides,
        CANCELLED,
        {"line_ref": ""},
        {"line_ref": "B"},
        {"stop_ref": ""},
        {"delay": 7.5},
    ]
    rows = [
        {"journey": journey, "order": order}
        for journey in (None, "")
        for order in (1, 2)
    ]
    for n, final_report in enumerate(final_reports):
        rows += [
            {"journey": f"j{n}", **row}
            for row in ({"order": 2, "seconds": 60, **final_report}, {"order": 2}, {})
        ]
    reports_df = calls(*rows)
    assert values(delays.compute_segment_delay_gains(reports_df.union(reports_df))) == [
        ("A", "stop 1", "stop 2", 1, 0, 7.5, 7.5)
    ]


def test_long_journey_on_sharded_line_counts_each_segment_traversal_once(calls):
    long_journey = [
        {"journey": "long", "order": n, "stop_ref": "ring", "delay": 2 * n}
        for n in range(-5, 3_006)
    ]
    short_journey = [
        {
            "journey": "short",
            "line_ref": "B",
            "order": n,
            "stop_ref": "ring",
            "delay": n * n,
        }
        for n in range(22)
    ]
    assert values(
        delays.compute_segment_delay_gains(calls(*long_journey, *short_journey))
    ) == [
        ("A", "ring", "ring", 3_010, 0, 2, 2),
        ("B", "ring", "ring", 21, 0, 21, 39),
    ]


def test_alert_episode_ends_at_delay_threshold_or_below_min_reports(calls):
    hourly_stats = [(301, 5), (400, 5), (300, 5), (301, 5), (900, 4), (301, 5)]
    rows = [
        {"seconds": 3_600 * hour, "delay": delay}
        for hour, (delay, n) in enumerate(hourly_stats)
        for _ in range(n)
    ]
    assert values(delays.find_alert_episodes(calls(*rows))) == [
        ("A", at(), at(hours=1), 2, 10, 400)
    ]


def test_headway_of_exactly_one_minute_is_not_bunched(calls):
    departures = [
        {"aimed": at(seconds=second), "direction_ref": "out"}
        for second in (840, 900, 940, 1_040)
    ]
    reports_df = calls(*departures, {**departures[0], **CANCELLED})
    assert values(service.compute_headways(reports_df)) == [
        ("A", "out", "stop 1", DAY, 4, pytest.approx(200 / 3), 100, 1, 38)
    ]


def test_back_to_back_journeys_are_not_concurrent(calls):
    spans = {"a": (0, 70), "b": (70, 90), "c": (65, 80), "point": (66, 66)}
    rows = [
        {"journey": name, "order": n, "aimed": at(minutes=m)}
        for name in spans
        for n, m in enumerate(spans[name])
    ]
    assert values(service.compute_peak_concurrency(calls(*rows))) == [
        ("A", 3, 2, at(minutes=65))
    ]


def test_poll_on_window_boundary_is_assigned_to_next_departure_board(calls):
    reports_df = calls(
        {"seconds": 899.9}, {"seconds": 900}, {"seconds": 900, "delay": -1}
    )
    assert values(
        service.build_departure_boards(reports_df), "board_time", "slot", "journey_ref"
    ) == [
        (at(minutes=15), 1, "j0"),
        (at(minutes=30), 1, "j1"),
    ]


def test_departure_board_never_falls_back_to_superseded_report(calls):
    disqualifying_updates = [
        CANCELLED,
        {"stop_ref": None},
        {"stop_ref": ""},
        {"expected_departure": None},
        {"delay": -900.5},
    ]
    updates = [*disqualifying_updates, {"stop_ref": "moved", "line_ref": None}]
    rows = [
        {"journey": f"j{n}", **row}
        for n, update in enumerate(updates)
        for row in ({"seconds": 60, **update}, {})
    ]
    same_poll_rows = [{"journey": "twice"}, {"journey": "twice", **CANCELLED}]
    assert values(
        service.build_departure_boards(calls(*rows, *same_poll_rows).repartition(4))
    ) == [("moved", at(minutes=15), 1, None, "j5", at(minutes=30))]


def test_departure_board_deduplicates_and_preserves_microsecond_precision(calls):
    invalid_key_rows = [
        {"journey": None, "delay": -60},
        {"journey": "", "delay": -60},
        {"stop_order": None, "delay": -60},
    ]
    loop_journey = [
        {"journey": "loop", "order": n, "stop_ref": "stop 1", "line_ref": line}
        for n, line in ((7, "A"), (2, "B"))
    ]
    reports_df = calls(
        *invalid_key_rows,
        *loop_journey,
        {"journey": "z", "delay": -0.000001},
        {"journey": "now", "delay": -900},
    )
    assert values(
        service.build_departure_boards(reports_df.union(reports_df)).drop(
            "stop_ref", "board_time"
        )
    ) == [
        (1, "A", "now", at(minutes=15)),
        (2, "A", "z", at(minutes=30, microseconds=-1)),
        (3, "B", "loop", at(minutes=30)),
    ]


def test_gap_of_exactly_six_minutes_is_not_an_outage(spark):
    poll_log = [poll(1, 0), poll(2, 360), poll(3, 720.5), *[poll(4, 800, "error")] * 2]
    poll_log += [poll(5, 1_200), poll(6, 9_000, "error")]
    assert values(polls.find_outages(table(spark, "poll_log", poll_log))) == [
        ("north", at(seconds=360), at(seconds=720.5), 360.5, 0, "stopped"),
        ("north", at(seconds=720.5), at(seconds=1_200), 479.5, 1, "failing"),
    ]


def test_hourly_health_latency_excludes_failed_polls(spark):
    ok_polls = [
        *[poll(1, 0, fetch_ms=100, payload_bytes=7, hdfs_ms=5)] * 2,
        poll(2, 1, fetch_ms=200),
    ]
    failed_polls = [
        poll(n, n, outcome, fetch_ms=9_000)
        for n, outcome in enumerate(["http_error", "hdfs_error", "OK"], 3)
    ]
    assert values(
        polls.compute_hourly_health(
            table(
                spark, "poll_log", [*ok_polls, *failed_polls, poll(9, 3_600, "error")]
            )
        )
    ) == [
        ("north", at(), 5, 2, 1, 1, 1, 0.4, 7, 150, pytest.approx(195), 5),
        ("north", at(hours=1), 1, 0, 0, 0, 1, 0, 0, None, None, None),
    ]


def test_offset_gaps_are_detected_per_partition(spark):
    topic_messages = [
        message(9_998),
        message(9_998),
        message(10_001),
        message(10_002),
        message(10_000, partition=1),
    ]
    assert values(
        messages.find_offset_gaps(table(spark, "summary_messages", topic_messages))
    ) == [("t", 0, 9_999, 10_000, 2, at(seconds=9_998), at(seconds=10_001))]


def test_reconciliation_uses_latest_valid_message(spark):
    a, b, c, d = (raw_path(name=f"feed_{name}.json") for name in "abcd")
    files_df = add_path_partitions(
        table(
            spark,
            "raw_files",
            [{"path": path, "length": 5} for path in (a, b, c, "stray")],
        )
    )
    topic_messages = [message(1, a, 4), message(2, a, 5), message(2, a, 5)]
    topic_messages += [message(3, b, 6), message(4, c, "5"), message(5, d, 1)]
    assert values(
        messages.reconcile(files_df, table(spark, "summary_messages", topic_messages))
    ) == [
        (a, 5, 2, 5, "matched"),
        (b, 5, 1, 6, "size_differs"),
        (c, 5, 0, None, "no_summary"),
        (d, None, 1, 1, "no_file"),
    ]


@pytest.mark.parametrize(
    ("size", "state"), [(49, "low"), (50, "normal"), (200, "normal"), (201, "high")]
)
def test_normal_volume_thresholds_are_inclusive(spark, size, state):
    hourly_df = hourly_bytes(
        spark,
        ("s", -1, 9_999),
        ("s", 0, 90),
        ("s", 1, 100),
        ("s", 2, 500),
        ("s", 24, size),
    )
    classified_rows = values(
        volume.detect_volume_anomalies(hourly_df),
        "hour_start",
        "baseline_bytes",
        "state",
    )
    assert [row[1:] for row in classified_rows] == [
        *[(None, "unknown")] * 3,
        (100, "high"),
        (100, state),
    ]


def test_hours_without_files_and_empty_files_count_as_missing(spark):
    sizes = {raw_path(): 1, raw_path(name="feed_2.json"): 0}
    sizes |= {raw_path(hr="10", name=f"feed_{n}.json"): 1 for n in range(31)}
    files_df = add_path_partitions(
        table(
            spark,
            "raw_files",
            [{"path": path, "length": size} for path, size in sizes.items()],
        )
    )
    assert values(volume.completeness(volume.compute_hourly_volume(files_df))) == [
        ("north", at(), 2, 1, 29, at()),
        ("north", at(hours=1), 0, 0, 30, at()),
        ("north", at(hours=2), 31, 0, 0, at(hours=2)),
    ]


def test_storage_forecast_covers_same_hours_for_all_active_sources(spark):
    hourly_df = hourly_bytes(
        spark, ("live", 0, 10), ("paused", -168, 7), ("stopped", -169, 5)
    )
    assert values(
        volume_forecast.forecast_storage(hourly_df, 2),
        "source",
        "hour_start",
        "added_bytes",
    ) == [
        ("live", at(hours=1), 10),
        ("live", at(hours=2), 20),
        ("paused", at(hours=1), 7),
        ("paused", at(hours=2), 14),
    ]


def test_journey_spanning_two_hours_counts_once_in_daily_rollup(spark):
    rows = [
        record(1),
        record(2, 3_600),
        record(3, line="B", journey=""),
        record(4, line=""),
    ]
    assert values(
        activity.rollup(activity.from_records(table(spark, "journey_records", rows)))
    ) == [
        ("day", DT, "", "", 3, 2, 1),
        ("hour", DT, "08", "", 2, 2, 1),
        ("hour", DT, "09", "", 1, 1, 1),
        ("line", "", "", "A", 2, 1, 1),
        ("line", "", "", "B", 1, 1, 0),
        ("line_day", DT, "", "A", 2, 1, 1),
        ("line_day", DT, "", "B", 1, 1, 0),
        ("total", "", "", "", 3, 2, 1),
    ]


def test_completeness_distinguishes_null_from_empty(spark):
    duplicates = [record(1, vehicle_mode=["bus", None])] * 2
    rows = [
        *duplicates,
        record(2, line="", journey="", vehicle_mode=[]),
        record(3, line=None),
    ]
    profile_df = quality.compute_completeness(
        activity.from_records(table(spark, "journey_records", rows))
    )
    assert values(profile_df) == [(4, 1, 3, 1, 1, 1, 4, 2, 1)]


def test_stale_and_late_thresholds_are_exclusive(spark):
    timings = [(600, 3_600), (601, 3_700), (0, 0), (-1, 0)]
    rows = [
        record(n, recorded_at=at(seconds=-age), arrived_at=at(seconds=lag))
        for n, (age, lag) in enumerate(timings)
    ]
    result_df = quality.compute_freshness(table(spark, "journey_records", rows * 2))
    assert values(result_df) == [("north", DT, 4, 1, 1, 1, 300, pytest.approx(3_697))]


def test_stale_run_spans_hours_and_ends_on_content_change(spark):
    content_by_time = {"0856": "é", "0858": "é", "0900": "é", "0902": "é ", "0904": "é"}
    files = [
        {"path": raw_path(name=f"feed_20260330T{hhmm}.json"), "content": text}
        for hhmm, text in content_by_time.items()
    ]
    stale_runs_df = quality.find_stale_runs(
        add_path_partitions(table(spark, "raw_documents", files))
    )
    assert values(stale_runs_df) == [
        ("north", files[0]["path"], files[2]["path"], 3, 4)
    ]


def test_schema_drift_compares_successive_days_with_records(spark):
    content_by_date = {
        "2026-03-28": '{"a": 1, "same": []}',
        "2026-03-29": "{",
        DT: '{"a": "1", "same": [], "unset": null}',
    }
    lines = [
        {"path": raw_path(dt=dt), "content": text}
        for dt, text in content_by_date.items()
    ]
    assert values(
        profiling.detect_schema_drift(
            add_path_partitions(table(spark, "raw_journeys", lines))
        )
    ) == [
        ("north", DT, "a", "number", "2026-03-28", "removed", 1),
        ("north", DT, "a", "string", "2026-03-28", "added", 1),
    ]


def test_series_growth_counts_new_series_once_and_treats_null_tags_as_empty(spark):
    tags = [
        (0, "8", None),
        (0, "8", ""),
        (0, "08", None),
        (1, "8", None),
        (1, "8", "A"),
    ]
    writes = [
        {"measurement": "m", "received_at": at(days=day), "hr": hr, "line": line}
        for day, hr, line in tags
    ]
    assert values(
        stored_points.compute_series_growth(table(spark, "point_writes", writes))
    ) == [
        ("m", DAY, 3, 2, 2, 2, 1),
        ("m", date(2026, 3, 31), 2, 2, 1, 3, 2),
    ]
