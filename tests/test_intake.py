"""Tests for ingesting a feed into the flat tables. No test uses the network, and the API key is a dummy."""

import io
import json
import urllib.error
import urllib.request
import urllib.response

import pytest

from tests.helpers import at, journey_json, response, table, values
from transitpulse.cli import main
from transitpulse.plans.flat_tables import FLAT_TABLES
from transitpulse.queries.activity import mode_activity
from transitpulse.queries.delays import line_punctuality_daily
from transitpulse.queries.ingestion import ingest_health_hourly
from transitpulse.sources.tables import read_table
from transitpulse.tasks.feed import Feed, poll

FEED = Feed("north", "https://feed.example/timetable", api_key="made-up-key")


def timetable_text(delay_s: int) -> str:
    """Build timetable JSON for one tram departing one stop `delay_s` seconds late."""
    times = {
        "AimedDepartureTime": at().isoformat(),
        "ExpectedDepartureTime": at(seconds=delay_s).isoformat(),
    }
    calls = {
        "EstimatedCall": [{"StopPointRef": {"value": "Harbour"}, "Order": 1, **times}]
    }
    journey = {
        **journey_json("T1", "tram"),
        "DatedVehicleJourneyRef": "run 1",
        "EstimatedCalls": calls,
    }
    delivery = {
        "EstimatedJourneyVersionFrame": [{"EstimatedVehicleJourney": [journey]}]
    }
    return json.dumps(
        {"Siri": {"ServiceDelivery": {"EstimatedTimetableDelivery": [delivery]}}}
    )


def test_poll_sends_api_key_and_returns_response(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return urllib.response.addinfourl(
            io.BytesIO('"é"'.encode("utf-8-sig")), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    result = poll(FEED)
    assert (result["source"], result["http_status"], result["body"]) == (
        "north",
        200,
        '"é"',
    )
    assert requests[0].unredirected_hdrs == {"Apikey": "made-up-key"}
    assert "made-up-key" not in repr(FEED)


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            urllib.error.HTTPError(FEED.url, 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_failed_poll_returns_response_without_raising(monkeypatch, error, expected):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    result = poll(FEED)
    assert (result.get("http_status"), result.get("body")) == expected


@pytest.mark.parametrize("name", FLAT_TABLES)
def test_flattening_matches_table_schema_and_preserves_exact_duplicates(spark, name):
    successful = response(1, 0, timetable_text(60))
    failed = response(2, 120, timetable_text(60), status=503)
    flat_df = FLAT_TABLES[name](
        table(spark, "feed_responses", [successful, failed, successful])
    )
    assert flat_df.dtypes == table(spark, name, []).dtypes
    first, second, *failed_rows = values(flat_df)
    assert first == second and len(failed_rows) == (name == "poll_log")


def test_polled_feeds_are_queryable_after_streams_resume(spark, root, tmp_path):
    feed_file = tmp_path / "served.json"
    data_dir = str(tmp_path / "tables")
    feed_args = [
        "--poll",
        f"north={feed_file.as_uri()}",
        "--poll",
        f"silent={(tmp_path / 'absent').as_uri()}",
    ]
    common_args = ["--tables", data_dir, "--output", root, "--once"]
    for delay_s in (60, 420):
        feed_file.write_text(timetable_text(delay_s))
        main(["stream-fetch", *feed_args, *common_args])
        for name in FLAT_TABLES:
            main(["stream-table", "--table", name, *common_args])

    responses = values(
        read_table(spark, data_dir, "feed_responses"),
        "response_id",
        "source",
        "http_status",
    )
    assert responses == [
        (0, "north", 200),
        (1, "silent", None),
        (2, "north", 200),
        (3, "silent", None),
    ]
    assert (
        sum(
            values(
                mode_activity(spark, data_dir).filter("mode = 'tram'"), "events_count"
            )
        )
        == 2
    )
    assert values(
        line_punctuality_daily(spark, data_dir), "line_ref", "calls", "avg_delay_s"
    ) == [("T1", 1, 420)]
    assert set(
        values(ingest_health_hourly(spark, data_dir), "source", "success_rate")
    ) == {("north", 1), ("silent", 0)}
