"""Tests for the point sinks and the Kafka topic. No test opens a connection, and the token is a dummy value."""

import gzip
import io
import json
import urllib.error
import urllib.request
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest

from tests.helpers import START_S, at, values
from transitpulse.functions.line_protocol import point_columns, identity_mapping
from transitpulse.jobs.stored_points import Publisher
from transitpulse.settings import MissingSetting
from transitpulse.sinks.points import FolderSink, PointsNotConfirmedError, StoreSink
from transitpulse.sinks.topic import (
    KafkaTopic,
    build_acknowledgements,
    extract_message_offsets,
)
from transitpulse.sources.topic import to_summary_messages
from transitpulse.tasks.store import (
    NO_RESPONSE,
    NOT_SENT,
    Store,
    post_deletion,
    post_request,
    send_points,
    spool_request,
)

STORE = Store(
    "https://store.example/", "my org", "metrics", token="made-up-token", backoff_s=0
)


@pytest.fixture
def points(spark):
    def make_points(*records):
        rows = [(line, n, at(days=day)) for line, n, day in records]
        df = spark.createDataFrame(rows, "line string, n int, t timestamp")
        return df.withColumns(
            point_columns("m", identity_mapping("line"), identity_mapping("n"), "t")
        )

    return make_points


def spooled_lines(folder: Path) -> list[str]:
    return sorted(
        line for file in folder.rglob("*.txt") for line in file.read_text().splitlines()
    )


def send_and_get_statuses(responses, lines=1, **overrides):
    """Send lines through a stub transport that returns `responses` in order, and return each line's status."""
    batch = pa.record_batch(
        {"precision": ["s"] * lines, "point": [f"m n={n}i" for n in range(lines)]}
    )
    results = send_points(
        iter([batch]), replace(STORE, **overrides), lambda *request: responses.pop(0)
    )
    return [status for result in results for status in result["status"].to_pylist()]


def test_folder_sink_upserts_points_by_series_and_timestamp(spark, root, points):
    sink = FolderSink(spark, root)
    sink.write(points(("a b", 1, 0), ("kept", 1, 0), ("a b", 1, 1)))
    sink.write(points(("a b", 2, 0), ("two\nlines", 2, 0)))
    assert values(sink.read(), "point") == [
        rf"m,line=a\ b n=1i {START_S + 86_400}",
        rf"m,line=a\ b n=2i {START_S}",
        f"m,line=kept n=1i {START_S}",
        rf"m,line=two\nlines n=2i {START_S}",
    ]


def test_write_request_includes_settings_and_lines(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        response = io.BytesIO()
        response.status = 204
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert post_request(STORE, "s", b"m n=1i 60") == 204
    assert (
        requests[0].full_url
        == "https://store.example/api/v2/write?org=my+org&bucket=metrics&precision=s"
    )
    assert (requests[0].get_method(), requests[0].get_header("Authorization")) == (
        "POST",
        "Token made-up-token",
    )
    assert gzip.decompress(requests[0].data) == b"m n=1i 60"
    assert "made-up-token" not in repr(STORE)


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (urllib.error.HTTPError("", 429, "", None, None), 429),
        (TimeoutError(), NO_RESPONSE),
    ],
)
def test_request_errors_map_to_status_codes(monkeypatch, error, status):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert post_request(STORE, "s", b"m n=1i") == status


def test_transient_failures_are_retried_and_bad_requests_are_not():
    assert send_and_get_statuses([503, NO_RESPONSE, 429, 204]) == [204]
    assert send_and_get_statuses([400, 204], lines=2, lines_per_request=1) == [400, 204]


def test_rejected_line_does_not_block_rest_of_batch():
    def fake_transport(store, precision, body):
        requests.append(body)
        return 400 if b"n=777i" in body else 204

    requests = []
    batch = pa.record_batch(
        {"precision": ["s"] * 5_000, "point": [f"m n={n}i" for n in range(5_000)]}
    )
    (result,) = send_points(iter([batch]), STORE, fake_transport)
    assert [row["point"] for row in result.to_pylist() if not row["confirmed"]] == [
        "m n=777i"
    ]
    assert len(requests) <= 27


def test_delete_request_targets_exactly_one_series_and_timestamp(monkeypatch):
    def fake_urlopen(request, timeout):
        requests.append(request)
        raise TimeoutError

    requests = []
    timestamp = "2026-03-30T08:00:00.000000000Z"
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    post_deletion(STORE, "s", rf'm,line=a\ b\,"c",source=x\=y n=1i {START_S}'.encode())
    predicate = r'_measurement="m" AND line="a b,\"c\"" AND source="x=y"'
    assert (
        requests[0].full_url
        == "https://store.example/api/v2/delete?org=my+org&bucket=metrics"
    )
    assert json.loads(requests[0].data) == {
        "start": timestamp,
        "stop": timestamp,
        "predicate": predicate,
    }


def test_store_sink_sends_one_delete_request_per_point(tmp_path, points):
    StoreSink(replace(STORE, url=tmp_path.as_uri())).write(
        points(("a", 1, 0)), points(("b", 1, 0), ("c", 1, 0))
    )
    assert spooled_lines(tmp_path) == [f"m,line=a n=1i {START_S}"]
    deleted = sorted(file.read_text() for file in tmp_path.rglob("*.deleted"))
    assert deleted == [f"m,line={line} n=1i {START_S}" for line in "bc"]


def test_task_stops_sending_after_retries_are_exhausted():
    assert send_and_get_statuses(
        [204, 503, 503], lines=3, lines_per_request=1, attempts=2
    ) == [204, 503, NOT_SENT]


def test_rejected_token_raises_permission_error():
    with pytest.raises(PermissionError):
        send_and_get_statuses([401])


@pytest.mark.parametrize("setting", ["url", "organisation", "bucket", "token"])
def test_live_store_requires_all_connection_settings(setting):
    with pytest.raises(MissingSetting):
        StoreSink(replace(STORE, **{setting: ""}))


def test_store_sink_fails_unless_every_point_is_confirmed(points):
    with pytest.raises(PointsNotConfirmedError, match="400: 1"):
        StoreSink(STORE, transport=lambda *request: 400).write(points(("a", 1, 0)))


def test_publisher_sends_only_unconfirmed_or_changed_points(
    spark, root, tmp_path, points
):
    def publish(run, records, refused=b"nothing"):
        store = replace(STORE, url=(tmp_path / run).as_uri(), lines_per_request=1)
        sink = StoreSink(
            store,
            transport=lambda *request: (
                400 if refused in request[-1] else spool_request(*request)
            ),
        )
        report = Publisher(spark, root, sink).publish(
            points(*records), days_per_delivery=1
        )
        return sum(values(report, "pending")), [
            line.rpartition(" ")[0] for line in spooled_lines(tmp_path / run)
        ]

    original = [("a", 1, 0), ("b", 1, 0), ("c", 1, 1)]
    changed = [("a", 2, 0), ("b", 1, 0), ("c", 1, 1)]
    assert publish("partly refused", original, refused=b"line=b") == (
        1,
        ["m,line=a n=1i", "m,line=c n=1i"],
    )
    assert publish("resumed", original) == (0, ["m,line=b n=1i"])
    assert publish("repeated", original) == (0, [])
    assert publish("changed", changed) == (0, ["m,line=a n=2i"])
    assert publish("changed back", original) == (0, ["m,line=a n=1i"])


def test_kafka_topic_requires_acks_from_all_replicas():
    options = KafkaTopic(None, "broker.example:9092", "summaries").options
    assert (options["topic"], options["kafka.acks"]) == ("summaries", "all")


def test_converts_kafka_records_to_summary_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = spark.createDataFrame(
        [(None, "é".encode(), "summaries", 2, 7, at())], schema
    )
    assert values(to_summary_messages(records_df)) == [(7, 2, "summaries", at(), "é")]


def test_kafka_offsets_are_matched_by_message_id_header(spark):
    schema = (
        "headers array<struct<key: string, value: binary>>, partition int, offset long"
    )
    records = [([("message_id", b"sent twice")], 2, offset) for offset in (7, 9)] + [
        (None, 0, 1)
    ]
    messages_df = spark.createDataFrame(
        [("sent twice",), ("lost",)], "message_id string"
    )
    acks_df = build_acknowledgements(
        messages_df,
        extract_message_offsets(spark.createDataFrame(records, schema)),
        "refused",
    )
    assert values(acks_df) == [
        ("lost", None, None, "refused"),
        ("sent twice", 2, 9, None),
    ]
