"""Poll a transit network's feed over HTTP."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa


@dataclass(frozen=True)
class Feed:
    """Endpoint configuration for a source's feed. A `file:` URL can be used in place of a live feed."""

    source: str
    url: str
    api_key: str = field(default="", repr=False)
    key_header: str = "apiKey"
    timeout_s: float = 90.0


def poll_feeds(
    batches: Iterator[pa.RecordBatch], feeds: Sequence[Feed], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Make one request per `response_id`, assigning IDs to feeds round-robin."""
    for batch in batches:
        for response_id in batch["response_id"].to_pylist():
            response = poll(feeds[response_id % len(feeds)])
            yield pa.RecordBatch.from_pylist(
                [{"response_id": response_id, **response}], schema
            )


def poll(feed: Feed) -> dict:
    """Poll a feed and return one row. HTTP errors count as responses; network errors omit the response fields."""
    request_metadata = {
        "source": feed.source,
        "ingest_time": datetime.now(timezone.utc),
    }
    start_time = time.monotonic()
    try:
        status, body = _fetch_feed(feed)
    except (OSError, http.client.HTTPException):
        return request_metadata
    fetch_ms = int((time.monotonic() - start_time) * 1_000)
    return {
        **request_metadata,
        "http_status": status,
        "fetch_ms": fetch_ms,
        "body": body.decode("utf-8-sig", errors="replace"),
    }


def _fetch_feed(feed: Feed) -> tuple[int, bytes]:
    request = urllib.request.Request(feed.url, headers={"Accept": "application/json"})
    if feed.api_key:
        request.add_unredirected_header(feed.key_header, feed.api_key)
    try:
        response = urllib.request.urlopen(request, timeout=feed.timeout_s)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status or http.HTTPStatus.OK.value, response.read()
