"""Send line protocol to a time-series store over its `/api/v2/write` and `/api/v2/delete` endpoints."""

import gzip
import hashlib
import http.client
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc

from transitpulse.tasks.files import resolve_file_system, put_file

NO_RESPONSE = 0
NOT_SENT = -1
_SUCCESS_STATUS = 204
_ACCESS_ERROR_STATUSES = (401, 403, 404)
_PAYLOAD_ERROR_STATUSES = (400, 413, 422)


@dataclass(frozen=True)
class Store:
    """Connection, batching and retry settings for the store. A non-HTTP `url` is treated as a spool directory."""

    url: str
    organisation: str
    bucket: str
    token: str = field(default="", repr=False)
    lines_per_request: int = 5_000
    attempts: int = 4
    backoff_s: float = 1.0
    timeout_s: float = 30.0

    @property
    def is_live(self) -> bool:
        return self.url.startswith(("http://", "https://"))


Transport = Callable[[Store, str, bytes], int]


def get_transports(store: Store) -> tuple[Transport, Transport]:
    """Return the write and delete transports for the store."""
    return (
        (post_request, post_deletion)
        if store.is_live
        else (spool_request, partial(spool_request, kind="deleted"))
    )


def post_request(store: Store, precision: str, body: bytes) -> int:
    """Send one write request and return its HTTP status, or NO_RESPONSE."""
    headers = {"Content-Type": "text/plain; charset=utf-8", "Content-Encoding": "gzip"}
    return _post(store, "write", {"precision": precision}, gzip.compress(body), headers)


def post_deletion(store: Store, precision: str, line: bytes) -> int:
    """Delete the point written by `line`, which must include a timestamp."""
    series, *_, epoch = re.split(r"(?<!\\) ", line.decode())
    measurement, *tags = re.split(r"(?<!\\),", series)
    pairs = [("_measurement", measurement), *(tag.split("=", 1) for tag in tags)]
    values = [
        json.dumps(re.sub(r"\\([, =])", r"\1", value), ensure_ascii=False)
        for _, value in pairs
    ]
    predicate = " AND ".join(
        f"{name}={value}" for (name, _), value in zip(pairs, values)
    )
    seconds, nanoseconds = divmod(int(epoch), 10**9 if precision == "ns" else 1)
    timestamp = f"{datetime.fromtimestamp(seconds, timezone.utc):%Y-%m-%dT%H:%M:%S}.{nanoseconds:09d}Z"
    body = json.dumps(
        {"start": timestamp, "stop": timestamp, "predicate": predicate}
    ).encode()
    return _post(store, "delete", {}, body, {"Content-Type": "application/json"})


def spool_request(store: Store, precision: str, body: bytes, kind: str = "txt") -> int:
    """Write the request body to the spool directory, named by its content hash so that retries are idempotent."""
    file_system, root = resolve_file_system(store.url)
    file_name = f"{hashlib.sha256(body).hexdigest()}.{kind}"
    put_file(
        file_system,
        f"{root}/{store.organisation}/{store.bucket}/precision={precision}/{file_name}",
        body,
    )
    return _SUCCESS_STATUS


def send_points(
    batches: Iterator[pa.RecordBatch], store: Store, transport: Transport
) -> Iterator[pa.RecordBatch]:
    """Send each row's `point` and yield the rows with the response `status` and a `confirmed` flag.

    A request rejected with a payload error is bisected recursively to isolate the bad lines. If the store is still
    unavailable after all retries, the task's remaining points are marked NOT_SENT.
    """
    is_available = True

    def send_lines(precision: str, lines: list[str]) -> list[int]:
        nonlocal is_available
        if not is_available:
            return [NOT_SENT] * len(lines)
        status = _send_with_retries(
            store, transport, precision, "\n".join(lines).encode()
        )
        is_available = not _is_transient(status)
        if status in _PAYLOAD_ERROR_STATUSES and (midpoint := len(lines) // 2):
            return send_lines(precision, lines[:midpoint]) + send_lines(
                precision, lines[midpoint:]
            )
        return [status] * len(lines)

    for batch in batches:
        for precision in batch["precision"].unique():
            precision_batch = batch.filter(pc.equal(batch["precision"], precision))
            for start in range(0, precision_batch.num_rows, store.lines_per_request):
                chunk = precision_batch.slice(start, store.lines_per_request)
                status = pa.array(
                    send_lines(precision.as_py(), chunk["point"].to_pylist()),
                    pa.int32(),
                )
                yield chunk.append_column("status", status).append_column(
                    "confirmed", pc.equal(status, _SUCCESS_STATUS)
                )


def _post(
    store: Store,
    endpoint: str,
    query_params: dict[str, str],
    body: bytes,
    headers: dict[str, str],
) -> int:
    query = urllib.parse.urlencode(
        {"org": store.organisation, "bucket": store.bucket, **query_params}
    )
    request = urllib.request.Request(
        f"{store.url.rstrip('/')}/api/v2/{endpoint}?{query}", body, headers
    )
    request.add_unredirected_header("Authorization", f"Token {store.token}")
    try:
        with urllib.request.urlopen(request, timeout=store.timeout_s) as response:
            return response.status
    except urllib.error.HTTPError as error:
        return error.code
    except (OSError, http.client.HTTPException):
        return NO_RESPONSE


def _send_with_retries(
    store: Store, transport: Transport, precision: str, body: bytes
) -> int:
    status = transport(store, precision, body)
    for retry in range(store.attempts - 1):
        if not _is_transient(status):
            break
        time.sleep(store.backoff_s * 2**retry)
        status = transport(store, precision, body)
    if status in _ACCESS_ERROR_STATUSES:
        raise PermissionError(
            f"the store answered {status}: check its url, organisation, bucket and token"
        )
    return status


def _is_transient(status: int) -> bool:
    return status in (NO_RESPONSE, 408, 429) or status >= 500
