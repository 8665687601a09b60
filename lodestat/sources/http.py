"""HTTP transport with the retry policy of the ingest and the mirror.

A transport is any picklable callable ``fetch(row) -> Response`` taking the
plan row (a dict of its columns; ``url`` is the address).  ``UrlTransport``
performs real requests with urllib; tests and replays pass their own.
Requests run inside Spark tasks; ``spread`` deals them over a bounded number.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame

# Statuses worth retrying: rate limiting and transient server errors.
RETRY_STATUSES = (429, 500, 502, 503, 504)

CHUNK_BYTES = 1 << 20    # of a streamed body held at once


@dataclass
class Response:
    status: int | None
    body: bytes | None = None
    headers: dict = field(default_factory=dict)
    error: str | None = None
    requested_at: datetime | None = None
    chunks: Iterable[bytes] | None = None    # body of a streamed response

    def parts(self) -> Iterable[bytes]:
        """The body in chunks, streamed or not."""
        return [self.body or b""] if self.chunks is None else self.chunks


@dataclass(frozen=True)
class RetryPolicy:
    retries: int = 3
    backoff: float = 1.0
    statuses: tuple = RETRY_STATUSES
    max_requests: int = 32

    def wait(self, attempt: int) -> float:
        """Seconds to wait after failed attempt number ``attempt`` (1-based)."""
        return self.backoff * (2 ** (attempt - 1))


def spread(rows: DataFrame, policy: RetryPolicy) -> DataFrame:
    """``rows`` over as many tasks as requests may run at once.  Tables of
    URLs are small, so they would otherwise end in a single task."""
    return rows.repartition(policy.max_requests)


def body_chunks(resp: http.client.HTTPResponse) -> Iterator[bytes]:
    """The body of an open response, read as it is used.  Raises at the end
    when the connection was cut before all of it arrived."""
    with resp:
        while chunk := resp.read(CHUNK_BYTES):
            yield chunk
        if resp.length:
            raise http.client.IncompleteRead(b"", resp.length)


@dataclass(frozen=True)
class UrlTransport:
    """Real HTTP with urllib: GET (or HEAD) of ``row['url']``.  With ``stream``
    the body is not read before the caller takes its chunks."""
    method: str = "GET"
    headers: tuple = ()
    timeout: float = 15.0
    stream: bool = False

    def __call__(self, row: dict) -> Response:
        try:
            req = urllib.request.Request(row["url"], method=self.method, headers=dict(self.headers))
            resp = urllib.request.urlopen(req, timeout=self.timeout)
            headers = dict(resp.headers.items())
            if self.stream:
                return Response(resp.status, headers=headers, chunks=body_chunks(resp))
            with resp:
                return Response(resp.status, resp.read(), headers)
        except urllib.error.HTTPError as exc:
            return Response(exc.code, headers=dict(exc.headers.items()))
        # An address that cannot be sent, no connection, or one cut short.
        except (OSError, ValueError, http.client.HTTPException) as exc:
            return Response(None, error=f"{type(exc).__name__}: {exc}")


def request_with_retries(fetch, row: dict, policy: RetryPolicy = RetryPolicy(),
                         sleep=time.sleep) -> list[Response]:
    """Every attempt of one request: retried on a retryable status or a
    failed connection, at most ``policy.retries`` times; any other status
    ends the request at once."""
    attempts = []
    for attempt in range(1, policy.retries + 2):
        started = datetime.now(timezone.utc)
        resp = fetch(row)
        resp.requested_at = started
        attempts.append(resp)
        retryable = resp.status is None or resp.status in policy.statuses
        if not retryable or attempt > policy.retries:
            break
        sleep(policy.wait(attempt))
    return attempts
