"""API ingest: request the population endpoints and land the accepted
responses in the object store.

``ingest_endpoints`` performs the requests (with retries) inside Spark tasks,
which stream the accepted bodies straight to the store.  ``fetch_endpoints``
returns them instead, one row per attempt, in the shape of the ``api_responses``
log, and ``land_responses`` turns such a log into stored objects: per object
key the latest status-200 response wins, its (decoded) content overwrites
the key and one arrival record per landed key is appended to the arrival
log that the report stream watches.
"""

from __future__ import annotations

import http.client
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestat.functions.payloads import gunzip, is_accepted
from lodestat.operators.groups import max_struct, min_struct
from lodestat.plans.population import landed_contents
from lodestat.session import work_dir
from lodestat.sources.http import Response, RetryPolicy, request_with_retries, spread
from lodestat.sources.store import ObjectStore, now_utc
from lodestat.sources.tables import read_table, write_and_reload

RESPONSES_SCHEMA = ("response_id long, endpoint string, object_key string, requested_at timestamp, "
                    "attempt int, status int, content_encoding string, body binary")
WRITE_SCHEMA = "object_key string, response_id long, size long, arrived_at timestamp, error string"


def fetch_endpoints(endpoints: DataFrame, fetch, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Request every (endpoint, object_key) row; one output row per attempt.
    Statuses in the policy's list are retried up to ``policy.retries``
    times with exponential waits, any other status is final."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for endpoint, key in zip(pdf["endpoint"], pdf["object_key"]):
                for n, resp in enumerate(request_with_retries(fetch, {"url": endpoint}, policy), start=1):
                    out.append((uuid.uuid4().int >> 65, endpoint, key, resp.requested_at, n, resp.status,
                                header(resp, "content-encoding"), resp.body))
            yield pd.DataFrame(out, columns=["response_id", "endpoint", "object_key", "requested_at",
                                             "attempt", "status", "content_encoding", "body"])

    return spread(endpoints.select("endpoint", "object_key"), policy).mapInPandas(run, RESPONSES_SCHEMA)


class IngestError(RuntimeError):
    """Some endpoints ended without a 200; the other responses have landed."""


STORED_SCHEMA = ("response_id long, endpoint string, object_key string, requested_at timestamp, attempt int, "
                 "status int, content_encoding string, size long, error string")


def store_endpoints(endpoints: DataFrame, fetch, store: ObjectStore, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Request every (endpoint, object_key) row and stream an accepted body to
    its key, unpacked when it is gzip-encoded.  One row per attempt, without the
    body: how it ended, and the stored size.

    A body is never held whole (given a streaming transport).  One that breaks
    off or does not unpack counts as a failed attempt, which is repeated, and
    leaves the old object.
    """

    def attempts(endpoint: str, key: str) -> Iterator[tuple]:
        sizes: list[int | None] = []

        def transfer(row: dict) -> Response:
            resp = fetch(row)
            sizes.append(None)
            if resp.status == 200:
                packed = header(resp, "content-encoding") == "gzip"
                try:
                    sizes[-1] = store.put(key, gunzip(resp.parts()) if packed else resp.parts())
                except (OSError, EOFError, zlib.error, http.client.HTTPException) as exc:
                    return Response(None, headers=resp.headers, error=f"{type(exc).__name__}: {exc}")
            return resp

        for n, resp in enumerate(request_with_retries(transfer, {"url": endpoint}, policy), start=1):
            yield (uuid.uuid4().int >> 65, endpoint, key, resp.requested_at, n, resp.status, header(resp, "content-encoding"),
                   sizes[n - 1], resp.error)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [row for endpoint, key in zip(pdf["endpoint"], pdf["object_key"]) for row in attempts(endpoint, key)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in STORED_SCHEMA.split(", ")]).astype({"status": "Int32", "size": "Int64"})

    return spread(endpoints.select("endpoint", "object_key"), policy).mapInPandas(run, STORED_SCHEMA)


def header(resp: Response, name: str) -> str | None:
    return {k.lower(): v for k, v in resp.headers.items()}.get(name)


def ingest_endpoints(endpoints: DataFrame, fetch, store: ObjectStore, out_dir: str, arrival_log: str,
                     policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Request every endpoint, store the accepted responses, append an arrival
    for each, and then raise IngestError, naming how many endpoints failed, if any
    did.  Returns the attempts (see store_endpoints)."""
    log = write_and_reload(store_endpoints(endpoints, fetch, store, policy), f"{out_dir}/responses")
    append_arrivals(log.where("size is not null").withColumn("arrived_at", F.current_timestamp()), arrival_log)
    require_usable(ingest_status(log))
    return log


def append_arrivals(written: DataFrame, arrival_log: str) -> None:
    """Append one arrival for each stored object.  The message id is derived from
    the key and the response, so a repeated landing repeats the id and readers drop
    the copy."""
    written.select(
        F.sha2(F.concat_ws("#", "object_key", F.col("response_id").cast("string")), 256).alias("message_id"),
        "object_key", F.lit("ObjectCreated:Put").alias("event_name"), "size", "arrived_at").write.mode("append").parquet(arrival_log)


def write_contents(contents: DataFrame, store: ObjectStore) -> DataFrame:
    """Overwrite each ``object_key`` with its ``content``; one row per key
    with its response id, the stored size, the write time and any error."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for key, rid, content in zip(pdf["object_key"], pdf["response_id"], pdf["content"]):
                if content is None:
                    out.append((key, rid, None, None, "content not decodable"))
                    continue
                try:
                    size = store.put(key, [bytes(content)])
                    out.append((key, rid, size, now_utc(), None))
                except OSError as exc:
                    out.append((key, rid, None, None, f"write failed: {exc}"))
            yield pd.DataFrame(out, columns=["object_key", "response_id", "size", "arrived_at", "error"])

    return contents.select("object_key", "response_id", "content").mapInPandas(run, WRITE_SCHEMA)


def land_responses(responses: DataFrame, store: ObjectStore, out_dir: str, arrival_log: str) -> DataFrame:
    """Land the accepted responses of a response log.  The write outcomes
    are saved once (so a recomputation never writes objects twice), then
    one arrival per landed key is appended to ``arrival_log``.  Returns the
    landing table: per key the winning response, its content and the
    accepted and rejected counts."""
    landed = write_and_reload(landed_contents(responses), f"{out_dir}/landed")
    written = write_and_reload(write_contents(landed, store), f"{out_dir}/writes")
    append_arrivals(written.where(F.col("error").isNull()), arrival_log)
    return landed


def run_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded API responses into a fresh store."""
    base = work_dir(spark, "api_ingest")
    return land_responses(read_table(spark, data_dir, "api_responses"), ObjectStore(f"{base}/store"),
                          f"{base}/run", f"{base}/arrivals")


def request_starts(responses: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Tag every attempt with the (requested_at, response_id) of the attempt
    numbered 1 that started its request: the latest such attempt of the
    same (endpoint, object_key) at or before it.

    A key's timeline is cut into buckets of ``bucket_seconds`` so a key
    with a large share of the attempts is spread over many tasks: starts
    are filled within each (key, bucket), and attempts that precede the
    first start of their bucket take the last start of the latest earlier
    bucket, looked up in a small per-(key, bucket) table.  The result does
    not depend on the bucket size."""
    key = ["endpoint", "object_key"]
    start = F.when(F.col("attempt") == 1, F.struct("requested_at", "response_id"))
    tagged = responses.withColumn("_bucket", F.floor(F.unix_micros("requested_at") / (bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy(*key, "_bucket").orderBy("requested_at", "attempt", "response_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = tagged.withColumn("_start", F.max(start).over(in_bucket))
    last_per_bucket = tagged.groupBy(*key, "_bucket").agg(F.max("_start").alias("_last"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_bucket.select(*key, "_bucket", F.max("_last").over(earlier).alias("_carry"))
    return (tagged.join(carry, [*key, "_bucket"], "left")
            .withColumn("_start", F.coalesce("_start", "_carry")).drop("_bucket", "_carry"))


def api_call_outcomes(responses: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Group logged attempts into requests and say how each request ended.

    Per (endpoint, object_key), in request-time order, an attempt numbered 1
    starts a request and later attempts belong to the latest start before
    them (request_starts).  One row per request: first and last attempt
    time, attempts, the first and the final status and the outcome:
    'succeeded' (first try), 'succeeded after retries', 'rejected' (a final
    non-200 status that is not retried: the key stays unchanged) or 'gave
    up' (still a retryable status or no response after the allowed
    retries).  Attempts logged before any start form one request per key.
    """
    tagged = request_starts(responses.select("endpoint", "object_key", "requested_at", "response_id",
                                             "attempt", "status"))
    order = [F.col("requested_at"), F.col("attempt"), F.col("response_id")]
    payload = [F.col("status"), F.col("response_id")]
    per_request = tagged.groupBy("endpoint", "object_key", "_start").agg(
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.count(F.lit(1)).alias("n_attempts"),
        min_struct(order, payload, name="_first"),
        max_struct(order, payload, name="_last"))
    final = F.col("_last.status")
    retryable = final.isNull() | final.isin(*policy.statuses)
    outcome = (F.when((final == 200) & (F.col("n_attempts") == 1), F.lit("succeeded"))
                .when(final == 200, F.lit("succeeded after retries"))
                .when(retryable, F.lit("gave up"))
                .otherwise(F.lit("rejected")))
    return per_request.select(
        "endpoint", "object_key", "first_requested_at", "last_requested_at", "n_attempts",
        F.col("_first.status").alias("first_status"), final.alias("final_status"), outcome.alias("outcome"),
        F.col("_last.response_id").alias("final_response_id"))


def ingest_status(responses: DataFrame) -> DataFrame:
    """How the latest call of each (endpoint, object_key) ended, when its stored
    document was last accepted, and how many calls have ended since.  A call is
    usable (``ok``) when its final response was accepted."""
    key = ["endpoint", "object_key"]
    accepted = responses.select(*key, "requested_at", "response_id", is_accepted(responses).alias("accepted")).where("accepted")
    landed = accepted.groupBy(*key).agg(F.max("requested_at").alias("landed_at"))
    usable = accepted.select(F.col("response_id").alias("final_response_id"), "accepted")
    calls = api_call_outcomes(responses).join(landed, key, "left").join(usable, "final_response_id", "left")
    status = calls.groupBy(*key).agg(
        max_struct([F.col("last_requested_at"), F.col("final_response_id")], [F.col("final_status"), F.col("accepted")], name="_last"),
        F.max("landed_at").alias("landed_at"),
        F.count_if(F.col("landed_at").isNull() | (F.col("last_requested_at") > F.col("landed_at"))).alias("n_failed_since"))
    final = F.col("_last.final_status")
    return status.select(*key, final.alias("final_status"), F.coalesce("_last.accepted", F.lit(False)).alias("ok"),
                         "landed_at", "n_failed_since")


def require_usable(status: DataFrame) -> None:
    """Raise IngestError when the latest call of any endpoint was not usable."""
    failed = status.where("not ok")
    if n := failed.count():
        raise IngestError(f"{n} endpoints ended without a usable response, the first is {failed.first()['endpoint']}")


def api_retry_summary(outcomes: DataFrame) -> DataFrame:
    """Per endpoint: how its requests ended and what retrying cost.  One row
    per endpoint with the number of requests, of those that succeeded at
    once or after retries, were rejected or gave up, the mean number of
    attempts and the longest time from first to last attempt of a request
    (seconds)."""
    span = F.unix_micros("last_requested_at") - F.unix_micros("first_requested_at")
    return outcomes.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("outcome") == "succeeded").alias("n_first_try"),
        F.count_if(F.col("outcome") == "succeeded after retries").alias("n_after_retries"),
        F.count_if(F.col("outcome") == "rejected").alias("n_rejected"),
        F.count_if(F.col("outcome") == "gave up").alias("n_gave_up"),
        F.avg("n_attempts").alias("mean_attempts"),
        (F.max(span) / 1e6).alias("max_request_seconds"))


def run_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded responses, then write and return how each endpoint's
    latest call ended; ``require_usable`` turns it into a failed run."""
    run_api_ingest(spark, data_dir)
    return write_and_reload(ingest_status(read_table(spark, data_dir, "api_responses")), work_dir(spark, "ingest_status"))


def run_api_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each endpoint's requests ended and what retrying cost."""
    return api_retry_summary(run_api_call_outcomes(spark, data_dir))


def run_api_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """API attempts grouped into requests, with how each ended."""
    return api_call_outcomes(read_table(spark, data_dir, "api_responses",
                                        ["endpoint", "object_key", "requested_at", "response_id",
                                         "attempt", "status"]))
