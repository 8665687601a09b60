"""API ingest: fetching with retries through a made-up transport and
landing the accepted responses in a store."""

import gzip
import json
from datetime import datetime

import pytest

from lodestat.plans import ingest
from lodestat.sources.http import Response, RetryPolicy
from lodestat.sources.store import ObjectStore

BODY = json.dumps({"data": [{"Nation ID": "N1", "Year": "2013", "Population": 1.0}]}).encode()


class ScriptedApi:
    """Made-up transport: each endpoint answers with a fixed status list."""

    script = {
        "https://api.example/ok": [(200, None)],
        "https://api.example/gz": [(200, "gzip")],
        "https://api.example/flaky": [(429, None), (503, None), (200, None)],
        "https://api.example/down": [(500, None)] * 4,
        "https://api.example/empty": [(204, None)],
    }

    def __call__(self, row):
        import os
        counter = os.path.join(self.folder, row["url"].rsplit("/", 1)[1])
        n = int(open(counter).read()) if os.path.exists(counter) else 0
        with open(counter, "w") as fh:
            fh.write(str(n + 1))
        status, enc = self.script[row["url"]][n]
        body = (gzip.compress(BODY) if enc else BODY) if status == 200 else None
        return Response(status, body, {"Content-Encoding": enc} if enc else {})

    def __init__(self, folder):
        self.folder = folder


def test_fetch_and_land(spark, scratch):
    import os
    os.makedirs(f"{scratch}/calls")
    endpoints = spark.createDataFrame([(url, "population/" + url.rsplit("/", 1)[1] + ".json")
                                       for url in ScriptedApi.script], "endpoint string, object_key string")
    store = ObjectStore(f"{scratch}/store")
    store.put("population/down.json", [b"old"])
    store.put("population/empty.json", [b"old"])
    responses = ingest.fetch_endpoints(endpoints.coalesce(1), ScriptedApi(f"{scratch}/calls"),
                                       RetryPolicy(backoff=0.0))
    responses = responses.persist()
    attempts = {r.endpoint.rsplit("/", 1)[1]: r.n for r in responses.groupBy("endpoint").count()
                .withColumnRenamed("count", "n").collect()}
    assert attempts == {"ok": 1, "gz": 1, "flaky": 3, "down": 4, "empty": 1}
    landed = ingest.land_responses(responses, store, f"{scratch}/run", f"{scratch}/arrivals")
    assert sorted(r.object_key for r in landed.collect()) == ["population/flaky.json", "population/gz.json",
                                                             "population/ok.json"]
    assert store.read("population/gz.json") == BODY
    assert store.read("population/down.json") == b"old"
    assert store.read("population/empty.json") == b"old"
    assert spark.read.parquet(f"{scratch}/arrivals").count() == 3


def test_call_outcomes(spark):
    t = datetime(2026, 7, 1)
    rows = [(1, "e", "k", t.replace(second=0), 1, 429), (2, "e", "k", t.replace(second=1), 2, 200),
            (3, "e", "k", t.replace(second=9), 1, 204),
            (4, "e", "k", t.replace(minute=5), 1, 500), (5, "e", "k", t.replace(minute=5, second=1), 2, 500),
            (6, "e", "k", t.replace(minute=9), 1, 200)]
    df = spark.createDataFrame(rows, "response_id long, endpoint string, object_key string, "
                                     "requested_at timestamp, attempt int, status int")
    got = [(r.n_attempts, r.outcome) for r in ingest.api_call_outcomes(df).orderBy("first_requested_at").collect()]
    assert got == [(2, "succeeded after retries"), (1, "rejected"), (2, "gave up"), (1, "succeeded")]


def test_request_starts_do_not_depend_on_bucket_size(spark, sf01):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from lodestat.sources.tables import read_table
    rows = read_table(spark, sf01, "api_responses")
    whole = Window.partitionBy("endpoint", "object_key").orderBy("requested_at", "response_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = rows.select("response_id", F.max(F.when(F.col("attempt") == 1, F.struct("requested_at", "response_id")))
                           .over(whole).alias("_start"))
    for seconds in (1, 60, 86400 * 400):
        got = ingest.request_starts(rows, bucket_seconds=seconds).select("response_id", "_start")
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_retry_summary_counts(spark):
    t = datetime(2026, 7, 1)
    rows = [(1, "e", "k", t.replace(second=0), 1, 429), (2, "e", "k", t.replace(second=3), 2, 200),
            (3, "e", "k", t.replace(second=9), 1, 204),
            (4, "e", "k", t.replace(minute=5), 1, 500), (5, "e", "k", t.replace(minute=5, second=1), 2, 500),
            (6, "f", "k", t.replace(minute=9), 1, 200)]
    df = spark.createDataFrame(rows, "response_id long, endpoint string, object_key string, "
                                     "requested_at timestamp, attempt int, status int")
    got = {r.endpoint: r for r in ingest.api_retry_summary(ingest.api_call_outcomes(df)).collect()}
    e = got["e"]
    assert (e.n_requests, e.n_first_try, e.n_after_retries, e.n_rejected, e.n_gave_up) == (3, 0, 1, 1, 1)
    assert e.mean_attempts == 5 / 3 and e.max_request_seconds == 3.0
    assert (got["f"].n_requests, got["f"].n_first_try) == (1, 1)


class FlakyApi:
    """Made-up API: 503, 503, then 200 for every endpoint but the missing one."""

    def __init__(self):
        self.calls = {}

    def __call__(self, row):
        n = self.calls[row["url"]] = self.calls.get(row["url"], 0) + 1
        if row["url"].endswith("missing"):
            return Response(404)
        return Response(200, b"{}") if n == 3 else Response(503)


def test_retried_requests_grade_as_such_and_failures_raise(spark, scratch):
    policy = RetryPolicy(backoff=0.0, max_requests=2)
    good = spark.createDataFrame([(f"http://api/{i}", f"k{i}") for i in range(30)], "endpoint string, object_key string")
    log = ingest.fetch_endpoints(good, FlakyApi(), policy).checkpoint()
    assert [(r.outcome, r["count"]) for r in ingest.api_call_outcomes(log).groupBy("outcome").count().collect()] == [
        ("succeeded after retries", 30)]
    store = ObjectStore(f"{scratch}/store")
    with pytest.raises(ingest.IngestError):
        ingest.ingest_endpoints(good.limit(1).union(good.limit(1).selectExpr("'http://api/missing'", "'m'")), FlakyApi(), store,
                                f"{scratch}/run", f"{scratch}/arrivals", policy)
    assert store.list_prefix("") and store.read("m") is None


def test_status_of_the_latest_call(spark):
    from datetime import datetime, timedelta

    from lodestat.plans.ingest import IngestError, ingest_status, require_usable
    start = datetime(2024, 1, 1)
    log = [("a", 1, 200), ("a", 1, 404), ("a", 1, 503), ("a", 2, 404), ("b", 1, 503), ("b", 2, 200), ("c", 1, 500)]
    rows = spark.createDataFrame([(i, e, e, start + timedelta(minutes=i), n, s) for i, (e, n, s) in enumerate(log)],
                                 "response_id long, endpoint string, object_key string, requested_at timestamp, attempt int, status int")
    status = ingest_status(rows)
    got = {r.endpoint: (r.final_status, r.ok, r.landed_at, r.n_failed_since) for r in status.collect()}
    assert got == {"a": (404, False, start, 2), "b": (200, True, start + timedelta(minutes=5), 0), "c": (500, False, None, 1)}
    require_usable(status.where("endpoint = 'b'"))
    with pytest.raises(IngestError, match="2 endpoints"):
        require_usable(status)


class BrokenApi:
    """Made-up API that streams: a large gzip body, one that is cut, and one that
    breaks off once."""

    def __init__(self):
        self.calls = 0

    def __call__(self, row):
        packed = gzip.compress(b"0123456789" * 1_000_000)
        chunks = lambda data: (data[i:i + 1000] for i in range(0, len(data), 1000))
        if row["url"].endswith("cut"):
            return Response(200, headers={"Content-Encoding": "gzip"}, chunks=chunks(packed[:-9]))
        if row["url"].endswith("twice"):
            self.calls += 1
            return Response(200, chunks=self.breaking() if self.calls == 1 else chunks(b"whole"))
        return Response(200, headers={"Content-Encoding": "gzip"}, chunks=chunks(packed + b"\0\0"))

    @staticmethod
    def breaking():
        yield b"who"
        raise ConnectionResetError("made up")


def test_bodies_are_streamed_and_broken_ones_leave_the_old_object(spark, scratch):
    endpoints = spark.createDataFrame([(f"http://api/{n}", n) for n in ("large", "cut", "twice")], "endpoint string, object_key string")
    store = ObjectStore(f"{scratch}/store")
    store.put("cut", [b"old"])
    with pytest.raises(ingest.IngestError, match="1 endpoints"):
        ingest.ingest_endpoints(endpoints, BrokenApi(), store, f"{scratch}/run", f"{scratch}/arrivals", RetryPolicy(backoff=0.0))
    assert store.read("large") == b"0123456789" * 1_000_000
    assert (store.read("cut"), store.read("twice")) == (b"old", b"whole")
    log = spark.read.parquet(f"{scratch}/run/responses")
    assert "body" not in log.columns and log.where("object_key = 'cut'").count() == 4
    assert {r.object_key: r.size for r in spark.read.parquet(f"{scratch}/arrivals").collect()} == {"large": 10_000_000, "twice": 5}


def test_corrupt_gzip_after_a_good_document_is_not_accepted(spark):
    from lodestat.plans.population import landed_contents
    t = datetime(2026, 7, 1)
    rows = [(1, "e", "k", t, 1, 200, "gzip", gzip.compress(BODY)), (2, "e", "k", t.replace(day=2), 1, 200, "gzip", gzip.compress(BODY)[:-5])]
    log = spark.createDataFrame(rows, ingest.RESPONSES_SCHEMA)
    landed = landed_contents(log).first()
    assert (landed.response_id, bytes(landed.content), landed.n_accepted, landed.n_rejected) == (1, BODY, 1, 1)
    status = ingest.ingest_status(log).first()
    assert (status.final_status, status.ok, status.landed_at, status.n_failed_since) == (200, False, t, 1)
