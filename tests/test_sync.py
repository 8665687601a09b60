"""Mirror planning and the sync cycle on a small made-up server."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lodestat.plans.mirror import MirrorPlan
from lodestat.plans.sync import MirrorSyncError, copy_files, store_after, sync_mirror
from lodestat.sources.http import Response, RetryPolicy, request_with_retries
from lodestat.sources.store import ObjectStore

ROOT = "https://files-01.example/pub/ts/"
T = datetime(2026, 7, 1)
PAGES = "page_id long, url string, fetched_at timestamp, status int, html string"
PROBES = ("probe_id long, url string, probed_at timestamp, head_status int, last_modified string, "
          "get_status int, content_length long, error string")
STATE = "url string, object_key string, last_modified string"
STORED = "object_key string, size long, modified_at timestamp, etag string"


def _listing(names):
    return "".join(f'<a href="{n}">{n}</a>' for n in names)


def _fixture(spark, state_rows=None):
    # A made-up server: files a..h with the version cases of a mirror run.
    pages = spark.createDataFrame([(1, ROOT, T, 200, _listing(["a", "b", "c", "e", "f", "g", "h", "sub/"])),
                                   (2, ROOT + "sub/", T, 200, _listing(["i"]))], PAGES)
    probes = spark.createDataFrame([
        (1, ROOT + "a", T, 200, "v1", 200, 3, None),
        (2, ROOT + "b", T, 200, "v2", 200, 3, None),
        (3, ROOT + "c", T, 200, "v1", 200, 3, None),
        (4, ROOT + "e", T, 200, "", 200, 3, None),
        (5, ROOT + "f", T, None, None, None, None, "timeout"),
        (6, ROOT + "g", T, 200, "v0", 200, 3, None),
        (7, ROOT + "h", T, 200, "v2", 500, 3, None),
        (8, ROOT + "sub/i", T, 200, "v1", 200, 3, None),
    ], PROBES)
    key = lambda n: f"mirror/files-01/ts/{n}"
    if state_rows is None:
        state_rows = [(ROOT + n, key(n), v) for n, v in
                      [("a", "v1"), ("b", "v1"), ("d", "v1"), ("e", ""), ("f", "v1"), ("g", "v1"), ("h", "v1"),
                       ("sub/i", "v1")]]
    state = spark.createDataFrame(state_rows, STATE)
    stored = spark.createDataFrame([(key("d"), 3, T, "x"), (key("_tmp_1"), 0, T, "y"), ("other/z", 1, T, "z")],
                                   STORED)
    return pages, probes, state, stored


def test_plan_actions(spark):
    plan = MirrorPlan(*_fixture(spark))
    got = {r.url.rsplit("/", 1)[1]: r.action for r in plan.changes.collect()}
    assert got == {"a": "skip", "b": "update", "c": "insert", "e": "skip", "f": "error", "g": "update",
                   "h": "update", "i": "skip"}
    assert [r.url for r in plan.orphans.collect()] == [ROOT + "d"]
    summary = {r.action: (r.n, r.n_failed) for r in plan.summary().collect()}
    assert summary == {"skip": (3, 0), "update": (3, 1), "insert": (1, 0), "error": (1, 1), "delete": (1, 0)}
    nxt = {r.url.rsplit("/", 1)[1]: r.last_modified for r in plan.next_state().collect()}
    assert nxt == {"a": "v1", "b": "v2", "c": "v1", "e": "", "f": "v1", "g": "v0", "h": "v1", "i": "v1"}


class FakeServer:
    """Made-up transport: answers from the recorded probe columns of the row."""

    def __call__(self, row):
        status = row.get("get_status")
        if status != 200:
            return Response(int(status) if status == status and status is not None else None)
        return Response(200, ("data:" + row["url"]).encode())


def _run(spark, scratch, version, state=None):
    pages, probes, state_df, stored = _fixture(spark)
    if state is not None:
        state_df = state
    plan = MirrorPlan(pages, probes, state_df, stored)
    plan.changes = plan.changes.join(plan.probes.select("url", "get_status"), "url", "left")
    store = ObjectStore(f"{scratch}/store")
    return sync_mirror(plan, store, FakeServer(), f"{scratch}/run{version}", f"{scratch}/state", version,
                       RetryPolicy(retries=0)), store


def test_sync_cycle_copies_deletes_and_commits(spark, scratch):
    run, store = _run(spark, scratch, 1)
    assert store.read("mirror/files-01/ts/c") == ("data:" + ROOT + "c").encode()
    assert store.read("mirror/files-01/ts/h") is None          # failed download wrote nothing
    nxt = {r.url.rsplit("/", 1)[1]: r.last_modified for r in run.next_state.collect()}
    assert nxt == {"a": "v1", "b": "v2", "c": "v1", "e": "", "f": "v1", "g": "v0", "h": "v1", "i": "v1"}
    with pytest.raises(MirrorSyncError):
        run.raise_for_failures()
    # A second run on the committed state copies nothing that succeeds.
    rerun, _ = _run(spark, scratch, 2, state=run.next_state)
    copied = rerun.outcomes.where(F.col("action").isin("insert", "update") & F.col("error").isNull())
    assert copied.count() == 0


def test_first_run_purges_stray_keys_only(spark, scratch):
    pages, probes, _, stored = _fixture(spark)
    store = ObjectStore(f"{scratch}/store")
    for key in ["mirror/files-01/ts/_tmp_1", "mirror/files-01/ts/a", "other/z"]:
        store.put(key, [b"x"])
    plan = MirrorPlan(pages, probes, spark.createDataFrame([], STATE),
                      stored.unionByName(spark.createDataFrame([("mirror/files-01/ts/a", 1, T, "e")], STORED)))
    plan.changes = plan.changes.join(plan.probes.select("url", "get_status"), "url", "left")
    run = sync_mirror(plan, store, FakeServer(), f"{scratch}/run", f"{scratch}/state", 1, RetryPolicy(retries=0))
    purged = {r.object_key for r in run.outcomes.where("action = 'purge'").collect()}
    assert purged == {"mirror/files-01/ts/_tmp_1", "mirror/files-01/ts/d"}
    assert store.read("mirror/files-01/ts/_tmp_1") is None
    assert store.read("other/z") == b"x"
    assert store.read("mirror/files-01/ts/a") is not None       # a live key is never deleted


class ChunkServer:
    """Made-up transport: sends its name in two chunks; 'cut' breaks off between them."""

    def __call__(self, row):
        def chunks():
            yield row["url"].encode()
            if row["url"] == "cut":
                raise ConnectionResetError("made up for the test")
            yield b"!"
        return Response(200, chunks=chunks())


def test_copies_are_streamed_and_keep_old_objects_on_failure(spark, scratch):
    store = ObjectStore(f"{scratch}/store")
    store.put("k/cut", [b"old"])
    rows = [("cut", "k/cut"), ("a", "k/shared"), ("b", "k/shared"), ("c", "k/c")]
    files = spark.createDataFrame([(u, k, "v", "insert") for u, k in rows], "url string, object_key string, last_modified string, action string")
    copied = copy_files(files, store, ChunkServer(), RetryPolicy(retries=1, backoff=0.0)).withColumn("kept_object", F.lit(False)).checkpoint()
    assert {r.url: (r.error is None, r.size) for r in copied.collect()} == {"cut": (False, None), "a": (True, 2), "b": (True, 2), "c": (True, 2)}
    assert [store.read(f"k/{n}") for n in ("cut", "shared", "c")] == [b"old", b"b!", b"c!"]
    assert sorted(k for k, _, _ in store.list_prefix("")) == ["k/c", "k/cut", "k/shared"]       # no partial object stays
    stored = spark.createDataFrame([("k/cut", 3), ("k/shared", 9)], "object_key string, size long")
    digest = lambda text: hashlib.sha256(text).hexdigest()
    assert sorted(tuple(r) for r in store_after(stored, copied).collect()) == [
        ("k/c", True, 2, digest(b"c!")), ("k/cut", False, 3, None), ("k/shared", True, 2, digest(b"b!"))]


def test_retry_policy():
    calls = []

    def flaky(statuses):
        it = iter(statuses)

        def fetch(row):
            calls.append(row["url"])
            return Response(next(it))
        return fetch

    waits = []
    got = request_with_retries(flaky([429, 503, 200]), {"url": "u"}, RetryPolicy(), sleep=waits.append)
    assert [r.status for r in got] == [429, 503, 200] and waits == [1.0, 2.0]
    got = request_with_retries(flaky([500] * 5), {"url": "u"}, RetryPolicy(), sleep=waits.append)
    assert [r.status for r in got] == [500] * 4
    for status in (204, 206, 404):
        got = request_with_retries(flaky([status, 200]), {"url": "u"}, RetryPolicy(), sleep=waits.append)
        assert [r.status for r in got] == [status]
