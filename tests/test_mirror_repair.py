"""Named roots, versions that go back, and a state rebuilt from the store, on
made-up pages and probes."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from lodestat.plans import mirror
from lodestat.plans.sync import run_rebuilt_state
from lodestat.sources.tables import read_table

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
DATED, LATER = "Wed, 01 May 2024 12:00:00 GMT", "Wed, 01 May 2024 12:00:30 GMT"
PROBES = "probe_id long, url string, probed_at timestamp, head_status int, last_modified string, get_status int, content_length long, error string"


def _probes(spark, tokens: dict):
    return spark.createDataFrame([(i, u, NOON, 200, t, 200, 5, None) for i, (u, t) in enumerate(tokens.items())], PROBES)


def test_http_dates(spark):
    tokens = [DATED, "Sun, 01 May 2024 12:00:00 GMT", "Fri, 31 Feb 2020 00:00:00 GMT", "Wed, 01 May 2024 24:00:00 GMT",
              "Wed, 01 May 2024 12:00:00 GMT\n", "2024-05-01", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i int, t string")
    got = rows.orderBy("i").select(F.unix_seconds(mirror.http_date("t"))).collect()
    noon = int(NOON.timestamp())
    assert [r[0] for r in got] == [noon, noon] + [None] * 6


def test_only_dated_updates_that_go_back_are_stale(spark):
    rows = [("a", DATED, LATER, "update"), ("b", LATER, DATED, "update"), ("c", "", LATER, "update"),
            ("d", DATED, "v2", "update"), ("e", DATED, DATED, "skip")]
    changes = spark.createDataFrame([(u, f"k/{u}", *rest) for u, *rest in rows],
                                    "url string, object_key string, last_modified string, state_last_modified string, action string")
    assert [(r.url, r.seconds_back) for r in mirror.stale_mirror_files(changes).collect()] == [("a", 30)]


def test_next_run_skips_every_rebuilt_file(spark, table_dir):
    state = run_rebuilt_state(spark, table_dir)
    plan = mirror.MirrorPlan(read_table(spark, table_dir, "listing_pages"), read_table(spark, table_dir, "file_probes"), state)
    actions = plan.changes.join(state.select("url"), "url", "left_semi").groupBy("action").count().collect()
    assert [(r["action"], r["count"]) for r in actions] == [("skip", state.count())]


def test_rebuilt_state_needs_an_object_as_new_and_as_large(spark):
    urls = ["good", "old", "small", "undated", "twin1", "twin2", "absent"]
    keys = spark.createDataFrame([(u, "twin" if u.startswith("twin") else u) for u in urls], "url string, object_key string")
    probes = mirror.probe_versions(_probes(spark, {u: "" if u == "undated" else DATED for u in urls}))
    early = datetime(2024, 4, 30, tzinfo=timezone.utc)
    stored = spark.createDataFrame([("good", 5, NOON), ("old", 5, early), ("small", 4, NOON), ("undated", 5, NOON), ("twin", 5, NOON)],
                                   "object_key string, size long, modified_at timestamp")
    assert [r.url for r in mirror.rebuilt_state(keys, probes, stored).collect()] == ["good"]


def test_named_roots(spark):
    base = "https://h.example/pub/time.series"
    pages = spark.createDataFrame(
        [(1, f"{base}/pr/", NOON, 200, '<a href="new.txt">n</a> <a href="plain.txt">p</a> <a href="same.txt">s</a>'),
         (2, f"{base}/empty/", NOON, 200, ""), (3, f"{base}/down/", NOON, 500, "")],
        "page_id long, url string, fetched_at timestamp, status int, html string")
    probes = _probes(spark, {f"{base}/pr/new.txt": DATED, f"{base}/pr/plain.txt": "", f"{base}/pr/same.txt": DATED})
    state = spark.createDataFrame(
        [(f"{base}/pr/plain.txt", "x", ""), (f"{base}/pr/same.txt", "x", DATED), (f"{base}/pr/gone.txt", "old/gone.txt", DATED),
         (f"{base}/down/kept.txt", "x", DATED), (f"{base}/prices/other.txt", "x", DATED)],
        "url string, object_key string, last_modified string")
    roots = spark.createDataFrame([(f"{base}/{r}", f"data/{r}") for r in ("pr", "empty", "down")], "root string, prefix string")
    got = {(r.root, r.url and r.url.rsplit("/", 1)[1], r.object_key, r.action)
           for r in mirror.plan_named_roots(roots, pages, probes, state).collect()}
    assert got == {(f"{base}/pr/", "new.txt", "data/pr/new.txt", "insert"), (f"{base}/pr/", "plain.txt", "data/pr/plain.txt", "update"),
                   (f"{base}/pr/", "same.txt", "data/pr/same.txt", "skip"), (f"{base}/pr/", "gone.txt", "old/gone.txt", "delete"),
                   (f"{base}/empty/", None, None, "failed"), (f"{base}/down/", None, None, "failed")}
