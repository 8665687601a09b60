"""The live crawl and mirror run against a made-up server that answers
from recorded listing pages and probes."""

import pytest
from pyspark.sql import functions as F

from lodestat.plans import listings
from lodestat.plans.sync import MirrorSyncError, read_state, run_mirror
from lodestat.sources.http import Response, RetryPolicy
from lodestat.sources.store import ObjectStore
from lodestat.sources.tables import read_table


class RecordedSite:
    """Made-up server: GET of a directory answers with its current listing
    page, GET of a file with bytes made from its URL, HEAD with the
    recorded version token."""

    def __init__(self, pages: dict, tokens: dict, method: str = "GET"):
        self.pages, self.tokens, self.method = pages, tokens, method

    def __call__(self, row):
        url = row["url"]
        if self.method == "HEAD":
            if url not in self.tokens:
                return Response(404)
            headers = {"Content-Length": "7"}
            if self.tokens[url]:
                headers["Last-Modified"] = self.tokens[url]
            return Response(200, None, headers)
        if url in self.pages:
            status, html = self.pages[url]
            return Response(status, html.encode("utf-8") if status == 200 else None)
        if url in self.tokens:
            return Response(200, url.encode("utf-8"))
        return Response(404)


def _site(spark, data_dir):
    current = listings.current_pages(read_table(spark, data_dir, "listing_pages")).collect()
    pages = {r.url: (r.status, r.html) for r in current}
    return pages


def test_live_crawl_equals_table_crawl(spark, sf01):
    pages = _site(spark, sf01)
    roots = sorted(u for u in pages if u.split("://", 1)[1].split("/", 1)[1] in ("pub/ts/", "pub/archive/"))
    manifest, visits, fetched = listings.crawl_live(spark, roots, RecordedSite(pages, {}),
                                                    policy=RetryPolicy(retries=0))
    expected = listings.crawl_manifest(read_table(spark, sf01, "listing_pages"))
    assert manifest.exceptAll(expected).count() == 0 and expected.exceptAll(manifest).count() == 0
    assert fetched.count() == fetched.select("url").distinct().count()   # each directory fetched once


def test_run_mirror_twice(spark, scratch):
    root = "https://files-02.example/pub/ts/"
    pages = {root: (200, '<a href="a.txt">a</a><a href="d/">d</a>'),
             root + "d/": (200, '<a href="b.txt">b</a>')}
    tokens = {root + "a.txt": "v1", root + "d/b.txt": ""}
    store = ObjectStore(f"{scratch}/store")
    state_path = f"{scratch}/state"
    run = run_mirror(spark, [root], store, state_path, f"{scratch}/run1", RecordedSite(pages, tokens),
                     RecordedSite(pages, tokens, "HEAD"), policy=RetryPolicy(retries=0))
    assert store.read("mirror/files-02/ts/a.txt") == (root + "a.txt").encode()
    assert store.read("mirror/files-02/ts/d/b.txt") == (root + "d/b.txt").encode()
    state = {r.url: r.last_modified for r in read_state(spark, state_path).collect()}
    assert state == {root + "a.txt": "v1", root + "d/b.txt": ""}
    # The file disappears and another one changes; a directory then fails.
    pages[root] = (200, '<a href="a.txt">a</a><a href="d/">d</a><a href="e/">e</a>')
    pages[root + "d/"] = (200, "")
    tokens[root + "a.txt"] = "v2"
    pages[root + "e/"] = (503, "")
    with pytest.raises(MirrorSyncError):
        run_mirror(spark, [root], store, state_path, f"{scratch}/run2", RecordedSite(pages, tokens),
                   RecordedSite(pages, tokens, "HEAD"), policy=RetryPolicy(retries=0))
    # The failed root changed nothing.
    state = {r.url: r.last_modified for r in read_state(spark, state_path).collect()}
    assert state == {root + "a.txt": "v1", root + "d/b.txt": ""}
    pages[root] = (200, '<a href="a.txt">a</a><a href="d/">d</a>')
    run = run_mirror(spark, [root], store, state_path, f"{scratch}/run3", RecordedSite(pages, tokens),
                     RecordedSite(pages, tokens, "HEAD"), policy=RetryPolicy(retries=0))
    state = {r.url: r.last_modified for r in read_state(spark, state_path).collect()}
    assert state == {root + "a.txt": "v2"}
    assert store.read("mirror/files-02/ts/d/b.txt") is None
    assert run.outcomes.where(F.col("action") == "delete").count() == 1


class FlakyPages:
    """Made-up server: the first request of each URL fails with a 503."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, row):
        import os
        mark = os.path.join(self.folder, str(abs(hash(row["url"]))))
        if not os.path.exists(mark):
            open(mark, "w").close()
            return Response(503)
        if row["url"].endswith("/bad/"):
            # A listing made up for the test, with one deliberately invalid UTF-8 byte.
            return Response(200, b'<a href="caf\xe9.txt">x</a><a href="ok.txt">y</a>')
        return Response(200, None, {"Content-Length": "12"} if row["url"].endswith("a.txt") else {})


def test_fetch_pages_retries_and_drops_invalid_bytes(spark, scratch):
    import os
    os.makedirs(f"{scratch}/marks")
    urls = spark.createDataFrame([("https://h.example/pub/ts/bad/",)], "url string")
    page = listings.fetch_pages(urls, FlakyPages(f"{scratch}/marks"), RetryPolicy(backoff=0.0)).first()
    assert page.status == 200 and page.html == '<a href="caf.txt">x</a><a href="ok.txt">y</a>'


def test_probe_files_tokens(spark, scratch):
    import os
    from lodestat.plans.mirror import probe_files
    os.makedirs(f"{scratch}/marks")
    files = spark.createDataFrame([("https://h.example/pub/ts/a.txt",), ("https://h.example/pub/ts/b.txt",)],
                                  "url string")
    got = {r.url.rsplit("/", 1)[1]: (r.head_status, r.last_modified, r.content_length, r.error)
           for r in probe_files(files, FlakyPages(f"{scratch}/marks"), RetryPolicy(backoff=0.0)).collect()}
    assert got == {"a.txt": (200, "", 12, None), "b.txt": (200, "", None, None)}
    os.makedirs(f"{scratch}/other")
    failed = probe_files(files, FlakyPages(f"{scratch}/other"), RetryPolicy(retries=0)).collect()
    assert {(r.head_status, r.last_modified, r.error) for r in failed} == {(503, None, "HTTP 503")}


def test_any_root_loses_vanished_files_and_fails_when_empty(spark, scratch):
    root = "https://files-03.example/pub/time.series/pr/"
    pages = {root: (200, '<a href="a.txt">a</a><a href="b.txt">b</a><a href="http://[x/">broken</a>')}
    tokens = {root + "a.txt": "v1", root + "b.txt": "v1"}
    store = ObjectStore(f"{scratch}/store")
    site, head = RecordedSite(pages, tokens), RecordedSite(pages, tokens, "HEAD")

    def run(name):
        return run_mirror(spark, [root.rstrip("/")], store, f"{scratch}/state", f"{scratch}/{name}", site, head,
                          policy=RetryPolicy(retries=0, max_requests=3), prefixes={root: "series/pr"})

    run("first")
    assert store.read("series/pr/b.txt") is not None
    pages[root] = (200, '<a href="a.txt">a</a>')
    run("second")
    assert store.read("series/pr/b.txt") is None and store.read("series/pr/a.txt") is not None
    assert [r.url for r in read_state(spark, f"{scratch}/state").collect()] == [root + "a.txt"]
    pages[root] = (200, "")
    with pytest.raises(MirrorSyncError):
        run("third")
    assert store.read("series/pr/a.txt") is not None
