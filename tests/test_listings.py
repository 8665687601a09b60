"""Listing pages: link extraction on a hand-made page and the crawl against
a plain-Python walk of the same tables."""

from datetime import datetime
from urllib.parse import unquote, urljoin

from lodestat.functions.html import extract_hrefs
from lodestat.plans import listings
from lodestat.sources.tables import read_table

PAGE = "https://files.example/pub/pr/"
# A directory page made up for the test, with the traps of real listings.
HTML = """<html><body><!-- <a href="hidden.txt">x</a> -->
<script>var s = '<a href="script.txt">';</script>
<A HREF="">empty</A> <a href>valueless</a> <a href="..">up</a> <a href="../">up</a>
<a href="?C=N;O=D">sort</a> <a href=/pub/>pub</a> <a href="https://other.example/x">x</a>
<a href="/pub/pr/">self</a> <a href="./">self</a> <a href="/pub/pr/a.txt">a</a> <a href="/pub/pr/a.txt">a</a>
<a href="b%20c+d.txt">b</a> <a href=100%.txt>c</a> <a href="sub/">sub</a> <a href="sub/deep.txt">deep</a>
<a href="#top">top</a> <a href="..%2Fup.txt">esc</a> <a href="q.txt?x=1&amp;y=2">q</a> <a name="n">no href</a>
</body></html>"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")


def test_extract_hrefs_skips_comments_and_scripts():
    hrefs = extract_hrefs(HTML)
    assert "hidden.txt" not in hrefs and "script.txt" not in hrefs
    assert hrefs[:2] == ["", ""]
    assert "q.txt?x=1&y=2" in hrefs
    assert len(hrefs) == 18


def test_link_entries_of_fixture(spark):
    t = datetime(2026, 7, 1)
    pages = _pages(spark, [(1, PAGE, t, 200, HTML)])
    got = {r.url: (r.name, r.is_dir) for r in listings.link_entries(pages).collect()}
    assert got == {
        PAGE + "a.txt": ("a.txt", False),
        PAGE + "b%20c+d.txt": ("b c+d.txt", False),
        PAGE + "100%.txt": ("100%.txt", False),
        PAGE + "sub/": ("sub", True),
        PAGE + "sub/deep.txt": ("deep.txt", False),
        PAGE + "q.txt?x=1&y=2": ("q.txt", False),
    }
    reasons = [r.reason for r in listings.rejected_links(pages).orderBy("position").collect()]
    assert reasons == ["empty", "empty", "parent", "parent", "query", "outside", "outside",
                       "self", "self", "fragment", "escape"]


def test_current_page_is_latest_fetch(spark):
    t = datetime(2026, 7, 1)
    pages = _pages(spark, [(1, PAGE, t, 200, '<a href="old.txt">'), (2, PAGE, t.replace(day=2), 200, '<a href="new.txt">'),
                           (3, PAGE + "x/", t, 200, '<a href="a">'), (4, PAGE + "x/", t.replace(day=2), 503, "")])
    got = sorted(r.url for r in listings.link_entries(pages).collect())
    assert got == [PAGE + "new.txt"]


def _py_crawl(pages_rows):
    current = {}
    for r in pages_rows:
        key = (r.fetched_at, r.page_id)
        if r.url not in current or key > current[r.url][0]:
            current[r.url] = (key, r)
    entries = {}
    for url, (_, r) in current.items():
        if r.status != 200:
            continue
        seen = {}
        for href in extract_hrefs(r.html):
            if href == "" or href in ("..", "../") or href.startswith("?") or href.startswith("#"):
                continue
            u = urljoin(url, href).split("#", 1)[0]
            if not u.startswith(url) or u == url:
                continue
            path = u.split("://", 1)[1]
            path = path[path.find("/"):] if "/" in path else ""
            path = path.split("?", 1)[0]
            seg = [s for s in path.split("/") if s]
            name = unquote(seg[-1].replace("+", "%2B")) if seg else ""
            if name in (".", "..") or "/" in name or "\\" in name:
                continue
            seen[u] = (name, seen.get(u, (None, False))[1] or href.endswith("/"))
        entries[url] = seen
    roots = {r.url for r in pages_rows if r.url.split("://", 1)[1].split("/", 1)[-1] in ("pub/ts/", "pub/archive/")}
    out = {}
    for root in roots:
        files, ok, stack = {}, True, [(root, "", 0)]
        while stack:
            url, rel, depth = stack.pop()
            if depth > listings.MAX_DEPTH or url not in current or current[url][1].status != 200:
                ok = False
                continue
            for u, (name, is_dir) in entries[url].items():
                if is_dir:
                    stack.append((u, rel + name + "/", depth + 1))
                else:
                    files.setdefault(u, []).append(rel + name)
        if ok:
            for u, paths in files.items():
                out[(root, u)] = min(paths, key=lambda p: (-len(p), p))
        else:
            out[(root, None)] = None
    return out


def test_crawl_matches_python_walk(spark, sf01):
    pages = read_table(spark, sf01, "listing_pages")
    expected = _py_crawl(pages.collect())
    got = {(r.root, r.url): r.rel_path for r in listings.crawl_manifest(pages).collect()}
    assert got == expected


def test_crawl_fails_root_with_unreadable_directory(spark):
    t = datetime(2026, 7, 1)
    root = "https://h.example/pub/ts/"
    pages = _pages(spark, [
        (1, root, t, 200, '<a href="a.txt">a</a><a href="d/">d</a><a href="e/">e</a>'),
        (2, root + "d/", t, 200, '<a href="b.txt">b</a>'),
        (3, root + "e/", t, 403, ""),
        (4, "https://h.example/pub/archive/", t, 200, '<a href="c.txt">c</a>'),
    ])
    got = {(r.root, r.url): (r.rel_path, r.error) for r in listings.crawl_manifest(pages).collect()}
    assert got == {(root, None): (None, "unreadable"),
                   ("https://h.example/pub/archive/", "https://h.example/pub/archive/c.txt"): ("c.txt", None)}
    bad = [(r.url, r.status) for r in listings.unreadable_directories(pages).collect()]
    assert bad == [(root + "e/", 403)]


def test_page_links_positions(spark, sf01):
    pages = read_table(spark, sf01, "listing_pages")
    links = listings.page_links(pages)
    n = sum(len(extract_hrefs(r.html)) for r in pages.collect() if r.status == 200)
    assert links.count() == n
    assert links.select("page_id", "position").distinct().count() == n
