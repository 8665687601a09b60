"""Directory listings of the mirrored file server and the crawl over them.

``listing_pages`` holds every fetch of every directory page.  The crawl
starts at each root (``/pub/ts/`` and ``/pub/archive/`` of every host) and
follows directory entries level by level; each level is one join of the
frontier with the current pages' entries, checkpointed so the lineage stays
one level deep.  A root fails as a whole when any directory it reaches is
unreadable, so that a partial manifest never turns live files into orphans.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.functions.html import links
from lodestat.functions.urls import last_segment, percent_decode, strip_fragment, url_path
from lodestat.operators.groups import latest_per_key, latest_whole_rows, min_struct
from lodestat.operators.relational import checked_small
from lodestat.session import ensure_checkpoint_dir
from lodestat.sources.http import RetryPolicy, request_with_retries, spread
from lodestat.sources.store import now_utc
from lodestat.sources.tables import read_table, small_batches

# Paths of the crawl roots on every host, and how deep below a root the
# crawl may go before the root counts as failed.
ROOT_PATHS = ("/pub/ts/", "/pub/archive/")
MAX_DEPTH = 10


def current_pages(pages: DataFrame, with_html: bool = True) -> DataFrame:
    """The latest fetch of each listing URL (ties to the larger page_id);
    without ``with_html`` the page bodies are left out of the aggregation."""
    columns = ["url", "page_id", "fetched_at", "status"]
    if with_html:
        return latest_whole_rows(pages.select(*columns, "html"), ["url"], ["fetched_at"], "page_id")
    return latest_per_key(pages.select(*columns), ["url"], ["fetched_at", "page_id"])


def page_links(pages: DataFrame) -> DataFrame:
    """Every link of every status-200 page, numbered from 0 in document
    order, with the href resolved against the page URL."""
    return (small_batches(pages).where(F.col("status") == 200)
            .select("page_id", F.col("url").alias("page_url"),
                    F.posexplode(links("html", "url")).alias("position", "_link"))
            .select("page_id", F.col("position").cast("int").alias("position"), "page_url",
                    F.col("_link.href").alias("href"), F.col("_link.resolved_url").alias("resolved_url")))


def classify_links(links_df: DataFrame) -> DataFrame:
    """Adds url (resolved, fragment removed), name (decoded last path
    segment), is_dir and ``reason``: why the crawl refuses the link
    (empty, parent, query, fragment, outside, self, escape) or null."""
    href = F.col("href")
    url = strip_fragment("resolved_url")
    df = links_df.withColumn("url", url).withColumn("name", percent_decode(last_segment(url)))
    reason = (F.when(href == "", F.lit("empty"))
               .when(href.isin("..", "../"), F.lit("parent"))
               .when(href.startswith("?"), F.lit("query"))
               .when(href.startswith("#"), F.lit("fragment"))
               .when(~F.col("url").startswith(F.col("page_url")), F.lit("outside"))
               .when(F.col("url") == F.col("page_url"), F.lit("self"))
               .when(F.col("name").isin(".", "..") | F.col("name").contains("/")
                     | F.col("name").contains("\\"), F.lit("escape")))
    return df.withColumn("is_dir", href.endswith("/")).withColumn("reason", reason)


def current_links(pages: DataFrame) -> DataFrame:
    """Classified links of the current page of each URL, when it is a 200."""
    current = current_pages(pages).where(F.col("status") == 200)
    return classify_links(page_links(current))


def link_entries(pages: DataFrame) -> DataFrame:
    """Child files and directories of each current listing: one row per
    (page_url, url); when repeats disagree, a directory wins."""
    kept = current_links(pages).where(F.col("reason").isNull())
    return kept.groupBy("page_url", "url").agg(
        F.min("name").alias("name"), F.max("is_dir").alias("is_dir"))


def rejected_links(pages: DataFrame) -> DataFrame:
    """Links of current listings the crawl refuses, with the reason."""
    return (current_links(pages).where(F.col("reason").isNotNull())
            .select("page_url", "position", "href", "reason"))


def crawl_roots(pages: DataFrame) -> DataFrame:
    """Distinct listing URLs whose path is one of ROOT_PATHS."""
    return pages.select(F.col("url").alias("root")).where(url_path("root").isin(*ROOT_PATHS)).distinct()


def _walk_level(frontier: DataFrame, status: DataFrame, entries: DataFrame):
    """One level of the walk: the frontier's visits, the files it lists and
    the next frontier."""
    visited = frontier.join(status, "url", "left")
    children = (visited.where(F.col("status") == 200)
                .join(entries.withColumnRenamed("url", "child").withColumnRenamed("page_url", "url"), "url"))
    files = children.where(~F.col("is_dir")).select(
        "root", F.col("child").alias("url"), F.concat("rel_dir", "name").alias("rel_path"))
    nxt = children.where(F.col("is_dir")).select(
        "root", F.col("child").alias("url"), F.concat("rel_dir", "name", F.lit("/")).alias("rel_dir"),
        (F.col("depth") + 1).alias("depth")).distinct()
    return visited.select("root", "url", "depth", "status"), files, nxt


def _walk_loop(spark: SparkSession, frontier: DataFrame, lookup, max_depth: int):
    """Run levels until the frontier is empty.  ``lookup(frontier)`` returns
    the (status, entries) tables to join the frontier with; each frontier is
    checkpointed, and the loop asks Spark only whether it is empty."""
    files_levels, visit_levels = [], []
    depth = 0
    while True:
        frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
        if depth > max_depth:
            visit_levels.append(frontier.select("root", "url", "depth", F.lit(None).cast("int").alias("status")))
            break
        status, entries = lookup(frontier)
        visits, files, frontier = _walk_level(frontier, status, entries)
        visit_levels.append(visits)
        files_levels.append(files)
        depth += 1
    files = _union_all(files_levels, "root string, url string, rel_path string", spark)
    visits = _union_all(visit_levels, "root string, url string, depth int, status int", spark)
    return files, visits


def _root_frontier(roots: DataFrame) -> DataFrame:
    return roots.select("root", F.col("root").alias("url"), F.lit("").alias("rel_dir"), F.lit(0).alias("depth"))


def walk(pages: DataFrame, max_depth: int = MAX_DEPTH, roots: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Breadth-first walk from every root (or the given ``roots``) through the
    directory entries of current pages.

    Returns ``files`` (root, url, rel_path) for every file entry reached and
    ``visits`` (root, url, depth, status) for every directory reached, with
    status null when the directory has no page; depth max_depth + 1 marks a
    directory beyond the limit, which is not visited.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    # The entries and page statuses are hash-partitioned on the page URL
    # once and checkpointed with that partitioning, so each level's joins
    # shuffle only the (small) frontier.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = link_entries(pages).repartition(n, "page_url").checkpoint()
    status = current_pages(pages, with_html=False).select("url", "status").repartition(n, "url").checkpoint()
    return _walk_loop(spark, _root_frontier(crawl_roots(pages) if roots is None else roots), lambda _: (status, entries), max_depth)


PAGE_SCHEMA = "page_id long, url string, fetched_at timestamp, status int, html string"


def fetch_pages(urls: DataFrame, fetch, policy=None) -> DataFrame:
    """Fetch the listing page of every ``url`` row through the transport
    ``fetch`` (see lodestat.sources.http), retrying transient failures; one
    row per URL in the shape of ``listing_pages``.  Invalid UTF-8 bytes of
    a body are dropped."""
    policy = policy or RetryPolicy()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                last = request_with_retries(fetch, {"url": url}, policy)[-1]
                html = (last.body or b"").decode("utf-8", errors="ignore") if last.status == 200 else ""
                out.append((uuid.uuid4().int >> 65, url, now_utc(), last.status, html))
            yield pd.DataFrame(out, columns=["page_id", "url", "fetched_at", "status", "html"])

    return spread(urls.select("url"), policy).mapInPandas(run, PAGE_SCHEMA)


def crawl_live(spark: SparkSession, roots: list[str], fetch, max_depth: int = MAX_DEPTH,
               policy=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Crawl the server itself: each level fetches the pages of the
    directories reached (each directory once), extracts their entries and
    joins them with the frontier.  Returns (manifest, visits, pages), the
    manifest shaped as crawl_manifest's."""
    ensure_checkpoint_dir(spark)
    fetched: list[tuple[DataFrame, DataFrame, DataFrame]] = []

    def lookup(frontier: DataFrame):
        wanted = frontier.select("url").distinct()
        for pages, _, _ in fetched:
            wanted = wanted.join(pages.select("url"), "url", "left_anti")
        pages = fetch_pages(wanted, fetch, policy).checkpoint()
        fetched.append((pages, pages.select("url", "status"), link_entries(pages).checkpoint()))
        status = _union_all([f[1] for f in fetched], "url string, status int", spark)
        entries = _union_all([f[2] for f in fetched], "page_url string, url string, name string, is_dir boolean",
                             spark)
        return status, entries

    root_df = spark.createDataFrame([(r,) for r in roots], "root string")
    files, visits = _walk_loop(spark, _root_frontier(root_df), lookup, max_depth)
    pages = _union_all([f[0] for f in fetched], PAGE_SCHEMA, spark)
    return manifest_from_walk(files, visits, max_depth), visits, pages


def _union_all(frames: list[DataFrame], schema: str, spark: SparkSession) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def root_outcomes(visits: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """(root, ok): a root is ok when every directory it reached has a
    current 200 page and none lies beyond the depth limit."""
    bad = (F.col("status").isNull() | (F.col("status") != 200) | (F.col("depth") > max_depth))
    return visits.groupBy("root").agg((F.count_if(bad) == 0).alias("ok"))


def crawl_manifest(pages: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The manifest of remote files per root.  A failed root gives one row
    with error 'unreadable'; a URL reached several ways within a root keeps
    its longest relative path (ties to the smallest)."""
    files, visits = walk(pages, max_depth)
    return manifest_from_walk(files, visits, max_depth)


def manifest_from_walk(files: DataFrame, visits: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    outcomes, small = checked_small(root_outcomes(visits, max_depth))
    ok_roots = outcomes.where("ok").select("root")
    best = files.groupBy("root", "url").agg(
        min_struct([-F.length("rel_path"), F.col("rel_path")], [F.col("rel_path")], name="_p"))
    ok_files = (best.join(F.broadcast(ok_roots) if small else ok_roots, "root", "left_semi")
                .select("root", "url", F.col("_p.rel_path").alias("rel_path"),
                        F.lit(None).cast("string").alias("error")))
    failed = outcomes.where(~F.col("ok")).select(
        "root", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("rel_path"),
        F.lit("unreadable").alias("error"))
    return ok_files.unionByName(failed)


def unreadable_directories(pages: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Directories reached from readable directories whose current page is
    missing or not a 200, with that page's status."""
    _, visits = walk(pages, max_depth)
    return (visits.where((F.col("depth") <= max_depth)
                         & (F.col("status").isNull() | (F.col("status") != 200)))
            .select("root", "url", "status").distinct())


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def run_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of every fetched listing page."""
    return page_links(_pages(spark, data_dir))


def run_link_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child files and directories of each current listing."""
    return link_entries(_pages(spark, data_dir))


def run_rejected_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links the crawl refuses, with the reason."""
    return rejected_links(_pages(spark, data_dir))


def run_crawl_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of remote files of every crawl root."""
    return crawl_manifest(_pages(spark, data_dir))


def run_unreadable_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directories reached by the crawl that cannot be read."""
    return unreadable_directories(_pages(spark, data_dir))
