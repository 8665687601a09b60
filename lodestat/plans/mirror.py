"""Incremental mirror of the file server into the object store.

A run is planned entirely from tables: the crawl manifest, the latest
version probe of each remote file, the sync state (what was copied, with
which version token) and the store's inventory.  Planning joins these on
the file URL or the object key; no step looks up one file at a time.
Applying the plan (copying and deleting objects) lives in
``lodestat.plans.sync``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.functions.urls import host_label, last_segment
from lodestat.operators.groups import latest_per_key
from lodestat.operators.relational import broadcastable
from lodestat.operators.snapshots import SnapshotTable
from lodestat.plans import listings
from lodestat.session import work_dir
from lodestat.sources.http import RetryPolicy, request_with_retries, spread
from lodestat.sources.store import now_utc
from lodestat.sources.tables import read_table, write_and_reload

MIRROR_PREFIX = "mirror/"
STATE_SCHEMA = "url STRING, object_key STRING, last_modified STRING"
INVENTORY_PREFIX = "mirror/"


def object_prefix(root: F.Column) -> F.Column:
    """'mirror/' + first host label + '/' + the root's last path segment + '/'."""
    return F.concat(F.lit(MIRROR_PREFIX), host_label(root), F.lit("/"), last_segment(root), F.lit("/"))


def under(rows: DataFrame, column: str, folders: DataFrame, folder: str) -> DataFrame:
    """``rows`` joined with the ``folders`` their ``column`` lies under.  Every
    beginning of the value that ends in '/' is a key, so this is an equi-join;
    a row under nested folders appears once for each."""
    value = F.col(column)
    cuts = F.size(F.split(value, "/", -1)) - 1
    folder_of = F.transform(F.sequence(F.lit(1), cuts), lambda i: F.concat(F.array_join(F.slice(F.split(value, "/", -1), F.lit(1), i), "/"), F.lit("/")))
    parts = F.when(cuts >= 1, folder_of)
    return rows.withColumn(folder, F.explode(parts)).join(folders, folder)


class MirrorPlan:
    """The planning tables of one mirror run.  Each table is computed on
    first use; the crawl manifest and the change and orphan tables, which
    several outputs share, are checkpointed once."""

    def __init__(self, pages: DataFrame | None, probes: DataFrame, state: DataFrame,
                 stored: DataFrame | None = None, max_depth: int = listings.MAX_DEPTH,
                 manifest: DataFrame | None = None, visited: DataFrame | None = None,
                 prefixes: dict[str, str] | None = None, refresh_unversioned: bool = False):
        """``visited`` names the crawled roots when a manifest is given;
        ``prefixes`` overrides the key prefix of roots; with
        ``refresh_unversioned`` files without a version are copied every time."""
        self.pages = pages
        self.raw_probes = probes
        self.state = state.select("url", "object_key", "last_modified")
        self.stored = stored
        self.max_depth = max_depth
        self.prefixes = prefixes or {}
        self.refresh_unversioned = refresh_unversioned
        self._changes = None
        self._orphans = None
        if manifest is not None:
            self.manifest = manifest.checkpoint()
            self.visited = self.manifest.select("root").distinct() if visited is None else visited

    @cached_property
    def manifest(self) -> DataFrame:
        """The crawl manifest of the listing pages (or the one given)."""
        return listings.manifest_from_walk(*self._walk, self.max_depth).checkpoint()

    @cached_property
    def _walk(self) -> tuple[DataFrame, DataFrame]:
        return listings.walk(self.pages, self.max_depth)

    @cached_property
    def visited(self) -> DataFrame:
        """Every root the crawl began at, empty ones included."""
        return self._walk[1].select("root").distinct()

    @cached_property
    def roots(self) -> DataFrame:
        return crawl_roots(self.manifest, self.prefixes)

    @cached_property
    def probes(self) -> DataFrame:
        return probe_versions(self.raw_probes)

    @cached_property
    def keys(self) -> DataFrame:
        return manifest_object_keys(self.manifest, self.roots)

    @property
    def changes(self) -> DataFrame:
        if self._changes is None:
            self._changes = detect_changes(self.keys, self.probes, self.state, self.refresh_unversioned).checkpoint()
        return self._changes

    @changes.setter
    def changes(self, value: DataFrame) -> None:
        self._changes = value

    @property
    def orphans(self) -> DataFrame:
        if self._orphans is None:
            self._orphans = find_orphans(self.state, self.manifest, self.keys, self.roots).checkpoint()
        return self._orphans

    def outcomes(self) -> DataFrame:
        return sync_outcomes(self.changes, self.probes, self.orphans)

    def next_state(self) -> DataFrame:
        return merge_state(self.state, self.changes, self.probes, self.orphans)

    def summary(self) -> DataFrame:
        return sync_summary(self.changes, self.probes, self.orphans)

    def purge(self) -> DataFrame:
        return purge_plan(self.stored, self.roots, self.keys)


PROBE_SCHEMA = ("probe_id long, url string, probed_at timestamp, head_status int, last_modified string, "
                "get_status int, content_length long, error string")


def probe_files(files: DataFrame, fetch_head, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """HEAD every ``url`` row through the transport (retrying transient
    failures) and record its version token: the Last-Modified header, ''
    when the server sends none.  One row per URL in the shape of the probe
    log; a request that got no response has a null status and the error."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                last = request_with_retries(fetch_head, {"url": url}, policy)[-1]
                headers = {k.lower(): v for k, v in (last.headers or {}).items()}
                ok = last.status == 200
                length = headers.get("content-length")
                error = last.error if last.status is None else (None if ok else f"HTTP {last.status}")
                out.append((uuid.uuid4().int >> 65, url, now_utc(), last.status,
                            headers.get("last-modified", "") if ok else None, None,
                            int(length) if ok and length and length.isdigit() else None, error))
            yield pd.DataFrame(out, columns=["probe_id", "url", "probed_at", "head_status", "last_modified",
                                             "get_status", "content_length", "error"])

    return spread(files.select("url").distinct(), policy).mapInPandas(run, PROBE_SCHEMA)


def probe_versions(probes: DataFrame) -> DataFrame:
    """Latest probe of each URL (ties to the larger probe_id).  ``ok`` when
    the HEAD answered 200 without error; last_modified is '' for a missing
    header and null when the probe is not ok."""
    latest = latest_per_key(probes, ["url"], ["probed_at", "probe_id"])
    ok = (F.col("head_status") == 200) & F.col("error").isNull()
    return latest.select(
        "url", "probed_at", F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, F.coalesce(F.col("last_modified"), F.lit(""))).alias("last_modified"),
        "get_status", "content_length", "error")


def crawl_roots(manifest: DataFrame, prefixes: dict[str, str] | None = None) -> DataFrame:
    """One row per crawled root: whether it succeeded and its key prefix, which
    ``prefixes`` may name.  A handful of rows, checked and broadcast to the
    joins on ``root``."""
    prefix = object_prefix(F.col("root"))
    for root, named in (prefixes or {}).items():
        prefix = F.when(F.col("root") == root, F.lit(named)).otherwise(prefix)
    return broadcastable(manifest.groupBy("root").agg(
        (F.count_if(F.col("error").isNotNull()) == 0).alias("ok")).withColumn(
        "prefix", prefix))


def manifest_object_keys(manifest: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Target key of each file of a root that succeeded: the root's prefix
    followed by the relative path, backslashes turned into '/'."""
    roots = crawl_roots(manifest) if roots is None else roots
    files = manifest.where(F.col("url").isNotNull())
    ok_files = files.join(roots.where("ok").select("root", "prefix"), "root")
    return ok_files.select(
        "root", "url", "rel_path",
        F.concat("prefix", F.replace("rel_path", F.lit("\\"), F.lit("/")))
        .alias("object_key"))


def detect_changes(keys: DataFrame, probes: DataFrame, state: DataFrame,
                   refresh_unversioned: bool = False) -> DataFrame:
    """insert / update / skip / error for each manifest file.  Tokens are
    compared as exact strings, so an older token is a change and an empty
    token equal to an empty state token is a skip, or with
    ``refresh_unversioned`` an update."""
    p = probes.select("url", F.col("ok").alias("_ok"), F.col("last_modified").alias("_probed"))
    s = state.select("url", F.col("last_modified").alias("state_last_modified"),
                     F.lit(True).alias("_in_state"))
    joined = keys.join(p, "url", "left").join(s, "url", "left")
    action = (F.when(~F.coalesce(F.col("_ok"), F.lit(False)), F.lit("error"))
               .when(F.col("_in_state").isNull(), F.lit("insert"))
               .when(~F.col("state_last_modified").eqNullSafe(F.col("_probed")), F.lit("update"))
               .when(F.lit(refresh_unversioned) & (F.col("_probed") == ""), F.lit("update"))
               .otherwise(F.lit("skip")))
    return joined.select("url", "object_key", F.col("_probed").alias("last_modified"),
                         "state_last_modified", action.alias("action"))


def find_orphans(state: DataFrame, manifest: DataFrame, keys: DataFrame,
                 roots: DataFrame | None = None) -> DataFrame:
    """State rows under a root that succeeded whose URL that root no longer
    lists, with their state token.  ``live_key`` marks an object key some
    listed file still maps to, whose object must stay."""
    roots = crawl_roots(manifest) if roots is None else roots
    ok_roots = roots.where("ok").select("root")
    listed = manifest.where(F.col("url").isNotNull()).select("url")
    candidates = under(state, "url", ok_roots, "root").drop("root").distinct()
    orphans = candidates.join(listed, "url", "left_anti")
    live = keys.select("object_key").distinct().withColumn("live_key", F.lit(True))
    return orphans.join(live, "object_key", "left").select(
        "url", "object_key", F.coalesce("live_key", F.lit(False)).alias("live_key"), "last_modified")


def _copy_ok(probes: DataFrame) -> DataFrame:
    return probes.select("url", F.col("get_status").alias("_get"), F.col("error").alias("_probe_error"),
                         F.lit(True).alias("_probed"))


def sync_outcomes(changes: DataFrame, probes: DataFrame, orphans: DataFrame) -> DataFrame:
    """One row per file the run copies (insert, update), cannot check
    (error) or deletes, with the error of a failure."""
    moved = changes.where(F.col("action").isin("insert", "update", "error")).join(_copy_ok(probes), "url", "left")
    error = (F.when(F.col("action") == "error",
                    F.when(F.col("_probed").isNull(), F.lit("no probe")).otherwise(F.col("_probe_error")))
              .when(F.col("_get") == 200, F.lit(None).cast("string"))
              .otherwise(F.concat(F.lit("download failed: "),
                                  F.coalesce(F.col("_get").cast("string"), F.lit("none")))))
    copies = moved.select("url", "object_key", "last_modified", "action", error.alias("error"),
                          F.lit(False).alias("kept_object"))
    deletes = orphans.select("url", "object_key", "last_modified",
                             F.lit("delete").alias("action"), F.lit(None).cast("string").alias("error"),
                             F.col("live_key").alias("kept_object"))
    return copies.unionByName(deletes)


def merge_state(state: DataFrame, changes: DataFrame, probes: DataFrame, orphans: DataFrame) -> DataFrame:
    """Next sync state: successful copies upserted, orphans removed, every
    other row kept."""
    copied = (changes.where(F.col("action").isin("insert", "update"))
              .join(_copy_ok(probes), "url", "left").where(F.col("_get") == 200)
              .select("url", "object_key", "last_modified"))
    gone = copied.select("url").unionByName(orphans.select("url"))
    kept = state.join(gone, "url", "left_anti")
    return kept.unionByName(copied)


def sync_summary(changes: DataFrame, probes: DataFrame, orphans: DataFrame) -> DataFrame:
    """Per action: planned count and failures.  The run fails when the
    failures add up to more than zero."""
    planned = changes.join(_copy_ok(probes), "url", "left").select(
        "action",
        F.when(F.col("action") == "error", 1)
         .when(F.col("action").isin("insert", "update") & ~F.coalesce(F.col("_get") == 200, F.lit(False)), 1)
         .otherwise(0).alias("_failed"))
    deletes = orphans.select(F.lit("delete").alias("action"), F.lit(0).alias("_failed"))
    return planned.unionByName(deletes).groupBy("action").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_failed").cast("bigint").alias("n_failed"))


def purge_plan(stored: DataFrame, roots: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored keys under the prefix of a root that succeeded which no
    manifest file maps to: what a first mirror of that root deletes.  Empty
    and hidden-looking objects count like any other."""
    ok = roots.where("ok").where(F.col("prefix") != "").select("root", "prefix")
    mirrored = under(stored, "object_key", ok, "prefix")
    named = keys.select("object_key").distinct()
    planned = mirrored.join(named, "object_key", "left_anti")
    return planned.groupBy("object_key").agg(F.min("root").alias("root"), F.first("size").alias("size")) \
        .select("root", "object_key", "size")


def stored_inventory(stored: DataFrame, prefix: str = INVENTORY_PREFIX) -> DataFrame:
    """Stored objects under ``prefix`` with the last segment of the key."""
    return stored.where(F.col("object_key").startswith(prefix)).select(
        "object_key", F.substring_index("object_key", "/", -1).alias("name"), "size", "modified_at")


def mirror_audit(state: DataFrame, stored: DataFrame, prefix: str = MIRROR_PREFIX) -> DataFrame:
    """Disagreements between the sync state and the store: state rows
    without an object, mirror objects no state row names, and state rows
    sharing their key with another row."""
    keys = stored.select("object_key").distinct()
    missing = state.join(keys, "object_key", "left_anti").select(
        F.lit("missing_object").alias("issue"), "object_key", "url")
    untracked = (stored.where(F.col("object_key").startswith(prefix)).select("object_key").distinct()
                 .join(state.select("object_key"), "object_key", "left_anti")
                 .select(F.lit("untracked").alias("issue"), "object_key", F.lit(None).cast("string").alias("url")))
    shared = shared_key_rows(state).select(F.lit("shared_key").alias("issue"), "object_key", "url")
    return missing.unionByName(untracked).unionByName(shared).distinct()


def shared_key_rows(state: DataFrame) -> DataFrame:
    """State rows whose object key another state URL also names."""
    multi = state.groupBy("object_key").agg(F.count_distinct("url").alias("_n")).where("_n > 1")
    return state.join(multi.select("object_key"), "object_key", "left_semi")


def shared_keys(state: DataFrame) -> DataFrame:
    """Object keys named by at least two distinct state URLs, with the URLs
    in code-point order."""
    return state.groupBy("object_key").agg(
        F.count_distinct("url").alias("n_urls"),
        F.sort_array(F.collect_set("url")).alias("urls")).where(F.col("n_urls") >= 2)


def unversioned_files(changes: DataFrame, probes: DataFrame, state: DataFrame) -> DataFrame:
    """Manifest files whose probe succeeded without a version token: once
    mirrored they are never refreshed."""
    ok_empty = probes.where(F.col("ok") & (F.col("last_modified") == "")).select("url")
    in_state = state.select("url").distinct().withColumn("_m", F.lit(True))
    return (changes.join(ok_empty, "url", "left_semi").join(in_state, "url", "left")
            .select("url", "object_key", F.coalesce("_m", F.lit(False)).alias("mirrored"), "action"))


def mirror_size_check(changes: DataFrame, probes: DataFrame, stored: DataFrame) -> DataFrame:
    """Skipped files whose stored object is missing or differs in size from
    the remote file."""
    skips = changes.where(F.col("action") == "skip").join(
        probes.select("url", F.col("content_length").alias("remote_size")), "url", "left")
    sized = skips.join(stored.select("object_key", F.col("size").alias("stored_size"),
                                     F.lit(True).alias("_present")), "object_key", "left")
    problem = (F.when(F.col("_present").isNull(), F.lit("missing"))
                .when(F.col("remote_size").isNotNull() & F.col("stored_size").isNotNull()
                      & (F.col("remote_size") != F.col("stored_size")), F.lit("size")))
    return (sized.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("url", "object_key", "remote_size", "stored_size", "problem"))


def directory_usage(keys: DataFrame, probes: DataFrame, changes: DataFrame) -> DataFrame:
    """Files and bytes below every remote directory, and how many of these bytes
    the run copies.  A file counts for its own directory and for all above it, up
    to the root (''), so a path makes as many rows as it has names; these are summed
    before the shuffle."""
    names = F.split("rel_path", "/", -1)
    above = F.transform(F.sequence(F.lit(0), F.size(names) - 1), lambda n: F.array_join(F.transform(F.slice(names, F.lit(1), n), lambda s: F.concat(s, F.lit("/"))), ""))
    actions = changes.select("url", F.col("action").isin("insert", "update").alias("copied")).distinct()
    files = keys.select("root", "url", above.alias("directories")).join(probes.select("url", F.col("content_length").alias("size")), "url", "left").join(
        actions, "url", "left")
    none = F.lit(0).cast("long")
    return files.select("root", F.explode("directories").alias("directory"), "size", "copied").groupBy("root", "directory").agg(
        F.count("*").alias("n_files"), F.count_if(F.col("size").isNull()).alias("n_unsized"), F.coalesce(F.sum("size"), none).alias("total_bytes"),
        F.coalesce(F.sum(F.when(F.col("copied"), F.col("size"))), none).alias("copy_bytes"))


def plan_named_roots(roots: DataFrame, pages: DataFrame, probes: DataFrame, state: DataFrame) -> DataFrame:
    """Plan a mirror run for the ``roots`` (root, prefix) that a caller names;
    either may lack its final '/'.

    One row per listed file with its action, where files without a version are
    updated every time, and a 'delete' for each state row under a root that no
    longer lists it.  A root that fails or lists no file gives one 'failed' row
    and changes nothing.
    """
    roots = roots.select(*(F.regexp_replace(c, "([^/])$", "$1/").alias(c) for c in ("root", "prefix"))).distinct().checkpoint()
    manifest = listings.manifest_from_walk(*listings.walk(pages, roots=roots)).checkpoint()
    listed = manifest.where("url is not null").select("root", "url")
    usable = listed.select("root").distinct().withColumn("ok", F.lit(True))
    roots = broadcastable(roots.join(usable, "root", "left").select("root", "prefix", F.coalesce("ok", F.lit(False)).alias("ok")))
    keys = manifest_object_keys(manifest, roots).select("root", "url", "object_key").checkpoint()
    actions = detect_changes(keys.select("url", "object_key").distinct(), probe_versions(probes), state, refresh_unversioned=True)
    files = keys.join(actions, ["url", "object_key"]).select("root", "url", "object_key", "action")
    gone = under(state.select("url", "object_key"), "url", roots.where("ok").select("root"), "root").join(
        listed, ["root", "url"], "left_anti").select("root", "url", "object_key", F.lit("delete").alias("action"))
    nothing = F.lit(None).cast("string")
    failed = roots.where("not ok").select("root", nothing.alias("url"), nothing.alias("object_key"), F.lit("failed").alias("action"))
    return files.unionByName(gone).unionByName(failed)


# 'Sun, 06 Nov 1994 08:49:37 GMT'; the name of the day says nothing more.
HTTP_DATE = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9:]{8} GMT)\z"


def http_date(token: str) -> F.Column:
    """The time that a version token names, null when it is not an HTTP date."""
    return F.try_to_timestamp(F.regexp_extract(token, HTTP_DATE, 1), F.lit("dd MMM yyyy HH:mm:ss z"))


def stale_mirror_files(changes: DataFrame) -> DataFrame:
    """Updates that would replace a mirrored file by an older version."""
    back = F.unix_seconds(http_date("state_last_modified")) - F.unix_seconds(http_date("last_modified"))
    return changes.where("action = 'update'").select(
        "url", "object_key", "last_modified", "state_last_modified", back.alias("seconds_back")).where("seconds_back > 0")


def rebuilt_state(keys: DataFrame, probes: DataFrame, stored: DataFrame) -> DataFrame:
    """A sync state drawn from the store alone: the listed files whose object
    has the remote size and was written no earlier than the remote version.
    Files without a dated version, or sharing their key, are left out, so the
    next run copies them again."""
    own = keys.groupBy("object_key").agg(F.min("url").alias("url"), F.max("url").alias("_other")).where("url = _other")
    remote = probes.where("ok").select("url", "last_modified", "content_length", http_date("last_modified").alias("_dated"))
    return own.join(remote, "url").join(stored, "object_key").where(
        "size = content_length and modified_at >= _dated").select("url", "object_key", "last_modified")


def _plan(spark: SparkSession, data_dir: str, with_store: bool = False) -> MirrorPlan:
    return MirrorPlan(read_table(spark, data_dir, "listing_pages"),
                      read_table(spark, data_dir, "file_probes"),
                      read_table(spark, data_dir, "sync_state"),
                      read_table(spark, data_dir, "stored_objects") if with_store else None)


class FailedActionsError(RuntimeError):
    """Some actions of a mirror run failed; its state was committed."""


def commit_state(plan: MirrorPlan, table: str) -> DataFrame:
    """Write the state after ``plan`` as a new complete snapshot of ``table``."""
    state = SnapshotTable(plan.state.sparkSession, table, ["url"], STATE_SCHEMA)
    state.replace(plan.next_state(), state.next_version())
    return state.read()


def require_success(summary: DataFrame) -> None:
    """Raise FailedActionsError when a summary counts any failure."""
    if failed := summary.agg(F.sum("n_failed")).first()[0]:
        raise FailedActionsError(f"{failed} actions of the mirror run failed")


def run_manifest_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target object key of each manifest file."""
    return _plan(spark, data_dir).keys


def run_probe_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version probe of each remote file."""
    return probe_versions(read_table(spark, data_dir, "file_probes"))


def run_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """insert / update / skip / error for each manifest file."""
    return _plan(spark, data_dir).changes


def run_stale_mirror_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirrored files that the run replaces by an older version."""
    return stale_mirror_files(_plan(spark, data_dir).changes)


def run_directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes below every remote directory."""
    plan = _plan(spark, data_dir)
    return directory_usage(plan.keys, plan.probes, plan.changes)


def run_find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """State entries no longer listed under a crawled root."""
    return _plan(spark, data_dir).orphans.select("url", "object_key", "live_key")


def run_merge_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sync state after one planned run as a new snapshot."""
    return commit_state(_plan(spark, data_dir), work_dir(spark, "merge_state"))


def run_sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the state of one planned run, then count its actions and failures;
    ``require_success`` ends such a run as failed."""
    plan, folder = _plan(spark, data_dir), work_dir(spark, "sync_summary")
    commit_state(plan, f"{folder}/state")
    return write_and_reload(plan.summary(), f"{folder}/summary")


def run_sync_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one outcome row per file a mirror run copies or deletes."""
    return write_and_reload(_plan(spark, data_dir).outcomes(), work_dir(spark, "sync_outcomes"))


def run_purge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stray keys a first mirror of a root deletes."""
    return _plan(spark, data_dir, with_store=True).purge()


def run_stored_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored objects under mirror/, hidden names included."""
    return stored_inventory(read_table(spark, data_dir, "stored_objects"))


def run_mirror_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreements between the sync state and the store."""
    return mirror_audit(read_table(spark, data_dir, "sync_state"), read_table(spark, data_dir, "stored_objects"))


def run_shared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object keys that several state URLs map to."""
    return shared_keys(read_table(spark, data_dir, "sync_state"))


def run_unversioned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files without a version token."""
    plan = _plan(spark, data_dir)
    return unversioned_files(plan.changes, plan.probes, plan.state)


def run_mirror_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped files whose stored object is missing or differs in size."""
    plan = _plan(spark, data_dir, with_store=True)
    return mirror_size_check(plan.changes, plan.probes, plan.stored)


# What the table-only mirror reports return, stated in DuckDB SQL.
PROBE_VERSIONS_SQL = """
WITH l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY url ORDER BY probed_at DESC, probe_id DESC) AS rn
           FROM file_probes)
SELECT url, probed_at, COALESCE(head_status = 200 AND error IS NULL, false) AS ok,
       CASE WHEN head_status = 200 AND error IS NULL THEN COALESCE(last_modified, '') END AS last_modified,
       get_status, content_length, error
FROM l WHERE rn = 1
"""

STORED_INVENTORY_SQL = f"""
SELECT object_key, string_split(object_key, '/')[-1] AS name, size, modified_at
FROM stored_objects WHERE starts_with(object_key, '{INVENTORY_PREFIX}')
"""

SHARED_KEYS_SQL = """
SELECT object_key, COUNT(DISTINCT url) AS n_urls, list_sort(list(DISTINCT url)) AS urls
FROM sync_state GROUP BY object_key HAVING COUNT(DISTINCT url) >= 2
"""

MIRROR_AUDIT_SQL = f"""
WITH shared AS (SELECT object_key FROM sync_state GROUP BY object_key HAVING COUNT(DISTINCT url) > 1)
SELECT DISTINCT 'missing_object' AS issue, object_key, url FROM sync_state
 WHERE object_key NOT IN (SELECT object_key FROM stored_objects)
UNION
SELECT DISTINCT 'untracked', object_key, NULL FROM stored_objects
 WHERE starts_with(object_key, '{MIRROR_PREFIX}') AND object_key NOT IN (SELECT object_key FROM sync_state)
UNION
SELECT DISTINCT 'shared_key', object_key, url FROM sync_state WHERE object_key IN (SELECT object_key FROM shared)
"""
