"""One incremental mirror run: plan from tables, copy, delete, commit.

The run reads a complete snapshot of the sync state before changing
anything, crawls and plans with ``MirrorPlan``, copies new and changed
files to their keys, deletes orphans (or, for a root mirrored for the first
time, the stray keys under its prefix), writes every per-file outcome once,
derives the next state from those outcomes and writes it as a new
snapshot.  It raises at the end when anything failed; successful copies
are committed first, so the next run does not repeat them.
"""

from __future__ import annotations

import hashlib
import http.client
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.operators.snapshots import SnapshotTable, finished_versions
from lodestat.plans.listings import crawl_live, crawl_manifest
from lodestat.operators.relational import broadcastable
from lodestat.plans.mirror import STATE_SCHEMA, MirrorPlan, manifest_object_keys, probe_files, probe_versions, rebuilt_state, under
from lodestat.session import work_dir
from lodestat.sources.http import Response, RetryPolicy, request_with_retries
from lodestat.sources.store import ObjectStore, delete_objects
from lodestat.sources.tables import read_table, small_batches, write_and_reload

COPY_SCHEMA = "url string, object_key string, last_modified string, action string, error string, " \
              "size long, sha256 string"


class MirrorSyncError(RuntimeError):
    """A mirror run finished with failures; its state was committed."""

    def __init__(self, message: str, run: "SyncRun"):
        super().__init__(message)
        self.run = run


@dataclass
class SyncRun:
    next_state: DataFrame
    outcomes: DataFrame
    summary: DataFrame
    failed_roots: DataFrame

    def failures(self) -> int:
        row = self.summary.agg(F.sum("n_failed").alias("f")).first()
        extra = self.failed_roots.count()
        return int(row["f"] or 0) + extra

    def raise_for_failures(self) -> None:
        n = self.failures()
        if n:
            raise MirrorSyncError(f"mirror run finished with {n} failures", self)


def store_file(row: dict, store: ObjectStore, fetch, policy: RetryPolicy) -> tuple[str | None, int | None, str | None]:
    """Copy one file chunk by chunk: (error, size, SHA-256 of the written
    bytes).  A transfer that breaks off is repeated like a failed request."""
    digest, size = None, None

    def transfer(row: dict) -> Response:
        nonlocal digest, size
        resp = fetch(row)
        if resp.status != 200:
            return resp
        digest = hashlib.sha256()

        def hashed() -> Iterator[bytes]:
            for chunk in resp.parts():
                digest.update(chunk)
                yield chunk

        try:
            size = store.put(row["object_key"], hashed())
        except (OSError, http.client.HTTPException) as exc:
            return Response(None, error=f"{type(exc).__name__}: {exc}")
        return resp

    last = request_with_retries(transfer, row, policy)[-1]
    if last.status != 200:
        return f"download failed: {last.error or last.status or 'none'}", None, None
    return None, size, digest.hexdigest()


def copy_files(rows: DataFrame, store: ObjectStore, fetch, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Download each row's ``url`` (with retries) and store it under its
    ``object_key``.  Only a whole 200 is stored; anything else is an error and
    leaves the old object.  One outcome row per file.  Files that share a key
    are copied one after another, so the one with the largest URL stays."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            done = [store_file(row, store, fetch, policy) for row in pdf.to_dict("records")]
            outcome = pd.DataFrame(done, columns=["error", "size", "sha256"]).astype({"size": "Int64"})
            yield pd.concat([pdf[["url", "object_key", "last_modified", "action"]].reset_index(drop=True), outcome], axis=1)

    dealt = small_batches(rows).repartition(policy.max_requests, "object_key").sortWithinPartitions("object_key", "url")
    return dealt.mapInPandas(run, COPY_SCHEMA)


def sync_mirror(plan: MirrorPlan, store: ObjectStore, fetch, out_dir: str, state_table: str,
                version: int, policy: RetryPolicy = RetryPolicy()) -> SyncRun:
    """Apply ``plan``.  ``fetch`` downloads one plan row (see
    lodestat.sources.http); the next state is written as version
    ``version`` of the snapshot table at ``state_table``."""
    spark = plan.state.sparkSession
    # Per root: crawled without failure and listing at least one file.  A
    # handful of rows; the copies used as the build side of a join are
    # broadcast after a size check.
    root_stats = plan.manifest.groupBy("root").agg(
        ((F.count_if(F.col("error").isNotNull()) == 0) & (F.count("url") > 0)).alias("usable"))
    # A root without any file has no manifest row, but was visited.
    failed_roots = plan.visited.join(root_stats.where("usable"), "root", "left_anti")
    state_roots = under(plan.state.select("url"), "url", root_stats.select("root"), "root").select("root").distinct()
    usable = broadcastable(root_stats.where("usable").select("root"))
    seen_before = broadcastable(root_stats.where("usable").join(state_roots, "root", "left_semi").select("root"))
    first_run = broadcastable(root_stats.where("usable").join(state_roots, "root", "left_anti").select("root"))

    # Copies: insert and update rows of usable roots (a root without files
    # changes nothing under it).
    changes = plan.changes.join(plan.keys.select("url", "root"), "url")
    todo = changes.join(usable, "root", "left_semi")
    copies = copy_files(todo.where(F.col("action").isin("insert", "update")), store, fetch, policy)
    # A file that could not be checked is a failure even when its probe
    # carries no error text.
    checks = (todo.where(F.col("action") == "error")
              .join(plan.probes.select("url", "error", F.lit(True).alias("_probed")), "url", "left")
              .select("url", "object_key", "last_modified", "action",
                      F.when(F.col("_probed").isNull(), F.lit("no probe"))
                      .otherwise(F.coalesce("error", F.lit("probe failed"))).alias("error")))

    # Deletes: orphans of roots seen before, stray keys of first-run roots.
    orphans = under(plan.orphans, "url", seen_before, "root").drop("root").distinct()
    stray = plan.purge().join(first_run, "root", "left_semi") if plan.stored is not None \
        else spark.createDataFrame([], "root string, object_key string, size long")
    to_delete = orphans.where(~F.col("live_key")).select("object_key").unionByName(stray.select("object_key")) \
        .distinct()
    deleted = delete_objects(to_delete, store)

    outcomes = write_and_reload(
        copies.withColumn("kept_object", F.lit(False))
        .unionByName(checks.withColumn("kept_object", F.lit(False)), allowMissingColumns=True)
        .unionByName(orphans.join(deleted, "object_key", "left").select(
            "url", "object_key", "last_modified",
            F.lit("delete").alias("action"), F.col("error"), F.col("live_key").alias("kept_object")), allowMissingColumns=True)
        .unionByName(stray.join(deleted, "object_key", "left").select(
            F.lit(None).cast("string").alias("url"), "object_key",
            F.lit(None).cast("string").alias("last_modified"), F.lit("purge").alias("action"),
            F.col("error"), F.lit(False).alias("kept_object")), allowMissingColumns=True),
        f"{out_dir}/outcomes")

    copied = outcomes.where(F.col("action").isin("insert", "update") & F.col("error").isNull()) \
        .select("url", "object_key", "last_modified")
    removed = outcomes.where((F.col("action") == "delete") & F.col("error").isNull()).select("url")
    next_state = plan.state.join(copied.select("url").unionByName(removed), "url", "left_anti") \
        .unionByName(copied)
    table = SnapshotTable(spark, state_table, ["url"], STATE_SCHEMA)
    table.replace(next_state, version)
    committed = table.read()

    skips = changes.where(F.col("action") == "skip").select("action", F.lit(None).cast("string").alias("error"))
    summary = outcomes.where(F.col("action") != "purge").select("action", "error").unionByName(skips) \
        .groupBy("action").agg(F.count(F.lit(1)).alias("n"),
                               F.count_if(F.col("error").isNotNull()).alias("n_failed"))
    return SyncRun(committed, outcomes, summary, failed_roots)


def store_after(stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What the store holds after a run that found the ``stored`` objects there:
    object_key, copied (written by the run), size, and the SHA-256 digest of
    written objects."""
    written = outcomes.where("action in ('insert', 'update') and error is null").groupBy("object_key").agg(
        F.max_by(F.struct("size", "sha256"), "url").alias("last")).select(
        "object_key", F.lit(True).alias("copied"), "last.size", "last.sha256")
    removed = outcomes.where("action in ('delete', 'purge') and error is null and not kept_object").select("object_key")
    left = stored.join(removed.unionByName(written.select("object_key")), "object_key", "left_anti")
    return left.select("object_key", F.lit(False).alias("copied"), "size",
                       F.lit(None).cast("string").alias("sha256")).unionByName(written)


def read_state(spark, path: str) -> DataFrame:
    """The latest complete sync-state snapshot at ``path`` (empty when
    there is none), materialised before the run changes anything."""
    return SnapshotTable(spark, path, ["url"], STATE_SCHEMA).read().checkpoint()


def folder(address: str) -> str:
    """An address or key prefix with the slash that ends a folder."""
    return address if address.endswith("/") else f"{address}/"


def run_mirror(spark, roots: list[str], store: ObjectStore, state_path: str, out_dir: str,
               fetch_get, fetch_head, stored: DataFrame | None = None,
               policy: RetryPolicy = RetryPolicy(), prefixes: dict[str, str] | None = None,
               refresh_unversioned: bool = False, fetch_file=None) -> SyncRun:
    """One mirror run against the live server: snapshot the state, crawl
    the roots, probe every listed file, copy, delete, commit the next state
    as a new snapshot, then raise when anything failed.  ``prefixes`` names
    the key prefix of roots that shall not have the usual one; ``fetch_file``
    downloads the files when ``fetch_get``, which reads the listings, shall not
    (``UrlTransport(stream=True)`` holds no file whole)."""
    roots = [folder(r) for r in roots]
    state = read_state(spark, state_path)
    manifest, visits, _ = crawl_live(spark, roots, fetch_get, policy=policy)
    probes = probe_files(manifest.where(F.col("url").isNotNull()), fetch_head, policy).checkpoint()
    plan = MirrorPlan(None, probes, state, stored, manifest=manifest, visited=visits.select("root").distinct(),
                      prefixes={folder(r): folder(p) for r, p in (prefixes or {}).items()},
                      refresh_unversioned=refresh_unversioned)
    versions = finished_versions(spark, state_path)
    run = sync_mirror(plan, store, fetch_file or fetch_get, out_dir, state_path, (versions[-1] + 1) if versions else 1, policy)
    run.raise_for_failures()
    return run


def run_rebuilt_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new state snapshot from the store's inventory and return it."""
    keys = manifest_object_keys(crawl_manifest(read_table(spark, data_dir, "listing_pages")).checkpoint())
    probes = probe_versions(read_table(spark, data_dir, "file_probes"))
    table = SnapshotTable(spark, work_dir(spark, "rebuilt_state"), ["url"], STATE_SCHEMA)
    table.replace(rebuilt_state(keys, probes, read_table(spark, data_dir, "stored_objects")), 1)
    return table.read()
