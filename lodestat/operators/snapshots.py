"""Keyed tables kept as a series of Parquet versions.

A version is a folder ``v=<number>``.  ``replace`` writes the whole table into
one; ``merge`` writes only the buckets of keys that a batch touches, and readers
take every bucket from the newest version that holds it.  Spark's committer marks
a finished folder with ``_SUCCESS`` and readers only use finished folders, so a
crash never exposes half a change.  Nothing is ever deleted: a version that is
written again gets a folder of its own, and the newest one counts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodestat.session import work_dir
from lodestat.sources.tables import path_exists, write_and_reload

VERSION_PREFIX = "v="
BUCKETS = 64              # of a new table; choose more for one beyond a few hundred GB
# A merge that would leave more versions than this to look through rewrites all buckets.
MOST_VERSIONS = 100


def _list(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on any Hadoop-compatible filesystem."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def finished_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of every finished version under ``path``, newest version first."""
    tries: dict[int, dict[int, str]] = {}
    for name in _list(spark, path):
        number, _, again = name.removeprefix(VERSION_PREFIX).partition(".")
        if name.startswith(VERSION_PREFIX) and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            tries.setdefault(int(number), {})[int(again or 0)] = f"{path}/{name}"
    return {version: tries[version][max(tries[version])] for version in sorted(tries, reverse=True)}


def finished_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the finished versions under ``path``, ascending."""
    return sorted(finished_folders(spark, path))


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{version:012d}"


def new_folder(spark: SparkSession, path: str, version: int) -> str:
    """A folder for ``version`` that no earlier attempt has used."""
    base, tries = version_path(path, version), 0
    while path_exists(spark, f"{base}.{tries}" if tries else base):
        tries += 1
    return f"{base}.{tries}" if tries else base


class SnapshotTable:
    """A keyed table at ``path``, changed as a whole or bucket by bucket.  It has
    one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str | StructType, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.buckets = buckets

    def next_version(self) -> int:
        return max(finished_versions(self.spark, self.path), default=0) + 1

    def _bucket(self) -> Column:
        """A row's bucket; a null key part (a null year) is a key like any other."""
        typed = [F.col(k).cast(self.schema[k].dataType) for k in self.keys]
        return F.pmod(F.xxhash64(*typed), F.lit(self.buckets)).cast("int")

    def _live(self, before: int | None) -> tuple[str | None, dict[int, str], int]:
        """The newest whole version, the folders of buckets written since, and
        how many versions were looked through."""
        found: dict[int, str] = {}
        seen = 0
        for version, folder in finished_folders(self.spark, self.path).items():
            if before is not None and version >= before:
                continue
            seen += 1
            names = [n for n in _list(self.spark, folder) if n != "_SUCCESS"]
            parts = [n for n in names if n.startswith(("all=", "some="))]
            if names and not parts:
                return folder, found, seen
            for part in parts:
                self.buckets = int(part.partition("=")[2])
                for name in _list(self.spark, f"{folder}/{part}"):
                    found.setdefault(int(name.partition("=")[2]), f"{folder}/{part}/{name}")
            if any(p.startswith("all=") for p in parts):
                break
        return None, found, seen

    def _rows(self, live: tuple[str | None, dict[int, str], int], wanted: set[int] | None = None) -> DataFrame:
        whole, found, _ = live
        folders = [folder for bucket, folder in found.items() if wanted is None or bucket in wanted]
        rows = self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)
        if whole is None:
            return rows
        base = self.spark.read.schema(self.schema).parquet(whole)
        if found:
            base = base.where(~self._bucket().isin(*found))
        return rows.unionByName(base if wanted is None else base.where(self._bucket().isin(*wanted)))

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of its latest finished version (older than ``before`` when
        given); empty when there is none."""
        return self._rows(self._live(before))

    def merge(self, changes: DataFrame, version: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write version ``version``: in every bucket that ``changes`` has keys
        in, the rows become ``combine(old rows, changes)``; other buckets stay as
        they are.  A version that is finished already stays, so a repeated
        micro-batch changes nothing."""
        if version in finished_folders(self.spark, self.path):
            return
        live = self._live(version)
        changes = write_and_reload(changes, work_dir(self.spark, "merge"))
        touched = {row[0] for row in changes.groupBy(self._bucket()).agg(F.lit(1)).collect()}
        scope = "some"
        if live[2] >= MOST_VERSIONS:
            scope, touched = "all", set(range(self.buckets))
        names = self.schema.names
        merged = combine(self._rows(live, touched), changes).select(*names, self._bucket().alias("bucket"))
        # A rebalanced bucket that is large is written by several tasks.
        merged.hint("rebalance", "bucket").withColumn(scope, F.lit(self.buckets)).write.partitionBy(scope, "bucket").parquet(
            new_folder(self.spark, self.path, version))

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Write version ``version``, with ``rows`` in place of those of equal keys."""

        def replaced(old: DataFrame, new: DataFrame) -> DataFrame:
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in self.keys])
            keys = new.select(*[F.col(k).alias(f"_new_{k}") for k in self.keys])
            return old.join(keys, same, "left_anti").unionByName(new.select(*self.schema.names))

        self.merge(rows, version, replaced)

    def refresh(self, rows: DataFrame) -> DataFrame:
        """Bring the table up to ``rows``, which hold every key it has: only keys
        whose rows differ are merged, and nothing is written when none do."""
        if not finished_folders(self.spark, self.path):
            self.merge(rows.select(*self.schema.names), 1, lambda old, new: new)
            return self.read()
        old, new = self.read(), write_and_reload(rows.select(*self.schema.names), work_dir(self.spark, "merge"))
        differing = new.subtract(old).union(old.subtract(new)).select(*[F.col(k).alias(f"_{k}") for k in self.keys]).distinct()
        differing = write_and_reload(differing, work_dir(self.spark, "merge"))
        if not differing.isEmpty():
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
            self.upsert(new.join(differing, same, "left_semi"), self.next_version())
        return self.read()

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write version ``version`` holding exactly ``rows``."""
        rows.select(*self.schema.names).write.parquet(new_folder(self.spark, self.path, version))
