"""The object store the mirror and the API ingest write into.

Objects are files under a root folder of any filesystem pyarrow supports
(local, HDFS, S3 and others by URI).  The store object holds only the root
URI, so it pickles into executor tasks; each task opens its own
filesystem handle.  A put writes to a temporary name and then moves it into
place, so a retried or lost task never leaves half an object under a key,
and deletes are idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestat.session import work_dir
from lodestat.sources.tables import write_and_reload

PARTIAL_MARK = ".partial-"


class ObjectStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _open(self) -> tuple[pafs.FileSystem, str]:
        if "://" in self.root:
            # Spark's name for S3 is s3a, pyarrow's is s3.
            return pafs.FileSystem.from_uri(self.root.replace("s3a://", "s3://", 1))
        root = self.root[len("file:"):] if self.root.startswith("file:") else self.root
        return pafs.LocalFileSystem(), root

    def _path(self, base: str, key: str) -> str:
        return f"{base}/{key}"

    def put(self, key: str, chunks: Iterable[bytes]) -> int:
        """Store the bytes of ``chunks`` under ``key``; returns the size.  When
        ``chunks`` raises, an object already there stays as it is."""
        fs, base = self._open()
        final = self._path(base, key)
        parent = final.rsplit("/", 1)[0]
        fs.create_dir(parent, recursive=True)
        tmp = f"{final}{PARTIAL_MARK}{uuid.uuid4().hex}"
        size = 0
        try:
            with fs.open_output_stream(tmp) as out:
                for chunk in chunks:
                    out.write(chunk)
                    size += len(chunk)
        except Exception:
            fs.delete_file(tmp)
            raise
        fs.move(tmp, final)
        return size

    def delete(self, key: str) -> bool:
        """Delete ``key``; True when it existed."""
        fs, base = self._open()
        path = self._path(base, key)
        if fs.get_file_info(path).type == pafs.FileType.NotFound:
            return False
        fs.delete_file(path)
        return True

    def read(self, key: str) -> bytes | None:
        fs, base = self._open()
        path = self._path(base, key)
        if fs.get_file_info(path).type == pafs.FileType.NotFound:
            return None
        with fs.open_input_stream(path) as f:
            return f.read()

    def list_folder(self, folder: str) -> Iterator[tuple[str, int | None, datetime | None]]:
        """(key, size, modified) of what lies directly in ``folder``, names
        starting with '_' or '.' and empty objects included.  Folders end in '/'
        and have no size."""
        fs, base = self._open()
        path = self._path(base, folder.rstrip("/")) if folder else base
        if fs.get_file_info(path).type != pafs.FileType.Directory:
            return
        for info in fs.get_file_info(pafs.FileSelector(path)):
            key = info.path[len(base) + 1:]
            if info.type == pafs.FileType.Directory:
                yield f"{key}/", None, None
            elif info.type == pafs.FileType.File:
                yield key, info.size, info.mtime

    def list_prefix(self, prefix: str) -> Iterator[tuple[str, int, datetime]]:
        """(key, size, modified) of every object under ``prefix``."""
        for key, size, modified in self.list_folder(prefix):
            if size is None:
                yield from self.list_prefix(key)
            else:
                yield key, size, modified


INVENTORY_SCHEMA = "object_key string, size long, modified_at timestamp"


# Listings that run at once, and rows handed on at a time.
LISTING_TASKS, LISTED_ROWS = 64, 10_000


def list_objects(prefixes: DataFrame, store: ObjectStore) -> DataFrame:
    """Inventory of the objects under each ``prefix`` row.

    Folders are listed one by one, level after level, each level spread over many
    tasks, so a large prefix is no single task's work.  Every level is written
    before the next one begins.
    """
    spark, folder = prefixes.sparkSession, work_dir(prefixes.sparkSession, "inventory")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = (row for name in pdf["object_key"] for row in store.list_folder(name))
            while part := list(islice(rows, LISTED_ROWS)):
                yield pd.DataFrame(part, columns=["object_key", "size", "modified_at"]).astype({"size": "Int64"})

    level, levels = prefixes.select(F.col("prefix").alias("object_key")), []
    while (n_folders := level.count()) or not levels:
        levels.append(f"{folder}/level={len(levels)}")
        spread = level.repartition(max(1, min(n_folders, LISTING_TASKS)))
        level = write_and_reload(spread.mapInPandas(run, INVENTORY_SCHEMA), levels[-1]).where("size is null").select("object_key")
    return spark.read.schema(INVENTORY_SCHEMA).parquet(*levels).where("size is not null")


DELETE_SCHEMA = "object_key string, deleted boolean, error string"


def delete_objects(keys: DataFrame, store: ObjectStore) -> DataFrame:
    """Delete the ``object_key`` rows' objects; one outcome row per key."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for key in pdf["object_key"]:
                try:
                    out.append((key, store.delete(key), None))
                except OSError as exc:
                    out.append((key, False, f"delete failed: {exc}"))
            yield pd.DataFrame(out, columns=["object_key", "deleted", "error"])

    return keys.select("object_key").mapInPandas(run, DELETE_SCHEMA)


def now_utc() -> datetime:
    return datetime.now(timezone.utc)
