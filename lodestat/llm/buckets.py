"""Comparing all members of hash buckets inside tasks, however large a bucket is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A group with at least one row in so many of all is sent to every task, so there
# are never more such groups than that.
MOST_LARGE_GROUPS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``groups``, which have unique ``keys`` and n, their
    number of rows.  Both are written tables.

    A shuffle would send all rows of a large group to one task.  So large groups,
    whose number is bounded, are broadcast, and only the others shuffle.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    is_large = F.col("n") * MOST_LARGE_GROUPS >= total
    large = F.broadcast(groups.where(is_large))
    others = rows.join(large.select(*keys), keys, "left_anti").join(groups.where(~is_large), keys)
    return rows.join(large, keys).unionByName(others)


def deal_blocks(members: DataFrame, block: int) -> DataFrame:
    """Deal bucket members (id, bucket, n, where n is the bucket's size) into
    groups of bounded size in which every two members of a bucket meet.

    A bucket is cut into blocks of about ``block`` members, and each two
    blocks meet in a group of their own, so the groups of a large bucket
    spread over many tasks.  Adds side (the member's block), two_blocks (the
    group joins two different blocks) and group.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    rows = members.withColumn("side", F.pmod(F.xxhash64("id", "bucket"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return rows.withColumn("two_blocks", F.col("side") != F.col("other")).withColumn(
        "group", F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other"))).drop("other", "n")


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key`` in batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if held and held[-1].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut anew so that none ends inside a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        start = int(np.searchsorted(keys, keys[-1]))
        if start or held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def smallest_reachable(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id it reaches."""
    reach = ids.copy()
    while True:
        lower = np.minimum(reach, np.where(linked, reach[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == reach).all():
            return reach
        reach = lower
