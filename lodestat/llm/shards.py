"""Shards of equal row counts that keep linked documents together.

Documents with the same text are linked.  Groups of linked documents are packed
largest first, each into one shard that has room for all of it.  Unlinked
documents then fill every shard up to its exact size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.llm.numbering import number_within
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload

N_SHARDS = 16


def quotas(n_rows: int, n_shards: int) -> list[int]:
    """Shard sizes that differ by one at most."""
    return [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]


def spread(count: int, size: int, free: list[int]) -> list[int]:
    """How many of ``count`` groups of ``size`` rows go to each shard, so that
    the free rows left are as even as they can be.  Fewer than ``count`` in
    total when no more fit."""
    low, high = 0, max(free) + 1    # free rows to leave in every shard
    while high - low > 1:
        middle = (low + high) // 2
        if sum(max(0, f - middle) // size for f in free) >= count:
            low = middle
        else:
            high = middle
    taken = [max(0, f - low) // size for f in free]
    excess = max(0, sum(taken) - count)
    for s in sorted(range(len(free)), key=lambda s: free[s] - size * taken[s]):
        if excess and taken[s]:
            taken[s], excess = taken[s] - 1, excess - 1
    return taken


def pack(sizes: dict[int, int], free: list[int]) -> tuple[list[tuple[int, int, int, int, int, int]], list[int]]:
    """Places for groups of linked documents, and the free rows left.

    ``sizes`` holds how many groups there are of each size, ``free`` the free
    rows of each shard.  A place (size, first, last, shard, start, end) says
    that the groups numbered first to last - 1 of that size have their members
    start to end - 1 in the shard.  A group is divided only when no shard has
    room for all of it, and then over as few as possible.
    """
    free, places = list(free), []
    for size in sorted(sizes, reverse=True):
        done = 0
        for s, n in enumerate(spread(sizes[size], size, free)):
            if n:
                places.append((size, done, done + n, s, 0, size))
                free[s] -= n * size
                done += n
        for group in range(done, sizes[size]):
            start = 0
            while start < size:
                enough = [s for s, f in enumerate(free) if f >= size - start]
                s = min(enough, key=free.__getitem__) if enough else free.index(max(free))
                end = min(size, start + free[s])
                places.append((size, group, group + 1, s, start, end))
                free[s] -= end - start
                start = end
    return places, free


def assign_shards(rows: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """``rows`` with shard and slot (gapless from 0 within the shard).

    ``rows`` has doc_id and link, the key that linked documents share; both may
    be null or repeat (null links are a group too).  Other columns pass
    through, except ``shard`` and ``slot``, which are replaced.  Shard sizes
    differ by one at most.  A group is divided only when no shard has room for
    all of it beside the larger groups.
    """
    spark = rows.sparkSession
    rows = write_and_reload(rows.drop("shard", "slot"), work_dir(spark, "shards"))
    quota = quotas(rows.count(), n_shards)
    linked = number_within(rows.groupBy("link").agg(F.count("*").alias("_size")).where("_size > 1"), "_size", ["link"], "_number")
    linked = linked.withColumnRenamed("link", "_link")
    together = F.col("link").eqNullSafe(F.col("_link"))
    # One number per group size is all that reaches the driver.
    places, free = pack({r["_size"]: r["n"] for r in linked.groupBy("_size").agg(F.count("*").alias("n")).collect()}, quota)
    places = spark.createDataFrame(places, "_size long, _since long, _until long, shard int, _from long, _end long")
    spans = linked.join(F.broadcast(places), "_size").where("_number >= _since and _number < _until").select(
        "_link", "shard", "_from", "_end")
    members = number_within(rows.join(linked, together, "left_semi"), "link", ["doc_id"], "_member")
    placed = members.join(spans, together & (F.col("_member") >= F.col("_from")) & (F.col("_member") < F.col("_end")))
    placed = number_within(placed.drop("_member", "_link", "_from", "_end"), "shard", ["link", "doc_id"], "slot")

    # The unlinked documents fill the gaps in order.
    loose = rows.join(linked, together, "left_anti")
    loose = number_within(loose.withColumn("_all", F.lit(0)), "_all", ["doc_id", "link"], "_rank").drop("_all")
    shard, slot, at = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s, gap in enumerate(free):
        here = (F.col("_rank") >= at) & (F.col("_rank") < at + gap)
        shard = F.when(here, F.lit(s)).otherwise(shard)
        slot = F.when(here, F.col("_rank") - at + (quota[s] - gap)).otherwise(slot)
        at += gap
    filled = loose.withColumn("shard", shard).withColumn("slot", slot).drop("_rank")
    return placed.unionByName(filled)


def run_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies together."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("link"))
    return assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
