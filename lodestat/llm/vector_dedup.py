"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, where a cosine is a distance.  Each of
several tables projects them on a few random Gaussian directions and cuts every
projection into steps; vectors that share all steps of a table meet in a
bucket.  A bucket first holds short sketches only; the vectors themselves are
fetched for members whose sketches are alike, and compared by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.llm.batches import gathered, small_batches
from lodestat.llm.buckets import deal_blocks, groups, smallest_reachable, whole_groups
from lodestat.llm.components import connected_components
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload

MIN_COSINE = 0.95
STEP = 2.0              # width of a quantisation step, in units of the projections' spread
RECALL = 0.9999         # chance that a pair just at the threshold meets
BUCKET_VECTORS = 128    # unrelated vectors that may share a bucket
BLOCK = 1024            # vectors compared at once; larger buckets are cut into blocks
SKETCH_BITS = 128       # signs of random projections
SKETCH_MISS = 1e-6      # chance that the sketches of a pair just at the threshold differ too much
SIFT_BYTES = 1 << 20    # of sketches held against each other at once, or one group
SEED = 20240607


def meeting_chance(distance: float, step: float = STEP) -> float:
    """Chance that two points at ``distance`` fall in the same step of one
    random projection."""
    t = step / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def table_shape(n_vectors: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """(tables, projections per table).  More vectors need more projections to
    keep unrelated ones apart, and then more tables to keep the recall."""
    near, far = (meeting_chance(math.sqrt(2 - 2 * c)) for c in (min_cosine, 0.0))
    projections = max(1, math.ceil(math.log(max(2, n_vectors / BUCKET_VECTORS)) / -math.log(far)))
    return math.ceil(math.log(1 - RECALL) / math.log(1 - near ** projections)), projections


def bucket_codes(vectors: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """One 64-bit bucket code per vector and table."""
    dim = vectors.shape[1]
    draw = np.random.default_rng([SEED, dim])
    directions = draw.standard_normal((dim, tables * projections))
    steps = np.floor(vectors @ directions / STEP + draw.random(tables * projections)).astype(np.int64)
    mix = draw.integers(1, 1 << 62, projections, dtype=np.int64) * 2 + 1
    return (steps.reshape(len(vectors), tables, projections) * mix).sum(axis=2) ^ dim


def most_flips(min_cosine: float = MIN_COSINE) -> int:
    """Number of bits in which the sketches of a near pair may differ; each
    bit differs with a chance in proportion to the pair's angle."""
    chance = math.acos(min_cosine) / math.pi
    flips, beyond = 0, 1 - (1 - chance) ** SKETCH_BITS
    while beyond > SKETCH_MISS:
        flips += 1
        beyond -= math.comb(SKETCH_BITS, flips) * chance ** flips * (1 - chance) ** (SKETCH_BITS - flips)
    return flips


def sketches(vectors: np.ndarray) -> list[bytes]:
    dim = vectors.shape[1]
    directions = np.random.default_rng([SEED, dim, SKETCH_BITS]).standard_normal((dim, SKETCH_BITS))
    return [row.tobytes() for row in np.packbits(vectors @ directions > 0, axis=1)]


def unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest entry first keeps
    squares of extreme values finite."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def hash_vectors(vectors: DataFrame, tables: int, projections: int) -> DataFrame:
    """(id, weight, v, codes, sketch) of every usable vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("v").to_pylist()
            codes, signs = [None] * len(rows), [None] * len(rows)
            for dim in {len(r) for r in rows}:
                at = [i for i, r in enumerate(rows) if len(r) == dim]
                alike = unit(np.array([rows[i] for i in at], float))
                for i, c, s in zip(at, bucket_codes(alike, tables, projections), sketches(alike)):
                    codes[i], signs[i] = c, s
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int64())), pa.array(signs, pa.binary())],
                                             names=["id", "weight", "v", "codes", "sketch"])

    return small_batches(vectors).select("id", "weight", "v").mapInArrow(
        run, f"id long, weight long, v {dict(vectors.dtypes)['v']}, codes array<long>, sketch binary")


def have_partner(rows: pa.Table, flips: int) -> np.ndarray:
    """Which rows have another row of their group, of the other block where two
    blocks meet, whose sketch differs in at most ``flips`` bits.  Rows are
    sorted by group; every row is held against the next one of its group, then
    the one after, all groups at once."""
    group, side, two = (rows.column(c).to_numpy() for c in ("group", "side", "two_blocks"))
    bits = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(rows), -1)
    edges = np.flatnonzero(group[1:] != group[:-1]) + 1
    end = np.repeat([*edges, len(group)], np.diff([0, *edges, len(group)]))
    found, at, ahead = np.zeros(len(group), bool), np.arange(len(group)), 1
    while len(at := at[at + ahead < end[at]]):
        near = np.bitwise_count(bits[at] ^ bits[at + ahead]).sum(axis=1, dtype=int) <= flips
        near &= ~two[at] | (side[at] != side[at + ahead])
        found[at[near]] = found[at[near] + ahead] = True
        ahead += 1
    return found


def matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().astype(kind).reshape(len(values), -1)


def compare(rows: pa.Table, tables: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, links found, smallest id reachable) of a bucket's vectors, or of
    two of its blocks.  A pair that already met in an earlier table is not
    counted again."""
    ids, side = rows.column("id").to_numpy(), rows.column("side").to_numpy()
    weight, v, codes = rows.column("weight").to_numpy(), matrix(rows.column("v"), float), matrix(rows.column("codes"), np.int64)
    table = rows.column("table")[0].as_py()
    v = unit(v)
    near = v @ v.T >= min_cosine
    np.fill_diagonal(near, False)
    if rows.column("two_blocks")[0].as_py():
        near &= side[:, None] != side[None, :]
    links = np.zeros(len(ids), np.int64)
    for i in np.flatnonzero(near.any(axis=1)):
        others = np.flatnonzero(near[i])
        fresh = others[~(codes[others, :table] == codes[i, :table]).any(axis=1)] if table else others
        links[i] = weight[fresh].sum()
    return ids, links, smallest_reachable(ids, near)


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``vectors``: the id, n_links (other vectors at ``min_cosine``
    or more), component_id (smallest id reachable over links) and kept (the row
    stands for its component).

    Vectors that are null, empty, all zero or hold null or non-finite entries
    link with nothing, as do vectors of different lengths; other columns are
    ignored.  Equal vectors are compared once and counted as often as they
    occur.  A repeated id counts as separate vectors of one node; rows without
    id return with no links and a null component.  Buckets larger than BLOCK
    are compared block by block in different tasks, so links are never lost;
    no table of pairs is written.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"))
    usable = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "v", lambda x: x != 0)
    key = F.when(usable & F.col("id").isNotNull(), F.struct(F.xxhash64("v"), F.xxhash64(F.lit(1), "v")))
    rows = write_and_reload(rows.withColumn("key", key), work_dir(spark, "vector_links"))
    distinct = rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("weight"))
    found = distinct.count()
    tables, projections = table_shape(found, min_cosine)
    single = rows.join(distinct, "key").where("id = first").dropDuplicates(["id", "key"]).select(
        F.monotonically_increasing_id().alias("id"), "key", "first", "weight", "v")
    single = write_and_reload(single, work_dir(spark, "vector_links"))
    hashed = write_and_reload(hash_vectors(single, tables, projections), work_dir(spark, "vector_links"))

    members = hashed.select("id", "sketch", F.posexplode("codes").alias("table", "code")).withColumn(
        "bucket", F.xxhash64("table", "code"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    meets = deal_blocks(members.join(sizes, "bucket").drop("code"), BLOCK).select(
        "id", "table", "side", "two_blocks", "group", "sketch").repartition("group").sortWithinPartitions("group")
    flips = most_flips(min_cosine)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(gathered(batches, SIFT_BYTES), "group"):
            yield from rows.drop(["sketch"]).filter(pa.array(have_partner(rows, flips))).to_batches()

    likely = write_and_reload(meets.mapInArrow(sift, "id long, table int, side int, two_blocks boolean, group long"),
                              work_dir(spark, "vector_links"))
    ready = likely.join(hashed.drop("sketch"), "id").repartition("group").sortWithinPartitions("group")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, "group"):
            ids, links, reach = compare(rows, tables, min_cosine)
            some = (links > 0) | (reach != ids)
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, reach)], names=["id", "links", "reach"])

    linked = write_and_reload(ready.mapInArrow(run, "id long, links long, reach long"), work_dir(spark, "vector_links"))
    firsts = single.select("id", "first")
    ends = linked.where("reach != id").select("id", "reach").distinct()
    edges = ends.join(firsts, "id").select(F.col("first").alias("a"), "reach").join(
        firsts.select(F.col("id").alias("reach"), F.col("first").alias("b")), "reach").select("a", "b")
    # Equal vectors under several ids hang on their smallest id.
    copies = rows.join(distinct.where("weight > 1"), "key").select(F.col("id").alias("a"), F.col("first").alias("b"))
    members = connected_components(edges.unionByName(copies))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    per_key = single.join(counts, "id", "left").select(
        "key", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n"))
    return rows.join(per_key, "key", "left").join(members.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def run_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings over the whole table."""
    return link_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
