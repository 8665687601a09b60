"""Near-duplicate documents by SetSketch.

A document is the set of its word shingles.  Its sketch keeps, for each of many
random orders, the smallest value of the set on an exponentially spaced scale.
Equal registers are as likely as the sets are similar, so bands of registers
find candidates; a likelihood estimate from all registers drops hopeless ones,
and the full sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.llm.batches import append_columns, per_worker, texts
from lodestat.llm.buckets import deal_blocks, groups, join_groups, smallest_reachable
from lodestat.llm.components import connected_components
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload

SHINGLE_WORDS = 5
MIN_PERCENT = 80        # intersection in percent of the union

# 32 bands of 5 registers miss a pair at 80 percent once in 300,000 times.
BANDS, BAND_REGISTERS = 32, 5
BASE = 1.02             # ratio between neighbouring register values
RATE = 1 / 64           # of the exponential values; low enough that one-element sets are not cut off
MAX_REGISTER = (1 << 16) - 1
SEED = 20240611
# Natural logarithm of how much likelier the estimate must be than the
# threshold before a candidate is dropped unseen.
HOPELESS = 14.0

BLOCK = 512             # documents compared at once; larger buckets are cut into blocks
CACHE_WORDS = 300_000


class WordHashes(dict):
    """64-bit hashes of words, remembered for frequent ones."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < CACHE_WORDS:
            self[word] = value
        return value


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.  Words are
    lower-cased (A-Z) and separated by ASCII white space; a text of fewer words
    than a shingle has one shingle of them all."""
    hashes = per_worker("word hashes", WordHashes)
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.array([hashes[w] for w in words], np.uint64)
    size = min(shingle_words, len(values))
    mixed = np.full(len(values) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = scramble(mixed + values[i:len(values) - size + 1 + i])
    return np.unique(mixed)


def sketch(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(low, (factors[:, None] * shingles[None, i:i + 1024]).min(axis=1), out=low)
    uniform = (low.astype(float) + 1) / 2.0 ** 64
    exponential = -np.log1p(-np.minimum(uniform, 1 - 2.0 ** -53))
    return np.clip(np.floor(1 - np.log(exponential * RATE) / math.log(BASE)), 0, MAX_REGISTER).astype("<u2")


SKETCH = "n_shingles long, set_key array<long>, registers binary, bands array<long>"


def sketch_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with set size, set identity, registers and band codes of every
    text, and a number for every row once the result is written."""
    draw = np.random.default_rng(SEED)
    factors = draw.integers(1, 1 << 63, BANDS * BAND_REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    place = np.arange(BANDS, dtype=np.uint64)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, keys, registers, bands = [], [], [], []
        for text in texts(batch, "text"):
            shingles = shingle_set(text, shingle_words)
            sizes.append(len(shingles))
            if not len(shingles):
                for column in (keys, registers, bands):
                    column.append(None)
                continue
            digest = xxhash.xxh3_128_digest(shingles.tobytes())
            keys.append(np.frombuffer(digest, "<i8"))
            values = sketch(shingles, factors)
            registers.append(values.tobytes())
            code = place
            for column in values.reshape(BANDS, BAND_REGISTERS).T:
                code = scramble(code + column)
            bands.append(code.view(np.int64))
        return [pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

    return append_columns(docs, SKETCH, compute).withColumn("row", F.monotonically_increasing_id())


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets with registers ``a`` and ``b`` (a row each) may be as
    similar as ``similarity``, by the joint likelihood of their registers.

    With the sets' sizes known, the chance of a larger register on either side
    is a function of the similarity alone; the likelihood of the observed
    counts is evaluated over a grid of similarities.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    highest = np.minimum(share_a / share_b, share_b / share_a)
    grid = np.linspace(0, 1, 101)[None, :]

    def larger(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / math.log(BASE), 1e-12, 1)

    up, down = larger(share_a - share_b * grid), larger(share_b - share_a * grid)
    same = np.clip(1 - up - down, 1e-12, 1)
    likelihood = above * np.log(up) + below * np.log(down) + (a.shape[1] - above - below) * np.log(same)
    likelihood = np.where(grid <= highest + 0.01, likelihood, -np.inf)
    reach = np.where(grid >= similarity - 0.005, likelihood, -np.inf).max(axis=1)
    return (highest[:, 0] >= similarity - 1e-9) & (reach >= likelihood.max(axis=1) - HOPELESS)


def plausible(pairs: DataFrame, rows: DataFrame, min_percent: int) -> DataFrame:
    """The pairs of rows (a, b) that their sketches do not rule out."""
    side = {c: rows.select(F.col("row").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("registers").alias(f"r_{c}"))
            for c in "ab"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(batch.num_rows, -1) for c in ("r_a", "r_b"))
                sizes = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                keep = may_reach(a, b, *sizes, min_percent / 100)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(side["a"], "a").join(side["b"], "b").select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(
        run, "a long, b long")


def confirm(pairs: DataFrame, rows: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links (a, b) between the nodes of those pairs of rows (a, b) whose full
    shingle sets are similar enough."""
    side = {c: rows.select(F.col("row").alias(c), F.col("node").alias(f"node_{c}"), F.col("text").alias(f"text_{c}")) for c in "ab"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, second = None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch.column("b").to_pylist(), texts(batch, "text_a"), texts(batch, "text_b")):
                if b != last:
                    last, second = b, shingle_set(text_b, shingle_words)
                first = shingle_set(text_a, shingle_words)
                common = len(np.intersect1d(first, second, assume_unique=True))
                keep.append(100 * common >= min_percent * (len(first) + len(second) - common))
            yield batch.select(["node_a", "node_b"]).filter(pa.array(keep, pa.bool_()))

    full = pairs.join(side["a"], "a").join(side["b"], "b").select("b", "node_a", "node_b", "text_a", "text_b")
    return full.mapInArrow(run, "node_a long, node_b long").toDF("a", "b")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of every two sets."""
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(at, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[at]
    owner, at = owner[keep], column[at[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        part = (at >= low) & (at < low + 4096)
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[part], at[part] - low] = 1
        common += holds @ holds.T
    return common


def confirm_buckets(members: DataFrame, rows: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links (a, b) between nodes that connect what the full sets of bucket
    members (id, which is a row, bucket, n) connect: at most one per member and
    group, not one per pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "group"):
            nodes, side = group.column("node").to_numpy(), group.column("side").to_numpy()
            sets = [shingle_set(t or "", shingle_words) for t in group.column("text").to_pylist()]
            common, size = common_shingles(sets), np.array([len(s) for s in sets])
            linked = 100 * common >= min_percent * (size[:, None] + size[None, :] - common)
            if group.column("two_blocks")[0].as_py():
                linked &= side[:, None] != side[None, :]
            reach = smallest_reachable(nodes, linked)
            if (some := reach != nodes).any():
                yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(reach[some])], names=["a", "b"])

    full = deal_blocks(members, BLOCK).join(rows.select(F.col("row").alias("id"), "node", "text"), "id")
    return full.select("node", "group", "side", "two_blocks", "text").repartition("group").sortWithinPartitions("group").mapInArrow(
        run, "a long, b long")


def link_nodes(rows: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(node, component) of all linked nodes, the component being its smallest
    node.  ``rows`` are written sketches with a node each; a node on several
    rows is linked by any of their texts, and rows without node by none.

    Equal sets are one candidate, for which one row stands.  In every bucket,
    members are checked against the bucket's first row, which joins a group of
    copies with as many checks as it has members.  Buckets whose members still
    lie in different components are then compared whole, so no link between
    components is lost.
    """
    def saved(df: DataFrame) -> DataFrame:
        return write_and_reload(df, work_dir(rows.sparkSession, "near_duplicates"))

    known = rows.where("node is not null and set_key is not null")
    firsts = saved(known.groupBy("set_key").agg(F.min("node").alias("first"), F.min_by("row", "node").alias("row")))
    links = saved(known.select("node", "set_key").join(firsts, "set_key").where("node != first").select(
        F.col("node").alias("a"), F.col("first").alias("b")))
    members = saved(known.join(firsts.select("row"), "row", "left_semi").select("row", "node", F.explode("bands").alias("band")))
    shared = saved(members.groupBy("band").agg(
        F.min("row").alias("leader"), F.min_by("node", "row").alias("leader_node"), F.count("*").alias("n")).where("n > 1"))
    buckets = saved(join_groups(members, shared, ["band"]))
    leads = buckets.where("row != leader").select(
        F.col("row").alias("a"), F.col("leader").alias("b"), F.col("node").alias("node_a"), F.col("leader_node").alias("node_b")).distinct()

    def check(pairs: DataFrame, links: DataFrame) -> DataFrame:
        candidates = saved(plausible(pairs, rows, min_percent))
        return saved(links.unionByName(confirm(candidates, rows, shingle_words, min_percent)))

    def apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
        """Pairs whose nodes no link connects yet."""
        side = {c: components.select(F.col("node").alias(f"node_{c}"), F.col("component").alias(f"c_{c}")) for c in "ab"}
        joined = pairs.join(side["a"], "node_a", "left").join(side["b"], "node_b", "left")
        return joined.where(F.coalesce("c_a", "node_a") != F.coalesce("c_b", "node_b")).select("a", "b")

    # One check for each row, then its other buckets' leaders, then the rest.
    smallest = leads.groupBy("a").agg(F.min("b").alias("b"))
    links = check(smallest, links)
    components = saved(connected_components(links))
    links = check(apart(leads.join(smallest, ["a", "b"], "left_anti"), components), links)
    components = saved(connected_components(links))
    labelled = buckets.where("n > 2 and row != leader").join(components, "node", "left").select(
        "band", "row", "n", F.coalesce("component", "node").alias("component"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = labelled.join(mixed, "band", "left_semi").select(F.col("row").alias("id"), F.col("band").alias("bucket"), "n")
    links = saved(links.unionByName(confirm_buckets(unsettled, rows, shingle_words, min_percent)))
    return connected_components(links)


def link_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): doc_id,
    n_shingles, component_id (smallest doc_id reachable over links) and kept.

    Texts without words, null ones included, have an empty set and link with
    nothing.  Rows without doc_id are not compared: their component is null and
    they are kept.  A doc_id on several rows is one node, linked by any of its
    texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = write_and_reload(sketch_texts(docs, shingle_words), work_dir(docs.sparkSession, "near_duplicates"))
    components = link_nodes(rows.withColumn("node", F.col("doc_id")), shingle_words, min_percent)
    return rows.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def first_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row of ``docs`` (doc_id, text and any others) for every group of
    near-duplicate texts: that of the smallest doc_id.

    Every row is judged by its own text, also where its doc_id repeats or is
    null; rows without doc_id come last.  Texts without words are no copies of
    each other, but of rows equal in doc_id and text one stays.
    """
    others = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("others")
    sketches = sketch_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", others), shingle_words)
    rows = write_and_reload(sketches, work_dir(docs.sparkSession, "near_duplicates"))
    components = link_nodes(rows.withColumn("node", F.col("row")), shingle_words, min_percent)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    firsts = rows.where("n_shingles > 0").select("row", "doc_id").join(components.withColumnRenamed("node", "row"), "row", "left").groupBy(
        F.coalesce("component", "row")).agg(F.min(order).alias("first")).select("first.row")
    wordless = rows.where("n_shingles = 0").groupBy("doc_id", "text").agg(F.min("row").alias("row")).select("row")
    return rows.join(firsts.union(wordless), "row", "left_semi").select("text", "others.*").select(*[f"`{c}`" for c in docs.columns])


def run_text_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents over two-word shingles of whole texts."""
    return link_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), shingle_words=2)
