"""Hard negatives for contrastive training, by exact integer scores.

Vectors become integers.  For every eight components of an anchor, a table holds
the sums of all 256 subsets (the method of the Four Russians).  A candidate is
kept as bit planes, eight components to a byte, so a byte is an index into a
table; the sums of a plane are added up, and the planes shifted together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestat.llm.batches import small_batches
from lodestat.llm.numbering import number_within
from lodestat.session import work_dir
from lodestat.sources.tables import write_and_reload, write_table

SCALE = 256                 # a component x becomes floor(SCALE * x)
N_POSITIVES, N_NEGATIVES = 5, 5
LOWEST_PERCENT = 80         # of the positive's score that a negative must reach

BLOCK_ANCHORS = 256         # scored together
CHUNK_COMPONENTS = 1 << 19  # of the anchors that one pass over the candidates serves
NONE = np.iinfo(np.int64).min

PACKED = "id long, label long, width int, planes binary"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of the rows of an integer matrix: (rows, planes, bytes), the
    highest plane, which counts negatively, first."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    planes = int(max(values.max(initial=0), -(values.min(initial=0) + 1))).bit_length() + 1
    shifts = np.arange(planes - 1, -1, -1)[None, :, None]
    return np.packbits((values[:, None, :] >> shifts & 1).astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """(groups, 256, anchors): for every eight components, the sum of those
    whose bits are set in the index."""
    anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).astype(kind)
    parts = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((parts.shape[0], 256, len(anchors)), kind)
    for j in range(8):
        np.add(sums[:, :1 << j], parts[:, j, None], out=sums[:, 1 << j:2 << j])
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (candidates, anchors)."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group in range(planes.shape[2]):
            np.take(sums[group], planes[:, plane, group], axis=0, out=found, mode="clip")
            total += found
        if plane == 0:
            np.negative(total, out=total)
    return total


class Best:
    """The ``size`` best (score, id) of every slot, ties to the smaller id."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.score, self.id = np.full((slots, size), NONE), np.zeros((slots, size), np.int64)

    def offer(self, slots: np.ndarray, ids: np.ndarray, score: np.ndarray, allowed: np.ndarray) -> None:
        """Take in candidates: ``score`` and ``allowed`` have a row for every
        one of ``ids`` and a column for every one of ``slots``."""
        some = allowed.any(axis=0)
        slots, score = slots[some], np.where(allowed[:, some], score[:, some].astype(np.int64), NONE)
        least = self.score[slots, -1]
        if len(ids) > self.size:
            least = np.maximum(least, np.partition(score, len(ids) - self.size, axis=0)[len(ids) - self.size])
        row, column = np.nonzero((score >= least) & (score > NONE))
        if not len(row):
            return
        touched = np.unique(column)
        slot = np.concatenate([slots[column], np.repeat(slots[touched], self.size)])
        value = np.concatenate([score[row, column], self.score[slots[touched]].ravel()])
        name = np.concatenate([ids[row], self.id[slots[touched]].ravel()])
        order = np.lexsort((name, ~value, slot))
        slot, value, name = slot[order], value[order], name[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = place < self.size
        self.score[slot[keep], place[keep]], self.id[slot[keep], place[keep]] = value[keep], name[keep]


@dataclass
class Anchors:
    """A bounded number of anchors of one width, sorted by label."""
    slots: np.ndarray                      # their places in the chunk
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    positives: np.ndarray | None = None    # scores of their positives, where known

    def blocks(self, planes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(members, subset sums) of each block, in 32 bits where no score can
        leave them."""
        for start in range(0, len(self.ids), BLOCK_ANCHORS):
            at = np.arange(start, min(start + BLOCK_ANCHORS, len(self.ids)))
            largest = np.abs(self.values[at].astype(float)).sum(axis=1).max() * 2.0 ** planes
            yield at, subset_sums(self.values[at], np.int32 if largest < 2 ** 31 else np.int64)


def batch_planes(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(width, ids, labels, planes) of the rows of a batch that are alike in
    width and number of planes."""
    ids, labels, widths = (batch.column(c).to_numpy() for c in ("id", "label", "width"))
    packed = batch.column("planes").to_pylist()
    sizes = np.array([len(p) for p in packed])
    for width, size in sorted({*zip(widths.tolist(), sizes.tolist())}):
        at = np.flatnonzero((widths == width) & (sizes == size))
        planes = np.frombuffer(b"".join([packed[i] for i in at]), np.uint8)
        yield width, ids[at], labels[at], planes.reshape(len(at), -1, -(-width // 8))


def find_best(candidates: DataFrame, anchors: list[Anchors], size: int, lowest_percent: int) -> DataFrame:
    """(slot, id, score), several rows a task: the best rows of each anchor's own
    label, or, once the positives' scores are known, of the other labels for
    each positive.  A slot is an anchor, or an anchor and positive."""
    shared = candidates.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = shared.value
        wanted = 1 if groups[0].positives is None else groups[0].positives.shape[1]
        best = Best((1 + max(int(g.slots.max()) for g in groups)) * wanted, size)
        blocks: dict[tuple[int, int], list] = {}
        for batch in batches:
            for width, ids, labels, planes in batch_planes(batch):
                for group in groups:
                    if group.values.shape[1] != width:
                        continue
                    key = width, planes.shape[1]
                    if key not in blocks:
                        blocks.clear()
                        blocks[key] = list(group.blocks(planes.shape[1]))
                    for at, sums in blocks[key]:
                        same = labels[:, None] == group.labels[at]
                        if group.positives is None:
                            use = same.any(axis=1)
                            allowed = same[use] & (ids[use, None] != group.ids[at])
                            best.offer(group.slots[at], ids[use], scores(sums, planes[use]), allowed)
                            continue
                        score = scores(sums, planes)
                        for j in range(wanted):
                            high = group.positives[at, j]
                            low = high - high * (100 - lowest_percent) // 100
                            allowed = ~same & (score <= high) & (score >= low) & (high > NONE)
                            best.offer(group.slots[at] * wanted + j, ids, score, allowed)
        slot, place = np.nonzero(best.score > NONE)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(best.id[slot, place]), pa.array(best.score[slot, place])],
                                         names=["slot", "id", "score"])

    ranked = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return candidates.mapInArrow(run, "slot long, id long, score long").withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= size)


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (id, label, v) with their scaled components as bit planes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("v").to_pylist()
            packed: list = [None] * len(rows)
            for width in {len(r) for r in rows}:
                at = [i for i, r in enumerate(rows) if len(r) == width]
                for i, planes in zip(at, pack_planes(np.array([rows[i] for i in at], np.int64).reshape(len(at), width))):
                    packed[i] = planes.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([len(r) for r in rows], pa.int32()), pa.array(packed, pa.binary())],
                names=["id", "label", "width", "planes"])

    return small_batches(vectors).select("id", "label", "v").mapInArrow(run, PACKED)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column | str, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", n_positives: int = N_POSITIVES, n_negatives: int = N_NEGATIVES,
                        lowest_percent: int = LOWEST_PERCENT) -> DataFrame:
    """For each anchor (a row of ``vectors`` that fulfils ``is_anchor``) and each
    of its ``n_positives`` best other rows of the same label: the
    ``n_negatives`` best rows of other labels that score no more than the
    positive and at least ``lowest_percent`` of it.  Columns: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    A score is the inner product of components rounded down to steps of
    1/SCALE; ties go to the smaller id.  Every row is scored against every
    anchor, in passes that serve a bounded number of anchors each, so no vector is
    shuffled and memory does not grow with the data.

    Rows without id or label take no part, nor do vectors that are null, empty,
    hold null or non-finite components, or ones too large for 64 bits.  Vectors of
    different lengths never meet.  Rows that share an id are separate rows, but no
    partners of an anchor of that id.  Scores must fit 64 bits.  Without anchors
    the result is empty; other columns are ignored.
    """
    spark = vectors.sparkSession
    x = F.col(vector_column)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), x.alias("v"),
                          (F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor).alias("anchor"))
    in_range = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < 2.0 ** 62 / SCALE)
    scaled = F.transform("v", lambda c: F.floor(c.cast("double") * SCALE))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", in_range)).withColumn("v", scaled)
    folder = work_dir(spark, "hard_negatives")
    candidates = write_and_reload(pack_vectors(usable), f"{folder}/candidates")
    anchors = number_within(usable.where("anchor").select("id", "label", "v", F.lit(0).alias("all")), "all", ["label", "id"], "number")
    anchors = write_and_reload(anchors.select("number", "id", "label", "v", F.size("v").alias("width")), f"{folder}/anchors")
    count, widest = anchors.agg(F.count("*"), F.max("width")).first()
    size = max(1, CHUNK_COMPONENTS // (widest or 1))
    results = []
    for start in range(0, count, size):
        chunk = anchors.where(F.col("number").between(start, start + size - 1)).orderBy("number").toPandas()
        groups = [Anchors(g["number"].to_numpy() - start, g["id"].to_numpy(), g["label"].to_numpy(), np.array(g["v"].tolist(), np.int64))
                  for _, g in chunk.groupby("width")]
        found = find_best(candidates, groups, n_positives, lowest_percent).toPandas()
        positive = np.full((2, len(chunk), n_positives), NONE)
        positive[:, found["slot"], found["rank"] - 1] = found["score"], found["id"]
        for group in groups:
            group.positives = positive[0, group.slots]
        i, j = np.nonzero(positive[0] > NONE)
        names = spark.createDataFrame(
            pd.DataFrame({"slot": i * n_positives + j, "anchor_id": chunk["id"].to_numpy()[i], "positive_id": positive[1, i, j],
                          "positive_score": positive[0, i, j]}),
            "slot long, anchor_id long, positive_id long, positive_score long")
        negatives = find_best(candidates, groups, n_negatives, lowest_percent).join(F.broadcast(names), "slot")
        results.append(f"{folder}/chunk={start}")
        write_table(negatives.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                     F.col("score").alias("negative_score")), results[-1])
    return spark.read.schema(RESULT).parquet(*results) if results else spark.createDataFrame([], RESULT)
