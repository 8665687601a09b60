"""Remove runs of lines that stand earlier in the corpus.

The corpus is one long sequence of line ids, document after document.  A
suffix array ranks its suffixes: prefix doubling sorts them by their first
line, then by two, four, eight lines and so on, each time from pairs of the
ranks before.  Suffixes that tie share a prefix; they are an interval of the
array with that longest common prefix.  A run of lines is a copy when another
member of its interval stands earlier.

Only runs of at least ``min_words`` words count.  Every such run is covered by
its shortest windows of ``min_words`` words, seen from their first or their last
line, so windows decide exactly, and doubling ends at the longest window's depth,
however long the copied documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.llm.batches import append_columns, small_batches, texts
from lodestat.llm.buckets import join_groups
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload

MIN_WORDS = 50


def windows(words: np.ndarray, min_words: int) -> list[list[int]]:
    """For every line, the lengths (in lines) of the windows that begin there:
    the shortest from each first line and the shortest to each last line that
    hold ``min_words`` words.  ``words`` counts the words of each line."""
    n = len(words)
    until = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(until, until[:-1] + min_words)
    starts = np.searchsorted(until, until[1:] - min_words, side="right") - 1
    found = {(i, int(e) - i) for i, e in enumerate(ends) if e <= n} | {(int(s), i + 1 - int(s)) for i, s in enumerate(starts) if s >= 0}
    out: list[list[int]] = [[] for _ in range(n)]
    for start, length in sorted(found):
        out[start].append(length)
    return out


LINES = "array<struct<line:int,high:long,low:long,windows:array<int>>>"


def line_ids(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_key, lines): the lines of each document that hold words,
    with a 128-bit id and the windows that begin there."""
    kind = pa.list_(pa.struct([("line", pa.int32()), ("high", pa.int64()), ("low", pa.int64()), ("windows", pa.list_(pa.int32()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts(batch, "text"):
                lines = [(i, line, n) for i, line in enumerate(text.split("\n")) if (n := len(line.split()))]
                ids = np.frombuffer(b"".join([xxhash.xxh3_128_digest(line) for _, line, _ in lines]), "<i8").reshape(-1, 2).tolist()
                spans = windows(np.array([n for *_, n in lines], np.int64), min_words)
                rows.append([{"line": i, "high": h, "low": w, "windows": s} for (i, *_), (h, w), s in zip(lines, ids, spans)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(rows, kind)],
                                             names=["doc_id", "text_key", "lines"])

    return small_batches(docs).select("doc_id", "text_key", "text").mapInArrow(
        run, f"doc_id long, text_key long, lines {LINES}")


def repeated_windows(lines: DataFrame) -> DataFrame:
    """(place, length) of the windows in ``lines`` (place, windows, high, low)
    whose lines stand in the same order at an earlier place."""
    spark = lines.sparkSession

    def saved(df: DataFrame) -> DataFrame:
        return write_and_reload(df, work_dir(spark, "line_ranks"))

    def ranked(suffixes: DataFrame, first: str, second: str) -> DataFrame:
        """(place, rank) of suffixes that tie with another one.  Keys are
        sorted in ranges, so ranks follow their order."""
        ties = suffixes.groupBy(first, second).agg(F.count("*").alias("n")).where("n > 1").orderBy(first, second)
        ranks = saved(ties.select(first, second, "n", F.monotonically_increasing_id().alias("rank")))
        return saved(join_groups(suffixes, ranks, [first, second]).select("place", "rank"))

    spans = saved(lines.select("place", F.explode("windows").alias("length")))
    longest = spans.agg(F.max("length")).first()[0] or 0
    ranks, depth, copies = ranked(lines, "high", "low"), 1, []
    while depth <= longest:
        # A window of up to twice the depth is the overlap of two ranked prefixes.
        end = ranks.select(F.col("place").alias("end"), F.col("rank").alias("end_rank"))
        now = spans.where((F.col("length") >= depth) & (F.col("length") < 2 * depth)).join(ranks, "place").withColumn(
            "end", F.col("place") + F.col("length") - depth)
        now = now.withColumn("end_rank", F.col("rank")) if depth == 1 else now.join(end, "end")
        same, now = ["length", "rank", "end_rank"], saved(now.select("place", "length", "rank", "end_rank"))
        firsts = saved(now.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"))
        copies.append(saved(join_groups(now, firsts, same).where("place > first").select("place", "length")))
        if 2 * depth <= longest:
            pairs = ranks.withColumn("end", F.col("place") + depth).join(end, "end").select("place", "rank", "end_rank")
            ranks = ranked(saved(pairs.withColumnRenamed("rank", "start_rank")), "start_rank", "end_rank")
        depth *= 2
    found = spans.limit(0)
    for part in copies:
        found = found.unionByName(part)
    return found


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of line runs taken out of ``text``, and
    n_removed, the number of lines taken out.

    The first copy, by doc_id and line, stays; runs of fewer than ``min_words``
    words stay everywhere.  Lines are equal when all their characters are;
    lines without words are passed over, and go when no other line is left.
    Null and empty texts stay as they are.  Rows equal in doc_id and text count
    as one document and get the same result; rows without doc_id come first.
    Other columns pass through, except ``n_removed``, which is replaced.
    """
    spark = docs.sparkSession
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    once = line_ids(keyed.select("doc_id", "text", F.col("_text_key").alias("text_key")), min_words).dropDuplicates(["doc_id", "text_key"])
    ordered = once.repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")
    # Places follow each other within a document; a gap of one keeps documents apart.
    lines = ordered.select("doc_id", "text_key", F.explode(F.concat("lines", F.array(F.lit(None).cast(LINES[6:-1])))).alias("l")).select(
        "doc_id", "text_key", "l.*", F.monotonically_increasing_id().alias("place"))
    lines = write_and_reload(lines, work_dir(spark, "line_ranks")).where("line is not null")
    copies = repeated_windows(lines.select("place", "high", "low", "windows"))
    gone = copies.select(F.explode(F.sequence("place", F.col("place") + F.col("length") - 1)).alias("place")).distinct()
    per_doc = lines.join(gone, "place").groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(
        F.collect_list("line").alias("_gone"))
    joined = keyed.join(per_doc, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_key") == F.col("_key")), "left")

    def rewrite(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist()):
            if gone:
                drop = set(gone)
                left = [line for i, line in enumerate(text.split("\n")) if i not in drop]
                text = "\n".join(left) if any(map(str.strip, left)) else ""
            out.append(text)
        return [pa.array(out, pa.string()), pa.array([len(g or ()) for g in batch.column("_gone").to_pylist()], pa.int32())]

    kept = [c for c in docs.columns if c != "n_removed"]
    return append_columns(joined.drop("_doc", "_key", "_text_key"), "text string, n_removed int", rewrite).select(*kept, "n_removed")


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated passages."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))
