"""How many tokens a corpus keeps at every context limit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestat.llm.batches import small_batches, texts
from lodestat.llm.bpe import Encoder, loaded, read_vocabulary
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload

# Lengths are summed in blocks this wide first, so that no window covers them all.
BLOCK = 4096


def length_histogram(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Documents per encoded length (n_tokens, n_docs).  Null and empty texts
    have length 0; other columns are ignored and repeated rows count each
    time.  Tasks count their own documents, so only counts are shuffled; they
    are written once, so that reading them again encodes nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = loaded(Encoder, shared.value), Counter()
        for batch in batches:
            seen.update(len(encoder.encode(t)) // 4 for t in texts(batch, text))
        yield pa.RecordBatch.from_pydict({"n_tokens": pa.array(seen.keys(), pa.int64()),
                                          "n_docs": pa.array(seen.values(), pa.int64())})

    counts = small_batches(docs).select(text).mapInArrow(count, "n_tokens long, n_docs long")
    return write_and_reload(counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")),
                            work_dir(docs.sparkSession, "token_lengths"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, read as a context limit:

    context_limit, n_docs (documents of just that length), docs_within and
    share_within (documents that fit; the smallest limit whose share reaches q
    is the q-quantile of the lengths), docs_longer, tokens_kept (corpus size
    when longer documents are truncated there) and tokens_lost.

    All of them follow from suffix sums over the histogram, taken inside
    blocks of lengths and then over the blocks.  An empty histogram gives no
    rows.
    """
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every_block = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens")).select(
        "block",
        F.coalesce(F.sum("docs").over(later_blocks), F.lit(0)).alias("block_docs"),
        F.coalesce(F.sum("tokens").over(later_blocks), F.lit(0)).alias("block_tokens"),
        F.sum("docs").over(every_block).alias("all_docs"),
        F.sum("tokens").over(every_block).alias("all_tokens"))
    sums = rows.select(
        "block", "n_tokens", "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_after")).join(blocks, "block")
    docs_longer = F.col("docs_after") + F.col("block_docs")
    lost = F.col("tokens_after") + F.col("block_tokens") - docs_longer * F.col("n_tokens")
    return sums.select(
        F.col("n_tokens").alias("context_limit"), "n_docs",
        (F.col("all_docs") - docs_longer).alias("docs_within"),
        ((F.col("all_docs") - docs_longer) / F.col("all_docs")).alias("share_within"),
        docs_longer.alias("docs_longer"),
        (F.col("all_tokens") - lost).alias("tokens_kept"), lost.alias("tokens_lost"))


def run_context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and lost tokens of all documents at every context limit."""
    docs = read_table(spark, data_dir, "documents", ["text"])
    return context_limits(length_histogram(docs, read_vocabulary()))
