"""Corpus preparation in five stages, from landed documents to token ids.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes each result as Parquet and gives it to the next stage.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.llm.bpe import decode_ids, encode_texts, read_vocabulary
from lodestat.llm.decontaminate import find_passages
from lodestat.llm.line_dedup import remove_repeated_lines
from lodestat.llm.near_dedup import first_texts
from lodestat.llm.toxicity import score_toxicity, train_split
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scored = score_toxicity(docs, train_split(spark, data_dir), out="_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages, n_chars brought up
    to date.  A document that consisted of such copies alone goes."""
    cleaned = remove_repeated_lines(docs).where("n_removed = 0 or text != ''")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates, which share four
    fifths of their word pairs.  Longer shingles would let copies with a few
    changed words pass.  Rows that share a doc_id are judged one by one."""
    return first_texts(docs, shingle_words=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark questions or answers."""
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.where("not contaminated").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text.  The
    ids are written before they are decoded, so a task never needs an encoding
    and a decoding worker at once."""
    vocabulary = read_vocabulary()
    tokens = encode_texts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), vocabulary)
    tokens = write_and_reload(tokens, work_dir(spark, "tokens"))
    decoded = decode_ids(tokens, vocabulary, out="decoded")
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", (F.col("decoded") == F.col("text")).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
