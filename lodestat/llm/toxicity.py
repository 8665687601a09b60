"""Toxicity scores from a weighted lexicon.

The lexicon is learnt: words and word stems that stand in toxic texts far more
often than chance allows, each weighted by how much likelier it is there.  Texts are folded
before matching, so look-alike letters and digits inside words do not hide
them.  One Aho-Corasick automaton finds all entries; phrases that clean texts
use an entry in are exceptions; the sum of weights is normalised by length and
turned into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.llm.batches import append_columns, small_batches, texts
from lodestat.llm.decontaminate import normalise
from lodestat.operators.relational import broadcastable
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload

# Cyrillic and Greek letters drawn like Latin ones, and the Latin ones.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһкмтвнοαεικνρτυχ", "aeopcyxijsdhkmtbhoaeiknptux")
# Digits and signs written for letters, and those letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
FOREIGN = re.compile("[Ͱ-ԯ]")
SUBSTITUTED = re.compile(r"(?<=[^\W\d_])[013457@$]+(?=[^\W\d_])|(?<![^\W_])[013457@$](?=[^\W\d_]{2})")

STEM_LETTERS = (4, 5, 6)
STEM_WORDS = 3          # a stem occurs so many times as often as its commonest word, or that word is meant
CHANCE = 0.01           # of one wrong entry in the whole lexicon
MIN_WEIGHT = 2.0        # an entry is at least e**2 times likelier in toxic texts
EXCEPTION_SHARE = 0.9   # of clean texts among those that hold an exception phrase
# An entry, or an exception, makes up at least one in so many of all occurrences that
# are counted for its kind.  So there are never more of them, however large the corpus.
LARGEST_LEXICON = 100_000


@dataclass
class Lexicon:
    """Entries are " word " or, for stems, " stem".  The score is the logistic
    function of bias + slope * log(1 + normalised weight)."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    bias: float = -20.0
    slope: float = 0.0


def fold(text: str) -> tuple[str, int]:
    """Words in lower case, look-alikes and substitutes replaced, joined and
    surrounded by single spaces; and their number."""
    text = text.lower()
    if not text.isascii() and FOREIGN.search(text):
        text = text.translate(LOOKALIKES)
    text = SUBSTITUTED.sub(lambda m: "".join(SUBSTITUTES[c] for c in m[0]), text)
    return normalise(text)


def automaton_of(weights: dict[str, float]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in weights.items():
        automaton.add_word(entry, (len(entry), weight))
    if weights:
        automaton.make_automaton()
    return automaton


def matches(automaton: ahocorasick.Automaton, flat: str) -> list[tuple[list[str], float]]:
    """Per matched word of a folded text: the two phrases it forms with its
    neighbours, and its weight (the largest of its entries)."""
    found: dict[int, float] = {}
    for end, (length, weight) in automaton.iter(flat) if len(automaton) else ():
        start = end - length + 1
        found[start] = max(weight, found.get(start, 0.0))
    out = []
    for start, weight in found.items():
        end = flat.index(" ", start + 1)
        before = flat.rfind(" ", 0, start) + 1 if start else 0
        after = flat.find(" ", end + 1)
        out.append(([flat[before:end], flat[start + 1:after if after > 0 else end]], weight))
    return out


def normalised(weight, n_words):
    """Weight per doubling of the text's length."""
    return weight / np.log2(2.0 + n_words)


COUNTS = "word string, context long, clean long"


def count_words(labelled: DataFrame) -> DataFrame:
    """(word, toxic, clean): texts of either kind that hold the word.  Toxic
    ones count once per neighbourhood of the word, so that copies of one toxic
    text do not make all its words suspicious."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean: Counter = Counter()
        for batch in batches:
            rows = set()
            for text, toxic in zip(texts(batch, "text"), batch.column("toxic").to_pylist()):
                words = fold(text)[0].split()
                if not toxic:
                    clean.update(set(words))
                    continue
                seen = set()
                for i, word in enumerate(words):
                    if word not in seen:
                        seen.add(word)
                        around = " ".join([*words[max(0, i - 2):i], "", *words[i + 1:i + 3]])
                        rows.add((word, xxhash.xxh64_intdigest(around) >> 1))
            if rows:
                words, contexts = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(contexts, pa.int64()), pa.nulls(len(rows), pa.int64())],
                                                 names=["word", "context", "clean"])
        if clean:
            yield pa.RecordBatch.from_arrays([pa.array(clean.keys()), pa.nulls(len(clean), pa.int64()), pa.array(clean.values(), pa.int64())],
                                             names=["word", "context", "clean"])

    counts = labelled.select("text", "toxic").mapInArrow(run, COUNTS)
    return counts.groupBy("word").agg(F.countDistinct("context").alias("toxic"), F.coalesce(F.sum("clean"), F.lit(0)).alias("clean"))


def learn_entries(counts: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """The entries whose counts chance does not explain.

    The log-likelihood ratio of an entry's counts is held against the number
    of words tried, so more words or texts do not let more noise in.  Every
    entry has its share of all toxic counts, which bounds their number.
    """
    tried, occurrences = counts.where("toxic > 0").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    stems = counts.select(F.explode(F.array(*(
        F.when(F.length("word") >= n, F.concat(F.lit(" "), F.substring("word", 1, n))) for n in STEM_LETTERS))).alias("entry"),
        "word", "toxic", "clean").where("entry is not null")
    stems = stems.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.max("toxic").alias("most")).where(
        F.col("toxic") >= STEM_WORDS * F.col("most")).drop("most")
    entries = counts.select(F.concat(F.lit(" "), "word", F.lit(" ")).alias("entry"), "toxic", "clean").where("toxic > 0").unionByName(stems)
    share = n_toxic / (n_toxic + n_clean)
    both = F.col("toxic") + F.col("clean")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share))
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    passed = entries.where(F.col("toxic") * LARGEST_LEXICON >= occurrences).withColumn("weight", weight).where(
        (ratio >= 2 * math.log(max(tried, 1) / CHANCE)) & (F.col("weight") >= MIN_WEIGHT))
    found = {r["entry"]: r["weight"] for r in passed.select("entry", "weight").collect()}
    # A stem speaks for its words and for longer stems, unless they are much surer.
    return {e: w for e, w in found.items() if not any(found.get(e[:n + 1], 0) > w - 1 and e[:n + 1] != e for n in STEM_LETTERS)}


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """(bias, slope) by Newton's method over n points at x labelled y, with a
    small ridge that keeps separable data finite."""
    design, beta = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    ridge = np.diag([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (n * (y - p)) - ridge @ beta
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + ridge, gradient)
        beta += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def counted_weight(hits: list[tuple[list[str], float]], exceptions: frozenset[str]) -> float:
    """Weight of the matches that stand in no exception phrase."""
    return sum(weight for phrases, weight in hits if exceptions.isdisjoint(phrases))


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).
    Rows without doc_id, label or text are passed over.  Without both kinds of
    texts nothing can be learnt: every score is then near 0, or near 1 when all
    are toxic."""
    known = broadcastable(labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic"))
    labelled = small_batches(docs).select("doc_id", "text").where("text is not null").join(known, "doc_id")
    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon(bias=20.0 if n_toxic else -20.0)
    counts = write_and_reload(count_words(labelled), work_dir(docs.sparkSession, "lexicon"))
    weights = learn_entries(counts, n_toxic, n_clean)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(weights)
        for batch in batches:
            folded = [fold(t) for t in texts(batch, "text")]
            hits = [[{"phrases": p, "weight": w} for p, w in matches(automaton, flat)] for flat, _ in folded]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), pa.array([n for _, n in folded], pa.int64()),
                 pa.array(hits, pa.list_(pa.struct([("phrases", pa.list_(pa.string())), ("weight", pa.float64())])))],
                names=["toxic", "n_words", "hits"])

    matched = write_and_reload(labelled.select("text", "toxic").mapInArrow(
        match, "toxic int, n_words long, hits array<struct<phrases:array<string>,weight:double>>"), work_dir(docs.sparkSession, "lexicon"))
    phrases = matched.select("toxic", F.explode(F.array_distinct(F.flatten("hits.phrases"))).alias("phrase"))
    phrases = write_and_reload(phrases.groupBy("phrase").agg(F.count("*").alias("n"), F.sum(1 - F.col("toxic")).alias("clean")),
                               work_dir(docs.sparkSession, "lexicon"))
    enough = max(math.log(max(n_toxic, 2) / CHANCE) / math.log(2), (phrases.agg(F.sum("clean")).first()[0] or 0) / LARGEST_LEXICON)
    exceptions = frozenset(r["phrase"] for r in phrases.where(
        (F.col("clean") >= enough) & (F.col("clean") >= EXCEPTION_SHARE * F.col("n"))).select("phrase").collect())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [counted_weight([(h["phrases"], h["weight"]) for h in hits], exceptions) for hits in batch.column("hits").to_pylist()]
            x = np.log1p(normalised(np.array(weights, float), batch.column("n_words").to_numpy())).round(2)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(x)], names=["toxic", "x"])

    points = matched.mapInArrow(weigh, "toxic int, x double").groupBy("x", "toxic").count().collect()
    bias, slope = fit_logistic(*(np.array([p[c] for p in points], float) for c in ("x", "toxic", "count")))
    return Lexicon(weights, exceptions, bias, slope)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the chance (0 to 1) that each whole text is toxic.  Null
    and empty texts are scored like texts without any entry.  Other columns and
    repeated rows pass through; a column called ``out`` is replaced."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not built:
            built.append(automaton_of(lexicon.weights))
        scores = []
        for value in texts(batch, text):
            flat, n_words = fold(value)
            weight = counted_weight(matches(built[0], flat), lexicon.exceptions)
            logit = lexicon.bias + lexicon.slope * math.log1p(normalised(weight, n_words))
            scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, logit)))))
        return [pa.array(scores, pa.float64())]

    built: list[ahocorasick.Automaton] = []
    return append_columns(docs, f"`{out}` double", compute)


def held_out(doc_id) -> F.Column:
    """One fifth of the documents, by id; labels of these are never learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def train_split(spark: SparkSession, data_dir: str) -> Lexicon:
    """The lexicon learnt from the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~held_out(F.col("doc_id")))
    return learn_lexicon(read_table(spark, data_dir, "documents", ["doc_id", "text"]), labels)


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_toxicity(docs, train_split(spark, data_dir)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
