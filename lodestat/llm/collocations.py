"""Phrases whose words stand together more often than apart.

Phrases are counted length by length; a phrase can only be frequent when the two
phrases one word shorter inside it are, so a sieve of those spares the shuffle
most others.  Two streams then run through the frequent phrases: in suffix order
every phrase follows the phrases that end it, in prefix order those that begin
it.  A task reads its stretch of a stream once, and meets the counts of both
parts and of all extensions on the way, without a hash table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestat.llm.batches import small_batches, texts
from lodestat.llm.near_dedup import scramble
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload

MIN_COUNT = 10
MAX_WORDS = 3
SCORE_SCALE = 1_000_000
ABSORBED_PERCENT = 50      # a phrase goes when a longer one has this share of its count
TOP_PHRASES = 2000
NO_LANGUAGE = "und"

# Lower-case A-Z; .,;:!? and line ends part pieces, blanks and tabs words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
PART_BYTES = 8 << 20       # of text counted at once
SIEVE_BITS = 1 << 27       # fixed, so 16 MiB at any size of the corpus

COUNTS = "lang string, phrase string, n long"
STREAM = "lang string, words array<string>, n long, longer long, counts array<long>, open boolean"


def parts(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about PART_BYTES, cut between pieces."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def gram_hashes(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from the hashes of their first words, second words, ..."""
    value = np.full(len(words[0]), xxhash.xxh64_intdigest(lang.encode()), np.uint64)
    for column in words:
        value = scramble(value + column)
    return value


def in_sieve(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(SIEVE_BITS - 1)
    return sieve[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def count_part(text: bytes, lang: str, length: int, sieve: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """(phrases, counts) of the phrases of ``length`` words in folded text whose
    two shorter ones may be frequent."""
    codes = pa.array(text.split(), pa.binary()).dictionary_encode()
    words, at = codes.dictionary, codes.indices.to_numpy()
    if length == 1 or len(at) < length:
        return (words, np.bincount(at, minlength=len(words))) if length == 1 else (words[:0], at[:0])
    letters = np.frombuffer(text, np.uint8)
    apart = (letters == 10) | (letters == 32)
    starts = np.flatnonzero(~apart & np.concatenate([[True], apart[:-1]]))
    piece = np.cumsum(letters == 10)[starts]
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], np.uint64)[at]
    n = len(at) - length + 2
    known = in_sieve(sieve, gram_hashes(lang, [hashes[i:i + n] for i in range(length - 1)]))
    first = np.flatnonzero(known[:-1] & known[1:] & (piece[:n - 1] == piece[length - 1:]))
    key = at[first].astype(np.int64)
    for i in range(1, length):
        _, where, key, count = np.unique(key * len(words) + at[first + i], return_index=True, return_inverse=True, return_counts=True)
    columns = [words.take(pa.array(at[first[where] + i])) for i in range(length)]
    return pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.binary())), count


def count_phrases(docs: DataFrame, length: int, sieve: np.ndarray | None) -> DataFrame:
    """(lang, phrase, n) of the phrases of ``length`` words, words parted by
    spaces.  An empty phrase counts all words of a language."""
    shared = docs.sparkSession.sparkContext.broadcast(sieve)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch, "text")):
                by_lang.setdefault(lang, []).append(text)
            for lang, held in by_lang.items():
                for part in parts("\n".join(held).encode().translate(FOLD)):
                    phrases, n = count_part(part, lang, length, shared.value)
                    if length == 1:
                        phrases, n = pa.concat_arrays([phrases, pa.array([b""])]), np.append(n, n.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]).take(pa.array(np.zeros(len(n), np.int32))), phrases.cast(pa.string()), pa.array(n, pa.int64())],
                        names=["lang", "phrase", "n"])

    return small_batches(docs).select("lang", "text").mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def build_sieve(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of every phrase.  Phrases that share a bit with a
    frequent one are counted needlessly, never missed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [gram_hashes(lang, [np.array([xxhash.xxh64_intdigest(w)], np.uint64) for w in phrase.encode().split(b" ")])[0]
                      for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([int(h) & (SIEVE_BITS - 1) for h in hashes], pa.int64())], names=["place"])

    places = phrases.select("lang", "phrase").mapInArrow(run, "place long")
    blocks = places.groupBy(F.shiftright("place", 15).alias("block")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits"))
    sieve = np.zeros((SIEVE_BITS >> 15, 4096), np.uint8)
    for block, bits in blocks.toLocalIterator():
        sieve[block] = np.frombuffer(bits, np.uint8)
    return sieve.ravel()


def run_stream(phrases: DataFrame, order: Column) -> DataFrame:
    """``phrases`` (lang, words, n, longer, counts) in the ``order`` of their
    words: the counts of a phrase's beginnings, shortest first, are put before
    ``counts``, and ``longer`` becomes the largest count of a phrase one word
    longer, if that is larger.

    Ranges of the stream are tasks, so what begins with a very common word
    spreads over many.  Phrases that another range continues are few, at most one
    for each length and range, and are joined afterwards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[dict] = []           # the phrases that begin the present one
        lang, begun = None, []

        def closed(depth: int, last: bool = False) -> Iterator[dict]:
            while len(path) > depth:
                row = path.pop()
                if row["n"] is not None or row["longer"]:
                    yield {**row, "open": last}

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                words = row["words"]
                shared = 0
                while row["lang"] == lang and shared < min(len(words), len(begun)) and words[shared] == begun[shared]:
                    shared += 1
                out += closed(min(shared, len(words) - 1))
                lang, begun = row["lang"], words
                # Beginnings that an earlier range holds are not known here.
                path += [{"lang": lang, "words": words[:i + 1], "n": None, "longer": 0, "counts": None} for i in range(len(path), len(words) - 1)]
                row["counts"] = [p["n"] for p in path] + row["counts"]
                if path:
                    path[-1]["longer"] = max(path[-1]["longer"], row["n"])
                path.append(row)
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        yield pa.RecordBatch.from_pylist(list(closed(0, last=True)), schema=schema)

    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("n", pa.int64()), ("longer", pa.int64()),
                        ("counts", pa.list_(pa.int64())), ("open", pa.bool_())])
    stream = phrases.withColumn("words", order).repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
    passed = write_and_reload(stream.select("lang", "words", "n", "longer", "counts").mapInArrow(run, STREAM),
                              work_dir(phrases.sparkSession, "collocations"))
    begun = passed.where("open and n is not null").select("lang", F.col("words").alias("begin"), F.col("n").alias("n_begin"))
    continued = passed.where("n is null").groupBy("lang", "words").agg(F.max("longer").alias("more"))
    rows = passed.where("n is not null").join(F.broadcast(continued), ["lang", "words"], "left")
    missing = F.array_position(F.transform("counts", lambda c: c.isNull()), True)
    for _ in range(MAX_WORDS - 1):
        rows = rows.withColumn("begin", F.when(missing > 0, F.slice("words", F.lit(1), missing.cast("int")))).join(
            F.broadcast(begun), ["lang", "begin"], "left").withColumn(
            "counts", F.transform("counts", lambda c, i: F.when(i + 1 == missing, F.col("n_begin")).otherwise(c))).drop("begin", "n_begin")
    return rows.select("lang", order.alias("words"), "n", F.greatest("longer", F.coalesce("more", F.lit(0))).alias("longer"), "counts")


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of two to MAX_WORDS words of each language in ``docs``
    (lang, text): lang, rank (from 1), phrase, a (its count), l and r (the counts
    of its parts), n (words of the language) and score.

    The score is SCORE_SCALE * a * a / (l * r), rounded down, for the cut in two
    parts where it is lowest; of equal ones the first.  Phrases that occur fewer
    than ``min_count`` times are passed over, and those that lie inside a longer
    phrase with at least ABSORBED_PERCENT of their count.  Ties go to the larger
    count, then to the phrase that comes first in byte order.

    Phrases do not reach over punctuation or line ends.  A null language is
    "und", a null text has no words, repeated rows count each time, and other
    columns are ignored.
    """
    folder = work_dir(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    frequent, sieve = [], None
    for length in range(1, MAX_WORDS + 1):
        if length > 1:
            sieve = build_sieve(frequent[-1].where("phrase != ''"))
        counted = count_phrases(docs, length, sieve)
        frequent.append(write_and_reload(counted.where((F.col("n") >= min_count) | (F.col("phrase") == "")), f"{folder}/words={length}"))
    phrases = frequent[0].where("phrase != ''")
    for longer in frequent[1:]:
        phrases = phrases.unionByName(longer)
    stream = phrases.select("lang", F.split("phrase", " ").alias("words"), "n", F.lit(0).cast("long").alias("longer"),
                            F.array().cast("array<long>").alias("counts"))
    joined = run_stream(run_stream(stream, F.reverse("words")), F.col("words")).where(F.size("words") > 1)
    # ``counts``: of the first 1, 2, ... words, then of the last 1, 2, ... words.
    cut = F.expr(f"""array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
        'score', {SCORE_SCALE} * cast(n as decimal(19, 0)) * cast(n as decimal(19, 0))
                 div (cast(counts[k - 1] as decimal(19, 0)) * cast(counts[2 * size(words) - k - 2] as decimal(19, 0))),
        'k', k, 'l', counts[k - 1], 'r', counts[2 * size(words) - k - 2])))""")
    kept = joined.where(100 * F.col("longer") < ABSORBED_PERCENT * F.col("n")).select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), cut.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = frequent[0].where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words most often stand together."""
    return find_collocations(read_table(spark, data_dir, "documents", ["lang", "text"]))
