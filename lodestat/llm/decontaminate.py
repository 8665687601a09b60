"""Find passages of benchmark questions and answers inside documents."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.llm.batches import append_columns, per_worker, small_batches, texts
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload

WINDOW_WORDS = 13
# Words whose windows one automaton holds, which takes about 250 MB.
PART_WORDS = 100_000
CODE, UNKNOWN = 3, "\xff" * 3
PIECE_WORDS = 10_000        # an item's words that stay together when parts are dealt
HELD_BYTES = 64 << 20       # of texts searched at once for several parts
# A document is contaminated when at least one word in this many was hit.
CONTAMINATED_ONE_IN = 20

# Lower-case A-Z; every ASCII character but letters and digits separates words.
FOLD = bytes((b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32) for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[bytes]:
    """The words of a text, lower-cased, as UTF-8."""
    return text.encode().translate(FOLD).split()


def normalise(text: str) -> tuple[str, int]:
    """Words joined and surrounded by single spaces, and how many there are."""
    words = words_of(text)
    return (b" " + b" ".join(words) + b" ").decode() if words else " ", len(words)


def pieces_of(benchmark: DataFrame, window_words: int) -> DataFrame:
    """(item, words, n) of the items with words: the words as text, in pieces of
    bounded length that overlap so far that each window lies whole in one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item").to_pylist(), texts(batch, "text")):
                words = words_of(text)
                starts = range(0, max(1, len(words) - window_words + 1), PIECE_WORDS) if words else ()
                for piece in (words[i:i + PIECE_WORDS + window_words - 1] for i in starts):
                    rows.append({"item": item, "words": b" ".join(piece).decode(), "n": len(piece)})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("item", pa.string()), ("words", pa.string()), ("n", pa.int64())])
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    return small_batches(named).mapInArrow(run, "item string, words string, n long")


class Passages:
    """The windows of a part of the benchmark in one automaton.

    A word is CODE characters there, its number in digits.  That keeps the automaton
    small, and the places of its matches tell word numbers.  Every digit has
    characters of its own, so no match begins inside a word.
    """

    def __init__(self, pieces: list[tuple[str, str]], window_words: int = WINDOW_WORDS):
        self.codes: dict[bytes, str] = {}
        windows: dict[str, set[str]] = {}
        for item, text in pieces:
            coded = "".join([self.codes.setdefault(w, self.code(len(self.codes))) for w in text.encode().split(b" ")])
            for i in range(0, max(1, len(coded) - CODE * (window_words - 1)), CODE):
                windows.setdefault(coded[i:i + CODE * window_words], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for window, items in windows.items():
            self.automaton.add_word(window, (len(window) // CODE, sorted(items)))
        if windows:
            self.automaton.make_automaton()

    @staticmethod
    def code(number: int) -> str:
        return chr(number >> 12) + chr(64 + (number >> 6 & 63)) + chr(128 + (number & 63))

    def find(self, words: list[bytes], hit: np.ndarray, items: set[str]) -> None:
        """Mark the ``words`` that stand in windows in ``hit``, and add the windows' items."""
        if len(self.automaton):
            for place, (length, found) in self.automaton.iter("".join([self.codes.get(w, UNKNOWN) for w in words])):
                end = place // CODE + 1
                hit[end - length:end] = True
                items.update(found)


def hit_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Where the passages of hit words stand in the original text."""
    if not hit.any():
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    places = [m.span() for m in WORD.finditer(text)]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with n_words, n_hit, item_ids (sorted as strings), spans
    (start and end of each hit passage in the original text) and contaminated.

    Every window of ``window_words`` words of a benchmark item counts wherever
    it occurs; words are lower-cased (A-Z) and separated by any ASCII character
    that is neither letter nor digit.  Null and empty texts have no words, on
    either side; benchmark rows without item_id are named "null".  Columns of
    ``docs`` with the new names are replaced.

    A benchmark of any size is searched whole.  Beyond PART_WORDS words it is
    dealt into parts, and a task looks through some tens of megabytes of texts for
    one part after another, so it never holds more than one part's automaton.
    """
    spark = docs.sparkSession
    pieces = write_and_reload(pieces_of(benchmark, window_words), work_dir(spark, "benchmark"))
    n_parts = -(-(pieces.agg(F.sum("n")).first()[0] or 0) // PART_WORDS)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("item", "words"), F.lit(max(1, n_parts))))
    parts = [spark.sparkContext.broadcast([(r["item"], r["words"]) for r in dealt.where(F.col("part") == i).collect()]) for i in range(n_parts)]
    run_id = uuid.uuid4().hex

    def passages(number: int) -> Passages:
        held = per_worker("benchmark passages", dict)
        if (run_id, number) not in held:
            held.clear()
            held[run_id, number] = Passages(parts[number].value, window_words)
        return held[run_id, number]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = texts(batch, text)
        words = [words_of(t) for t in found]
        hits, items = [np.zeros(len(w), bool) for w in words], [set() for _ in words]
        for number in range(n_parts):
            part = passages(number)
            for row in zip(words, hits, items):
                part.find(*row)
        return [pa.array([len(w) for w in words], pa.int64()), pa.array([int(h.sum()) for h in hits], pa.int64()),
                pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                pa.array([hit_spans(*row) for row in zip(found, hits)], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]

    columns = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>"
    return append_columns(docs, columns, compute, HELD_BYTES if n_parts > 1 else 0).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")))


def run_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's share of words that also stand in the benchmark."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    benchmark = read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
