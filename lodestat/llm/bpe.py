"""Byte-level BPE as a streaming transducer, and its inverse.

Text is encoded in chunks of bounded size.  A chunk ends between a word and
the white space behind it, where no token can cross, so its tokens are final
at once.  A stretch too long to hold has no such place: its bytes pass through
a bounded window, and a token is emitted once the text that may still follow
can no longer change it.  How far ahead that is follows from the merge list
alone (``sufficient_lookahead``).
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.llm.batches import append_columns, id_lists, per_worker, texts
from lodestat.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

# The public split pattern of this family of vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space as that pattern means it: the Unicode property.
SPACE = r"\p{White_Space}"
PIECE = regex.compile(SPLIT_PATTERN.replace(r"[^\s", rf"[^{SPACE}").replace(r"\S", rf"\P{{White_Space}}").replace(r"\s", SPACE))
LAST_WORD_END = regex.compile(rf"(?r)(?<=\P{{White_Space}}){SPACE}")
UNBROKEN = regex.compile(rf"{SPACE}*\P{{White_Space}}*")

CHUNK_CHARS = 1 << 16    # text encoded at once


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 bytes stand for themselves, the rest follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], size: dict[int, int]) -> int:
    """Bytes that must follow a token before it is final.

    ``merges`` lists (left, right, result) by priority.  Text appended at
    position n can undo a merge there, which frees the symbol on its left to
    merge differently later, and so on: each step of such a chain uses a
    later merge whose right part starts with the symbol freed before, and
    moves the disturbance left by the size of its own left part.  The longest
    chain bounds the disturbance.
    """
    starts: dict[int, list[int]] = {}    # symbols that a token can begin with while it is built
    for left, _, result in merges:
        starts[result] = [*starts.get(left, [left]), result]
    reach: dict[int, int] = {}           # longest chain of later merges after freeing a symbol
    longest = 0
    for left, right, _ in reversed(merges):
        chain = size[left] + reach.get(left, 0)
        longest = max(longest, chain)
        for symbol in starts.get(right, [right]):
            reach[symbol] = max(reach.get(symbol, 0), chain)
    return longest + max(size.values())


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers."""

    def __init__(self, vocabulary: str, chunk_chars: int = CHUNK_CHARS):
        spec = json.loads(vocabulary)
        alphabet = byte_alphabet()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {token: i for token, i in spec["model"]["vocab"].items() if token not in added}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.size = {i: len(token) for token, i in vocab.items()}
        self.lookahead = sufficient_lookahead(merges, self.size)
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(merges)}
        self.result = [c for _, _, c in merges]
        self.byte_ids = {byte: vocab[char] for char, byte in alphabet.items()}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
            bytes(alphabet[c] for c in token): i for token, i in vocab.items()})
        self.added = {content: np.array([i], "<i4").tobytes() for content, i in added.items()}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.chunk_chars = chunk_chars

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one window: apply the best-ranked merge until none fits."""
        ids = [self.byte_ids[b] for b in data]
        rank, none = self.rank, len(self.result)
        while len(ids) > 1 and (best := min(rank.get(pair, none) for pair in zip(ids, ids[1:]))) < none:
            out, i = [], 0
            while i < len(ids):
                if rank.get(tuple(ids[i:i + 2])) == best:
                    out.append(self.result[best])
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def stream(self, text: str, start: int, end: int) -> Iterator[list[int]]:
        """Ids of the piece text[start:end], holding only a window of it."""
        held = b""
        while start < end:
            stop = min(end, start + 2 * self.lookahead)
            held += text[start:stop].encode()
            start = stop
            ids = self.merge(held)
            stable, used = 0, 0
            while start < end and used + self.size[ids[stable]] <= len(held) - self.lookahead:
                used += self.size[ids[stable]]
                stable += 1
            yield ids[:stable] if start < end else ids
            held = held[used:]

    def plain(self, text: str) -> Iterator[list[int]]:
        """Ids of text without added tokens, a part at a time."""
        at = 0
        while len(text) - at > self.chunk_chars:
            if cut := LAST_WORD_END.search(text, at + 1, at + self.chunk_chars):
                yield self.words.encode_ordinary(text[at:cut.start()])
                at = cut.start()
            else:
                end = UNBROKEN.match(text, at).end()
                for piece in PIECE.finditer(text, at, end):
                    yield from self.stream(text, *piece.span())
                at = end
        yield self.words.encode_ordinary(text[at:])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.  An added token's own text is that token."""
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        return b"".join([self.added[p] if i % 2 else b"".join([np.array(ids, "<i4").tobytes() for ids in self.plain(p)])
                         for i, p in enumerate(parts)])


class Decoder:
    """Token ids back to text.  Bytes of a character may lie in two tokens,
    so an incremental UTF-8 decoder carries the state from one step to the
    next; invalid bytes become U+FFFD."""

    STEP = 1 << 14

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        alphabet = byte_alphabet()
        self.bytes = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()
                      if all(c in alphabet for c in token)}
        self.bytes |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def decode(self, ids: list[int]) -> str:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        steps = (ids[i:i + self.STEP] for i in range(0, len(ids), self.STEP))
        return "".join([state.decode(b"".join(map(self.bytes.__getitem__, s))) for s in steps]) + state.decode(b"", True)


def loaded(kind: type, vocabulary: str):
    """One ``kind`` object per worker and vocabulary."""
    return per_worker((kind.__name__, hash(vocabulary)), lambda: kind(vocabulary))


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """A tokenizer file's JSON text, read where the job is submitted and sent
    to the tasks (it holds a megabyte or two)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the token ids of column ``text`` in ``out`` (array<int>).
    A null or empty text gives an empty array.  All other columns, repeated
    rows included, pass through; a column already called ``out`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder = loaded(Encoder, shared.value)
        return [id_lists([encoder.encode(t) for t in texts(batch, text)])]

    return append_columns(docs, f"`{out}` array<int>", compute)


def decode_ids(tokens: DataFrame, vocabulary: str, ids: str = "ids", out: str = "text") -> DataFrame:
    """``tokens`` with the text of the id arrays in ``out``; null ids give an
    empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        decoder = loaded(Decoder, shared.value)
        # One row at a time: a whole batch of ids as Python numbers would take far more memory than its text.
        return [pa.array([decoder.decode(row.as_py() or []) for row in batch.column(ids)], pa.string())]

    return append_columns(tokens, f"`{out}` string", compute)


def run_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; the digests of its ids and of the
    decoded text show that nothing was lost."""
    vocabulary = read_vocabulary()
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    tokens = encode_texts(docs, vocabulary).select("doc_id", "ids")
    return decode_ids(tokens, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
