"""Binary token files: documents as token ids in patched frame-of-reference
blocks.

A file holds up to ``FILE_IDS`` ids of consecutive documents, cut into blocks
of ``BLOCK`` ids.  A block stores its minimum, the differences to it packed at
a width that fits nine tenths of them, and the high bits of the others in an
exception list.  Behind the blocks follow the documents' ids and lengths, the
start of every block (so a reader can begin anywhere) and a footer.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestat.llm.batches import small_batches, texts
from lodestat.llm.bpe import byte_alphabet, loaded, read_vocabulary
from lodestat.session import work_dir
from lodestat.sources.store import ObjectStore
from lodestat.sources.tables import read_table, write_and_reload

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1

BLOCK = 1024
FILE_IDS = 1 << 22
PACKED_SHARE = 0.9
MAGIC = b"PFORIDS1"
BLOCK_HEAD = "<IBH"        # minimum, width, exceptions
FOOTER = "<QQQ8s"          # documents, blocks, ids, magic

CACHE_WORDS = 500_000


class WordEncoder(dict):
    """Maps a white-space separated word to its ids (little-endian 32-bit)
    under a lower-casing word BPE, filling itself on first use.  Such a
    tokenizer drops white space, so the ids of a text are those of its words."""

    # Characters that Python splits at and the tokenizer keeps.
    KEPT = re.compile("[\x1c-\x1f]")
    WORD = regex.compile(r"\P{White_Space}+")
    # The public split pattern of this vocabulary.
    PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = re.compile("|".join(added)) if added else None
        self.letters = str.maketrans({chr(b): c for c, b in byte_alphabet().items()})
        self.pieces: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
            ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            if len(self.pieces) < CACHE_WORDS:
                self.pieces[piece] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        # Words whose normal form is more than lower case go through the whole tokenizer.
        plain = word.isascii() or unicodedata.is_normalized("NFC", word) and "Σ" not in word
        if plain and not (self.marks and self.marks.search(word)):
            lower = word.lower()
            # A word of ASCII letters is one piece.
            ids = self.piece(lower) if lower.isascii() and lower.isalpha() else b"".join(map(self.piece, self.PIECE.findall(lower)))
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < CACHE_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = self.WORD.findall(text) if self.KEPT.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of an id array."""
    n = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], n * BLOCK - len(ids))]).reshape(n, BLOCK) if n else ids.reshape(0, 1)
    low = padded.min(axis=1) if n else ids
    rest = padded - low[:, None] if n else padded
    at = min(BLOCK - 1, int(BLOCK * PACKED_SHARE))
    widths = [int(x).bit_length() for x in np.partition(rest, at, axis=1)[:, at]] if n else []
    blocks: list[bytes] = [b""] * n
    for width in set(widths):
        rows = np.flatnonzero(np.array(widths) == width)
        for part in np.array_split(rows, -(-len(rows) // 256)):
            values = rest[part]
            bits = np.unpackbits(values.astype(">u4").view(np.uint8), axis=1).reshape(len(part), BLOCK, 32)
            packed = np.packbits(bits[:, :, 32 - width:].reshape(len(part), -1), axis=1)
            over = values >> np.uint32(width)
            for i, row in enumerate(part):
                where = np.flatnonzero(over[i])
                blocks[row] = b"".join([struct.pack(BLOCK_HEAD, int(low[row]), width, len(where)), packed[i].tobytes(),
                                        where.astype("<u2").tobytes(), over[i][where].astype("<u4").tobytes()])
    return blocks


def unpack_block(data: bytes, start: int) -> np.ndarray:
    """The ids of the block at ``start``, padding included."""
    low, width, exceptions = struct.unpack_from(BLOCK_HEAD, data, start)
    at = start + struct.calcsize(BLOCK_HEAD)
    size = BLOCK * width // 8
    bits = np.zeros((BLOCK, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(np.frombuffer(data, np.uint8, size, at)).reshape(BLOCK, width)
    values = np.packbits(bits, axis=1).view(">u4")[:, 0].astype(np.uint32)
    at += size
    where = np.frombuffer(data, "<u2", exceptions, at)
    values[where] += np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions) << np.uint32(width)
    return values + np.uint32(low)


def pack_file(doc_ids: list[int], encoded: list[bytes]) -> bytes:
    """A whole file from its documents' ids."""
    ids = np.frombuffer(b"".join(encoded), "<u4")
    blocks = pack_blocks(ids)
    starts = np.cumsum([len(MAGIC), *map(len, blocks)])[:-1]
    lengths = np.array([len(e) // 4 for e in encoded], "<u8")
    return b"".join([MAGIC, *blocks, np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(),
                     starts.astype("<u8").tobytes(), struct.pack(FOOTER, len(doc_ids), len(blocks), len(ids), MAGIC)])


def unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, their lengths, all token ids) of a file."""
    n_docs, n_blocks, n_ids, magic = struct.unpack_from(FOOTER, data, len(data) - struct.calcsize(FOOTER))
    if magic != MAGIC or data[:len(MAGIC)] != MAGIC:
        raise ValueError("not a token file, or cut short")
    at = len(data) - struct.calcsize(FOOTER) - 8 * n_blocks - 16 * n_docs
    doc_ids = np.frombuffer(data, "<i8", n_docs, at)
    lengths = np.frombuffer(data, "<u8", n_docs, at + 8 * n_docs)
    starts = np.frombuffer(data, "<u8", n_blocks, at + 16 * n_docs)
    ids = np.concatenate([unpack_block(data, int(s)) for s in starts] or [np.empty(0, np.uint32)])[:n_ids]
    return doc_ids, lengths, ids.astype("<u4")


MANIFEST = "part int, number int, file string, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Write the documents' ids in ascending doc_id order and return the
    manifest: one row per file, in the order of (part, number).

    Each text (null: empty) ends with ``end_id``.  Rows without doc_id cannot
    be addressed and are left out; rows that repeat a doc_id lie side by side,
    ordered by text.  Documents are dealt into ranges of doc_id, one task
    each; a repeated task writes the same files again.
    """
    spark = docs.sparkSession
    shared, store = spark.sparkContext.broadcast(vocabulary), ObjectStore(folder)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = loaded(WordEncoder, shared.value), TaskContext.get().partitionId()
        doc_ids, encoded, size, number = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            name = f"part-{part:06d}-{number:06d}.ids"
            store.put(name, [pack_file(doc_ids, encoded)])
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([name]),
                 pa.array([len(doc_ids)], pa.int64()), pa.array([size], pa.int64())],
                names=["part", "number", "file", "n_docs", "n_ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
                doc_ids.append(doc_id)
                encoded.append(encoder.encode(text) + end)
                size += len(encoded[-1]) // 4
                if size >= FILE_IDS:
                    yield flush()
                    doc_ids, encoded, size, number = [], [], 0, number + 1
        if doc_ids:
            yield flush()

    rows = small_batches(docs).select("doc_id", "text").where("doc_id is not null")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return write_and_reload(ordered.mapInArrow(write, MANIFEST), f"{folder}/manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The documents of written files: doc_id, start (ids of all documents
    before it), n_tokens and ids (little-endian 32-bit integers)."""
    store = ObjectStore(folder)
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_files = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    parts = manifest.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier_parts), F.lit(0)).alias("part_start"))
    files = manifest.join(parts, "part").select(
        "file", (F.col("part_start") + F.coalesce(F.sum("n_ids").over(earlier_files), F.lit(0))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(batch.column(c).to_pylist() for c in ("file", "start"))):
                doc_ids, lengths, ids = unpack_file(store.read(name))
                ends = np.cumsum(lengths, dtype=np.int64)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(start + ends - lengths.astype(np.int64)), pa.array(lengths.astype(np.int64)),
                     pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    n_files = max(1, manifest.count())
    return files.repartition(n_files, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and give each
    document's place and checksum."""
    folder = work_dir(spark, "token_files")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    manifest = write_token_files(docs, folder, read_vocabulary(name=VOCABULARY_FILE))
    return read_token_files(manifest, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
