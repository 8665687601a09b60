"""Encoding, counting and storing tokens, held against the tokenizers library."""

import random

import numpy as np
from tokenizers import Tokenizer

from lodestat.llm import bpe, token_files, token_lengths

AWKWARD = [None, "", " ", "a", "a  b \n\n c\t", "it's 12 o'clock!!", "ÉCOLE Σίσυφος ΟΔΟΣ", "été", "漢字かな", "x" * 3000,
           "\x1c.\x1d a\x85b", "a<|endoftext|> b", "=" * 700 + " end", "the cat " * 400]


def table(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_encoder_equals_library_in_any_chunks():
    vocabulary = bpe.read_vocabulary()
    library, encoder, small = Tokenizer.from_str(vocabulary), bpe.Encoder(vocabulary), bpe.Encoder(vocabulary, chunk_chars=40)
    draw = random.Random(1)
    parts = ["a", " ", "\n", "ing", "'s", "é", "漢", "7", "!", "  ", "　", "----"]
    mixed = ["".join(draw.choices(parts, k=300)) for _ in range(60)] + ["".join(draw.choices("aeithns", k=4000))]
    for text in mixed + AWKWARD[1:]:
        expected = np.array(library.encode(text, add_special_tokens=False).ids, "<i4").tobytes()
        assert encoder.encode(text) == expected == small.encode(text)


def test_round_trip_and_context_limits(spark):
    vocabulary = bpe.read_vocabulary()
    tokens = bpe.encode_texts(table(spark, AWKWARD), vocabulary)
    rows = bpe.decode_ids(tokens, vocabulary, out="decoded").orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [t or "" for t in AWKWARD]
    lengths = [len(r.ids) for r in rows]
    limits = token_lengths.context_limits(token_lengths.length_histogram(table(spark, AWKWARD), vocabulary)).collect()
    assert {r.context_limit for r in limits} == set(lengths)
    for r in limits:
        assert r.docs_within == sum(n <= r.context_limit for n in lengths)
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in lengths) == sum(lengths) - r.tokens_lost
    assert token_lengths.context_limits(token_lengths.length_histogram(table(spark, []), vocabulary)).count() == 0


def test_files_give_back_every_id(spark, scratch):
    vocabulary = bpe.read_vocabulary(name=token_files.VOCABULARY_FILE)
    library = Tokenizer.from_str(vocabulary)
    manifest = token_files.write_token_files(table(spark, AWKWARD).orderBy("text"), scratch, vocabulary)
    at = 0
    for r in token_files.read_token_files(manifest, scratch).orderBy("doc_id").collect():
        ids = library.encode(AWKWARD[r.doc_id] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (r.start, r.n_tokens, bytes(r.ids)) == (at, len(ids), np.array(ids, "<u4").tobytes())
        at += len(ids)
    empty = token_files.write_token_files(table(spark, []), f"{scratch}/empty", vocabulary)
    assert token_files.read_token_files(empty, f"{scratch}/empty").count() == 0


def test_blocks_keep_outliers():
    ids = np.random.default_rng(1).integers(0, 100, 5000).astype(np.uint32)
    ids[::97] = 4_000_000_000
    _, _, back = token_files.unpack_file(token_files.pack_file([1], [ids.astype("<u4").tobytes()]))
    assert (back == ids).all()
