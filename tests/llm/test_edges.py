"""Empty tables, repeated rows and very long texts, for all operators on documents."""

import hashlib

import pytest

from lodestat.llm import bpe, chat, decontaminate, line_dedup, near_dedup, toxicity, vector_dedup

LINE = "the quick brown fox jumps over the lazy dog and runs away from all of them today"
LONG = "\n".join(f"{LINE} {i}" for i in range(30_000))       # 2.5 MB


def operators(spark):
    """Each as a function of documents that returns a row per document."""
    benchmark = spark.createDataFrame([(1, LINE)], "item_id long, text string")
    vocabulary = bpe.read_vocabulary()
    return {
        "line_dedup": line_dedup.remove_repeated_lines,
        "near_dedup": near_dedup.link_texts,
        "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.Lexicon({" fox ": 3.0})),
        "bpe": lambda docs: bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary, out="decoded"),
        "decontaminate": lambda docs: decontaminate.find_passages(docs, benchmark),
    }


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "toxicity", "bpe", "decontaminate"])
def test_empty_long_and_repeated(spark, name):
    run = operators(spark)[name]
    rows = [(1, LONG), (2, LONG + " more"), (3, None), (4, ""), (4, ""), (5, LINE), (5, LINE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = run(docs).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in rows]
    assert run(docs.limit(0)).count() == 0
    by_id = {r.doc_id: r for r in found}
    if name == "line_dedup":
        assert by_id[1].text == LONG and by_id[2].n_removed == 29_999
    if name == "near_dedup":
        assert (by_id[2].component_id, by_id[2].kept) == (1, False)
    if name == "bpe":
        assert by_id[1].decoded == LONG
    if name == "decontaminate":
        assert by_id[1].n_hit == 30_000 * 17 and by_id[5].contaminated


def test_repeated_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.99, 0.01]), (3, [0.0, 1.0])]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]


def test_conversation_digests(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "</s> é"), (1, 2, "user", None), (1, 3, "assistant", "b"), (2, 0, "user", "x")]
    found = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (found[1].n_turns, found[1].turns_sha256) == (4, sha("user\na\nassistant\n</s> é\nuser\n\nassistant\nb\n"))
    assert (found[1].loss_chars, found[1].loss_sha256) == (7, sha("</s> éb"))
    assert (found[2].n_turns, found[2].loss_chars, found[2].loss_sha256) == (1, 0, sha(""))
