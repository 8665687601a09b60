"""Near-duplicates and repeated lines, held against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline
from lodestat.llm import buckets, line_dedup, near_dedup, vector_dedup

WORDS = [f"w{i}" for i in range(400)]


def smallest_links(ids, linked):
    """The smallest id reachable from each row of a link matrix."""
    reach = np.array(ids)
    for _ in ids:
        reach = np.array([min(reach[i], *reach[linked[i]]) if linked[i].any() else reach[i] for i in range(len(ids))])
    return reach.tolist()


def test_texts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    draw = random.Random(2)
    texts = [None, "", "  ", "one", "one", "ONE", "two words"]
    for _ in range(12):
        base = draw.choices(WORDS, k=60)
        texts.append(" ".join(base))
        for _ in range(draw.randrange(8)):
            copy = [draw.choice(WORDS) if draw.random() < 0.05 else w for w in base]
            texts.append("\n".join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "one", 0)], "doc_id long, text string, kept int")
    sets = [set(zip(w, w[1:])) if len(w := (t or "").lower().split()) > 1 else set(w) for t in texts]
    linked = np.array([[i != j and bool(a) and 100 * len(a & b) >= 80 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    found = {r.doc_id: r for r in near_dedup.link_texts(docs, shingle_words=2).collect()}
    assert found.pop(None).kept
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == smallest_links(range(len(texts)), linked)
    assert near_dedup.link_texts(docs.limit(0)).count() == 0


def test_texts_under_repeated_ids(spark):
    draw = random.Random(7)
    one, two, three = (" ".join(draw.choices(WORDS, k=60)) for _ in range(3))
    rows = [(1, one), (2, one), (2, two), (3, two + " end"), (4, three), (4, "no copy"), (5, three + " end"), (6, "no copy"),
            (1, one), (7, ""), (7, ""), (8, None), (None, one), (None, "alone")]
    docs = spark.createDataFrame([(text, i, "x") for i, text in rows], "text string, doc_id int, row string")
    found = {(r.doc_id, r.component_id) for r in near_dedup.link_texts(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (7, 7), (8, 8), (None, None)}
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.schema == docs.schema
    assert Counter(left.collect()) == Counter([
        (one, 1, "x"), (two, 2, "x"), (three, 4, "x"), ("no copy", 4, "x"), ("", 7, "x"), (None, 8, "x"), ("alone", None, "x")])


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 4)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((8, 16))
    vectors = [(c + draw.standard_normal(16) * s).tolist() for c in centres for s in (0, 0, 0.1, 0.2, 0.2, 0.25, 0.3)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in vector_dedup.link_vectors(rows).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == smallest_links(range(len(vectors)), linked)
    assert all(found[len(vectors) + i].n_links == 0 and found[len(vectors) + i].kept for i in range(len(odd)))
    assert vector_dedup.link_vectors(rows.limit(0)).count() == 0


def test_sketches_find_the_rows_with_partners():
    draw = np.random.default_rng(5)
    groups = np.sort(draw.integers(0, 40, 300))
    base = draw.integers(0, 256, (12, 16), dtype=np.uint8)
    bits = base[draw.integers(0, 12, 300)] ^ (draw.random((300, 16)) < 0.2)
    side, two = draw.integers(0, 2, 300), groups % 3 == 0
    rows = pa.RecordBatch.from_pydict({"group": groups, "side": side, "two_blocks": two, "sketch": [b.tobytes() for b in bits]})
    flips = np.unpackbits(bits[:, None] ^ bits[None], axis=2).sum(axis=2)
    near = (flips <= 4) & (groups[:, None] == groups) & ~np.eye(300, dtype=bool) & (~two[:, None] | (side[:, None] != side))
    cut = list(buckets.whole_groups((rows.slice(i, 7) for i in range(0, 300, 7)), "group"))
    assert pa.concat_tables(cut).equals(pa.Table.from_batches([rows]))
    assert np.concatenate([vector_dedup.have_partner(t, 4) for t in cut if len(t)]).tolist() == near.any(axis=1).tolist()


def test_lines(spark):
    draw = random.Random(4)
    lines = [" ".join(draw.choices(WORDS, k=draw.choice([1, 3, 20, 60]))) for _ in range(25)] + [""]
    texts = [None, ""] + ["\n".join(draw.choices(lines, k=draw.randrange(1, 14))) for _ in range(40)]
    texts += ["\n".join(texts[5:9]), texts[7]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line string")
    sequence = [[(i, x) for i, x in enumerate((t or "").split("\n")) if x.split()] for t in texts]
    gone = [set() for _ in texts]
    places = [(d, j) for d, s in enumerate(sequence) for j in range(len(s))]
    for n, (d, j) in enumerate(places):
        for e, k in places[:n]:
            run = 0
            while j + run < len(sequence[d]) and k + run < len(sequence[e]) and sequence[d][j + run][1] == sequence[e][k + run][1]:
                run += 1
            if sum(len(x.split()) for _, x in sequence[d][j:j + run]) >= line_dedup.MIN_WORDS:
                gone[d].update(i for i, _ in sequence[d][j:j + run])
    for r in line_dedup.remove_repeated_lines(docs).collect():
        left = [x for i, x in enumerate((texts[r.doc_id] or "").split("\n")) if i not in gone[r.doc_id]]
        expected = texts[r.doc_id] if not gone[r.doc_id] else "\n".join(left) if "".join(left).strip() else ""
        assert (r.text, r.n_removed, r.line) == (expected, len(gone[r.doc_id]), "x")
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0
