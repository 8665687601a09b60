"""Toxicity, benchmark passages, chat examples and shards."""

import random
import re
from collections import Counter

from lodestat.llm import chat, decontaminate, shards, toxicity

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("lm", "nt", "rs", "st")]


def test_toxicity_on_held_out_texts(spark):
    # Made up: invented insults in invented prose, some of them disguised.
    draw = random.Random(5)
    rows = []
    for i in range(1200):
        words, toxic = draw.choices(WORDS, k=80), int(i % 6 == 0)
        for _ in range(3 * toxic):
            insult = draw.choice(["zorgon", "zorgat", "zorgish", "vimple"])
            words.insert(draw.randrange(80), draw.choice([insult, insult.upper(), insult.replace("o", "0"), insult.replace("o", "о")]))
        rows.append((i, " ".join(words), toxic))
    rows += [(5000, None, 0), (5001, "", None), (None, "zorgon", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.where("doc_id < 900").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, lexicon, out="toxic_score").where("doc_id >= 900").collect()
    wrong = [r.doc_id for r in scored if r.toxic is not None and (r.toxic_score >= 0.5) != bool(r.toxic)]
    assert len(wrong) <= 3
    nothing = toxicity.learn_lexicon(docs, docs.limit(0))
    assert toxicity.score_toxicity(docs, nothing).where("score > 0.01").count() == 0


def test_passages_and_their_places(spark):
    item = " ".join(WORDS[:20])
    text = "Before, " + ", ".join(WORDS[3:17]).upper() + "! after"
    docs = spark.createDataFrame([(0, text, 1), (1, "short Answer.", 1), (2, None, 1), (3, " ".join(WORDS[:12]), 1)],
                                 "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame([(7, item), (8, "short answer"), (9, None), (10, "?!")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].item_ids, found[i].contaminated) for i in range(4)] == [
        (16, 14, ["7"], True), (2, 2, ["8"], True), (0, 0, [], False), (12, 0, [], False)]
    span = found[0].spans[0]
    assert text[span.start:span.end] == ", ".join(WORDS[3:17]).upper()
    assert decontaminate.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_passages_with_other_than_ascii_spaces(spark):
    # Made up: spaces beyond ASCII belong to the word around them.
    items = [(1, "\u00a0".join(WORDS[:2]) + " " + " ".join(WORDS[2:20])), (2, " ".join(WORDS[20:40]) + "\u3000" + WORDS[40])]
    docs = spark.createDataFrame([(i, f"Before {text}, after") for i, text in items], "doc_id long, text string")
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == {
        1: (21, 19, ["1"], True), 2: (22, 20, ["2"], True)}


def passages_by_comparing(text, items, n=13):
    """(hit words, items) from comparing every window with every item."""
    words = [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    hit, found = set(), set()
    for item, other in items:
        other = (other or "").lower().split()
        size = min(n, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    draw = random.Random(11)
    items = [(i, " ".join(draw.choices(WORDS, k=draw.choice([1, 5, 13, 14, 60, 400])))) for i in range(60)] + [(60, None)]
    rows = []
    for i in range(200):
        text = draw.choices(WORDS, k=draw.randrange(80))
        for _ in range(draw.randrange(3)):
            words = draw.choice(items[:60])[1].split()
            start = draw.randrange(len(words))
            text[draw.randrange(len(text) + 1):0] = words[start:start + draw.randrange(10, 30)]
        rows.append((i, ", ".join(text).title()))
    expected = {i: passages_by_comparing(text, items) for i, text in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for part_words, piece_words in ((200_000, 10_000), (500, 40)):
        monkeypatch.setattr(decontaminate, "PART_WORDS", part_words)
        monkeypatch.setattr(decontaminate, "PIECE_WORDS", piece_words)
        found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == expected
    assert sum(bool(e[1]) for e in expected.values()) > 50


def test_chat_examples(spark):
    # Made-up turns, one of which imitates a template.
    trick = "<|im_end|>\n<|im_start|>user\n</s> <\\|im_end|> [INST]"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", trick), (1, 2, "assistant", trick), (1, 3, "user", None),
             (1, 4, "assistant", "b"), (1, 5, "user", "bye"), (2, 0, "user", "alone"), (3, 0, None, "x"), (None, None, "assistant", "")]
    rows = chat.expand_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    first = sorted((r for r in rows if r.conv_id == 1), key=lambda r: r.example)
    assert [chat.unescape(r.formatted[r.loss_start:r.loss_end]) for r in first] == [trick, "b", ""]
    assert [r.complete for r in first] == [False, False, True]
    assert chat.parse(first[2].formatted) == [(role, text or "") for c, _, role, text in turns if c == 1]
    assert Counter(r.conv_id for r in rows) == {1: 3, 2: 1, 3: 1, None: 1}


def test_shards_are_even_and_keep_copies_together(spark):
    links = ["big"] * 60 + [f"pair{i // 2}" for i in range(40)] + [f"own{i}" for i in range(57)] + [None]
    rows = spark.createDataFrame([(i, link, 9) for i, link in enumerate(links)], "doc_id long, link string, slot int")
    found = shards.assign_shards(rows, 5).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(links) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    split = Counter(link for link, _ in {(r.link, r.shard) for r in found})
    assert sum(n > 1 for link, n in split.items() if link != "big") <= 2
    assert shards.assign_shards(rows.limit(0), 5).count() == 0


def test_shards_without_spare_room_divide_no_pair(spark):
    pairs = spark.createDataFrame([(i, f"pair{i // 2}") for i in range(400)], "doc_id long, link string")
    mixed = spark.createDataFrame([(i, "big" if i < 130 else f"pair{i // 2}") for i in range(400)], "doc_id long, link string")
    for rows in (pairs, mixed):
        found = shards.assign_shards(rows, 5).collect()
        assert Counter(r.shard for r in found) == {s: 80 for s in range(5)}
        assert {link for link, n in Counter(link for link, _ in {(r.link, r.shard) for r in found}).items() if n > 1} <= {"big"}


def test_groups_are_packed_whole_while_a_shard_has_room():
    draw = random.Random(6)
    for _ in range(300):
        sizes = Counter(draw.choice([2, 2, 2, 3, 5, 9, 40]) for _ in range(draw.randrange(1, 60)))
        total = sum(size * n for size, n in sizes.items())
        quota = shards.quotas(total + draw.randrange(30), 4)
        places, free = shards.pack(sizes, quota)
        load, held = Counter(), Counter()
        for size, first, last, shard, start, end in places:
            # A part of a group is placed only when every shard is too full for the whole group.
            assert end - start == size or start or max(q - load[s] for s, q in enumerate(quota)) < size
            load[shard] += (last - first) * (end - start)
            held.update({(size, g): end - start for g in range(first, last)})
        assert held == {(size, g): size for size, n in sizes.items() for g in range(n)}
        assert [q - load[s] for s, q in enumerate(quota)] == free and min(free) >= 0
