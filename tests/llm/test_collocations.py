"""Collocations, held against counting every phrase in one table."""

import random
import re
from collections import Counter

import pytest

from lodestat.llm import collocations


def by_counting(rows, min_count=10, top=2000):
    count, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = tuple(re.findall("[^\x20\x09]+", piece))
            totals[lang] += len(words)
            for n in (1, 2, 3):
                count.update((lang, words[i:i + n]) for i in range(len(words) - n + 1))
    common = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= min_count}
    absorbed = set()
    for (lang, words), a in common.items():
        if len(words) == 3:
            absorbed |= {(lang, p) for p in (words[:2], words[1:]) if 100 * a >= 50 * count[lang, p]}
    found = {}
    for (lang, words), a in common.items():
        if (lang, words) not in absorbed:
            cuts = [(1_000_000 * a * a // (count[lang, words[:k]] * count[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, totals[lang], -s) for lang, held in found.items()
                  for rank, (s, a, p, left, right) in enumerate(sorted(held)[:top], 1))


@pytest.mark.parametrize("part_bytes", [64, 8 << 20])
def test_made_up_texts(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(collocations, "PART_BYTES", part_bytes)
    draw = random.Random(3)
    # One word begins a third of all pairs, so several ranges share it.
    words = ["the"] * 8 + ["New York", "new york city", "a", "b", "c", "\x01", "é", " x", "Ünder", "x\ty", "of", "10", "\U0001f600", "san  fran"]
    rows = [(draw.choice(["en", "fr", None, "und"]), "".join(draw.choice(words) + draw.choice("   ,\n.") for _ in range(draw.randrange(60))))
            for _ in range(300)]
    rows += [("en", None), ("de", None), (None, ""), ("es", " ".join(["so"] * 30))]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    found = sorted(map(tuple, collocations.find_collocations(table).collect()))
    assert found == by_counting(rows)
    assert sorted(map(tuple, collocations.find_collocations(table, top=5).collect())) == by_counting(rows, top=5)


def test_no_documents(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
