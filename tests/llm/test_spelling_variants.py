"""Spelling variants among made-up words."""

import random
import re
from collections import Counter

import pytest

from strata.llm import spelling_variants
from strata.llm.spelling_variants import count_words, spelling_forms


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, ratio=5):
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if one_edit(w, word)]
        near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    out = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return sorted(out)


def vocabulary(size):
    draw, words = random.Random(6), set()
    while len(words) < size:
        word = "".join(draw.choice("abeéÿ÷") for _ in range(draw.randint(6, 9)))
        words.add(word)
        for _ in range(3):
            i = draw.randrange(len(word))
            words.add(draw.choice((word[:i] + word[i + 1 :], word[:i] + "a" + word[i:], word[:i] + "b" + word[i + 1 :])))
    return {w: draw.choice((5, 6, 30, 30, 200, 5000)) for w in sorted(words) if len(w) >= 6}


# Small boxes make near words lie in different tasks; a small sample leaves out lengths.
@pytest.mark.parametrize(("box_words", "sample"), [(20_000, 100_000), (60, 100_000), (60, 40)])
def test_equals_brute_force(spark, monkeypatch, box_words, sample):
    monkeypatch.setattr(spelling_variants, "BOX_WORDS", box_words)
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", 10)
    monkeypatch.setattr(spelling_variants, "SAMPLE", sample)
    counts = vocabulary(500)
    counts["x" * 3000], counts["x" * 3001] = 5, 100
    rows = [*counts.items(), (None, 9), ("short", 99), ("seldom", 4), ("", 50)]
    # A repeated word's counts are added up.
    word = next(iter(counts))
    rows.append((word, 7))
    counts[word] += 7
    words = spark.createDataFrame(rows, "word string, n long")
    assert sorted(map(tuple, spelling_forms(words).collect()), key=lambda r: r[0]) == brute_force(counts)


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_texts(spark):
    texts = [None, "", "Été ÉTÉ été×2 don't", "ŁÓDŹ naïve-Naïve\nıİK", "ß" * 9, "日本Ã 語a", "end", "start " * 4000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = Counter()
    for text in texts:
        expected.update("".join(c.lower() if "A" <= c <= "Z" else c for c in run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert {r.word: r.n for r in count_words(docs).collect()} == expected
