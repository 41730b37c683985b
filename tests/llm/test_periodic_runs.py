"""Runs of repeated words. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm.periodic_runs import Grammar, collapse_runs, run_digests


def brute_force(words):
    """The runs of a text, and its words without their later periods."""
    runs, dropped = {}, set()
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period):
                runs.setdefault((start, i + period), period)
            i += 1
    for (start, end), period in runs.items():
        dropped.update(range(start + period, end))
    return sorted((s, e - s, p) for (s, e), p in runs.items()), " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(seed):
    draw, words = random.Random(seed), []
    for _ in range(draw.randint(1, 6)):
        part = draw.choices("abc", k=draw.randint(1, 7))
        words += (part * 12)[: draw.randint(0, len(part) * 7)]
    return words


def test_grammar_compares_exactly():
    for seed in range(30):
        s = np.array([99, *["abc".index(w) for w in repetitive(seed)], 98])
        n = len(s)
        pairs = np.array([(i, j) for i in range(n) for j in range(i + 1, n)])
        grammar = Grammar(s)
        for step in (1, -1):
            expected = []
            for i, j in pairs.tolist():
                k = 0
                while 0 <= i + k * step and j + k * step < n and s[i + k * step] == s[j + k * step]:
                    k += 1
                expected.append(k)
            assert grammar.common(*pairs.T, step).tolist() == expected


def test_equals_brute_force(spark):
    texts = [None, "", " \n ", "a a a a a a", "a a a a a", "É É É É É É É x", "a a " * 6, *[" ".join(repetitive(i)) for i in range(400)]]
    texts += ["x " * 30_000 + "y", " ".join(f"w{i % 5000}" for i in range(20_007)), "ab" * 100_000]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string").withColumn("repeats", F.lit("a clashing column"))
    found = collapse_runs(docs).select("doc_id", "repeats.*").collect()
    assert len(found) == len(texts) + 1
    for row in found[:-3]:
        words = [w for w in (texts[row.doc_id] or "").replace("\n", " ").split(" ") if w]
        if len(words) < 1000:
            assert ([tuple(r) for r in row.runs], row.collapsed) == brute_force(words)
    by_id = {r.doc_id: r for r in found}
    one, many, none = (by_id[len(texts) - k] for k in (3, 2, 1))
    assert ([tuple(r) for r in one.runs], one.collapsed) == ([(0, 30_000, 1)], "x y")
    assert ([tuple(r) for r in many.runs], many.collapsed) == ([(0, 20_007, 5000)], " ".join(f"w{i}" for i in range(5000)))
    assert (none.runs, none.collapsed) == ([], texts[-1])
    assert collapse_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "c " * 10 + "d"), (2, "no run"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs).collect()}
    assert found == {1: (2, 0, 10, 2, 5000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}
