"""Operators on small tables with odd rows. All texts and credentials here are made up for the tests."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import block_topk, byte_bpe, hilbert_shards, language_id, line_rules, mixing, near_duplicates, quality, secret_scan, toxicity

DOCS = "doc_id long, text string, source string"


def sentence(seed, n=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(n))


def test_mix_reaches_capped_targets(spark):
    rows = [(i, sentence(i, 10 + i % 7), "big" if i % 3 else "small") for i in range(90)]
    rows += [(90, None, None), (91, "", None), (92, "one two", None), (92, "one two", None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("mix", F.lit("a clashing column"))
    found = mixing.mix_sources(docs).select("doc_id", "source", "mix.*").toPandas()
    assert len(found) == len(rows)
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by.loc["small", "target"] <= 3 * by.loc["small", "size"]
    # The null source weighs 3 but may only be repeated three times.
    assert by["target"][by["size"] == 4].tolist() == [12.0]
    assert by["target"].sum() == pytest.approx(by["size"].sum())
    assert (by["target"] - by["taken"]).abs().max() <= 1
    assert (found["taken"] <= 3 * found["size"]).all()
    mixed = mixing.mixed_documents(docs.drop("mix"))
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == found["taken"].sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_is_the_same_with_too_many_sources_to_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(i, sentence(i, 5 + i % 9), ("a", "b", None, "d")[i % 7 % 4]) for i in range(80)], DOCS)
    small = mixing.mix_sources(docs).orderBy("doc_id").collect()
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert mixing.mix_sources(docs).orderBy("doc_id").collect() == small


def test_hilbert_curve_visits_neighbours(spark):
    n = 8
    cells = spark.range(n**3).select(*[(F.floor(F.col("id") / n**k) % n).alias(c) for k, c in enumerate("xyz")])
    cells = cells.withColumn("at", hilbert_shards.hilbert_index([F.col(c) for c in "xyz"], 3)).orderBy("at").toPandas()
    assert cells["at"].tolist() == list(range(n**3))
    assert set(cells[list("xyz")].diff().abs().sum(axis=1)[1:]) == {1}


def test_shards_differ_by_one_row(spark):
    rows = [(i if i % 9 else None, "same" if i % 3 else None, i * 7 % 50) for i in range(101)] + [(5, "same", 1)] * 3
    table = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("shard", F.lit("clashes"))
    found = hilbert_shards.hilbert_shards(table, ["source"], ["size"], ["doc_id", "size"], 10).toPandas()
    slots = found.groupby("shard")["slot"].apply(sorted)
    assert sorted(map(len, slots)) == [10] * 6 + [11] * 4
    assert all(s == list(range(len(s))) for s in slots)
    assert hilbert_shards.hilbert_shards(table.limit(0), ["source"], ["size"], ["doc_id"], 10).count() == 0


def test_line_rules(spark):
    good = "\n".join(sentence(i, 15).capitalize() + "." for i in range(5))
    bar = "home | news | about | contact | help | jobs | press | terms"
    rows = [(0, good, ""), (1, good + "\n" + bar, ""), (2, "\n".join([bar + f" | {i}" for i in range(9)]), ""), (3, None, ""), (4, "go on and " * 40, ""), (5, "a\n\na\n \n", "")]
    found = line_rules.clean_lines(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").select("rules.*").collect()
    assert [r.kept for r in found] == [True, True, False, False, False, False]
    assert found[1].clean_text == good + "\n"
    assert (found[4].n_repeat_words, found[4].n_words, found[5].n_dup_lines, found[3].n_words) == (120, 120, 1, 0)


def test_lines_that_recur_in_different_texts_are_boilerplate(spark):
    notice, own = "Alle Rechte vorbehalten durch den Verlag.", "This short line is only in copies of one text."
    texts = [f"{sentence(i, 60)}.\n  {notice.upper() if i == 3 else notice}\n" for i in range(12)]
    texts += [f"{sentence(99, 60)}.\n{own}\nEdited {i} times." for i in range(15)] + [None, ""]
    found = line_rules.clean_lines(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)).orderBy("doc_id").select("rules.*").collect()
    assert [r.clean_text for r in found] == [t.split("\n")[0] + "\n" for t in texts[:12]] + texts[12:]
    assert [r.lost_words for r in found] == [6] * 12 + [0] * 17
    assert [r.kept for r in found] == [True] * 27 + [False] * 2
    assert line_rules.clean_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_tokens_match_and_decode(spark):
    path = byte_bpe.vocabulary_path()
    texts = [None, "", " ", "Hello world", "  two  spaces \n\n and\tlines ", "don't can't 123 4567", "naïve café 日本語 🙂", "a" * 3000, "x y  z", "<|endoftext|>", sentence(3, 300)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    encoded = byte_bpe.encode(docs, path)
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(spark, path))}
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode(encoded, path).collect():
        assert row.token_ids == known.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    digests = byte_bpe.digest(docs, path).select("doc_id", "tokens.*").collect()
    assert all(r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in digests)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    draw, texts = random.Random(4), [None, "", "  ", "one two", "one two", "one three"]
    for i in range(12):
        base = sentence(100 + i, 120).split()
        for _ in range(draw.choice((1, 2, 7))):
            words = list(base)
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    # Small blocks make the larger groups span several tasks.
    monkeypatch.setattr(near_duplicates, "BLOCK_NGRAMS", 300)
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.near for r in near_duplicates.near_duplicates(docs).collect()}

    def grams(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in texts]
    linked = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    root = list(range(len(sets)))
    for _ in sets:
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
    assert [found[i].class_id for i in range(len(sets))] == root
    assert [found[i].n_links for i in range(len(sets))] == [sum(i in pair for pair in linked) for i in range(len(sets))]


def test_one_of_each_class_stays(spark):
    text = sentence(50, 60)
    near = text.replace(text.split()[30], "changed", 1)
    rows = [(7, text, "a"), (5, near, "b"), (5, text, "b"), (5, near, "b"), (9, sentence(51), "a"), (9, sentence(51), "a"), (None, sentence(52), ""), (None, sentence(52), ""), (3, None, ""), (4, "", ""), (4, " ", "")]
    left = near_duplicates.one_of_each(spark.createDataFrame(rows, DOCS)).select("doc_id", "text").collect()
    assert sum(r.text in (text, near) for r in left) == 1
    assert sorted(r.doc_id or 0 for r in left) == [0, 3, 4, 4, 5, 9]
    assert near_duplicates.one_of_each(spark.createDataFrame([], DOCS)).count() == 0


def test_pairs_just_at_the_threshold_are_similar():
    other, all_of_them = np.array([2**60], np.uint64), np.ones(3, bool)
    for k in range(1, 200):
        sets = [np.arange(9 * k, dtype=np.uint64), np.arange(k, 10 * k, dtype=np.uint64), other]
        a, b = near_duplicates._similar_pairs(sets, all_of_them, all_of_them, 0.8)
        assert (a.tolist(), b.tolist()) == ([0], [1])


def test_two_texts_of_different_blocks_are_compared_in_either_order():
    sets, first = [np.arange(100, dtype=np.uint64), np.arange(5, 100, dtype=np.uint64)], np.array([True, False])
    for left in (first, ~first):
        a, b = near_duplicates._similar_pairs(sets, left, ~left, 0.8)
        assert (a.tolist(), b.tolist()) == (np.flatnonzero(left).tolist(), np.flatnonzero(~left).tolist())


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(0, 0.3, 8).round(1)]) for i in range(600)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, [0.5] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = block_topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for q in range(0, 600, 50):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(600) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_top_k_of_repeated_queries_and_of_ids_with_several_vectors(spark):
    draw = np.random.default_rng(5)
    whole = draw.integers(-90, 90, (400, 6))
    table = "vec_id long, embedding array<double>"
    # The last vector is there twice, and both rows are results.
    rows = [(i, [float(x) / 256 for x in v]) for i, v in enumerate(whole)]
    vectors = spark.createDataFrame([*rows, rows[-1]], table)
    asked = spark.createDataFrame([rows[7], rows[7], rows[7], (8, rows[8][1]), (8, rows[399][1]), (8, rows[399][1])], table)
    found = block_topk.top_k(vectors, asked, 5).orderBy("query_id", "rank").collect()
    expected = []
    for q, of in ((7, [7]), (8, [8, 399])):
        best = sorted((-int(max(whole[i] @ whole[v] for v in of)), i) for i in [*range(400), 399] if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_network_gradients_and_languages(spark):
    model, draw = language_id.ByteGRU(["x", "y"], hidden=3), np.random.default_rng(2)
    data, target, valid = draw.integers(0, 256, (7, 4)).astype(np.uint8), draw.integers(0, 2, 4), draw.random((7, 4)) < 0.8
    for values, slope in zip(model.params, model.gradients(data, target, valid)[1], strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (0.01, -0.02):
            values[at] += step
            losses.append(model.gradients(data, target, valid)[0])
        values[at] += 0.01
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.05, abs=1e-4)
    rows = [(i, ("the cat and the dog " if i % 2 else "der hund und die katze ") * 5, "en" if i % 2 else "de") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(0, "the dog and the cat"), (1, "die katze und der hund"), (2, None), (3, "12 !"), (4, "")], "doc_id long, text string")
    found = language_id.identify_language(asked, language_id.learn_languages(docs)).orderBy("doc_id").collect()
    assert [r.language.lang for r in found] == ["en", "de", "und", "und", "und"]


def test_toxicity_sees_through_disguise(spark):
    rows = [(i, sentence(i, 30) + (" nasty blorkhead" if i % 2 else ""), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs)
    texts = ["such a bl0rkhead", "a b l o r k h e a d here", "blooooorkhead", sentence(999), None, "", "5550 1234"]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in found] == [True, True, True, False, False, False, False]


def test_secret_formats(spark):
    draw = random.Random(3)
    keys = ["".join(draw.choice("0123456789abcdef") for _ in range(22)) for _ in range(160)]
    rows = [(i, f"{sentence(i)} password={k} then", "") for i, k in enumerate(keys[:150])] + [(1000 + i, sentence(i), "") for i in range(60)]
    docs = spark.createDataFrame([*rows, (2000, f"see {keys[155]} and AKIA{'Q7' * 8}", ""), (2001, None, ""), (2002, "token: short é PASSWD = 'abcdef'", "")], DOCS)
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).collect()}
    assert [tuple(s) for s in found[2000].spans] == [("format", 4, 26), ("access", 31, 51)]
    assert found[2000].masked == "see [format] and [access]"
    assert found[2001].spans == [] and found[1000].spans == []
    assert [tuple(s) for s in found[2002].spans] == [("assign", 15, 31)]


def test_formats_differ_by_what_comes_late():
    # Made-up credentials: after the same ten letters, "a" is followed by digits and "b" by capitals.
    draw = random.Random(6)
    samples = [kind + "x" * 10 + "".join(draw.choice(tail) for _ in range(6)) for kind, tail in (("a", "0123"), ("b", "QRST")) for _ in range(300)]
    automaton = secret_scan.FormatAutomaton(samples)
    assert automaton.bits("axxxxxxxxxx012301") > automaton.bits("axxxxxxxxxxQRSTQR") + 1
    assert automaton.bits("bxxxxxxxxxxQRSTQR") > automaton.bits("bxxxxxxxxxx012301") + 1


def test_toxicity_sees_through_one_doubled_letter(spark):
    # The words are made up.
    rows = [(i, sentence(i, 30) + (" blorkhead" if i % 2 else ""), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs)
    texts = ["such a bloorkhead", "such a blorkhead", "such a letter"]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in found] == [True, True, False]
    # A word that is spelled with two letters keeps them in one reading.
    assert "zass" in model.restorer.readings("z@ss")


def test_short_credentials_and_those_without_digits_are_found(spark):
    # Made-up credentials: 12 characters, and 24 capitals.
    draw = random.Random(8)
    short = ["".join(draw.choice("0123456789abcdef") for _ in range(12)) for _ in range(200)]
    capitals = ["".join(draw.choice("BCDFGHJKLMNPQRSTVWXZ") for _ in range(24)) for _ in range(200)]
    plain = " ".join(sentence(i, 200) for i in range(20))
    pairs = Counter(a + b for a, b in itertools.pairwise(plain) if " " not in a + b)
    for credentials, length in ((short, 12), (capitals, 24)):
        formats = secret_scan.Formats({"assign": credentials[:190]}, pairs)
        docs = spark.createDataFrame([(i, f"see {c} here", "") for i, c in enumerate(credentials[190:])] + [(10, plain, "")], DOCS)
        found = {r.doc_id: [tuple(s) for s in r.secrets.spans] for r in secret_scan.find_secrets(docs, formats=formats).collect()}
        assert found.pop(10) == []
        assert sum(f == [("format", 4, 4 + length)] for f in found.values()) >= 8


def test_quality_views(spark):
    rows = [(i, sentence(i) if i % 2 else "BUY!! NOW!! " * 20, "en", f"s{i % 3}", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int").withColumn("n_chars", F.length("text"))
    model = quality.learn_quality(docs, docs)
    more = spark.createDataFrame([(0, sentence(777), "en", None, 200), (1, "BUY!! NOW!! " * 15, None, "s1", None), (2, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars int")
    found = quality.score_quality(more, model).orderBy("doc_id").collect()
    assert found[0].quality.score > 0.5 > found[1].quality.score
    assert 0 <= found[2].quality.score <= 1


def test_quality_views_learn_from_all_unlabelled_documents_only(spark, monkeypatch):
    rows = [(i, sentence(i) if i % 2 else "BUY!! NOW!! " * 20, "en", f"s{i % 2}", i, i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality int")
    seen, told = [], []
    measure, co_train = quality.with_features, quality.CoTrained
    monkeypatch.setattr(quality, "with_features", lambda rows, *of: seen.append({r.doc_id for r in rows.select("doc_id").collect()}) or measure(rows, *of))

    def spied(labelled, good, exchange):
        return co_train(labelled, good, lambda views, turn: told.append(exchange(views, turn)) or told[-1])

    monkeypatch.setattr(quality, "CoTrained", spied)
    quality.learn_quality(docs.where("doc_id < 100"), docs)
    labelled, unlabelled = seen
    assert labelled == set(range(100)) and unlabelled == set(range(100, 400))
    # Both views are sure of every document, and hand all of them on with the right label.
    for features, labels in told[-1]:
        assert len(features) == 300 and labels.sum() == 150
    monkeypatch.setattr(quality, "TOLD", 40)
    quality.learn_quality(docs.where("doc_id < 100"), docs)
    assert all(20 < len(labels) < 160 for _, labels in told[-1])


def test_quality_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, quality int")
    model = quality.learn_quality(docs, docs)
    assert quality.score_quality(docs, model).count() == 0
    assert model.score(np.zeros((2, 134)), np.zeros((2, 192))).tolist() == [[0.5] * 3] * 2


def test_pipeline_keeps_one_of_each_class(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    text = sentence(1, 80)
    rows = [(1, text, "en", "a", 1), (2, text, "en", "b", 1), (2, text, "en", "b", 1), (3, None, "en", "a", 0), (None, sentence(2), "en", "a", 1), (None, sentence(3), "de", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, text), (3, ""), (0, sentence(2)), (0, sentence(3))])


def test_whole_pipeline(spark, sf001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    assert "TOKENIZER_DIR" in os.environ
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() > 0 and tokens.where("size(token_ids) = 0").count() == 0
