"""Lines shared by many documents. All texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from strata.llm.line_dedup import drop_common_lines, line_digests

SPACE = " \t\n\x0b\f\r"


def brute_force(rows, least_docs, least_chars=1):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    seen = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            seen[key(line)].add(row)
    common = {k for k, docs in seen.items() if len(k) >= least_chars and len(docs) >= least_docs}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in common]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def test_equals_brute_force(spark):
    draw = random.Random(1)
    pool = ["Menu", " menu\t", "MENU\r", "É menu", "é menu", "", "  ", "\xa0", "Terms of use", "terms of use ", *[f"line {i}" for i in range(40)]]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randint(1, 12)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, "menu"), (63, "menu"), (63, "another text\nmenu"), (None, "menu\nx"), (None, "y\nmenu"), (64, "menu\n" * 3000 + "end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit("a clashing column"))
    for least_docs, least_chars in ((10, 1), (3, 7)):
        found = drop_common_lines(docs, least_docs=least_docs, least_chars=least_chars).select("doc_id", "lines.*").collect()
        assert sorted(map(tuple, found), key=repr) == brute_force(rows, least_docs, least_chars)
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_a_repeated_row_is_one_document(spark):
    docs = spark.createDataFrame([(1, "menu")] * 20 + [(i, "menu") for i in range(2, 10)], "doc_id long, text string")
    assert drop_common_lines(docs).agg(F.sum("lines.n_dropped")).first()[0] == 0
    assert drop_common_lines(docs, least_docs=9).agg(F.sum("lines.n_dropped")).first()[0] == 28


def test_digests_of_a_stored_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(i, n, dropped, hashlib.sha256(kept.encode()).hexdigest()) for i, n, dropped, kept in brute_force(rows, 10)]
    assert sorted(map(tuple, line_digests(spark, sf001).collect()), key=repr) == sorted(expected, key=repr)
