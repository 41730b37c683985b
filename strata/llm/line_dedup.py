"""Removes lines that many documents share, such as menus, notices and slogans.

Lines are exploded, normalised and hashed; a hash found in enough different
documents marks all its lines. Only hashes and positions move to be counted. A
text is put together again from the stretches between its marked lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tab to carriage return, and space.
WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends, with A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_common_lines(docs: DataFrame, text: str = "text", id_col: str = "doc_id", least_docs: int = 10, least_chars: int = 1) -> DataFrame:
    """Drop every line whose key has `least_chars` characters or more and occurs in `least_docs` documents or more.

    Returns the input with a struct column `lines` (in place of one so named):
    `n_lines` before and `n_dropped`, and the text that is left as `kept`.

    A document is an id with its text: repeated rows count as one, rows that
    share an id or have none are told apart by their texts. Null and empty texts
    have one empty line; a text that loses all its lines becomes empty. Texts
    and lines may be of any length. An empty table gives no rows.
    """
    # Two independent 64-bit hashes stand for a document, and two for a line.
    doc = {"_d1": F.xxhash64(id_col, text), "_d2": F.xxhash64(F.lit(1), text, id_col)}
    keyed, split = docs.withColumns(doc), F.split(F.coalesce(text, F.lit("")), "\n")
    lines = keyed.select(*doc, F.posexplode(split).alias("at", "line")).select(*doc, "at", line_key(F.col("line")).alias("key"))
    lines = lines.where(F.char_length("key") >= least_chars).select(
        *doc, "at", F.xxhash64("key").alias("_h1"), F.xxhash64(F.lit(1), "key").alias("_h2")
    ).checkpoint()

    # Stored, so that Spark can split the rows of a very common line when it joins them.
    common = lines.groupBy("_h1", "_h2").agg(F.count_distinct("_d1", "_d2").alias("n")).where(F.col("n") >= least_docs).checkpoint()
    marked = lines.join(common, ["_h1", "_h2"], "left_semi").groupBy(*doc).agg(F.sort_array(F.collect_set("at")).alias("_marked"))

    # Between a marked line (or the start) and the next (or the end) lies a stretch that stays.
    stretches = F.arrays_zip(F.concat(F.array(F.lit(-1)), "_marked").alias("a"), F.concat("_marked", F.array(F.size("_lines"))).alias("b"))
    whole = F.array("_lines")
    left = F.transform(whole, lambda all_of_it: F.array_join(F.flatten(F.transform(stretches, lambda s: F.slice(all_of_it, s["a"] + 2, s["b"] - s["a"] - 1))), "\n"))[0]
    return keyed.join(marked, list(doc), "left").withColumn("_lines", split).withColumn("lines", F.struct(
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_marked"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_marked").isNull(), F.coalesce(text, F.lit(""))).otherwise(left).alias("kept"),
    )).drop(*doc, "_lines", "_marked")


def line_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document of `documents`, how many it shares with nine others or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))
