"""Near-duplicate join: word n-gram Jaccard similarity over a MinHash LSH forest.

Every text gets a label of MinHash values in each of several trees. Texts that
share a prefix of their label in some tree are candidates. The prefix starts at
the whole label and is shortened, one value at a time, until a pair just at the
similarity threshold meets in some tree with the target probability; each tree
is then the sorted trie of labels cut at that depth, and a bucket is a subtree.
Candidates are verified on their exact sets of n-grams.

Copies of one text are one node with a count. Buckets with equal members are
verified once. A large bucket is cut into blocks, and each pair of blocks is a
task of its own that returns a row per text, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.textbytes import Block, blocks, mix, span_hashes, window_hashes, words

TREES = 20
LABEL = 8
#: N-grams and texts that a block of a bucket holds at most, about.
BLOCK_NGRAMS, BLOCK_TEXTS = 200_000, 500

_SALTS = np.random.default_rng(7).integers(1, 2**63, TREES * LABEL, dtype=np.uint64) | np.uint64(1)


def prefix_length(threshold: float, recall: float, trees: int = TREES, label: int = LABEL) -> int:
    """The longest prefix at which a pair at the threshold meets in some tree with the target probability."""
    for depth in range(label, 0, -1):
        if 1 - (1 - threshold**depth) ** trees >= recall:
            return depth
    raise ValueError("these trees can't reach the target recall")


def _ngrams(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each document in order, and how many each has.

    A document with fewer words than `width` has one n-gram of all its words.
    """
    word = words(block)
    hashes = span_hashes(block, word)
    grams, at = window_hashes(hashes, word.counts, width)
    counts = np.maximum(word.counts - width + 1, 0)
    short = np.flatnonzero((word.counts > 0) & (word.counts < width))
    if len(short):
        first = np.cumsum(word.counts) - word.counts
        whole = [mix(np.array([hash((width, *hashes[first[i] : first[i] + word.counts[i]].tolist())) & (2**64 - 1)], np.uint64))[0] for i in short]
        grams = np.insert(grams, (np.cumsum(counts) - counts)[short], np.array(whole, np.uint64))
        counts[short] = 1
    return grams, counts


def _labels(width: int, depth: int):
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Per text its number of n-grams, and the hash of its label's prefix in each tree."""
        for column in texts:
            sizes, prefixes = [np.zeros(0, np.int64)], [np.zeros((0, TREES), np.uint64)]
            for block in blocks(column):
                grams, counts = _ngrams(block, width)
                filled = counts > 0
                starts = (np.cumsum(counts) - counts)[filled]
                label = np.zeros((len(block), TREES), np.uint64)
                for tree in range(TREES if len(starts) else 0):
                    total = np.full(len(starts), tree, np.uint64)
                    for k in range(depth):
                        total = mix(total) + np.minimum.reduceat(grams * _SALTS[tree * LABEL + k], starts)
                    label[filled, tree] = mix(total)
                sizes.append(counts)
                prefixes.append(label)
            sizes, flat = np.concatenate(sizes), np.concatenate(prefixes).view(np.int64).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * TREES), pa.array(flat))
            yield pa.StructArray.from_arrays([pa.array(sizes), lists], names=["size", "prefixes"])

    return F.arrow_udf(of, "size long, prefixes array<long>")


def _ngram_sets(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with the distinct n-gram hashes of a text in order, as packed 64-bit integers, in place of the text."""
        for batch in batches:
            for block in blocks(batch["text"]):
                grams, counts = _ngrams(block, width)
                ends = np.cumsum(counts)
                sets = [np.unique(grams[e - n : e]).tobytes() for n, e in zip(counts, ends, strict=True)]
                rows = batch.slice(block.first, len(block))
                yield rows.drop_columns(["text"]).append_column("ngrams", pa.array(sets, pa.binary()))

    return of


def _similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a left and a later or right set whose Jaccard similarity reaches the threshold."""
    left, right = np.flatnonzero(left), np.flatnonzero(right)
    sizes = np.array([len(s) for s in sets], float)
    if len(sets) == 2:
        shared = np.full((len(left), len(right)), len(np.intersect1d(*sets, assume_unique=True)), float)
    else:
        _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
        common = n[column] > 1
        rank = np.cumsum(n > 1) - 1
        owner, column = owner[common], rank[column[common]]
        by_column = np.argsort(column, kind="stable")
        owner, column = owner[by_column], column[by_column]
        shared = np.zeros((len(left), len(right)), np.float32)
        step = 4096
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            a, b = np.searchsorted(column, (first, first + step))
            has = np.zeros((len(sets), step), np.float32)
            has[owner[a:b], column[a:b] - first] = 1
            shared += has[left] @ has[right].T
    # Sets of a and b elements need to share this many of them; whole numbers keep exact ties.
    enough = shared >= np.ceil((sizes[left][:, None] + sizes[right]) * (threshold / (1 + threshold)) - 1e-6)
    a, b = np.nonzero(enough)
    a, b = left[a], right[b]
    once = (a < b) | ~(np.isin(a, right) & np.isin(b, left))
    return a[once], b[once]


def _verified(threshold: float):
    """Verify buckets that arrive as runs of rows with the same bucket and pair of blocks."""

    def links(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tree, i, j = rows[0]["tree"], rows[0]["i"], rows[0]["j"]
        block = np.array([r["block"] for r in rows])
        a, b = _similar_pairs([np.frombuffer(r["ngrams"], np.uint64) for r in rows], block == i, block == j, threshold)
        # A pair counts in the first tree in which it meets.
        prefixes = np.array([r["prefixes"][:tree] for r in rows], np.int64).reshape(len(rows), tree)
        new = np.ones(len(a), bool)
        for t in range(tree):
            new &= prefixes[a, t] != prefixes[b, t]
        a, b = a[new], b[new]
        copies = np.array([r["copies"] for r in rows])
        partners = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root, before = np.arange(len(rows)), None
        while before is None or (root != before).any():
            before = root.copy()
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
        node = np.array([r["node"] for r in rows])
        linked = np.flatnonzero(partners)
        return node[linked], node[root[linked]], partners[linked].astype(np.int64)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group, out = None, [], []

        def batch() -> pa.RecordBatch:
            columns = [np.concatenate(x) for x in zip(*out)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "partners"])

        for rows in batches:
            for row in rows.to_pylist():
                if key != (key := (row["tree"], row["prefix"], row["i"], row["j"])) and group:
                    out.append(links(group))
                    group = []
                group.append(row)
            if len(out) > 1000:
                yield batch()
                out = []
        if group:
            out.append(links(group))
        if out:
            yield batch()

    return of


def _text_key(text: str, width: int) -> dict[str, Column]:
    """Two independent 64-bit hashes, which stand for a text."""
    return {"_k1": F.xxhash64(text), "_k2": F.xxhash64(F.lit(width), F.col(text), F.length(text))}


def _classes(docs: DataFrame, text: str, id_col: str, width: int, threshold: float, recall: float) -> DataFrame:
    """The keys of all texts with links or copies, each with a struct `_near`."""
    key = _text_key(text, width)
    keyed = docs.withColumns(key)
    depth = prefix_length(threshold, recall)
    labelled = keyed.select(F.col(id_col).alias("id"), "_k1", "_k2", _labels(width, depth)(F.col(text)).alias("label"))
    labelled = labelled.where("label.size > 0").select("id", "_k1", "_k2", "label.*")
    nodes = (
        labelled.groupBy("_k1", "_k2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("prefixes").alias("prefixes"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )

    met = nodes.select("node", "size", F.posexplode("prefixes").alias("tree", "prefix"))
    members = F.bit_xor(F.xxhash64("node")).alias("_xor"), F.sum(F.xxhash64(F.lit(1), "node") % (1 << 32)).alias("_sum")
    buckets = met.groupBy("tree", "prefix").agg(F.count("*").alias("n"), F.sum("size").alias("ngrams"), *members).where("n > 1")
    buckets = buckets.groupBy("n", "ngrams", "_xor", "_sum").agg(F.min(F.struct("tree", "prefix")).alias("at"))
    buckets = buckets.select("at.*", F.ceil(F.greatest(F.col("ngrams") / BLOCK_NGRAMS, F.col("n") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    candidates = met.join(buckets, ["tree", "prefix"]).select("tree", "prefix", "node", "blocks").checkpoint()

    wanted = nodes.join(candidates.select("node").distinct(), "node", "left_semi")
    same = [F.col(f"doc.{k}") == F.col(f"node.{k}") for k in key] + [F.col(f"doc.{id_col}").eqNullSafe(F.col("node.id"))]
    sets = (
        keyed.select(id_col, text, *key).alias("doc").join(wanted.alias("node"), same)
        .dropDuplicates(["node"]).select("node", "copies", "prefixes", F.col(f"doc.{text}").alias("text"))
        .mapInArrow(_ngram_sets(width), "node long, copies long, prefixes array<long>, ngrams binary")
    )
    block = F.pmod(F.xxhash64(F.lit(2), "node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        candidates.withColumn("block", block).withColumn("other", other)
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "blocks")
        .join(sets, "node").repartition("tree", "prefix", "i", "j").sortWithinPartitions("tree", "prefix", "i", "j")
    )
    links = dealt.mapInArrow(_verified(threshold), "a long, b long, partners long").checkpoint()

    roots = connected_components(links.select("a", "b"))
    partners = links.groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners"))
    classed = nodes.select("node", "id", "copies", *key).join(roots, "node", "left").join(partners, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = classed.where("partners > 0").groupBy("root").agg(
        F.min("id").alias("class_id"), F.min_by("node", F.struct(F.col("id").isNull(), "id", "node")).alias("leader")
    )
    return classed.join(smallest, "root", "left").where("partners > 0 or copies > 1").select(
        *key,
        F.struct(
            F.when(F.col("partners") > 0, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("root").alias("class_key"),
            F.coalesce(F.col("leader") == F.col("node"), F.lit(True)).alias("leads"),
        ).alias("_near"),
    )

def near_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id", width: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Link texts whose sets of `width`-word n-grams have a Jaccard similarity of `threshold` or more.

    Returns the input with a struct column `near` (in place of one so named):

    - `class_id`: the smallest id among all documents that links connect with this one
    - `n_links`: how many other documents it is similar to, copies included
    - `first`: whether the document bears its class's id
    - `class_key`: a number for the class in this result, null for documents without links

    Words are what stands between ASCII white space. A document of fewer words
    than `width` is similar to those with the same words only. Null, empty and
    blank texts are similar to none. Repeated rows are copies of each other, and
    both are `first` if one is. Ids may be null; a class without any id has a
    null `class_id`, and its documents are `first`. An empty table gives no rows.
    """
    key = _text_key(text, width)
    class_id = F.when(F.col("_near").isNull(), F.col(id_col)).otherwise(F.col("_near.class_id"))
    return (
        docs.withColumns(key).join(_classes(docs, text, id_col, width, threshold, recall), list(key), "left")
        .withColumn("near", F.struct(
            class_id.alias("class_id"), F.coalesce("_near.n_links", F.lit(0)).alias("n_links"), class_id.eqNullSafe(F.col(id_col)).alias("first"),
            F.col("_near.class_key").alias("class_key"),
        ))
        .drop(*key, "_near")
    )


def one_of_each(docs: DataFrame, text: str = "text", id_col: str = "doc_id", width: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Keep one document of every class that :func:`near_duplicates` finds: one that bears its id.

    Documents without links stay. Of rows without words that share an id, or have
    none, one stays.
    """
    key = {**_text_key(text, width), "_id": F.xxhash64(id_col)}
    classes = _classes(docs, text, id_col, width, threshold, recall)
    leads = F.col("_near").isNull() | F.col("_near.leads") & F.col("_near.class_id").eqNullSafe(F.col("id"))
    kept = docs.select(F.col(id_col).alias("id"), *[c.alias(k) for k, c in key.items()]).join(classes, ["_k1", "_k2"], "left").where(leads)
    # Texts move once, dealt by text and id, so the copies of one text don't meet in one task.
    return docs.withColumns(key).join(kept.select(*key), list(key), "left_semi").dropDuplicates(list(key)).select(*docs.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document of `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "near.class_id", "near.n_links")
