"""Exact top-k search by block-at-a-time pruning.

Vectors are quantised to whole numbers and cut into ranges of blocks. A block
keeps the smallest and largest value of every component, which bound the inner
product of any query with its vectors. A query visits the blocks of a range by
falling bound, and scores them through their forward index (the rows of the
block) until the next bound is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 256
#: Vectors of a range, and queries of a batch, that one task holds, about.
RANGE, BATCH = 16_384, 8192
LEVELS = 256


def quantised(vector: Column, levels: int = LEVELS) -> Column:
    """floor(levels * x) of every component; null if the vector is null or has a null or non-finite component."""
    values = F.transform(vector, lambda x: x.cast("double"))
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(values, lambda x: F.floor(x * levels)))


def _corner(vector: Column) -> Column:
    """The signs of the first components as a number, so that vectors of one direction lie side by side."""
    return F.aggregate(F.slice(vector, 1, 16), F.lit(0).cast("long"), lambda code, x: code * 2 + (x >= 0).cast("long"))


class Blocks:
    """The vectors of a range, cut into blocks with the bounds of each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, size: int = BLOCK):
        self.ids, self.vectors, self.starts = ids, vectors, np.arange(0, len(ids), size)
        self.low, self.high = np.minimum.reduceat(vectors, self.starts), np.maximum.reduceat(vectors, self.starts)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query, vector, score) of the k best vectors for each row of `queries`, without those of its own id, ties to the smaller id.

        A vector that several rows of one query find is returned once, with its best score.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        ends = np.append(self.starts[1:], len(self.ids))
        best_scores = np.full((len(ids), k), -np.inf)
        best_rows = np.zeros((len(ids), k), np.int64)
        active = np.arange(len(ids))
        for turn in range(order.shape[1]):
            # A bound equal to the k-th score may still hide a smaller id.
            active = active[bounds[active, order[active, turn]] >= best_scores[active, -1]]
            if not len(active):
                break
            blocks = order[active, turn]
            for block in np.unique(blocks):
                rows, a, b = active[blocks == block], self.starts[block], ends[block]
                scores = queries[rows] @ self.vectors[a:b].T
                scores[self.ids[a:b] == ids[rows, None]] = -np.inf
                scores = np.concatenate([best_scores[rows], scores], axis=1)
                found = np.concatenate([best_rows[rows], np.broadcast_to(np.arange(a, b), (len(rows), b - a))], axis=1)
                top = np.lexsort((self.ids[found], -scores), axis=1)[:, :k]
                best_scores[rows], best_rows[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
        filled = best_scores > -np.inf
        query, row, score = np.repeat(ids, filled.sum(axis=1)), best_rows[filled], best_scores[filled]
        order = np.lexsort((-score, row, query))
        query, row, score = query[order], row[order], score[order]
        new = np.append(True, (query[1:] != query[:-1]) | (row[1:] != row[:-1]))[: len(row)]
        yield from zip(query[new], self.ids[row[new]], score[new], strict=True)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector: str = "embedding", levels: int = LEVELS) -> DataFrame:
    """The k vectors with the highest integer inner product for every query.

    Both tables have an id and a vector of the same length; components count as
    floor(levels * x). Returns `query_id`, `rank` (from 1), `vec_id` and `score`,
    with ties to the smaller id; a vector is no result of the query with its own
    id. Vectors that are null or hold null or non-finite components take no part,
    and neither do rows without an id. Repeated rows of `vectors` are results of
    their own; repeated rows of `queries` count once. An id with several vectors
    in `queries` is one query, which scores a vector by the best of them. Empty
    tables give no rows.

    Every range of vectors meets every batch of queries in one task, which
    returns k rows for each vector of a query.
    """
    prepared = vectors.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector), levels).alias("v")).where("id is not null and v is not null")
    asked = queries.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector), levels).alias("v")).where("id is not null and v is not null").distinct()
    ranges, batches = prepared.count() // RANGE + 1, asked.count() // BATCH + 1
    # Vectors of one direction go to one range, and on to one block, unless there are too many of them.
    parts = F.sequence(F.lit(0), F.lit(batches - 1))
    spread = F.pmod(F.xxhash64("id"), F.lit(ranges)).cast("int")
    ranged = prepared.withColumn("range", spread).withColumn("corner", _corner(F.col("v"))).withColumn("batch", F.explode(parts))
    asked = asked.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")).withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))))

    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        def rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table["id"].to_numpy(), flat.reshape(table.num_rows, -1).astype(float)

        found: list = []
        if block.num_rows and batch.num_rows:
            order = pc.sort_indices(block, [("corner", "ascending"), ("id", "ascending")])
            found = list(Blocks(*rows(block.take(order))).search(*rows(batch), k))
        columns = zip(*found) if found else ((), (), ())
        return pa.table({c: pa.array(map(int, x), pa.int64()) for c, x in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    found = ranged.groupBy("range", "batch").cogroup(asked.groupBy("range", "batch")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches in `embeddings` for every fiftieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
