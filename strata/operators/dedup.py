"""Copies and versions: keep one row per identity or per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, ids: Sequence[str], identical: bool = True) -> DataFrame:
    """Keep one row per identity ``ids``.

    When copies are known to be identical in every column (rows landed
    twice), a plain ``distinct`` is exact and plans as a hash aggregate
    keyed by the whole row, with map-side combining before the shuffle.
    Otherwise an arbitrary row per identity is kept (a sort-based plan,
    since the kept values are strings).
    """
    return df.distinct() if identical else df.dropDuplicates(list(ids))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "_rank",
) -> DataFrame:
    """Keep the first row per ``keys`` under the ordering ``order``.

    ``order`` is a list of sort columns, most significant first (for
    example ``[F.col("ts").desc_nulls_last(), F.col("id").desc()]``); it
    must be a total order within a key for a repeatable result. Spark plans
    ``row_number() == 1`` with a partial group limit before the shuffle, so
    a hot key is cut to one row per input partition before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )
