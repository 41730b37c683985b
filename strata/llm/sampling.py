"""Bounded, repeatable samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, n: int, *key: str, seed: int = 1) -> DataFrame:
    """About `n` rows, or all if there are no more, chosen by a hash of `key`.

    The bound holds for any size of the table, and reruns choose the same rows.
    """
    total = rows.select(*key).count()
    if total <= n:
        return rows
    chance = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return rows.where(chance < n / total)


def in_fold(id_col: str, folds: int, fold: int):
    """Whether the CRC-32 of the id, as text, leaves the remainder `fold`; rows without an id are in no fold."""
    return F.coalesce(F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % folds == fold, F.lit(False))
