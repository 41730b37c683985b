"""Upserts expressed as joins and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows whole, insert new keys, keep the rest.

    Equivalent to ``MERGE ... WHEN MATCHED UPDATE ALL WHEN NOT MATCHED
    INSERT ALL`` with a source that has unique keys: a source row wins even
    if it is older or holds NULLs. Planned as one anti join (target rows
    whose key is absent from the source) and a union by name.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))
