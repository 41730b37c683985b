"""Table-level data-quality checks.

A check yields rows of ``(table_name, check_name, column_name, violations,
passed)``. Checks that need a scan are fused: all counting checks on one
table run as a single aggregate pass. Schema checks read no data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = (
    "table_name string, check_name string, column_name string, violations bigint, passed boolean"
)


@dataclass(frozen=True)
class Check:
    """One check on one table.

    Exactly one of the following defines it:

    * ``count``: a boolean column; violations = rows where it is true
      (NULL counts as false),
    * ``empty``: violations = 1 when the table has no rows,
    * ``schema``: a function of the table's ``StructType`` returning the
      number of violations,
    * ``frame``: a function of the table returning a one-row, one-column
      DataFrame holding the number of violations (for joins and groupings).
    """

    table: str
    name: str
    column: str | None = None
    count: Column | None = None
    empty: bool = False
    schema: Callable | None = None
    frame: Callable[[DataFrame], DataFrame] | None = None


def not_empty(table: str) -> Check:
    return Check(table, "check_not_empty", empty=True)


def not_null(table: str, column: str) -> Check:
    return Check(table, "check_not_null", column, count=F.col(column).isNull())


def has_column(table: str, column: str) -> Check:
    return Check(table, "check_columns", column, schema=lambda s: 0 if column in s.fieldNames() else 1)


def has_type(table: str, column: str, allowed: Sequence[str]) -> Check:
    def check(s):
        if column not in s.fieldNames():
            return 1
        return 0 if s[column].dataType.simpleString() in allowed else 1

    return Check(table, "check_types", column, schema=check)


def unique(table: str, column: str) -> Check:
    """Violations = distinct key values that occur in more than one row."""

    def frame(df: DataFrame) -> DataFrame:
        dup = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        return dup.agg(F.count(F.lit(1)).alias("v"))

    return Check(table, "check_unique", column, frame=frame)


def references(table: str, column: str, parent: DataFrame, parent_column: str | None = None) -> Check:
    """Violations = rows whose non-NULL ``column`` has no match in ``parent``."""
    pc = parent_column or column

    def frame(df: DataFrame) -> DataFrame:
        keys = parent.select(F.col(pc).alias(column)).distinct()
        orphans = df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        return orphans.agg(F.count(F.lit(1)).alias("v"))

    return Check(table, "check_references", column, frame=frame)


def allowed_values(table: str, column: str, values: Sequence[str]) -> Check:
    """Violations = non-NULL values outside ``values``."""
    c = F.col(column)
    return Check(table, "check_allowed_values", column, count=c.isNotNull() & ~c.isin(list(values)))


def in_range(table: str, column: str, low) -> Check:
    """Violations = NULL values or values below ``low``."""
    c = F.col(column)
    return Check(table, "check_range", column, count=c.isNull() | (c < F.lit(low)))


def forbidden_values(table: str, column: str, values: Sequence[str]) -> Check:
    return Check(table, "check_forbidden_values", column, count=F.col(column).isin(list(values)))


def pattern(table: str, column: str, regex: str) -> Check:
    """Violations = non-NULL values that do not match ``regex``."""
    c = F.col(column)
    return Check(table, "check_pattern", column, count=c.isNotNull() & ~c.rlike(regex))


def parseable(table: str, column: str, ok: Column) -> Check:
    """Violations = NULL values or values for which ``ok`` is not true."""
    return Check(table, "check_parseable", column, count=~F.coalesce(ok, F.lit(False)))


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``tables``; one result row per check, in order.

    Counting and emptiness checks of a table share one aggregate; the
    schema checks are answered from metadata.
    """
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for i, chk in enumerate(checks):
        by_table.setdefault(chk.table, []).append((i, chk))

    parts: list[tuple[int, DataFrame]] = []
    for table, items in by_table.items():
        df = tables[table]
        fused = [(i, c) for i, c in items if c.count is not None or c.empty]
        if fused:
            aggs = []
            for i, c in fused:
                if c.empty:
                    aggs.append(F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(f"c{i}"))
                else:
                    aggs.append(F.count_if(F.coalesce(c.count, F.lit(False))).cast("bigint").alias(f"c{i}"))
            one = df.agg(*aggs)
            stack = ", ".join(
                f"{i}, '{c.name}', {_sql_str(c.column)}, c{i}" for i, c in fused
            )
            parts.append(
                (
                    fused[0][0],
                    one.selectExpr(
                        f"stack({len(fused)}, {stack}) AS (_pos, check_name, column_name, violations)"
                    ).withColumn("table_name", F.lit(table)),
                )
            )
        for i, c in items:
            if c.schema is not None:
                v = int(c.schema(df.schema))
                parts.append((i, spark.createDataFrame(
                    [(i, c.name, c.column, v)],
                    "_pos int, check_name string, column_name string, violations bigint",
                ).withColumn("table_name", F.lit(table))))
            elif c.frame is not None:
                fr = c.frame(df)
                parts.append((i, fr.select(
                    F.lit(i).alias("_pos"),
                    F.lit(c.name).alias("check_name"),
                    F.lit(c.column).cast("string").alias("column_name"),
                    F.col(fr.columns[0]).cast("bigint").alias("violations"),
                ).withColumn("table_name", F.lit(table))))
    out = None
    for _, p in parts:
        p = p.select(
            F.col("_pos").cast("int").alias("_pos"),
            "table_name",
            "check_name",
            F.col("column_name").cast("string").alias("column_name"),
            F.col("violations").cast("bigint").alias("violations"),
        )
        out = p if out is None else out.unionByName(p)
    if out is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return out.select(
        "_pos", "table_name", "check_name", "column_name", "violations",
        (F.col("violations") == 0).alias("passed"),
    ).orderBy("_pos").drop("_pos")


def _sql_str(v: str | None) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + v.replace("'", "''") + "'"
