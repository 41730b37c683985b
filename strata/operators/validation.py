"""Declarative row validation.

A rule set is a list of :class:`Rule` objects, one per field, evaluated in
order. :func:`annotate` adds one array column holding, for each failing
field, a ``(campo, valor, motivo)`` struct. Everything is a single
projection of native expressions: no shuffle and no Python evaluation, so
validation streams through whole-stage code generation at scan speed.
The accepted and rejected sides, the per-field violation records and the
reason text are all cheap projections or filters of that column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import blank

ERRORS = "_errors"


@dataclass(frozen=True)
class Rule:
    """Validation of one field.

    ``blank_message`` is reported when the value is blank (NULL, empty or
    Unicode whitespace); leave it ``None`` when blanks are handled by
    ``check`` itself. ``check`` maps the field's column to a boolean column
    that is true for good values; a NULL result counts as a failure, and it
    is only consulted for non-blank values when ``blank_message`` is set.
    """

    field: str
    blank_message: str | None = None
    check: Callable[[Column], Column] | None = None
    check_message: str | None = None

    def message(self, df_col: Column) -> Column:
        """The message for this field, or NULL when the value is good."""
        out = None
        if self.blank_message is not None:
            out = F.when(blank(df_col), F.lit(self.blank_message))
        if self.check is not None:
            failed = ~F.coalesce(self.check(df_col), F.lit(False))
            msg = F.lit(self.check_message)
            out = F.when(failed, msg) if out is None else out.when(failed, msg)
        if out is None:
            raise ValueError(f"rule for {self.field!r} checks nothing")
        return out


def error_array(rules: Sequence[Rule]) -> Column:
    """array<struct<campo, valor, motivo>> of the failing fields, in order.

    Most rows are good. They pass compiled tests and get an empty array; only
    for the others is an array put together, which Spark interprets.
    """
    entries, good = [], F.lit(True)
    for rule in rules:
        c = F.col(rule.field)
        msg = rule.message(c)
        good &= msg.isNull()
        entries.append(
            F.when(
                msg.isNotNull(),
                F.struct(
                    F.lit(rule.field).alias("campo"),
                    c.cast("string").alias("valor"),
                    msg.alias("motivo"),
                ),
            )
        )
    none = F.array().cast("array<struct<campo:string,valor:string,motivo:string>>")
    return F.when(good, none).otherwise(F.array_compact(F.array(*entries)))


def annotate(df: DataFrame, rules: Sequence[Rule], errors: str = ERRORS) -> DataFrame:
    """Add the error array of ``rules`` to every row of ``df``."""
    return df.withColumn(errors, error_array(rules))


def is_valid(errors: str = ERRORS) -> Column:
    return F.size(F.col(errors)) == 0


def error_texts(errors: str = ERRORS) -> Column:
    """array<string> of ``'campo: motivo'`` entries; empty for a valid row."""
    return F.transform(
        F.col(errors), lambda e: F.concat(e["campo"], F.lit(": "), e["motivo"])
    )


def reasons(errors: str = ERRORS, sep: str = "; ") -> Column:
    """The joined reason text, NULL for a valid row."""
    return F.when(~is_valid(errors), F.array_join(error_texts(errors), sep))


def split(annotated: DataFrame, errors: str = ERRORS, reason_col: str = "motivo_rejeicao"):
    """Return ``(accepted, rejected)``.

    Accepted rows are unchanged; rejected rows carry ``reason_col``. Both
    come from the same annotated plan; persist it first when both sides are
    written, so the input is scanned once.
    """
    accepted = annotated.where(is_valid(errors)).drop(errors)
    rejected = (
        annotated.where(~is_valid(errors))
        .withColumn(reason_col, reasons(errors))
        .drop(errors)
    )
    return accepted, rejected


def violations(annotated: DataFrame, keys: Sequence[str], errors: str = ERRORS) -> DataFrame:
    """One row per failing field: ``keys``, campo, valor, motivo."""
    return annotated.select(*keys, F.inline(F.col(errors)))


def flag_parent(
    child: DataFrame,
    parent_keys: DataFrame,
    on: Sequence[str],
    flag: str,
) -> DataFrame:
    """Add boolean ``flag``: does the child's key occur among ``parent_keys``?

    ``parent_keys`` is reduced to distinct keys first so that a parent
    present many times cannot multiply child rows. The join is a plain
    equi-join: Spark chooses broadcast or shuffle from runtime statistics,
    and adaptive execution splits a skewed child key. NULL keys never
    match.
    """
    keys = (
        parent_keys.select(*on)
        .dropna(subset=list(on))
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return child.join(keys, list(on), "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def flag_parent_within(
    child: DataFrame,
    parent_keys: DataFrame,
    on: Sequence[str],
    flag: str,
    group: str,
) -> DataFrame:
    """:func:`flag_parent` for children and parents of the same ``group``, one of the columns ``on``.

    All rows of a group are dealt to one task, once, and stay there for steps
    that work by group, so a group must fit a task, as one workbook does.
    Within it the parent's key is sorted before its children, and by ``group``
    last, since that hardly tells the rows of a task apart.
    """
    parents = parent_keys.select(*on).dropna(subset=list(on)).distinct().withColumn(flag, F.lit(True))
    rows = child.unionByName(parents.withColumn("_parent", F.lit(True)), allowMissingColumns=True).repartition(group)
    keys = [c for c in on if c != group] + [group]
    so_far = Window.partitionBy(*keys).orderBy(F.col("_parent").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    flagged = rows.withColumn(flag, F.coalesce(F.max(flag).over(so_far), F.lit(False)))
    return flagged.where(F.col("_parent").isNull()).drop("_parent")
