"""Null-safe conversions from typed text to Spark types.

Sessions often run with ANSI mode on, where ``cast`` raises on bad input.
Each conversion here first checks the text against the accepted layout and
then uses a ``try_`` conversion, so bad input yields NULL and never fails a
job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import CONTROL_CLASS, _col

# A whole number with an optional sign and an optional fractional part,
# of which only the integer part is kept. Controls and spaces may surround it.
INT_TEXT = rf"^{CONTROL_CLASS}*([+-]?[0-9]+)(\.[0-9]*)?{CONTROL_CLASS}*\z"

# A date with a four-digit year and one- or two-digit month and day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# A date and a time of day, each field one or two digits, seconds required.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

# A date, optionally followed by a space or 'T' and H:m[:s[.fraction]], with
# controls and spaces around it.
TIMESTAMP_TEXT = (
    rf"^{CONTROL_CLASS}*([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}"
    r"([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]+)?)?)?)"
    rf"{CONTROL_CLASS}*\z"
)


def text_to_int(c: Column | str) -> Column:
    """Integer part of a numeric text as a 32-bit int, else NULL.

    Characters up to U+0020 around the value are ignored; ``' 12 '``,
    ``'012'`` and ``'12.5'`` all give 12; values outside 32 bits give NULL.
    """
    # Other texts give an empty one here, which is no number.
    return F.regexp_extract(_col(c), INT_TEXT, 1).try_cast("int")


def text_to_timestamp(c: Column | str) -> Column:
    """Timestamp from ``yyyy-M-d[( |T)H:m[:s[.fraction]]]``, else NULL."""
    return F.regexp_extract(_col(c), TIMESTAMP_TEXT, 1).try_cast("timestamp")


def _not_year_zero(c: Column) -> Column:
    return F.substring(c, 1, 4) != F.lit("0000")


def is_calendar_date(c: Column | str) -> Column:
    """True when the untrimmed text is a real ``yyyy-M-d`` date.

    NULL input gives False.
    """
    c = _col(c)
    ok = (
        c.rlike(DATE_TEXT)
        & _not_year_zero(c)
        & c.try_cast("date").isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


def is_datetime(c: Column | str) -> Column:
    """True when the untrimmed text is a real ``yyyy-M-d H:m:s`` date-time."""
    c = _col(c)
    ok = (
        c.rlike(DATETIME_TEXT)
        & _not_year_zero(c)
        & c.try_cast("timestamp").isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


def text_to_date(c: Column | str) -> Column:
    """Date from a ``yyyy-M-d`` text that passed :func:`is_calendar_date`."""
    c = _col(c)
    return F.when(is_calendar_date(c), c.try_cast("date"))
