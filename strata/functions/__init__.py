"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation.
"""

from strata.functions.text import blank, strip_space, trim_controls
from strata.functions.parse import (
    is_calendar_date,
    is_datetime,
    text_to_date,
    text_to_int,
    text_to_timestamp,
)
from strata.functions.dates import age_years

__all__ = [
    "blank",
    "is_calendar_date",
    "is_datetime",
    "strip_space",
    "text_to_date",
    "text_to_int",
    "text_to_timestamp",
    "trim_controls",
]
