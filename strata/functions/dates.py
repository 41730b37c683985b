"""Date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col


def age_years(birth: Column | str, as_of: dt.date | str) -> Column:
    """Completed years from ``birth`` to ``as_of`` as a bigint.

    Uses month arithmetic: a birthday counts once the as-of day of month is
    reached, and two month-end days count as the same day, so someone born
    on 29 February is a year older on 28 February of a common year. Births
    after ``as_of`` give negative ages.
    """
    as_of_col = F.lit(as_of).cast("date") if isinstance(as_of, (dt.date, str)) else as_of
    months = F.months_between(as_of_col, _col(birth))
    return F.floor(months / F.lit(12)).cast("bigint")
