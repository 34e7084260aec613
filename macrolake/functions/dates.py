"""Calendar helpers: day-first dates, ``YYYYQ`` codes and quarter starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day_first(col: Column | str) -> Column:
    """Read ``d-m-yyyy`` text as a date; unreadable text gives NULL."""
    return F.try_to_date(F.col(col) if isinstance(col, str) else col, "d-M-yyyy")


def parse_quarter_code(col: Column | str) -> Column:
    """``YYYYQ`` text (quarter digit 1-4) to the first day of that quarter.

    ``20043`` becomes 2004-07-01.  Any other text gives NULL; the guard keeps a
    bad quarter digit from reaching ``make_date``, which raises under ANSI mode.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    ok = c.rlike(r"^[0-9]{4}[1-4]$")
    year = F.substring(c, 1, 4).cast("int")
    quarter = F.substring(c, 5, 1).cast("int")
    return F.when(ok, F.make_date(year, (quarter - 1) * 3 + 1, F.lit(1)))


def quarter_start(col: Column | str) -> Column:
    """First day of the quarter holding a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "quarter")


def year_quarter_date(year: Column, quarter: Column | int) -> Column:
    """First day of quarter ``quarter`` (1-4) of ``year``."""
    q = F.lit(quarter) if isinstance(quarter, int) else quarter
    return F.make_date(year, (q - 1) * 3 + 1, F.lit(1))
