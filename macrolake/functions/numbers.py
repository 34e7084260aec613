"""Numeric helpers that turn every non-finite or failed value into NULL.

Spark's ``NaN`` poisons averages and compares greater than everything, and ANSI
division by zero raises, so sources normalise to NULL and ratios use
``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def finite_or_null(col: Column | str) -> Column:
    """Keep finite doubles; NaN and infinities become NULL."""
    c = _c(col).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(_INF)), c)


# Digits with an optional sign, point and exponent: no type suffix such as "12d".
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_number(col: Column | str) -> Column:
    """Text to a finite double, or NULL when it is unreadable, NaN or infinite."""
    text = F.trim(_c(col))
    return finite_or_null(F.when(text.rlike(NUMBER), text.try_cast("double")))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with NULL for a zero, NULL or non-finite result."""
    return finite_or_null(F.try_divide(_c(num), _c(den)))


def safe_log(col: Column | str) -> Column:
    """Natural log of positive finite values; NULL otherwise."""
    c = finite_or_null(col)
    return F.when(c > 0, F.ln(c))


def format_value(col: Column | str, digits: int = 3, percent: bool = False) -> Column:
    """Fixed-decimal text, rounding half away from zero; NULL prints ``TBD``."""
    c = _c(col) * 100 if percent else _c(col)
    text = F.format_string(f"%.{digits}f", F.round(c, digits))
    if percent:
        text = F.concat(text, F.lit("%"))
    return F.when(_c(col).isNull(), F.lit("TBD")).otherwise(text)


def ar1_to_quarterly(rho: Column | str, variance: Column | str) -> tuple[Column, Column]:
    """Annual AR(1) persistence and innovation variance to their quarterly equivalents.

    rho_q = rho ** 1/4 and sigma_q = sqrt(sigma^2 / (1 + rho_q^2 + rho_q^4 + rho_q^6)).
    """
    rho_q = F.pow(_c(rho), F.lit(0.25))
    denom = 1 + F.pow(rho_q, 2) + F.pow(rho_q, 4) + F.pow(rho_q, 6)
    return rho_q, F.sqrt(F.try_divide(_c(variance), denom))
