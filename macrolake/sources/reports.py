"""Counts that are gathered while a table is written.

A cleaning job says what it wrote: how many rows, which years, how many gaps.  Spark
collects such figures from the rows on their way to the files, so a report costs no second
pass over the table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def write_with_report(rows: DataFrame, figures: dict[str, Column], write: Callable[[DataFrame], None],
                      title: str) -> dict[str, object]:
    """Write ``rows`` by ``write`` and return ``figures``, aggregates over all of them.

    ``write`` gets the rows and must write them once.  The report is also logged under
    ``title``.  Aggregates may not be distinct ones, which need a shuffle of their own.
    """
    observed = Observation()
    write(rows.observe(observed, *[c.alias(name) for name, c in figures.items()]))
    report = {name: observed.get[name] for name in figures}
    log.info("%s: %s", title, ", ".join(f"{name} {value}" for name, value in report.items()))
    return report


def column_counts(columns: list[str], present: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Figures for `write_with_report`: the rows, and the values of each column."""
    return {"rows": F.count(F.lit(1))} | {c: F.count(present(c)) for c in columns}
