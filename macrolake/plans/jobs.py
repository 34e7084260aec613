"""The cleaning jobs as they run in production: each writes its table and says what is in it.

The other modules of ``plans`` say how a table is made; these functions also write it,
with the reports that the people who use it read.  ``folder`` is where a job's tables lie,
by default one for ``root`` under the shared checkpoint folder.  A run replaces them as a
whole (``sources.versioned``); exported files get a folder of their own in each run.  Every
job returns the table as written.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.operators.observables import OBSERVABLE_COLUMNS
from macrolake.operators.survey import DERIVED_COLUMNS
from macrolake.plans import calibration, observables, shares, survey, workbooks
from macrolake.plans.series import latest_series_rows
from macrolake.session import checkpoint_root
from macrolake.sources.reports import column_counts, write_with_report
from macrolake.sources.tables import read_table
from macrolake.sources.versioned import read_versioned, replace_table

log = logging.getLogger(__name__)

# Population groups of the inequality exports.
PERCENTILES = ["p0p50", "p50p90", "p90p100", "p99p100"]


def _place(spark: SparkSession, root: str, name: str, folder: str | None) -> str:
    return folder or f"{checkpoint_root(spark)}/{name}-{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def _write_small(spark: SparkSession, rows: list[tuple], schema: str, folder: str) -> None:
    replace_table(spark.createDataFrame(rows, schema).coalesce(1), folder)


def tidy_shares(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write each entity's newest inequality export as a long table, ``shares``.

    ``coverage`` reports the rows and the range of years of each variable and population
    group; rows of groups that are not listed in `PERCENTILES` are counted together.
    """
    folder = _place(spark, root, "shares", folder)
    groups = [(v, p) for v in shares.SHARE_VARIABLES for p in [*PERCENTILES, "other"]]
    known, figures = F.col("percentile").isin(PERCENTILES), {}
    for variable, percentile in groups:
        mine = (F.col("variable") == variable) & (
            ~known if percentile == "other" else F.col("percentile") == percentile)
        year = F.when(mine, F.col("year"))
        figures |= {f"{variable} {percentile} {name}": figure for name, figure in [
            ("rows", F.count(year)), ("from", F.min(year)), ("to", F.max(year))]}
    report = write_with_report(shares.tidy_shares(spark, root), figures,
                               lambda rows: replace_table(rows, f"{folder}/shares", ["entity"]), "shares")
    _write_small(spark, [(v, p, *[report[f"{v} {p} {name}"] for name in ("rows", "from", "to")]) for v, p in groups],
                 "variable string, percentile string, n_rows long, first_year int, last_year int",
                 f"{folder}/coverage")
    return read_versioned(spark, f"{folder}/shares")


def _write_counted(table: DataFrame, columns: list[str], folder: str, name: str, by: list[str]) -> DataFrame:
    """Write ``table`` as ``name`` and, as ``name_counts``, how many values each column has."""
    report = write_with_report(table, column_counts(columns),
                               lambda rows: replace_table(rows, f"{folder}/{name}", by), name)
    _write_small(table.sparkSession, [(c, report["rows"], report[c]) for c in columns],
                 "column_name string, n_rows long, n_values long", f"{folder}/{name}_counts")
    return read_versioned(table.sparkSession, f"{folder}/{name}")


def clean_survey(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the household table, ``households``, with counts of its values.

    ``sample`` reports the distinct households and imputations of each entity and wave,
    which only the written keys are read for.
    """
    folder = _place(spark, root, "survey", folder)
    table = _write_counted(survey.clean_survey(spark, root), ["factor", *DERIVED_COLUMNS], folder,
                           "households", ["entity", "wave"])
    replace_table(survey.sample_counts(table), f"{folder}/sample")
    return table


def annual_panel(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the yearly panel of capital, output and spending, ``panel``, with counts of its values."""
    return _write_counted(calibration.annual_panel(spark, root), calibration.PANEL_COLUMNS,
                          _place(spark, root, "annual", folder), "panel", ["entity"])


def build_observables(spark: SparkSession, root: str, folder: str | None = None, strict: bool = False) -> DataFrame:
    """Write the observables matrix, ``observables``, and export it as one CSV per entity.

    An entity without any quarter of national accounts is reported as an error and gets no
    rows; with ``strict`` it stops the job.  One without population is warned about: its
    per-capita columns are empty.
    """
    folder = _place(spark, root, "observables", folder)
    rows = latest_series_rows(spark, root).where(F.col("series").isin(observables.INPUT_SERIES)).checkpoint()
    for r in observables.grid_checks(rows).where("n_grid = 0 or n_population = 0").collect():
        if r.n_grid:
            log.warning("population is absent for entity %s; its per-capita columns are empty", r.entity)
        elif strict:
            raise ValueError(f"entity {r.entity} has no quarter of national accounts")
        else:
            log.error("entity %s has no quarter of national accounts and is left out", r.entity)
    table = _write_counted(observables.observables_of(rows, shares.tidy_shares(spark, root)),
                           OBSERVABLE_COLUMNS, folder, "observables", ["entity"])
    observables.export_observables(table, f"{folder}/files-{uuid.uuid4().hex}")
    return table


def tidy_workbook(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the long table of vendor series, ``series``, and one wide CSV per country.

    ``headers`` counts each workbook's columns by class; ``without_data`` lists the series
    of the lookup that no workbook has a value for.
    """
    folder = _place(spark, root, "workbooks", folder)
    table = _write_counted(workbooks.tidy(spark, root), ["country", "series_name", "value"], folder, "series", ["path"])
    replace_table(workbooks.workbook_header_counts(spark, root), f"{folder}/headers")
    replace_table(workbooks.without_values(read_table(spark, root, "series_lookup"), table), f"{folder}/without_data")
    workbooks.write_by_country(workbooks.wide_by_country(table), f"{folder}/files-{uuid.uuid4().hex}")
    return table


def country_series_wide(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the wide table of vendor series, ``wide``, a folder for each country."""
    return _write_counted(workbooks.country_series_wide(spark, root), workbooks.WIDE_SERIES,
                          _place(spark, root, "countries", folder), "wide", ["country"])
