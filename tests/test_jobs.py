"""Jobs that write: the tables, reports and files of a run, and of the run after it."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from macrolake.plans import (
    calibration_sql, jobs, observables, shares_sql, survey_sql, workbooks_sql)
from macrolake.plans.shares import tidy_share_coverage
from macrolake.sources.versioned import read_versioned
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.tidy_shares, shares_sql.TIDY_SHARES_SQL), (jobs.clean_survey, survey_sql.CLEAN_SURVEY_SQL),
    (jobs.annual_panel, calibration_sql.ANNUAL_PANEL_SQL), (jobs.tidy_workbook, workbooks_sql.TIDY_WORKBOOK_SQL),
    (jobs.country_series_wide, workbooks_sql.COUNTRY_SERIES_WIDE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_written_table_matches_sql_in_every_run(spark, odd, tmp_path, job, sql):
    for _ in range(2):
        assert_matches_sql(job(spark, odd, str(tmp_path)), odd, sql)


def test_share_report_equals_a_count_of_the_table(spark, odd, tmp_path):
    jobs.tidy_shares(spark, odd, str(tmp_path))
    found = {tuple(r) for r in read_versioned(spark, f"{tmp_path}/coverage").where("n_rows > 0").collect()}
    expected = tidy_share_coverage(spark, odd).withColumn(
        "percentile", F.when(F.col("percentile").isin(jobs.PERCENTILES), F.col("percentile")).otherwise("other")
    ).groupBy("variable", "percentile").agg(F.sum("n_rows"), F.min("first_year"), F.max("last_year"))
    assert found == {tuple(r) for r in expected.collect()}


def test_observables_job_counts_and_exports(spark, odd, tmp_path):
    table = jobs.build_observables(spark, odd, str(tmp_path)).toPandas()
    expected = observables.build_observables(spark, odd).toPandas()
    order = ["entity", "quarter"]
    assert table.sort_values(order, ignore_index=True).equals(expected.sort_values(order, ignore_index=True))
    counts = {r.column_name: r for r in read_versioned(spark, f"{tmp_path}/observables_counts").collect()}
    for column in observables.OBSERVABLE_COLUMNS:
        assert (counts[column].n_rows, counts[column].n_values) == (len(table), table[column].count())
    files = glob.glob(os.path.join(tmp_path, "files-*", "entity=*"))
    assert len(files) == table["entity"].nunique()
