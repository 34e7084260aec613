"""Inequality-share jobs against their reference SQL."""

from __future__ import annotations

import pytest

from macrolake.plans import shares as S
from macrolake.plans import shares_sql as Q
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job,sql", [(S.tidy_shares, Q.TIDY_SHARES_SQL),
                                     (S.shares_q4_panel, Q.SHARES_Q4_PANEL_SQL),
                                     (S.tidy_share_coverage, Q.TIDY_SHARE_COVERAGE_SQL)],
                         ids=["tidy_shares", "shares_q4_panel", "tidy_share_coverage"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_share_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), root, sql)


def test_quoted_fields_blank_lines_and_later_line_wins(spark):
    lines = [("shares/AA/x_1.csv", i, "banner") for i in range(1, 9)] + [
        ("shares/AA/x_1.csv", 9, '"p90p100";"2000";"0.5";"0.7"'),
        ("shares/AA/x_1.csv", 10, "   "),
        ("shares/AA/x_1.csv", 11, "p90p100;2000;0.6;"),
        ("shares/AA/x_1.csv", 12, ";2001;0.1;0.2"),
        ("shares/AA/x_1.csv", 13, "p0p50;;0.1;0.2"),
        ("shares/AA/x_0.csv", 9, "p90p100;1999;0.9;0.9"),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    latest = S.latest_files(df)
    got = S.parse_share_lines(df.join(latest.select("file_path"), "file_path", "left_semi"))
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [("AA", "p90p100", 2000, "shweal", 0.7), ("AA", "p90p100", 2000, "sptinc", 0.6)]
