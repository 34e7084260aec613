"""Series ingestion jobs against their reference SQL, on clean and dirty tables."""

from __future__ import annotations

import datetime as dt

import pytest

from macrolake.operators.timeseries import annual_knots, monotone_quarterly
from macrolake.plans import catalog
from macrolake.plans import series as S
from macrolake.plans import series_sql as Q
from macrolake.sources import payloads as P
from macrolake.sources.tables import SCHEMAS
from macrolake.sources.versioned import read_versioned
from tests.oracle import assert_matches_sql

CASES = [
    (S.parse_series_payloads, Q.PARSED_SERIES_ROWS_SQL),
    (S.ingest_series, Q.PARSED_SERIES_ROWS_SQL),
    (S.payload_status, Q.PAYLOAD_STATUS_SQL),
    (S.latest_snapshots, Q.LATEST_SNAPSHOTS_SQL),
    (S.late_payload_report, Q.LATE_PAYLOAD_REPORT_SQL),
    (S.payload_latency_by_entity, Q.PAYLOAD_LATENCY_BY_ENTITY_SQL),
    (S.series_coverage, Q.SERIES_COVERAGE_SQL),
    (S.missing_required_series, Q.MISSING_REQUIRED_SERIES_SQL),
    (S.gdp_identity_check, Q.GDP_IDENTITY_CHECK_SQL),
    (S.gdp_identity_by_date, Q.GDP_IDENTITY_BY_DATE_SQL),
    (S.accounting_identity_check, Q.ACCOUNTING_IDENTITY_CHECK_SQL),
    (S.identity_residual_revisions, Q.IDENTITY_RESIDUAL_REVISIONS_SQL),
    (S.duplicate_series_keys, Q.DUPLICATE_SERIES_KEYS_SQL),
    (S.merge_series_vintages, Q.MERGE_SERIES_VINTAGES_SQL),
    (S.current_series_wide, Q.CURRENT_SERIES_WIDE_SQL),
    (S.series_revisions, Q.SERIES_REVISIONS_SQL),
    (S.revision_summary, Q.REVISION_SUMMARY_SQL),
    (S.monthly_to_quarterly, Q.MONTHLY_TO_QUARTERLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_series_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), root, sql)


GOOD = '{"indexDateString":"01-01-2020","value":"1.5","statusCode":"OK"}'


def test_damaged_bodies_lose_only_what_is_damaged(spark):
    # Made-up bodies, all but the first corrupted on purpose.
    whole = '{"Series":{"Obs":[%s]}}' % GOOD
    cases = [(whole, "ok"), (whole + " x", "malformed"), (whole + whole, "malformed"),
             (whole + "} x", "malformed"), (whole.replace('"', "'"), "malformed"),
             (whole[:-3], "malformed"), ('{"Series":{"Obs":[5,null,"x",[1],%s]}}' % GOOD, "ok"),
             (whole + ',"x":{}', "malformed"), (whole[:-1] + ',"x":NaN}', "malformed"),
             (whole + ',"end":1', "malformed"), ("", "no_body"), (None, "no_body"), ("null", "no_observations"),
             ("[1]", "no_observations"), ('{"Series":{"Obs":5}}', "no_observations"),
             ('{"Series":{"Obs":[5]}}', "no_valid_observations"), (" ", "malformed")]
    landed = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(i, "A", "p", str(i), "c", landed, 200, body) for i, (body, _) in enumerate(cases)],
        "payload_id long, entity string, snapshot string, series string, series_id string, "
        "landed_at timestamp, http_status int, body string")
    assert {r.payload_id: r.reason for r in P.payload_status(df).collect()} == \
        {i: reason for i, (_, reason) in enumerate(cases)}
    rows = P.parse_series_payloads(df).collect()
    assert sorted((int(r.series), r.value) for r in rows) == [(0, 1.5), (6, 1.5)]


def test_catalogue_page_keeps_its_good_elements(spark):
    # Made-up pages; the first has an element that is no object, the second text after its end.
    pages = ['{"SeriesInfos":[7,{"seriesId":"a","spanishTitle":""}]}', '{"SeriesInfos":[{"seriesId":"b"}]} x']
    df = spark.createDataFrame([(i, "ANNUAL", "p", b) for i, b in enumerate(pages)],
                               "catalog_id long, frequency string, snapshot string, body string")
    found = sorted(catalog.flatten_catalog(df).collect(), key=lambda r: r.position)
    assert [(r.catalog_id, r.position, r.series_id, r.spanish_title) for r in found] == \
        [(0, 1, None, None), (0, 2, "a", "")]


def test_a_year_with_two_values_has_one_knot(spark):
    rows = [("A", dt.date(2000, 1, 1), 90.0), ("A", dt.date(2000, 7, 1), 100.0), ("A", dt.date(2001, 1, 1), 104.0)]
    knots = annual_knots(spark.createDataFrame(rows, "entity string, date date, value double"), ["entity"])
    found = sorted(monotone_quarterly(knots, ["entity"]).collect(), key=lambda r: r.quarter)
    assert [r.value for r in found[:5]] == pytest.approx([100, 101, 102, 103, 104])


def test_ingest_writes_the_same_tables_again(spark, odd, tmp_path):
    first = sorted(map(str, S.ingest_series(spark, odd, str(tmp_path)).collect()))
    assert first == sorted(map(str, S.ingest_series(spark, odd, str(tmp_path)).collect()))
    for name, job in [("identity", S.gdp_identity_check), ("series", S.series_rows)]:
        assert read_versioned(spark, f"{tmp_path}/{name}").count() == job(spark, odd).count()
    skipped = read_versioned(spark, f"{tmp_path}/skipped").count()
    covered = read_versioned(spark, f"{tmp_path}/coverage").count()
    requested = spark.read.parquet(f"{odd}/payloads.parquet").select("entity", "snapshot", "series")
    assert skipped + covered == requested.distinct().count()


def test_ingest_forgets_a_gap_once_it_is_filled(spark, tmp_path):
    """A series that comes with a later run is no longer reported; other pulls stay but don't come back."""
    landed = dt.datetime(2024, 1, 1)
    whole = '{"Series":{"Obs":[%s]}}' % GOOD

    def run(name, rows):
        payloads = spark.createDataFrame(
            [(i, "A", pull, series, "c", landed, landed, 200, body) for i, (pull, series, body) in enumerate(rows)],
            SCHEMAS["payloads"])
        payloads.write.parquet(str(tmp_path / name / "payloads.parquet"))
        return S.ingest_series(spark, str(tmp_path / name), str(tmp_path / "tables"))

    run("first", [("1", "pib", whole), ("2", "pib", None)])
    assert [r.series for r in read_versioned(spark, f"{tmp_path}/tables/skipped").collect()] == ["pib"]
    again = run("second", [("2", "pib", whole)])
    assert read_versioned(spark, f"{tmp_path}/tables/skipped").count() == 0
    assert [r.snapshot for r in again.collect()] == ["2"]
    assert read_versioned(spark, f"{tmp_path}/tables/series").count() == 2


def test_identities_of_a_pull_are_checked_where_its_series_are_chosen(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["payloads"]).write.parquet(str(tmp_path / "payloads.parquet"))
    plan = S.accounting_identity_check(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_recurring_dates_of_odd_payloads_are_reported(spark, tmp_path):
    """Only payloads that can hold a recurring date are spread into rows; null names and shared ids count."""
    def body(*days):  # made-up observations
        return '{"Series":{"Obs":[%s]}}' % ",".join(
            GOOD.replace("01-01", f"{day:02d}-01").replace("1.5", str(value)) for day, value in days)

    landed = dt.datetime(2024, 1, 1)
    rows = [(1, "A", "alone", body((1, 1), (2, 2))), (2, "A", "twice", body((1, 1), (2, 2), (1, 3))),
            (3, "A", None, body((1, 1), (2, 2))), (4, "A", None, body((2, 5))),
            (5, "A", "copied", body((1, 1))), (5, "A", "copied", body((1, 1))),
            (None, None, "x", body((1, 1))), (None, None, "x", body((2, 1), (1, 1))),
            (6, "A", "empty", None), (7, "A", "empty", body())]
    spark.createDataFrame([(i, entity, "p", series, "c", landed, landed, 200, text) for i, entity, series, text in rows],
                          SCHEMAS["payloads"]).write.parquet(str(tmp_path / "payloads.parquet"))
    found = S.duplicate_series_keys(spark, str(tmp_path))
    assert {(r.entity, r.series, r.date.day): tuple(r)[4:] for r in found.collect()} == {
        ("A", "twice", 1): (2, 1, 2, 1.0, 3.0), ("A", None, 2): (2, 2, 2, 2.0, 5.0), (None, "x", 1): (2, 0, 1, 1.0, 1.0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("Join LeftOuter") < plan.index("from_json")
