"""Census reports against reference SQL; approximate reports against exact counts."""

from __future__ import annotations

import pytest

from harvestar.plans import census_reports as cr
from oracle import _norm, assert_same_rows, sql_rows


@pytest.mark.parametrize("job, sql", [
    (cr.state_share_of_national, cr.STATE_SHARE_SQL),
    (cr.county_state_reconciliation, cr.RECONCILIATION_SQL),
    (cr.top_counties_by_receipts, cr.TOP_COUNTIES_SQL),
    (cr.receipts_by_industry, cr.INDUSTRY_RECEIPTS_SQL),
    (cr.suppression_rate_by_state, cr.SUPPRESSION_SQL),
    (cr.district_receipts_report, cr.DISTRICT_RECEIPTS_SQL),
    (cr.county_change_between_censuses, cr.COUNTY_CHANGE_SQL),
    (cr.cv_reliability_bands, cr.CV_BANDS_SQL),
    (cr.industry_group_check, cr.INDUSTRY_GROUPS_SQL),
    (cr.census_year_coverage, cr.YEAR_COVERAGE_SQL),
    (cr.receipts_by_state_and_industry, cr.STATE_INDUSTRY_SQL),
    (cr.census_duplicate_rows, cr.DUPLICATE_ROWS_SQL),
    (cr.profile_constant_columns, cr.PROFILE_SQL),
    (cr.district_name_variants_report, cr.DISTRICT_VARIANTS_SQL),
])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_approx_distinct_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {r[0]: r[1] for r in sql_rows(folder, cr.EXACT_CATEGORIES_SQL)}
    got = {r.state_fips_code: r.approx_categories for r in cr.approx_distinct_categories_by_state(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    values: dict = {}
    for level, year, value in sql_rows(folder, cr.RECEIPTS_VALUES_SQL):
        values.setdefault((level, year), []).append(value)
    rows = cr.approx_receipts_quantiles(spark, folder).collect()
    assert {(r.agg_level_desc, r.year) for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[(r.agg_level_desc, r.year)])
        n = len(vals)
        assert r.facts == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            got = _norm(got)
            assert got in vals
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_top_categories_cover_frequent_ones(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(sql_rows(folder, "SELECT domaincat_desc, count(*) FROM census_dump GROUP BY 1"))
    n = sum(exact.values())
    got = {r.domaincat_desc: r.approx_rows for r in cr.approx_top_domain_categories(spark, folder).collect()}
    assert len(got) <= 50
    for k, v in exact.items():
        if v > 0.02 * n:
            assert k in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.01 * n and exact[k] >= 0.01 * n
