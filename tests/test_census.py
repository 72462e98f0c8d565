"""Census load jobs and views against reference SQL, plus the rules they promise."""

from __future__ import annotations

import pytest

from harvestar.plans import census
from oracle import assert_same_rows


@pytest.mark.parametrize("job, sql, drop", [
    (census.normalize_national_facts, census.NATIONAL_FACTS_SQL, ("id",)),
    (census.normalize_state_facts, census.STATE_FACTS_SQL, ("id",)),
    (census.normalize_county_facts, census.COUNTY_FACTS_SQL, ("id",)),
    (census.crop_totals_national_view, census.CROP_TOTALS_NATIONAL_SQL, ("id",)),
    (census.crop_totals_state_view, census.CROP_TOTALS_STATE_SQL, ("id",)),
    (census.crop_totals_county_view, census.CROP_TOTALS_COUNTY_SQL, ("id",)),
    (census.crop_totals_county_as_written, census.CROP_TOTALS_COUNTY_AS_WRITTEN_SQL, ("id",)),
    (census.extract_districts_table, census.DISTRICTS_SQL, ()),
    (census.census_quarantine_report, census.QUARANTINE_SQL, ()),
    (census.load_industry_codes_table, census.INDUSTRY_CODES_SQL, ()),
    (census.category_industry_map_table, census.CATEGORY_INDUSTRY_MAP_SQL, ()),
])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, drop):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, drop)


def test_fact_ids_unique_across_levels(spark, medium):
    ids = None
    for job in (census.normalize_national_facts, census.normalize_state_facts, census.normalize_county_facts):
        df = job(spark, medium).select("id")
        ids = df if ids is None else ids.unionByName(df)
    assert ids.count() == ids.distinct().count()


@pytest.mark.parametrize("level, match_state", [("NATIONAL", True), ("STATE", True), ("COUNTY", True),
                                                ("COUNTY", False)])
def test_star_view_equals_direct_view(spark, small, level, match_state):
    inputs = census.CensusInputs(spark, small)
    star = census.crop_totals(inputs.facts(level), inputs.dims, inputs.industries(), level,
                              states=inputs.states(), counties=inputs.counties, match_state=match_state)
    direct = census.crop_totals_from_rows(census.kept_rows(inputs.dump, level, inputs.counties),
                                          inputs.industries(), level, states=inputs.states(),
                                          counties=inputs.counties, match_state=match_state)
    assert star.collect() == direct.collect()


def test_lookups_rerun_keeps_ids_and_adds_nothing(spark, medium):
    from harvestar.sources.tables import read_table
    dump = read_table(spark, medium, "census_dump")
    first = census.extract_dimensions(dump).checkpoint(eager=True)
    census.check_unique_ids(first)
    again = census.extract_dimensions(dump, first)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    half = census.extract_dimensions(dump.where("year < '2007'")).checkpoint(eager=True)
    grown = census.extract_dimensions(dump, half).checkpoint(eager=True)
    census.check_unique_ids(grown)
    assert {tuple(r) for r in half.collect()} <= {tuple(r) for r in grown.collect()}
    assert grown.count() == first.count()


def test_state_view_plan_pushes_filters_and_broadcasts(spark, medium):
    df = census.crop_totals_state_view(spark, medium)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(agg_level_desc,STATE)" in formatted
    dump_schemas = [line for line in formatted.splitlines() if line.startswith("ReadSchema") and "short_desc" in line]
    assert dump_schemas and all("source_desc" not in line and "commodity_desc" not in line for line in dump_schemas)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
