"""State totals load, report, export and comparisons; county geocoding backfill."""

from __future__ import annotations

import pytest

from harvestar.plans import geocode, state_totals
from oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (state_totals.load_state_totals, state_totals.LOAD_SQL),
    (state_totals.state_totals_report, state_totals.REPORT_SQL),
    (state_totals.export_state_totals_csv, state_totals.EXPORT_SQL),
    (state_totals.first_rows_state_totals, state_totals.FIRST_ROWS_SQL),
    (state_totals.state_totals_change, state_totals.CHANGE_SQL),
    (state_totals.state_totals_vs_census, state_totals.VERSUS_CENSUS_SQL),
    (state_totals.state_totals_repeated_lines, state_totals.REPEATED_LINES_SQL),
    (geocode.county_locations_table, geocode.LOCATIONS_SQL),
    (geocode.backfill_county_coordinates, geocode.BACKFILL_SQL),
    (geocode.geocode_quality_report, geocode.QUALITY_SQL),
    (geocode.county_coordinate_coverage, geocode.COVERAGE_SQL),
])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_state_totals_rules(spark):
    # Sheet lines made up for the test.
    raw = spark.createDataFrame([
        ("a", 1, "2012", " 5", " (D)", ""),
        ("a", 2, "2012", "6", "5", ""),
        ("a", 3, "2012", "7", "5", "(D)"),
        ("a", 4, "2012", "8", "12", " 2.5 "),
        ("a", 5, "2012", "x", "12", "1"),
    ], "source_file STRING, line_no INT, year STRING, state_fips STRING, price STRING, cv STRING")
    got = sorted(tuple(r) for r in state_totals.load_totals(raw).collect())
    assert got == [(2012, 6, 5, 0.0), (2012, 7, 5, None), (2012, 8, 12, 2.5)]


def test_report_order_and_first_rows(spark, medium):
    rows = state_totals.state_totals_report(spark, medium).collect()
    years = [r.year for r in rows]
    assert years == sorted(years, reverse=True)
    assert len(state_totals.first_rows_state_totals(spark, medium, 0).collect()) == len(rows)
    assert len(state_totals.first_rows_state_totals(spark, medium, 3).collect()) == 3


def test_export_prints_plain_numbers(spark):
    # Report rows made up for the test.
    df = spark.createDataFrame([(2012, "A,\"B", 123456789012, 12.0), (2007, "C", 5, None), (2002, "D", 7, 2.6)],
                               "year INT, state_alpha STRING, price BIGINT, cv DOUBLE")
    out = {r.year: r for r in state_totals.formatted(df).collect()}
    assert out["2012"].cv == "12" and out["2012"].price == "123456789012"
    assert out["2007"].cv is None and out["2002"].cv == "2.6"


def test_backfill_with_a_resolver_function(spark):
    # Counties and states made up for the test.
    counties = spark.createDataFrame([
        (1, 1, "Ash County", None, None), (1, 3, "Ash County", 1.0, 2.0), (1, 5, "Elm Parish", 3.0, 4.0),
        (9, 1, "Lost County", None, None),
    ], "state_fips_code INT, county_code INT, county_description STRING, latitude DOUBLE, longitude DOUBLE")
    states = spark.createDataFrame([(1, "AA", "Aland")], "state_fips_code INT, state_alpha STRING, state_name STRING")
    # A made-up gazetteer standing in for a geocoding service.
    gazetteer = {"Ash County, AA": (10.0, 20.0)}
    places = geocode.county_locations(counties, states)
    resolved = geocode.resolve_with(places, gazetteer.get)
    got = {(r.state_fips_code, r.county_code): (r.latitude, r.longitude)
           for r in geocode.backfill(counties, states, resolved).collect()}
    assert got == {(1, 1): (10.0, 20.0), (1, 3): (10.0, 20.0), (1, 5): (3.0, 4.0), (9, 1): (None, None)}


def test_backfill_job_rerun_changes_nothing(spark, small):
    from harvestar.sources.store import TableStore
    from harvestar.sources.tables import read_table
    counties, states = read_table(spark, small, "county_codes"), read_table(spark, small, "state_codes")
    resolved = geocode.chosen_replies(read_table(spark, small, "geocode_replies"))
    store = TableStore.fresh(spark, "test-geocode-rerun")
    first = sorted(map(tuple, geocode.backfill_job(counties, states, resolved, store).collect()))
    second = sorted(map(tuple, geocode.backfill_job(counties, states, resolved, store).collect()))
    assert first == second
