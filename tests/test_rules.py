"""Edge rules on small hand-written rows (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from harvestar.functions import first_integer
from harvestar.operators.reshape import drop_constant_columns, first_rows, sort_rows, union_tagged
from harvestar.plans import census

DUMP_SCHEMA = ", ".join(f"{c} STRING" for c in census.DUMP_COLUMNS)


def _dump(spark, rows):
    base = dict.fromkeys(census.DUMP_COLUMNS, "X")
    base.update(agg_level_desc="NATIONAL", year="2012", state_fips_code="99", county_code=" ",
                asd_code=" ", asd_desc=" ", cv_percent="1.0")
    return spark.createDataFrame([tuple({**base, **r}[c] for c in census.DUMP_COLUMNS) for r in rows], DUMP_SCHEMA)


def test_large_values_stay_exact(spark):
    rows = census.kept_rows(_dump(spark, [{"value": "987,654,321,000"}]), census.NATIONAL).collect()
    assert rows[0]["_value"] == 987654321000.0


def test_first_integer_of_category_text(spark):
    df = spark.createDataFrame([("CODE (123456)",), ("SIZE (1,000 TO 1,999)",), ("NONE",), ("X (99999999999)",)], "t STRING")
    assert [r.v for r in df.select(first_integer("t").alias("v")).collect()] == [123456, 1, None, None]


def test_value_guards_drop_rows(spark):
    values = ["-5", ".5", " 7", "(D)", None, "12abc", "12d", "1,5", "7"]
    kept = census.kept_rows(_dump(spark, [{"value": v} for v in values]), census.NATIONAL)
    assert sorted(r["_value"] for r in kept.collect()) == [7.0, 15.0]


def test_blank_cv_drops_the_census_row(spark):
    kept = census.kept_rows(_dump(spark, [{"value": "5", "cv_percent": ""}, {"value": "6", "cv_percent": "(D)"}]),
                            census.NATIONAL)
    assert kept.count() == 0


def test_district_codes(spark):
    rows = [{"asd_code": c, "asd_desc": "NORTH"} for c in ("01", "1", "10", "2", " ")] + [{"asd_code": None, "asd_desc": "NORTH"}]
    got = sorted(r.asd_code for r in census.extract_districts(_dump(spark, rows)).collect())
    assert got == [1, 1, 2, 10]


def test_county_match_modes(spark):
    counties = spark.createDataFrame([(1, 1, "A", None, None), (2, 1, "B", 1.0, 2.0)],
                                     "state_fips_code INT, county_code INT, county_description STRING, "
                                     "latitude DOUBLE, longitude DOUBLE")
    states = spark.createDataFrame([(1, "AA", "x"), (2, "BB", "y")], "state_fips_code INT, state_alpha STRING, state_name STRING")
    industries = spark.createDataFrame([], "naics_code INT, naics_description STRING")
    dump = _dump(spark, [{"agg_level_desc": "COUNTY", "state_fips_code": "01", "county_code": "001", "value": "5",
                          "short_desc": census.RECEIPTS}]).withColumn("row_id", F.lit(1).cast("bigint"))
    rows = census.kept_rows(dump, census.COUNTY, counties)
    matched = census.crop_totals_from_rows(rows, industries, census.COUNTY, states, counties)
    as_written = census.crop_totals_from_rows(rows, industries, census.COUNTY, states, counties, match_state=False)
    assert [r.county_description for r in matched.collect()] == ["A"]
    assert sorted(r.county_description for r in as_written.collect()) == ["A", "B"]
    assert {r.state_alpha for r in as_written.collect()} == {"AA"}


def test_nulls_sort_last(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "k INT")
    assert [r.k for r in sort_rows(df, "k").collect()] == [1, 2, None]
    assert [r.k for r in sort_rows(df, "k", descending=["k"]).collect()] == [2, 1, None]


def test_tagged_union_merges_only_equal_rows(spark):
    a = spark.createDataFrame([(1, 2.0), (1, 2.0)], "day INT, price DOUBLE")
    b = spark.createDataFrame([(1, 2.0)], "day INT, price DOUBLE")
    out = union_tagged([(a, {"state": "CRUDE", "location": None}), (b, {"state": "REFINED", "location": "NY"})])
    assert sorted((r.state, r.location) for r in out.collect()) == [("CRUDE", None), ("REFINED", "NY")]


def test_constant_columns_are_dropped(spark):
    df = spark.createDataFrame([("c", None, "x", 1), ("c", None, None, 2)], "a STRING, b STRING, c STRING, d INT")
    assert drop_constant_columns(df).columns == ["c", "d"]


def test_first_rows_zero_means_all(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "k INT")
    assert first_rows(df, [F.col("k")], 0).count() == 5
    assert [r.k for r in first_rows(df, [F.col("k").desc()], 2).collect()] == [4, 3]


def test_results_hold_when_lookups_are_too_large_to_broadcast(spark, small):
    from oracle import assert_same_rows
    from harvestar.operators import keys
    from harvestar.plans import census_reports as cr
    old_limit, old_auto = keys.BROADCAST_ROWS, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    keys.BROADCAST_ROWS = 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        view = census.crop_totals_county_view(spark, small)
        plan = view._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(view, small, census.CROP_TOTALS_COUNTY_SQL, drop=("id",))
        assert_same_rows(cr.census_duplicate_rows(spark, small), small, cr.DUPLICATE_ROWS_SQL)
        assert_same_rows(census.normalize_state_facts(spark, small), small, census.STATE_FACTS_SQL, drop=("id",))
    finally:
        keys.BROADCAST_ROWS = old_limit
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_auto)
    assert "BroadcastHashJoin" not in plan or "SortMergeJoin" in plan


def test_a_final_line_break_is_no_part_of_a_number(spark):
    from harvestar.functions.numbers import parse_decimal, parse_int
    # Texts made up for the test.
    rows = spark.createDataFrame([("12",), ("12\n",), ("\n12",), ("1.5",)], "t STRING")
    assert [tuple(r) for r in rows.select(parse_decimal("t"), parse_int("t")).collect()] == [
        (12.0, 12), (None, None), (None, None), (1.5, None)]
