"""Price versions, food price drivers and constant dollars against plain versions."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestar.plans import oil, state_totals
from harvestar.sources.tables import read_table


def test_versions_of_one_day(spark):
    day, at = datetime.date(2000, 1, 3), lambda n: datetime.datetime(2001, 1, n)
    history = spark.createDataFrame([("crude", day, 1.0)], oil.SERIES_SCHEMA)
    # Deliveries made up for the test: a repeat of the standing price, two rows of one arrival, a bad price, a return to an old price.
    rows = [(1, 1, "1.0", at(1)), (2, 1, "2", at(2)), (2, 2, "3", at(2)), (2, 2, "3", at(2)), (3, 1, "NA", at(3)), (4, 1, "3.0", at(4)), (5, 1, "1", at(5))]
    batches = spark.createDataFrame([(b, n, "crude", "2000-01-03", p, t) for b, n, p, t in rows],
                                    "batch_id bigint, line_no int, series string, day string, price string, loaded_at timestamp_ntz")
    got = sorted((r.price, r.valid_from, r.valid_to) for r in oil.price_versions(history, batches).where("valid_from is not null").collect())
    assert got == [(1.0, at(5), None), (3.0, at(2), at(5))]
    assert [(r.price, r.valid_to) for r in oil.price_versions(history, batches).where("valid_from is null").collect()] == [(1.0, at(2))]


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_versions_agree_with_the_series_at_any_time(spark, request, which):
    folder = request.getfixturevalue(which)
    versions = oil.oil_price_versions(spark, folder).checkpoint(eager=True)
    rows = lambda df: sorted(map(tuple, df.select("series", "day", "price").collect()))
    assert rows(versions.where("valid_to is null")) == rows(oil.load_daily_prices(spark, folder))
    batches = read_table(spark, folder, "oil_batches")
    exact = batches.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5).alias("t")).select(
        F.timestamp_micros("t").cast("timestamp_ntz").cast("string")).first()[0]
    for t in ("1990-06-01 00:00:00", exact, "2030-01-01 00:00:00"):
        at = F.lit(t).cast("timestamp_ntz")
        valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        assert rows(versions.where(valid)) == rows(oil.oil_series_as_of(spark, folder, t))


def test_constant_dollars_over_tables(spark, medium):
    got = state_totals.state_totals_constant_dollars(spark, medium).collect()
    want = {}
    for r in state_totals.state_totals_report(spark, medium).collect():
        want[r.state_alpha, r.year] = want.get((r.state_alpha, r.year), 0) + r.price
    assert {(r.state_alpha, r.year): r.total for r in got} == want and len(got) == len(want)
    assert all(r.real_total == pytest.approx(r.total * 100 / r.price_level) for r in got if 1973 <= r.year <= 2016)
    assert all(r.price_level == pytest.approx(100) for r in got if r.year == 2012)
