"""The stored warehouse after several deliveries against one load of everything."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from harvestar.plans import census, oil, warehouse
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table


def _figures(df, name):
    amount = next((c for c in warehouse.AMOUNTS if c in df.columns), None)
    return {name: tuple(df.agg(F.count(F.lit(1)), F.sum(F.col(amount).cast("double")) if amount else F.lit(None)).first())}


def _rows(store):
    return {t: sorted(map(str, store.read(t).collect())) for t in warehouse.TABLES}


def test_stopped_delivery_resumes_and_ids_last(spark, small):
    tables = {n: read_table(spark, small, n) for n in warehouse.SOURCES}
    first, second = warehouse.deliveries_by_year(tables, 2017)
    store = TableStore.fresh(spark, "test-warehouse")
    steps = list(warehouse.STEPS)
    # Stopped after the lookups, and once more within the census facts: written, but not marked done.
    warehouse.load_delivery(store, 1, first, steps[:8])
    warehouse._census_facts(store, 1, first, "census facts@1")
    interrupted = TableStore(spark, store.root)
    interrupted.is_done = lambda step: step != "census facts@1" and TableStore.is_done(interrupted, step)
    warehouse.load_delivery(interrupted, 1, first)
    store = TableStore(spark, store.root)
    before = _rows(store)
    warehouse.load_delivery(store, 2, second)
    after = _rows(store)
    for name in ("food_item_descriptions", "county_descriptions", "asd_codes", *census.LOOKUP_TABLES.values(), *warehouse.APPENDED):
        assert set(before[name]) <= set(after[name]), name
    warehouse.load_delivery(store, 2, second)
    assert _rows(store) == after
    for name in (*warehouse.INDEX_TABLES.values(), *warehouse.LEVEL_TABLES.values()):
        ids = [r.id for r in store.read(name).select("id").collect()]
        assert len(ids) == len(set(ids)), name


def test_level_load_appends_with_new_ids(spark, small):
    dump, counties = read_table(spark, small, "census_dump"), read_table(spark, small, "county_codes")
    store = TableStore.fresh(spark, "test-level-loads")
    once = census.load_level_job(dump, counties, store, census.STATE).count()
    twice = census.load_level_job(dump, counties, store, census.STATE)
    assert twice.count() == twice.select("id").distinct().count() == 2 * once > 0


def test_prices_in_any_split_of_deliveries(spark, small):
    history, batches = read_table(spark, small, "oil_history"), read_table(spark, small, "oil_batches")
    want = sorted(map(tuple, oil.stored_series(spark, small).collect()))
    part = F.pmod(F.hash("batch_id"), F.lit(3))
    for order in ([0, 1, 2], [2, 0, 1]):
        store = TableStore.fresh(spark, "test-split-prices")
        for i in order:
            got = oil.load_daily_prices_job(history, batches.where(part == i), store)
        assert sorted(map(tuple, got.collect())) == want
        assert store.read("daily_price_quarantine").count() == oil.quarantine(batches).count()


def test_append_matches_columns(spark):
    store = TableStore.fresh(spark, "test-append")
    store.append(spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double"), "t")
    store.append(spark.createDataFrame([("b", 3)], "y string, x bigint"), "t")
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "a", 2.0), (3, "b", None)]
    with pytest.raises(ValueError, match="other"):
        store.append(spark.createDataFrame([(1, 2)], "x int, other int"), "t")
