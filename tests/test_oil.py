"""Daily price upsert and the reports over the stored series."""

from __future__ import annotations

import datetime

import pytest

from harvestar.plans import oil
from oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (oil.load_daily_prices, oil.SERIES_SQL),
    (oil.daily_price_quarantine, oil.QUARANTINE_SQL),
    (oil.petroleum_prices_view, oil.PETROLEUM_PRICES_SQL),
    (oil.oil_series_as_of, oil.SERIES_AS_OF_SQL),
    (oil.oil_price_revisions, oil.REVISIONS_SQL),
    (oil.oil_price_yearly_stats, oil.YEARLY_STATS_SQL),
    (oil.oil_moving_average, oil.MOVING_AVERAGE_SQL),
    (oil.oil_refining_margin, oil.REFINING_MARGIN_SQL),
    (oil.oil_price_gaps, oil.PRICE_GAPS_SQL),
])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _batches(spark, rows):
    return spark.createDataFrame(rows, "batch_id BIGINT, line_no INT, series STRING, day STRING, "
                                       "price STRING, loaded_at TIMESTAMP_NTZ")


def test_latest_delivery_wins_and_reload_changes_nothing(spark):
    t1, t2 = datetime.datetime(2010, 1, 1), datetime.datetime(2011, 1, 1)
    history = spark.createDataFrame([("crude", datetime.date(2009, 1, 2), 40.0),
                                     ("crude", datetime.date(2009, 1, 5), 41.0)], oil.SERIES_SCHEMA)
    # Deliveries made up for the test.
    batches = _batches(spark, [
        (1, 1, "crude", "2009-01-02", "50", t1),
        (1, 2, "crude", "2009-01-02", "51", t1),        # same day twice: the later line wins
        (2, 1, "crude", "01/02/2009", " 52 ", t2),      # a later delivery wins over both
        (2, 2, "crude", "2009-02-30", "1", t2),         # not a calendar day
        (2, 3, "crude", "2009-01-06 00:00:00", "NA", t2),
        (2, 4, "crude", "2009-01-07 00:00:00", "60.5", t2),
    ])
    once = oil.upsert_series(history, batches)
    got = {(r.day.isoformat(), r.price) for r in once.collect()}
    assert got == {("2009-01-02", 52.0), ("2009-01-05", 41.0), ("2009-01-07", 60.5)}
    twice = oil.upsert_series(once, batches)
    assert {tuple(r) for r in twice.collect()} == {tuple(r) for r in once.collect()}
    reasons = sorted(r.reason for r in oil.quarantine(batches).collect())
    assert reasons == ["bad_day", "bad_price"]


def test_load_job_rerun_changes_nothing(spark, small):
    from harvestar.sources.store import TableStore
    from harvestar.sources.tables import read_table
    history, batches = read_table(spark, small, "oil_history"), read_table(spark, small, "oil_batches")
    store = TableStore.fresh(spark, "test-oil-rerun")
    first = sorted(map(tuple, oil.load_daily_prices_job(history, batches, store).collect()))
    quarantined = store.read("daily_price_quarantine").count()
    second = sorted(map(tuple, oil.load_daily_prices_job(history, batches, store).collect()))
    assert first == second and store.read("daily_price_quarantine").count() == quarantined
