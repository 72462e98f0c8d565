"""Reports kept up to date delivery by delivery against full rebuilds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from harvestar.plans import census, county_report, geocode, oil, price_restatements
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table, with_source_row_id


def _rows(df):
    return sorted(map(str, df.collect()))


def test_county_report_equals_a_rebuild_after_each_delivery(spark, small):
    read = lambda name: read_table(spark, small, name)
    dump, replies, counties, states = with_source_row_id(read("census_dump")), read("geocode_replies"), read("county_codes"), read("state_codes")
    industries = census.load_industry_codes(read("industry_sheet"))
    early = F.col("requested_at") < F.lit("2017-11-21").cast("timestamp_ntz")
    late = F.col("year") == "2017"
    store = TableStore.fresh(spark, "test-county-report")
    report = county_report.CountyReport(store, states, counties, industries)
    # The older replies come last, so they must not replace newer ones.
    steps = [{"dump": dump.where(~late)}, {"replies": replies.where(~early)}, {"dump": dump.where(late)},
             {"replies": replies.where(early)}, {"replies": replies.where(early)}]
    dumps, answers, before = [], [], {}
    for step, rows in enumerate(steps, 1):
        if step == 4:
            # Stopped after the new rows were stored, before they were put in place.
            put, store.replace_parts = store.replace_parts, None
            with pytest.raises(TypeError):
                report.deliver(step, str(step), **rows)
            store.replace_parts = put
            report = county_report.CountyReport(TableStore(spark, store.root), states, counties, industries)
        report.deliver(step, str(step), **rows)
        dumps += [rows["dump"]] if "dump" in rows else []
        answers += [rows["replies"]] if "replies" in rows else []
        located = counties
        if answers:
            located = geocode.backfill(counties, states, geocode.chosen_replies(answers[0] if len(answers) == 1 else replies))
        delivered = dumps[0] if len(dumps) == 1 else dump
        want = census.crop_totals_from_rows(census.kept_rows(delivered, census.COUNTY, counties), industries, census.COUNTY, states, located)
        got = {r.id: r for r in report.rows().select(want.columns).collect()}
        assert got == {r.id: r for r in want.collect()}
        log = report.history().where(F.col("step") == step).first()
        assert log.rows == len(got) and math.isclose(log.total, sum(r.value for r in got.values()))
        assert log.added == len(got.keys() - before.keys())
        assert log.changed == sum((r.latitude, r.longitude) != (got[i].latitude, got[i].longitude) for i, r in before.items())
        before = got
    assert log.added == log.changed == 0


def test_replies_write_only_the_rows_they_change(spark, small):
    read = lambda name: read_table(spark, small, name)
    store = TableStore.fresh(spark, "test-county-report-parts")
    report = county_report.CountyReport(store, read("state_codes"), read("county_codes"), census.load_industry_codes(read("industry_sheet")))
    report.deliver(1, "facts", dump=with_source_row_id(read("census_dump")))
    facts = set(store.read(county_report.REPORT).inputFiles())
    report.deliver(2, "replies", replies=read("geocode_replies"))
    log = report.history().orderBy("step").collect()
    stored = store.read(county_report.REPORT)
    assert 0 < log[1].changed < log[0].added
    assert facts <= set(stored.inputFiles())
    assert stored.count() == log[0].added + log[1].changed
    assert report.rows().count() == log[0].added


def test_months_restate_the_yearly_report(spark, small):
    history, batches = read_table(spark, small, "oil_history"), read_table(spark, small, "oil_batches")
    log = price_restatements.price_report_restatements(spark, small).collect()
    got = {(r.month, r.series, r.year): tuple(r)[3:] for r in log}
    versions = oil.price_versions(history, batches).collect()
    prices = {(v.series, v.day): v.price for v in versions if v.valid_from is None}
    by_month = {}
    for v in sorted((v for v in versions if v.valid_from), key=lambda v: v.valid_from):
        by_month.setdefault(v.valid_from.date().replace(day=1), {})[v.series, v.day] = v.price

    def figures(series, year):
        found = [p for (s, d), p in prices.items() if s == series and d.year == year]
        return (len(found), sum(found) / len(found)) if found else (None, None)

    want = {}
    for month, changes in sorted(by_month.items()):
        changed = [k for k, price in changes.items() if prices.get(k) != price]
        years = {(s, d.year) for s, d in changed}
        old = {y: figures(*y) for y in years}
        prices |= changes
        for s, y in years:
            want[month, s, y] = (sum(k[0] == s and k[1].year == y for k in changed), *old[s, y], *figures(s, y))
    assert got.keys() == want.keys()
    for key, figures_then in want.items():
        assert got[key] == pytest.approx(figures_then), key


def test_price_report_in_several_calls(spark, small):
    history, batches = read_table(spark, small, "oil_history"), read_table(spark, small, "oil_batches")
    store = TableStore.fresh(spark, "test-price-report")
    late = F.col("loaded_at") >= F.lit("2004-03-01").cast("timestamp_ntz")
    price_restatements.restate_report(store, history, batches.where(~late))
    price_restatements.restate_report(store, history, batches.where(late))
    files = set(store.read(price_restatements.REPORT).inputFiles())
    log = price_restatements.restate_report(store, history, batches)
    assert set(store.read(price_restatements.REPORT).inputFiles()) == files  # nothing new, nothing rewritten
    key = lambda r: (r.month, r.series, r.year)
    once = sorted(price_restatements.price_report_restatements(spark, small).collect(), key=key)
    several = sorted(log.collect(), key=key)
    assert [key(r) for r in several] == [key(r) for r in once]
    for a, b in zip(several, once):
        assert tuple(a)[3:] == pytest.approx(tuple(b)[3:])
    report = {(r.series, r.year): (r.days, r.mean_price) for r in store.read(price_restatements.REPORT).collect()}
    stats = {(r.series, r.year): (r.days, r.mean_price) for r in oil.oil_price_yearly_stats(spark, small).collect()}
    assert report.keys() == stats.keys()
    for k in stats:
        assert report[k] == pytest.approx(stats[k])
