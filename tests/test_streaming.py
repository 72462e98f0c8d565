"""Streaming loads: final tables equal the batch jobs, over several micro-batches and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harvestar.plans import census, oil, state_totals
from harvestar.session import fresh_folder
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table
from harvestar.streaming import arrival_monitor, county_facts, daily_prices
from harvestar.streaming import state_totals as totals_stream
from harvestar.streaming.source import stream_folder
from oracle import assert_same_rows


@pytest.mark.parametrize("job, sql, drop", [
    (daily_prices.stream_daily_price_upsert, oil.SERIES_SQL, ()),
    (totals_stream.stream_state_totals_load, state_totals.LOAD_SQL, ()),
    (arrival_monitor.stream_oil_arrival_monitor, arrival_monitor.ARRIVAL_SQL, ()),
    (county_facts.stream_county_facts, census.COUNTY_FACTS_SQL, ("id",)),
])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, drop):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, drop)


def _split(spark, df, column, parts):
    """Writes ``df`` as ``parts`` files, one group of ``column`` values per file, and
    returns the folders holding the first half and all of them."""
    first, whole = fresh_folder(spark, "split-a"), fresh_folder(spark, "split-b")
    bucket = F.pmod(F.hash(column), F.lit(parts))
    df.where(bucket < parts // 2).repartition(parts // 2, column).write.parquet(first)
    df.where(bucket >= parts // 2).repartition(parts - parts // 2, column).write.parquet(whole)
    return first, whole


def test_daily_prices_in_many_batches_and_a_restart(spark, small):
    batches = read_table(spark, small, "oil_batches")
    history = read_table(spark, small, "oil_history")
    first, rest = _split(spark, batches, "batch_id", 6)
    store = TableStore.fresh(spark, "test-stream-prices")
    daily_prices.run(spark, stream_folder(spark, first, batches.schema, files_per_batch=1), history, store,
                     compact_every=2)
    # The stream stops, then restarts on the same checkpoint with more files in its folder.
    spark.read.parquet(rest).write.mode("append").parquet(first)
    got = daily_prices.run(spark, stream_folder(spark, first, batches.schema, files_per_batch=1), history, store,
                           compact_every=2)
    assert store.version("series_base") is not None
    want = oil.upsert_series(history, batches)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_replayed_batch_changes_nothing(spark, small):
    batches = read_table(spark, small, "oil_batches")
    history = read_table(spark, small, "oil_history")
    store = TableStore.fresh(spark, "test-stream-replay")
    daily_prices.apply_batch(store, history, batches, 0, compact_every=1)
    once = sorted(map(tuple, daily_prices.stored_series(store, history).collect()))
    daily_prices.apply_batch(store, history, batches, 0, compact_every=1)
    assert sorted(map(tuple, daily_prices.stored_series(store, history).collect())) == once


def test_county_facts_in_many_batches(spark, small):
    dump = read_table(spark, small, "census_dump")
    counties = read_table(spark, small, "county_codes")
    first, rest = _split(spark, dump, "state_fips_code", 4)
    spark.read.parquet(rest).write.mode("append").parquet(first)
    store = TableStore.fresh(spark, "test-stream-county")
    got = county_facts.run(spark, stream_folder(spark, first, dump.schema, files_per_batch=1), counties, store)
    want = census.decode_facts(census.encode_facts(
        census.kept_rows(spark.read.parquet(first).withColumn("row_id", F.lit(0)), census.COUNTY, counties),
        census.extract_dimensions(dump), census.COUNTY), census.extract_dimensions(dump))
    assert sorted(map(tuple, got.drop("id").collect())) == sorted(map(tuple, want.drop("id").collect()))
    assert got.select("id").distinct().count() == got.count()


def test_arrival_counts_continue_across_a_restart(spark, small):
    batches = read_table(spark, small, "oil_batches")
    first, rest = _split(spark, batches, "batch_id", 4)
    store = TableStore.fresh(spark, "test-stream-arrivals")
    arrival_monitor.run(spark, stream_folder(spark, first, batches.schema, files_per_batch=1), store)
    spark.read.parquet(rest).write.mode("append").parquet(first)
    got = arrival_monitor.run(spark, stream_folder(spark, first, batches.schema, files_per_batch=1), store)
    once = arrival_monitor.run(spark, stream_folder(spark, first, batches.schema),
                               TableStore.fresh(spark, "test-stream-arrivals-once"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, once.collect()))
    assert got.agg(F.sum("lines")).collect()[0][0] == batches.count()


def test_state_totals_stream_restart_appends_each_line_once(spark, small):
    lines = read_table(spark, small, "state_totals_raw")
    first, rest = _split(spark, lines, "source_file", 4)
    store = TableStore.fresh(spark, "test-stream-totals")
    totals_stream.run(spark, stream_folder(spark, first, lines.schema, files_per_batch=1), store)
    spark.read.parquet(rest).write.mode("append").parquet(first)
    got = totals_stream.run(spark, stream_folder(spark, first, lines.schema, files_per_batch=1), store)
    # Started again with nothing new, it adds nothing.
    again = totals_stream.run(spark, stream_folder(spark, first, lines.schema, files_per_batch=1), store)
    want = state_totals.load_totals(state_totals.fields_by_position(lines))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert again.count() == got.count()


def test_continuous_start_processes_and_stops(spark, small):
    from harvestar.streaming.source import start_stream
    batches = read_table(spark, small, "oil_batches")
    history = read_table(spark, small, "oil_history")
    folder = fresh_folder(spark, "test-continuous")
    batches.write.parquet(folder)
    store = TableStore.fresh(spark, "test-stream-continuous")
    writer = stream_folder(spark, folder, batches.schema).writeStream.foreachBatch(
        lambda df, i: daily_prices.apply_batch(store, history, df, i))
    query = start_stream(writer, f"{store.root}/_checkpoint", "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = daily_prices.stored_series(store, history)
    want = oil.upsert_series(history, batches)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_table_in_part_files_streams_like_one_file(spark, small):
    from harvestar.streaming.source import stream_table
    folder = fresh_folder(spark, "test-parts")
    lines = read_table(spark, small, "state_totals_raw")
    lines.repartition(3).write.parquet(f"{folder}/state_totals_raw.parquet")
    want = sorted(map(tuple, state_totals.load_totals(state_totals.fields_by_position(lines)).collect()), key=str)
    for source in (small, folder):
        got = totals_stream.run(spark, stream_table(spark, source, "state_totals_raw", files_per_batch=2),
                                TableStore.fresh(spark, "test-stream-parts"))
        assert sorted(map(tuple, got.collect()), key=str) == want
