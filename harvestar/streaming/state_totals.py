"""State total sheet lines loaded as they arrive.

The load is row by row, so the stream writes straight to a Parquet file sink, whose commit
log makes each micro-batch's files appear exactly once, also after a restart from the
checkpoint. Readers of the sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestar.plans.state_totals import fields_by_position, load_totals
from harvestar.sources.store import TableStore
from harvestar.streaming.source import run_until_caught_up, stream_table


def run(spark: SparkSession, lines: DataFrame, store: TableStore) -> DataFrame:
    path = store.path("state_totals")
    writer = load_totals(fields_by_position(lines)).writeStream.format("parquet").option("path", path)
    run_until_caught_up(writer, f"{store.root}/_checkpoint")
    return spark.read.parquet(path)


def stream_state_totals_load(spark: SparkSession, folder: str) -> DataFrame:
    """Streams state total lines into the state totals table and returns its rows."""
    store = TableStore.fresh(spark, "state-totals-stream")
    return run(spark, stream_table(spark, folder, "state_totals_raw"), store)
