"""Daily price deliveries upserted into the stored series as they arrive.

Every stored price carries the rank of the row it came from (stored history ranks lowest;
deliveries rank by arrival time, batch and line), so a micro-batch holding an older
delivery than one already applied loses to it, whatever the arrival order. No row is too
late: there is no watermark.

Each micro-batch writes only its own per-(series, day) winners into a folder named by its
batch number, and its rejected rows into a quarantine folder named the same way; a batch
replayed after a restart rewrites both folders, so its effect counts once. The series
table is the compacted base merged with the batch folders written after it: one
aggregation keeps the highest-ranked row per (series, day). Every ``compact_every``
batches the merge is written as a new base version, numbered by the last batch it holds,
so the work per batch grows with the batch, not with the stored series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from harvestar.plans import oil
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table
from harvestar.streaming.source import run_until_caught_up, stream_table

COMPACT_EVERY = 10


def _base(store: TableStore, history: DataFrame) -> tuple[DataFrame, int]:
    """The compacted base and the number of the first batch not in it."""
    version = store.version("series_base")
    if version is None:
        return oil.ranked_history(history), 0
    return store.read("series_base"), version


def _deltas(store: TableStore, first: int, last: int | None = None) -> DataFrame:
    try:
        deltas = store.spark.read.parquet(store.path("daily_price_deltas"))
    except AnalysisException:
        return store.spark.createDataFrame([], oil.RANKED_SCHEMA)
    keep = F.col("batch") >= first
    if last is not None:
        keep = keep & (F.col("batch") <= last)
    return deltas.where(keep).select("series", "day", "price", "_rank")


def ranked_series(store: TableStore, history: DataFrame, last: int | None = None) -> DataFrame:
    """Stored series with ranks: the base merged with later batch folders (up to ``last``)."""
    base, first = _base(store, history)
    return oil.latest_prices(base.unionByName(_deltas(store, first, last)))


def apply_batch(store: TableStore, history: DataFrame, batch: DataFrame, batch_id: int,
                compact_every: int = COMPACT_EVERY) -> None:
    """Applies one micro-batch; applying the same batch again changes nothing."""
    store.append(oil.quarantine(batch), "daily_price_quarantine", partition=f"batch={batch_id}")
    store.append(oil.latest_prices(oil.ranked_deliveries(batch)), "daily_price_deltas", partition=f"batch={batch_id}")
    if (batch_id + 1) % compact_every == 0 and (store.version("series_base") or 0) <= batch_id:
        store.replace(ranked_series(store, history, last=batch_id), "series_base", version=batch_id + 1)


def run(spark: SparkSession, deliveries: DataFrame, history: DataFrame, store: TableStore,
        compact_every: int = COMPACT_EVERY) -> DataFrame:
    writer = deliveries.writeStream.foreachBatch(
        lambda df, i: apply_batch(store, history, df, i, compact_every))
    run_until_caught_up(writer, f"{store.root}/_checkpoint")
    return stored_series(store, history)


def stored_series(store: TableStore, history: DataFrame) -> DataFrame:
    return ranked_series(store, history).select("series", "day", "price")


def stream_daily_price_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Streams deliveries into the stored daily series and returns the series after all of them."""
    store = TableStore.fresh(spark, "daily-prices-stream")
    return run(spark, stream_table(spark, folder, "oil_batches"), read_table(spark, folder, "oil_history"), store)
