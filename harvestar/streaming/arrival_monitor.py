"""Running counts of price deliveries per series and arrival day.

A stateful streaming aggregation keeps, per (series, arrival day, batch), the lines seen
and those for trading days more than 30 days before arrival; its state lives in the
checkpoint, so counts continue across restarts. Each micro-batch writes the keys it
changed into a folder named by its batch; the report takes each key's latest counts and
counts batches per series and day. The state holds one entry per delivery batch and
series, not per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestar.functions import parse_day
from harvestar.sources.store import TableStore
from harvestar.streaming.source import run_until_caught_up, stream_table

LATE_AFTER_DAYS = 30


def batch_counts(deliveries: DataFrame) -> DataFrame:
    arrival = F.to_date("loaded_at")
    day = parse_day("day")
    late = day.isNotNull() & (F.datediff(arrival, day) > LATE_AFTER_DAYS)
    return (deliveries.groupBy("series", arrival.alias("arrival_day"), "batch_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(late, 1)).alias("late_lines")))


def report(updates: DataFrame) -> DataFrame:
    latest = Window.partitionBy("series", "arrival_day", "batch_id").orderBy(F.col("batch").desc())
    current = updates.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
    return (current.groupBy("series", "arrival_day")
            .agg(F.count_distinct("batch_id").alias("batches"), F.sum("lines").alias("lines"),
                 F.sum("late_lines").alias("late_lines")))


def run(spark: SparkSession, deliveries: DataFrame, store: TableStore) -> DataFrame:
    writer = (batch_counts(deliveries).writeStream.outputMode("update")
              .foreachBatch(lambda df, i: store.append(df, "arrival_counts", partition=f"batch={i}")))
    run_until_caught_up(writer, f"{store.root}/_checkpoint")
    return report(spark.read.parquet(store.path("arrival_counts")))


def stream_oil_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Streams deliveries into running counts and returns lines, batches and late lines per series
    and arrival day."""
    store = TableStore.fresh(spark, "arrival-monitor")
    return run(spark, stream_table(spark, folder, "oil_batches"), store)


# Reference SQL (DuckDB)
ARRIVAL_SQL = """
    WITH p AS (
        SELECT series, batch_id, CAST(loaded_at AS DATE) AS arrival_day,
               CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                         THEN TRY_CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE)
                    WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                         THEN TRY_CAST(try_strptime(t, '%m/%d/%Y') AS DATE) END AS day_date
        FROM (SELECT *, regexp_replace(day, '^[\\s\\x0b\\x{85}\\p{Z}]+|[\\s\\x0b\\x{85}\\p{Z}]+$', '', 'g') AS t
              FROM oil_batches))
    SELECT series, arrival_day, count(DISTINCT batch_id) AS batches, count(*) AS lines,
           count(*) FILTER (WHERE day_date IS NOT NULL AND arrival_day - day_date > 30) AS late_lines
    FROM p GROUP BY 1, 2"""
