"""How later price deliveries restate the yearly petroleum price report.

The report has the days and mean price of each series and year. Each calendar month of deliveries may
add days or change prices, also of years long past. A log keeps the figures before and after each
such change.

Figures move by what changed: the number of new days and the sum of the price differences. So months
are compared with each other without building the series for each of them, and only report years that
a delivery changes are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestar.plans import oil
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table

REPORT, LOG = "yearly_price_report", "price_restatements"


def changed_days(series: DataFrame, batches: DataFrame) -> DataFrame:
    """Days whose price at a month's end differs from the one at the end of the month before: series,
    day, month, price and the price ``before`` (NULL for a new day).

    ``series`` has ranked prices; deliveries that rank no higher than a day's standing price are passed over."""
    month = F.trunc(F.col("_rank.loaded_at").cast("date"), "month")
    ends = (oil.ranked_deliveries(batches).groupBy("series", "day", month.alias("month"))
            .agg(F.max_by("price", "_rank").alias("price"), F.max("_rank").alias("_rank")))
    standing = series.select("series", "day", F.lit(None).cast("date").alias("month"), "price", "_rank")
    one_day = Window.partitionBy("series", "day")  # a row per month with a delivery for the day
    stands = F.max(F.when(F.col("month").isNull(), F.col("_rank"))).over(one_day)
    later = (standing.unionByName(ends).withColumn("_stands", stands)
             .where(F.col("month").isNull() | F.col("_stands").isNull() | (F.col("_rank") > F.col("_stands"))))
    return (later.withColumn("before", F.lag("price").over(one_day.orderBy("_rank")))
            .where(F.col("month").isNotNull() & ~F.col("price").eqNullSafe(F.col("before")))
            .select("series", "day", "month", "price", "before"))


def restatements(series: DataFrame, batches: DataFrame) -> DataFrame:
    """Per month, series and year with a changed day: the number of such days, and the report's days
    and mean price before (NULL if it had none) and after."""
    key = ["series", F.year("day").alias("year")]
    moves = changed_days(series, batches).groupBy("month", *key).agg(
        F.count(F.lit(1)).alias("changed_days"), F.count_if(F.col("before").isNull()).alias("more"),
        F.sum(F.col("price") - F.coalesce("before", F.lit(0.0))).alias("shift"))
    start = series.groupBy(F.lit(None).cast("date").alias("month"), *key).agg(
        F.lit(0).cast("bigint").alias("changed_days"), F.count(F.lit(1)).alias("more"), F.sum("price").alias("shift"))
    months = Window.partitionBy("series", "year").orderBy(F.col("month").asc_nulls_first())
    figures = start.unionByName(moves).withColumn("days", F.sum("more").over(months)).withColumn(
        "mean_price", F.sum("shift").over(months) / F.col("days"))
    return (figures.withColumns({f"old_{c}": F.lag(c).over(months) for c in ("days", "mean_price")}).where("month is not null")
            .select("month", "series", "year", "changed_days", "old_days", "old_mean_price", "days", "mean_price"))


def restate_report(store: TableStore, history: DataFrame, batches: DataFrame) -> DataFrame:
    """Brings the stored series and yearly report up to date with whole months of deliveries, one or
    many, and returns the log. Months come in order; ``history`` counts in the first call.

    The series is written last. Until then, a repeated call writes the same log rows and years again."""
    first = not store.exists("daily_prices")
    series = oil.ranked_history(history) if first else store.read("daily_prices")
    if first:
        report = series.groupBy("series", F.year("day").alias("year")).agg(F.count(F.lit(1)).alias("days"), F.avg("price").alias("mean_price"))
        store.replace_parts(report, REPORT, ["year"])
    load = f"load={store.version('daily_prices') or 0}"
    store.append(restatements(series, batches), LOG, partition=load)
    log = store.spark.read.parquet(f"{store.path(LOG)}/{load}")
    store.upsert_parts(log.select("series", "year", "days", "mean_price", "month"), REPORT, ["series", "year"], ["month"], ["year"])
    oil.load_daily_prices_job(history, batches, store)
    return store.read(LOG).drop("load")


def price_report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the yearly price report from the stored history and all months of deliveries, and tells
    which series and years each month restated."""
    return restate_report(TableStore.fresh(spark, "price-report"), read_table(spark, folder, "oil_history"),
                          read_table(spark, folder, "oil_batches"))
