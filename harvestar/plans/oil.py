"""Daily petroleum prices: upsert deliveries into the stored series, and reports over them.

Deliveries arrive as text lines; a later delivery may revise days already stored, even
years later. The stored series holds one price per (series, day). The upsert is one hash
aggregation over the stored rows and the valid delivery rows together: each (series, day)
keeps the row with the highest rank, where any delivery outranks the stored price and
deliveries rank by arrival time, then batch, then line. Partial aggregation combines a
hot series map-side, and loading the same deliveries again gives the same table.

Per-series windows (moving average, gaps) are partitioned by series: after the upsert a
series has one row per trading day, so a window holds at most a few thousand rows per
decade whatever the size of the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestar.functions import parse_day, parse_decimal, strip_ws
from harvestar.operators.reshape import sort_keys
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table

SERIES_SCHEMA = "series STRING, day DATE, price DOUBLE"
RANK_TYPE = "struct<delivered:int,loaded_at:timestamp_ntz,batch_id:bigint,line_no:int>"
RANKED_SCHEMA = f"{SERIES_SCHEMA}, _rank {RANK_TYPE}"
# Series shown in the petroleum view, with their (petroleum_state, location) tags.
VIEW_TAGS = (
    ("crude", "CRUDE", None),
    ("refined_gulf", "REFINED", "GULF_SHORES"),
    ("refined_ny", "REFINED", "NY_HARBOR"),
)
DEFAULT_AS_OF = "2005-01-01 00:00:00"


def parse_deliveries(batches: DataFrame) -> DataFrame:
    """Delivery rows with ``day_date`` and ``price_num`` parsed and a ``reason`` that is
    NULL for valid rows, else bad_day or bad_price."""
    parsed = batches.withColumns({
        "day_date": parse_day("day"),
        "price_num": parse_decimal(strip_ws("price")),
    })
    reason = (F.when(F.col("day_date").isNull(), "bad_day")
              .when(F.col("price_num").isNull(), "bad_price"))
    return parsed.withColumn("reason", reason)


def quarantine(batches: DataFrame) -> DataFrame:
    """Delivery rows the load rejects, with the reason."""
    return (parse_deliveries(batches).where(F.col("reason").isNotNull())
            .select("batch_id", "line_no", "series", "day", "price", "reason"))


def ranked_history(history: DataFrame) -> DataFrame:
    """Stored prices with the lowest rank, so that any delivery replaces them."""
    lowest = F.struct(F.lit(0).alias("delivered"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
                      F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("int").alias("line_no"))
    return history.select("series", "day", "price", lowest.cast(RANK_TYPE).alias("_rank"))


def ranked_deliveries(batches: DataFrame) -> DataFrame:
    """Valid delivery rows with their rank: arrival time, then batch, then line."""
    valid = parse_deliveries(batches).where(F.col("reason").isNull())
    return valid.select("series", F.col("day_date").alias("day"), F.col("price_num").alias("price"),
                        F.struct(F.lit(1).alias("delivered"), "loaded_at", "batch_id", "line_no")
                        .cast(RANK_TYPE).alias("_rank"))


def latest_prices(rows: DataFrame) -> DataFrame:
    """Per (series, day), the row of the highest rank, which it keeps for later comparisons."""
    return (rows.groupBy("series", "day")
            .agg(F.max_by(F.struct("price", "_rank"), F.col("_rank")).alias("w"))
            .select("series", "day", "w.price", "w._rank"))


def winning_deliveries(batches: DataFrame) -> DataFrame:
    """For each (series, day) with a valid delivery, the winning row: latest loaded_at,
    then largest batch_id, then largest line_no."""
    valid = parse_deliveries(batches).where(F.col("reason").isNull())
    rank = F.struct("loaded_at", "batch_id", "line_no")
    return (
        valid.groupBy("series", F.col("day_date").alias("day"))
        .agg(F.max_by(F.struct(F.col("price_num").alias("price"), "batch_id", "loaded_at", "line_no"),
                      rank).alias("w"))
        .select("series", "day", "w.*")
    )


def upsert_series(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Stored series after the deliveries: one row per (series, day)."""
    return latest_prices(ranked_history(history).unionByName(ranked_deliveries(batches))).drop("_rank")


def series_as_of(history: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Stored series as they stood at ``as_of`` (a timestamp or its text): only deliveries
    loaded by then count. Arrival times carry no time zone, so neither does ``as_of``."""
    limit = F.lit(str(as_of)).cast("timestamp_ntz")
    return upsert_series(history, batches.where(F.col("loaded_at") <= limit))


def price_versions(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Every price that a series and day has had, and from when until when it stood.

    The stored price, if any, comes first and has no start. Then each arrival time sets the price of
    its winning row. Only a changed price starts a new version. The window holds the arrivals of one
    series and day."""
    arrivals = (ranked_deliveries(batches).groupBy("series", "day", F.col("_rank.loaded_at").alias("valid_from"))
                .agg(F.max_by("price", "_rank").alias("price")))
    first = history.select("series", "day", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "price")
    each = Window.partitionBy("series", "day").orderBy(F.col("valid_from").asc_nulls_first())
    changes = (first.unionByName(arrivals)
               .withColumns({"_order": F.row_number().over(each), "_before": F.lag("price").over(each)})
               .where((F.col("_order") == 1) | ~F.col("price").eqNullSafe(F.col("_before"))))
    return changes.select("series", "day", "price", "valid_from", F.lead("valid_from").over(each).alias("valid_to"))


def revisions(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Stored days whose winning delivery changed the price."""
    wins = winning_deliveries(batches)
    return (
        history.join(wins.withColumnRenamed("price", "new_price"), ["series", "day"])
        .where(F.col("price") != F.col("new_price"))
        .select("series", "day", F.col("price").alias("old_price"), "new_price",
                (F.col("new_price") - F.col("price")).alias("change"), "batch_id", "loaded_at")
    )


def petroleum_prices(series: DataFrame) -> DataFrame:
    """Crude, Gulf Coast refined and New York refined prices in one tagged table, ordered
    by day and petroleum_state. Other series are left out."""
    spark = series.sparkSession
    tags = spark.createDataFrame(list(VIEW_TAGS), "series STRING, petroleum_state STRING, location STRING")
    return (
        series.join(F.broadcast(tags), "series")
        .select("day", "price", "petroleum_state", "location")
        .orderBy(*sort_keys("day", "petroleum_state", "location"))
    )


def yearly_stats(series: DataFrame) -> DataFrame:
    return (
        series.groupBy("series", F.year("day").alias("year"))
        .agg(F.count(F.lit(1)).alias("days"), F.avg("price").alias("mean_price"),
             F.min("price").alias("min_price"), F.max("price").alias("max_price"),
             F.min_by("price", "day").alias("first_price"), F.max_by("price", "day").alias("last_price"))
    )


def moving_average(series: DataFrame, days: int = 20) -> DataFrame:
    """Trailing average over each stored day and the ``days - 1`` stored days before it."""
    window = Window.partitionBy("series").orderBy("day").rowsBetween(-(days - 1), 0)
    return series.select(
        "series", "day", "price",
        F.count(F.lit(1)).over(window).cast("int").alias("window_days"),
        F.avg("price").over(window).alias("moving_average"),
    )


def refining_margin(view: DataFrame) -> DataFrame:
    """Refined minus crude price per day and location, where both exist.

    One aggregation by day puts the day's three prices side by side; no self-join.
    """
    per_day = view.groupBy("day").agg(
        F.max(F.when(F.col("petroleum_state") == "CRUDE", F.col("price"))).alias("crude"),
        F.max(F.when(F.col("location") == "GULF_SHORES", F.col("price"))).alias("gulf"),
        F.max(F.when(F.col("location") == "NY_HARBOR", F.col("price"))).alias("ny"),
    )
    pairs = per_day.select("day", "crude", F.explode(F.array(
        F.struct(F.lit("GULF_SHORES").alias("location"), F.col("gulf").alias("refined")),
        F.struct(F.lit("NY_HARBOR").alias("location"), F.col("ny").alias("refined")),
    )).alias("p"))
    return (
        pairs.where(F.col("crude").isNotNull() & F.col("p.refined").isNotNull())
        .select("day", F.col("p.location").alias("location"), F.col("crude").alias("crude_price"),
                F.col("p.refined").alias("refined_price"),
                (F.col("p.refined") - F.col("crude")).alias("margin"))
    )


def price_gaps(series: DataFrame, max_days: int = 7) -> DataFrame:
    """Pairs of consecutive stored days more than ``max_days`` calendar days apart."""
    window = Window.partitionBy("series").orderBy("day")
    return (
        series.select("series", F.col("day").alias("gap_start"),
                      F.lead("day").over(window).alias("gap_end"))
        .where(F.datediff("gap_end", "gap_start") > max_days)
        .withColumn("missing_days", (F.datediff("gap_end", "gap_start") - 1).cast("int"))
    )


def yearly_change(series: DataFrame, name: str = "crude") -> DataFrame:
    """Percent change of a series' yearly mean price from the year before, for years that
    follow a year with prices."""
    yearly = (series.where(F.col("series") == name)
              .groupBy(F.year("day").alias("year")).agg(F.avg("price").alias("mean_price")))
    prev = yearly.select((F.col("year") + 1).alias("year"), F.col("mean_price").alias("prev_mean"))
    return (yearly.join(prev, "year")
            .select("year", (100 * (F.col("mean_price") / F.col("prev_mean") - 1)).alias("oil_change")))


# ----------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "oil_history"), read_table(spark, folder, "oil_batches")


def load_daily_prices_job(history: DataFrame, batches: DataFrame, store: TableStore, done_step: str | None = None) -> DataFrame:
    """Upserts the deliveries into the stored series, adds the rejected rows to the quarantine table,
    and returns the series. ``history`` counts if the store has no series yet.

    Stored prices keep the rank of the delivery they came from. So deliveries may be loaded in any
    order and in any number of calls, and loading them again changes nothing. ``done_step`` is
    marked done with the series."""
    rejected = quarantine(batches)
    if store.exists("daily_price_quarantine"):
        known = store.read("daily_price_quarantine")
        rejected = known.unionByName(rejected.join(known, ["batch_id", "line_no"], "left_anti"))
    store.replace(rejected, "daily_price_quarantine")
    target = store.read("daily_prices") if store.exists("daily_prices") else ranked_history(history)
    return store.replace(latest_prices(target.unionByName(ranked_deliveries(batches))), "daily_prices", done_step=done_step).drop("_rank")


def load_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantines rejected deliveries, writes the upserted daily series as a new version and returns it."""
    history, batches = _inputs(spark, folder)
    return load_daily_prices_job(history, batches, TableStore.fresh(spark, "daily-prices"))


def stored_series(spark: SparkSession, folder: str) -> DataFrame:
    """The series as the daily price load leaves them (computed, not written)."""
    history, batches = _inputs(spark, folder)
    return upsert_series(history, batches)


def daily_price_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery rows that the daily price load rejects, with the reason."""
    return quarantine(read_table(spark, folder, "oil_batches"))


def petroleum_prices_view(spark: SparkSession, folder: str) -> DataFrame:
    """Crude, Gulf Coast refined and New York refined daily prices in one tagged table."""
    return petroleum_prices(stored_series(spark, folder))


def oil_series_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored series as they stood at ``as_of``, replaying only deliveries that had arrived."""
    history, batches = _inputs(spark, folder)
    return series_as_of(history, batches, as_of)


def oil_price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored days whose winning delivery replaced the stored price with a different one."""
    history, batches = _inputs(spark, folder)
    return revisions(history, batches)


def oil_price_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every price that each stored day of each series has had, with its period of validity."""
    return price_versions(*_inputs(spark, folder))


def oil_price_yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly day count, mean, minimum, maximum, first and last price per series."""
    return yearly_stats(stored_series(spark, folder))


def oil_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-stored-day trailing average price for every stored day of every series."""
    return moving_average(stored_series(spark, folder))


def oil_refining_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Refined minus crude price per day at the Gulf Coast and New York Harbor."""
    return refining_margin(petroleum_prices_view(spark, folder))


def oil_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of consecutive stored days more than a week apart, per series."""
    return price_gaps(stored_series(spark, folder))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_WS = r"'^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$'"

PARSED_DELIVERIES_SQL = f"""
    SELECT b.*,
           CASE WHEN regexp_full_match(t_day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?')
                     THEN TRY_CAST(try_strptime(substr(t_day, 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(t_day, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                     THEN TRY_CAST(try_strptime(t_day, '%m/%d/%Y') AS DATE) END AS day_date,
           CASE WHEN regexp_full_match(t_price, {_DECIMAL}) THEN CAST(t_price AS DOUBLE) END AS price_num
    FROM (SELECT *, regexp_replace(day, {_WS}, '', 'g') AS t_day,
                    regexp_replace(price, {_WS}, '', 'g') AS t_price FROM oil_batches) b"""

QUARANTINE_SQL = f"""
    SELECT batch_id, line_no, series, day, price,
           CASE WHEN day_date IS NULL THEN 'bad_day' ELSE 'bad_price' END AS reason
    FROM ({PARSED_DELIVERIES_SQL}) WHERE day_date IS NULL OR price_num IS NULL"""


def _series_sql(where: str = "") -> str:
    return f"""
    WITH v AS (SELECT * FROM ({PARSED_DELIVERIES_SQL})
               WHERE day_date IS NOT NULL AND price_num IS NOT NULL {where}),
         w AS (SELECT series, day_date AS day,
                      arg_max(price_num, (loaded_at, batch_id, line_no)) AS price
               FROM v GROUP BY 1, 2)
    SELECT series, day, price FROM w
    UNION ALL
    SELECT h.series, h.day, h.price FROM oil_history h
    WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.series = h.series AND w.day = h.day)"""


SERIES_SQL = _series_sql()
SERIES_AS_OF_SQL = _series_sql("AND loaded_at <= TIMESTAMP '2005-01-01 00:00:00'")

PETROLEUM_PRICES_SQL = f"""
    SELECT day, price,
           CASE series WHEN 'crude' THEN 'CRUDE' ELSE 'REFINED' END AS petroleum_state,
           CASE series WHEN 'refined_gulf' THEN 'GULF_SHORES' WHEN 'refined_ny' THEN 'NY_HARBOR' END AS location
    FROM ({SERIES_SQL}) WHERE series IN ('crude', 'refined_gulf', 'refined_ny')"""

REVISIONS_SQL = f"""
    WITH v AS (SELECT * FROM ({PARSED_DELIVERIES_SQL}) WHERE day_date IS NOT NULL AND price_num IS NOT NULL),
         w AS (SELECT series, day_date AS day,
                      arg_max((price_num, batch_id, loaded_at), (loaded_at, batch_id, line_no)) AS win
               FROM v GROUP BY 1, 2)
    SELECT h.series, h.day, h.price AS old_price, w.win[1] AS new_price, w.win[1] - h.price AS change,
           w.win[2] AS batch_id, w.win[3] AS loaded_at
    FROM oil_history h JOIN w ON w.series = h.series AND w.day = h.day
    WHERE w.win[1] <> h.price"""

YEARLY_STATS_SQL = f"""
    SELECT series, CAST(year(day) AS INTEGER) AS year, count(*) AS days, avg(price) AS mean_price,
           min(price) AS min_price, max(price) AS max_price,
           arg_min(price, day) AS first_price, arg_max(price, day) AS last_price
    FROM ({SERIES_SQL}) GROUP BY 1, 2"""

MOVING_AVERAGE_SQL = f"""
    SELECT series, day, price,
           CAST(count(*) OVER w AS INTEGER) AS window_days, avg(price) OVER w AS moving_average
    FROM ({SERIES_SQL})
    WINDOW w AS (PARTITION BY series ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

REFINING_MARGIN_SQL = f"""
    WITH p AS ({PETROLEUM_PRICES_SQL}),
         c AS (SELECT day, price FROM p WHERE petroleum_state = 'CRUDE'),
         r AS (SELECT day, location, price FROM p WHERE petroleum_state = 'REFINED')
    SELECT r.day, r.location, c.price AS crude_price, r.price AS refined_price, r.price - c.price AS margin
    FROM r JOIN c ON c.day = r.day"""

PRICE_GAPS_SQL = f"""
    SELECT series, gap_start, gap_end, CAST(gap_end - gap_start - 1 AS INTEGER) AS missing_days
    FROM (SELECT series, day AS gap_start, lead(day) OVER (PARTITION BY series ORDER BY day) AS gap_end
          FROM ({SERIES_SQL}))
    WHERE gap_end - gap_start > 7"""
