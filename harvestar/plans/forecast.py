"""Forecasts of each petroleum series for its next trading days.

Model: a linear trend fitted by weighted least squares to the whole stored series (by
position, so calendar gaps do not matter), where a price's weight halves every ``half_life``
trading days, anchored at the last price: ``last_price + slope * h`` for the h-th next weekday.
The band is the fit's residual standard deviation times ``z * sqrt(h)``. Everything is
aggregation per series; after the upsert a series has one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestar.plans import oil

# A price counts half as much as one so many trading days later.
HALF_LIFE = 20.0
HORIZON = 5
Z = 1.96


def next_weekdays(last_day, horizon: int):
    """Array of the ``horizon`` weekdays after ``last_day`` (Saturdays and Sundays skipped)."""
    candidates = F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon * 2 + 3))
    weekdays = F.filter(candidates, lambda d: F.dayofweek(d).between(2, 6))
    return F.slice(weekdays, 1, horizon)


def forecast(series: DataFrame, horizon: int = HORIZON, half_life: float = HALF_LIFE, z: float = Z) -> DataFrame:
    latest = series.groupBy("series").agg(F.count(F.lit(1)).alias("points"), F.max("day").alias("last_day"),
                                          F.max_by("price", "day").alias("last_price"))
    back = F.row_number().over(Window.partitionBy("series").orderBy(F.col("day").desc())) - 1
    # Weighted sums of time and price, both counted from the last price.
    w, t, p = F.col("_w"), F.col("_t"), F.col("_p")
    sums = (series.withColumn("_t", -back.cast("double")).join(latest, "series")
            .withColumn("_w", F.pow(F.lit(0.5), -t / half_life)).withColumn("_p", F.col("price") - F.col("last_price"))
            .groupBy("series", "points", "last_day", "last_price")
            .agg(*[F.sum(x).alias(name) for name, x in (("w", w), ("wt", w * t), ("wp", w * p), ("wtt", w * t * t),
                                                        ("wtp", w * t * p), ("wpp", w * p * p))]))
    spread_t = F.col("w") * F.col("wtt") - F.col("wt") * F.col("wt")
    slope = F.when(spread_t > 0, (F.col("w") * F.col("wtp") - F.col("wt") * F.col("wp")) / spread_t).otherwise(F.lit(0.0))
    variance = (F.col("wpp") - F.col("_intercept") * F.col("wp") - F.col("slope") * F.col("wtp")) / F.col("w")
    fit = (sums.withColumn("slope", slope)
           .withColumn("_intercept", (F.col("wp") - F.col("slope") * F.col("wt")) / F.col("w"))
           .withColumn("_sigma", F.when(F.col("points") > 2, F.sqrt(F.greatest(variance, F.lit(0.0)))).otherwise(F.lit(0.0)))
           .select("series", "points", "last_day", "last_price", "slope", "_sigma"))
    steps = F.posexplode(next_weekdays(F.col("last_day"), horizon)).alias("_h", "forecast_day")
    out = fit.select("*", steps).withColumn("horizon", (F.col("_h") + 1).cast("int"))
    point = F.col("last_price") + F.col("slope") * F.col("horizon")
    spread = F.lit(z) * F.col("_sigma") * F.sqrt(F.col("horizon").cast("double"))
    return out.select("series", "forecast_day", "horizon", point.alias("forecast_price"),
                      (point - spread).alias("lower"), (point + spread).alias("upper"),
                      "last_day", "last_price", "slope", "points")


def backtest(series: DataFrame, horizon: int = HORIZON, half_life: float = HALF_LIFE, z: float = Z) -> DataFrame:
    """Held-out accuracy per series: the last ``horizon`` stored days are held out, the rest
    is forecast, and the h-th forecast is compared with the h-th held-out day. Reports the
    mean absolute error of the forecast and of repeating the last price, and the share of
    held-out prices inside the band."""
    recent = Window.partitionBy("series").orderBy(F.col("day").desc())
    ranked = series.withColumn("_back", F.row_number().over(recent))
    train = ranked.where(F.col("_back") > horizon).drop("_back")
    held = ranked.where(F.col("_back") <= horizon).select(
        "series", (F.lit(horizon + 1) - F.col("_back")).cast("int").alias("horizon"),
        F.col("price").alias("actual"))
    predicted = forecast(train, horizon=horizon, half_life=half_life, z=z)
    both = predicted.join(held, ["series", "horizon"])
    return (both.groupBy("series")
            .agg(F.count(F.lit(1)).alias("held_out_days"),
                 F.avg(F.abs(F.col("forecast_price") - F.col("actual"))).alias("mae"),
                 F.avg(F.abs(F.col("last_price") - F.col("actual"))).alias("last_value_mae"),
                 F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")).alias("coverage")))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the daily price forecast for every stored series."""
    return backtest(oil.stored_series(spark, folder))


def forecast_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts every stored series, as the daily price load leaves them."""
    return forecast(oil.stored_series(spark, folder))
