"""Estimates for county cells that the publisher withheld, marked (D).

A withheld county cell belongs to a group: state, year, statistic, domain, category and
practice. The state publishes the group's total; the counties that were disclosed account
for part of it, and the remainder belongs to the withheld counties.

Imputation (:func:`impute`) splits each group's remainder over its withheld counties in
proportion to a weight of one source per group: the counties' mean share of the state value
for the same cell in other census years when any withheld county of the group has one, else their
mean disclosed values over the other categories of the same domain in that year
(neighbouring categories), else an equal split; a county lacking the group's source takes
the group's mean weight. The weighted shares are blended with the equal share by how much
county shares persist from one census to the next in the data (their correlation), so weak
signals fall back toward an equal split.

Without a published state value, the estimate is the first of these that exists: the county's
share in other years (or its group's mean share) times the state's mean value of the cell in the
years that publish it; the county's mean value in its other years; its mean over neighbouring
categories; the mean disclosed county value of the statistic and category in the state, then in
the nation; and the nation's mean for the statistic. ``method`` names the source, and every
estimate has the unit of the statistic.

Raking (:func:`rake`) adjusts those estimates within a state, year, statistic, domain and
practice so that they also add up, per county, to the county's total for the statistic
(its NOT SPECIFIED cell) less its disclosed categories: iterative proportional fitting,
alternating county (row) and category (column) scaling. The withheld cells are shuffled
once by block (state, year, statistic, domain, practice) and each block is fitted in its
task with numpy (``applyInPandas``): a block holds one state's withheld counties times one
domain's categories, so it stays small however large the dump is, and the passes need no
further shuffles. Passes stop once every county total is met or the remaining gap no
longer changes.

Cells are distinct published rows: repeated dump rows count once. The dump's county rows are
shuffled once, with a number in place of the four texts that name a cell's series. From then on
each county cell is one stored row, with the count and sum of its disclosed values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestar.functions import parse_decimal, parse_int, starts_with_digit, strip_thousands, strip_ws
from harvestar.operators.keys import assign_ids, sized_broadcast
from harvestar.plans.census import ALL_CATEGORIES, COUNTY, STATE
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table

WITHHELD = "(D)"
CELL = ["state_fips_code", "year", "short_desc", "domain_desc", "domaincat_desc", "prodn_practice_desc"]
BLOCK = ["state_fips_code", "year", "short_desc", "domain_desc", "prodn_practice_desc"]
SERIES = ["short_desc", "domain_desc", "domaincat_desc", "prodn_practice_desc"]
# Raking stops once every county sum is this close (relative) to its target.
TOLERANCE = 1e-9


def series_numbers(dump: DataFrame) -> DataFrame:
    """A number for each combination of the ``SERIES`` texts, and in ``block``, ``category``, ``statistic``
    and ``total`` one for each combination of some of them, NULL where one of these is NULL."""
    found = assign_ids(dump.where(F.col("agg_level_desc").isin(COUNTY, STATE)).select(*SERIES).distinct(), SERIES, "series")

    def number(*texts: str) -> Column:
        given = F.lit(True)
        for text in texts:
            given &= F.col(text).isNotNull()
        return F.when(given, F.min("series").over(Window.partitionBy(*texts)))

    return found.withColumns({
        "block": number("short_desc", "domain_desc", "prodn_practice_desc"),
        "category": number("short_desc", "domain_desc", "domaincat_desc"),
        "statistic": number("short_desc"),
        "total": number("short_desc", "prodn_practice_desc"),
        "is_total": F.col("domaincat_desc") == ALL_CATEGORIES,
        "complete": number(*SERIES).isNotNull()})


def _numbered(dump: DataFrame, series: DataFrame) -> DataFrame:
    """Rows of the dump with the number of their series and parsed state, year and value."""
    names = series.select("series", *[F.col(c).alias(f"_{c}") for c in SERIES])
    same = F.lit(True)
    for c in SERIES:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return dump.join(sized_broadcast(names), same).select(
        parse_int("state_fips_code").alias("state_fips_code"), parse_int("county_code").alias("county_code"), parse_int("year").alias("year"), "series",
        F.when(starts_with_digit("value"), parse_decimal(strip_thousands("value"))).alias("value"),
        # Few values hold the mark, so few are trimmed.
        F.coalesce(F.col("value").contains(WITHHELD) & (strip_ws("value") == WITHHELD), F.lit(False)).alias("withheld"))


def state_cells(dump: DataFrame, series: DataFrame) -> DataFrame:
    """Published state values per cell (distinct rows, summed)."""
    return (_numbered(dump.where(F.col("agg_level_desc") == STATE), series)
            .where("value is not null").select("state_fips_code", "year", "series", "value").distinct()
            .groupBy("state_fips_code", "year", "series").agg(F.sum("value").alias("state_value")))


def county_cells(dump: DataFrame, counties: DataFrame, series: DataFrame, states: DataFrame) -> DataFrame:
    """One row per cell of a known county that is ``withheld`` or disclosed: ``n`` distinct values with
    sum ``amount``, the state's value, and what the county's other years tell. ``share`` is the
    mean part of the state value, ``last_share`` that of the previous year which the county reports."""
    known = counties.select("state_fips_code", "county_code").distinct()
    key = ["state_fips_code", "county_code", "series"]
    every = Window.partitionBy(*key)
    part = lambda c: F.when(F.col("state_value") > 0, c)
    rows = (_numbered(dump.where((F.col("agg_level_desc") == COUNTY) & starts_with_digit("county_code")
                                 & (starts_with_digit("value") | F.col("value").contains(WITHHELD))), series)
            .join(sized_broadcast(known), ["state_fips_code", "county_code"], "left_semi"))
    return (rows.repartition(*key).distinct()  # the steps below need no other shuffle
            .groupBy(*key, "year").agg(F.count("value").alias("n"), F.sum("value").alias("amount"), F.max("withheld").alias("withheld"))
            .where("withheld or n > 0")
            .join(sized_broadcast(states), ["state_fips_code", "year", "series"], "left")
            .withColumn("share", part(F.col("amount") / F.col("n")) / F.col("state_value"))
            # Shares of the published state value do not depend on how the totals grew between censuses.
            .withColumns({"_hist_sum": F.sum(part(F.col("amount") / F.col("state_value"))).over(every),
                          "_hist_n": F.sum(part(F.col("n"))).over(every),
                          "_county_years": F.sum("amount").over(every) / F.nullif(F.sum("n").over(every), F.lit(0)),
                          "last_share": F.last("share", ignorenulls=True).over(every.orderBy("year").rowsBetween(Window.unboundedPreceding, -1))})
            .join(sized_broadcast(series.drop(*SERIES)), "series"))


def share_persistence(cells: DataFrame) -> float:
    """Correlation, clipped to [0, 1], between a county's share of the state value in one
    census year and in the previous year it reports, over all disclosed county cells."""
    found = cells.where("complete and share is not null and last_share is not null").agg(F.corr("share", "last_share")).collect()[0][0]
    return min(max(found or 0.0, 0.0), 1.0)


def _with_means(withheld: DataFrame, cells: DataFrame, states: DataFrame) -> DataFrame:
    """Adds the mean values that stand in for a missing state value, from the closest to the
    widest."""
    def mean(name: str, *keys: str) -> DataFrame:
        return cells.where("n > 0").groupBy(*keys).agg((F.sum("amount") / F.sum("n")).alias(name))

    state_years = states.groupBy("state_fips_code", "series").agg(F.avg("state_value").alias("_state_years"))
    return (withheld.join(sized_broadcast(state_years), ["state_fips_code", "series"], "left")
            .join(sized_broadcast(mean("_state_mean", "state_fips_code", "category")), ["state_fips_code", "category"], "left")
            .join(sized_broadcast(mean("_national_mean", "category")), "category", "left")
            .join(sized_broadcast(mean("_statistic_mean", "statistic")), "statistic", "left"))


def _estimates(dump: DataFrame, counties: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Estimates of withheld cells by number of series, all county cells, and the series."""
    store = TableStore.fresh(dump.sparkSession, "withheld-cells")
    series = store.replace(series_numbers(dump), "series")
    states = store.replace(state_cells(dump, series), "states")
    cells = store.replace(county_cells(dump, counties, series, states), "cells")
    trust = share_persistence(cells)

    neighbours = Window.partitionBy("state_fips_code", "county_code", "year", "block")
    group = Window.partitionBy("state_fips_code", "year", "series")
    in_category = lambda c: F.when(~F.col("is_total"), F.col(c))
    neighbour = F.sum(in_category("amount")).over(neighbours) / F.nullif(F.sum(in_category("n")).over(neighbours), F.lit(0))
    of_withheld = lambda c: F.when(F.col("withheld"), F.col(c))
    signals = (
        cells.where("complete and year is not null")
        .withColumns({"_history": F.when(F.col("_hist_sum") > 0, F.col("_hist_sum") / F.col("_hist_n")), "_neighbour": neighbour})
        .withColumn("_neighbour", F.when(F.col("_neighbour") > 0, F.col("_neighbour")))
        .withColumns({"_g_history": F.avg(of_withheld("_history")).over(group), "_g_neighbour": F.avg(of_withheld("_neighbour")).over(group),
                      "remainder": F.greatest(F.col("state_value") - F.coalesce(F.sum("amount").over(group), F.lit(0.0)), F.lit(0.0))})
        .where("withheld")
        .withColumn("remainder", F.when(F.col("state_value").isNotNull(), F.col("remainder")))
    )
    # One weight source per group, so that weights of one scale are compared: history when
    # any withheld county of the group has it, else neighbouring categories, else equal.
    # A county without the group's source takes the group's mean weight of that source.
    weighted = (
        signals
        .withColumn("weight_source", F.when(F.col("_g_history").isNotNull(), "county_history")
                    .when(F.col("_g_neighbour").isNotNull(), "neighbour_categories").otherwise("equal"))
        .withColumn("weight", F.when(F.col("_g_history").isNotNull(), F.coalesce("_history", "_g_history"))
                    .when(F.col("_g_neighbour").isNotNull(), F.coalesce("_neighbour", "_g_neighbour"))
                    .otherwise(F.lit(1.0)))
        .withColumns({"_weight_sum": F.sum("weight").over(group), "_n": F.count(F.lit(1)).over(group)})
    )
    # Weighted shares are blended with the equal share by how much county shares persist
    # in these tables (0: equal split, 1: weights only).
    share = F.lit(trust) * F.col("weight") / F.col("_weight_sum") + F.lit(1.0 - trust) / F.col("_n")
    out = _with_means(weighted, cells, states)
    sources = {
        "state_remainder": F.when(F.col("state_value").isNotNull(), F.col("remainder") * share),
        "county_history": F.when(F.col("weight_source") == "county_history", F.col("weight") * F.col("_state_years")),
        "county_years": F.col("_county_years"),
        "neighbour_categories": F.col("_neighbour"),
        "state_mean": F.col("_state_mean"),
        "national_mean": F.col("_national_mean"),
        "statistic_mean": F.col("_statistic_mean"),
    }
    estimate = F.coalesce(*sources.values())
    method = F.coalesce(*[F.when(value.isNotNull(), name) for name, value in sources.items()], F.lit("none"))
    return out.withColumns({"imputed_value": estimate, "method": method}), cells, series


def impute(dump: DataFrame, counties: DataFrame) -> DataFrame:
    found, _, series = _estimates(dump, counties)
    return found.join(sized_broadcast(series.select("series", *SERIES)), "series").select(
        "state_fips_code", "county_code", "year", *SERIES, "imputed_value", "method", "weight_source", "weight", "state_value", "remainder")


def rake(dump: DataFrame, counties: DataFrame,
         tolerance: float = TOLERANCE) -> DataFrame:
    seeds, cells, series = _estimates(dump, counties)
    county = ["state_fips_code", "county_code", "year"]
    # Row targets: the county's all-category value less its disclosed categories in the block.
    county_total = cells.where("n > 0 and is_total").groupBy(*county, "total").agg(F.sum("amount").alias("_county_total"))
    county_parts = cells.where("n > 0 and not is_total").groupBy(*county, "block").agg(F.sum("amount").alias("_county_parts"))
    x = (seeds.where("not is_total")
         .select(*county, "series", "block", "total", F.coalesce("imputed_value", F.lit(1.0)).alias("seed_value"),
                 F.col("remainder").alias("column_target"))
         .join(county_total, [*county, "total"], "left")
         .join(county_parts, [*county, "block"], "left")
         # A county whose disclosed categories exceed its total says nothing about the withheld ones.
         .withColumn("_left", F.col("_county_total") - F.coalesce("_county_parts", F.lit(0.0)))
         .withColumns({"row_target": F.when(F.col("_left") >= 0, F.col("_left")),
                       "row_inconsistent": F.coalesce(F.col("_left") < 0, F.lit(False))})
         .join(sized_broadcast(series.select("series", *SERIES)), "series"))
    out_schema = ", ".join([
        "state_fips_code INT", "county_code INT", "year INT", "short_desc STRING", "domain_desc STRING",
        "domaincat_desc STRING", "prodn_practice_desc STRING", "seed_value DOUBLE", "raked_value DOUBLE",
        "row_target DOUBLE", "row_inconsistent BOOLEAN", "column_target DOUBLE", "row_gap DOUBLE"])
    cols = [f.split(" ")[0] for f in out_schema.split(", ")]

    def fit(batches):
        for blocks in whole_blocks(batches, BLOCK):
            yield rake_blocks(blocks, tolerance)[cols]

    cells = x.select(*[c for c in cols if c not in ("raked_value", "row_gap")])
    return (cells.repartition(*BLOCK).sortWithinPartitions(*BLOCK)
            .mapInPandas(fit, out_schema))


def whole_blocks(batches, keys):
    """Regroups a partition's Arrow batches, sorted by ``keys``, into frames that hold
    whole blocks: the last block of a batch is carried into the next one."""
    carry = None
    for batch in batches:
        if carry is not None:
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            continue
        last = batch[keys].iloc[-1]
        in_last = (batch[keys].eq(last) | (batch[keys].isna() & last.isna())).all(axis=1)
        carry = batch[in_last]
        done = batch[~in_last]
        if not done.empty:
            yield done
    if carry is not None and not carry.empty:
        yield carry


def rake_blocks(cells: pd.DataFrame, tolerance: float = TOLERANCE) -> pd.DataFrame:
    """Iterative proportional fitting of the withheld cells of one or more blocks.

    Alternates scaling each county's cells in a block to its row target and each
    category's cells to its column target; a missing target leaves that side unscaled. Each
    block stops by itself, when every row target is met or its largest row gap no longer
    changes, so its result does not depend on the blocks beside it. All blocks take each pass
    together, as some need thousands of passes. Adds raked_value and row_gap."""
    if cells.empty:
        return cells.assign(raked_value=0.0, row_gap=0.0)
    block, row, col = (cells.groupby([*BLOCK, *key], sort=False, dropna=False).ngroup().to_numpy()
                       for key in ([], ["county_code"], ["domaincat_desc"]))
    at = np.argsort(block, kind="stable")
    x, row_target, col_target = (cells[c].to_numpy(dtype=float)[at] for c in ("seed_value", "row_target", "column_target"))
    raked, row_gap = np.empty(len(x)), np.empty(len(x))
    block, row, col = block[at], row[at], col[at]
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    last_gap, done = np.full(len(starts), np.nan), np.zeros(len(starts), bool)
    while True:
        for group, target in ((row, row_target), (col, col_target)):
            total = np.bincount(group, weights=x)[group]
            scale = ~np.isnan(target) & (total > 0)
            x[scale] = x[scale] * target[scale] / total[scale]
        off = np.bincount(row, weights=x)[row] - row_target
        gap = np.maximum.reduceat(np.nan_to_num(np.abs(off) / np.maximum(np.abs(row_target), 1.0)), starts)
        ends = ~done & ((gap <= tolerance) | (np.abs(last_gap - gap) <= tolerance * np.maximum(1.0, gap)))
        last_gap = gap
        if not ends.any():
            continue
        now = ends[block]
        raked[at[now]], row_gap[at[now]] = x[now], off[now]
        done |= ends
        if done.all():
            return cells.assign(raked_value=raked, row_gap=row_gap)
        if 2 * done.sum() >= len(done):  # go on without the finished ones
            left = ~done[block]
            at, x, row_target, col_target = at[left], x[left], row_target[left], col_target[left]
            block, row, col = (np.unique(group[left], return_inverse=True)[1] for group in (block, row, col))
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            last_gap, done = gap[~done], np.zeros(len(starts), bool)


def impute_withheld_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates for withheld county cells from state remainders and county weights."""
    return impute(read_table(spark, folder, "census_dump"), read_table(spark, folder, "county_codes"))


def rake_withheld_county_values(spark: SparkSession, folder: str) -> DataFrame:
    """Withheld county cells raked to both category remainders and county totals."""
    return rake(read_table(spark, folder, "census_dump"), read_table(spark, folder, "county_codes"))
