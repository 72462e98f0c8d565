"""Growing regions: groups of counties close together that grow an industry's crops.

Near counties are found once, from the county table. Each industry and year then forms its regions in
a task of its own, which holds at most one row per county of that fixed table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.functions import first_integer
from harvestar.operators.distance import within_distance
from harvestar.plans.census import ALL_PRACTICES, COUNTY, RECEIPTS, kept_rows, load_industry_codes
from harvestar.plans.geocode import backfill, chosen_replies
from harvestar.sources.tables import read_table

RADIUS_KM = 100.0
_REGION_SCHEMA = "naics_code int, year int, state_fips_code int, county_code int, counties bigint, receipts double"


def county_industry_receipts(dump: DataFrame, counties: DataFrame, industries: DataFrame) -> DataFrame:
    """Crop receipts per industry, year and county, for categories that name a titled industry."""
    rows = kept_rows(dump, COUNTY, counties).where((F.col("short_desc") == RECEIPTS) & (F.col("prodn_practice_desc") == ALL_PRACTICES))
    return (rows.groupBy(first_integer("domaincat_desc").alias("naics_code"), F.col("_year").alias("year"),
                         F.col("_state").alias("state_fips_code"), F.col("_county").alias("county_code"))
            .agg(F.sum("_value").alias("receipts"))
            .join(industries.where("naics_description is not null").select("naics_code"), "naics_code", "left_semi"))


def _id(prefix: str = "") -> Column:
    return F.shiftleft(F.col(f"{prefix}state_fips_code").cast("bigint"), 32) + F.col(f"{prefix}county_code")


def _regions(rows: pd.DataFrame) -> pd.DataFrame:
    """Regions of one industry and year: each county leads to all that a chain of near counties reaches."""
    rows = rows.sort_values(["state_fips_code", "county_code"])
    waiting = dict(zip(rows["id"], zip(rows["near"], rows["receipts"])))
    found = []
    for first in rows.itertuples():
        if first.id not in waiting:
            continue
        reached, counties, receipts = [waiting.pop(first.id)], 0, 0.0
        while reached:
            near, value = reached.pop()
            counties, receipts = counties + 1, receipts + value
            reached += [waiting.pop(other) for other in near if other in waiting]
        found.append((first.naics_code, first.year, first.state_fips_code, first.county_code, counties, receipts))
    return pd.DataFrame(found, columns=["naics_code", "year", "state_fips_code", "county_code", "counties", "receipts"])


def find_regions(receipts: DataFrame, counties: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Groups the counties of ``receipts`` (naics_code, year, state_fips_code, county_code, receipts) into regions.

    Counties with receipts in the same industry and year belong together if a chain of them, each at
    most ``radius_km`` from the next, connects them. Returns one row per industry, year and region,
    named by its first county, with the number of its counties and their receipts. ``counties`` gives
    the coordinates; counties without them are left out."""
    located = counties.select("state_fips_code", "county_code", "latitude", "longitude")
    near = (within_distance(located, located, radius_km).groupBy(_id("place.").alias("id"))
            .agg(F.collect_set(_id("partner.")).alias("near")))
    return (receipts.withColumn("id", _id()).join(near, "id")
            .groupBy("naics_code", "year").applyInPandas(_regions, _REGION_SCHEMA))


def growing_regions(spark: SparkSession, folder: str, radius_km: float = RADIUS_KM) -> DataFrame:
    """Regions in which each industry's crops are grown, per census year, across state borders."""
    counties, states, replies, dump, sheet = (read_table(spark, folder, t) for t in (
        "county_codes", "state_codes", "geocode_replies", "census_dump", "industry_sheet"))
    receipts = county_industry_receipts(dump, counties, load_industry_codes(sheet))
    return find_regions(receipts, backfill(counties, states, chosen_replies(replies)), radius_km)
