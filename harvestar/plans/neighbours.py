"""Crop receipts of a county's surroundings, across state borders.

The county table is a fixed lookup, so pairs of near counties are few; they are found before the
receipts, one row per county and year, are joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.operators.distance import within_distance
from harvestar.plans.census_reports import county_receipts
from harvestar.plans.geocode import backfill, chosen_replies
from harvestar.sources.tables import read_table

RADIUS_KM = 100.0
COUNTY = ("state_fips_code", "county_code")


def receipts_around(counties: DataFrame, receipts: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per county and year, the number of counties with receipts at most ``radius_km`` away, itself
    included, and the sum of their receipts. Counties without coordinates take no part."""
    located = counties.select(*COUNTY, "latitude", "longitude")
    pairs = within_distance(located, located, radius_km).select(
        *[F.col(f"place.{c}").alias(f"_{c}") for c in COUNTY], *[F.col(f"partner.{c}").alias(c) for c in COUNTY])
    return (pairs.join(receipts, [*COUNTY]).groupBy(*[F.col(f"_{c}").alias(c) for c in COUNTY], "year")
            .agg(F.count(F.lit(1)).alias("counties"), F.sum("receipts").alias("receipts")))


def receipts_around_counties(spark: SparkSession, folder: str, radius_km: float = RADIUS_KM) -> DataFrame:
    """Crop receipts within ``radius_km`` of each county, per census year."""
    counties, states, replies, dump = (read_table(spark, folder, t) for t in ("county_codes", "state_codes", "geocode_replies", "census_dump"))
    located = backfill(counties, states, chosen_replies(replies))
    return receipts_around(located, county_receipts(dump, counties), radius_km)
