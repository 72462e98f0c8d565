"""County coordinates: geocode each county's "county, state" place and write them back.

Each distinct place is resolved once. Resolution either reads stored geocoder replies (the
latest reply per place that has candidates; its first candidate wins) or calls a caller's
function on batches of distinct places inside the tasks (``mapInPandas``), so the number
of concurrent calls is the number of tasks. Resolved places are joined back to every
county that shares the place; an unresolved county keeps its stored coordinates.

The county table is a fixed lookup (a few thousand rows); replies are aggregated per place
before any join.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.functions import format_place
from harvestar.operators.keys import sized_broadcast, update_by_key
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table

COUNTY_COLUMNS = ("state_fips_code", "county_code", "county_description", "latitude", "longitude")
PLACE_SCHEMA = "place STRING, latitude DOUBLE, longitude DOUBLE, candidates INT"


def county_locations(counties: DataFrame, states: DataFrame) -> DataFrame:
    """Counties of known states with their state's code and the place text to look up."""
    return (
        counties.join(sized_broadcast(states.select("state_fips_code", "state_alpha")), "state_fips_code")
        .select("county_description", "state_alpha", "county_code", "state_fips_code",
                format_place("county_description", "state_alpha").alias("place"))
    )


def chosen_replies(replies: DataFrame) -> DataFrame:
    """Per place, the latest reply with at least one candidate: its first candidate's
    coordinates, its candidate count and its time."""
    usable = replies.where(F.col("candidates").isNotNull() & (F.size("candidates") > 0))
    best = usable.groupBy("place").agg(F.max_by(F.struct(
        F.col("candidates")[0]["geometry"]["location"]["lat"].alias("latitude"),
        F.col("candidates")[0]["geometry"]["location"]["lng"].alias("longitude"),
        F.size("candidates").alias("candidates"), "requested_at"), "requested_at").alias("r"))
    return best.select("place", "r.*")


def resolve_with(places: DataFrame, resolver: Callable[[str], tuple[float, float] | None]) -> DataFrame:
    """Resolves distinct places with ``resolver(place) -> (lat, lng) or None``, called inside
    the tasks on Arrow batches. Unresolved places give no row."""
    def resolve(batches):
        for batch in batches:
            out = []
            for place in batch["place"]:
                found = resolver(place) if place is not None else None
                if found is not None:
                    out.append((place, float(found[0]), float(found[1]), 1))
            yield pd.DataFrame(out, columns=["place", "latitude", "longitude", "candidates"])

    return places.select("place").where(F.col("place").isNotNull()).distinct().mapInPandas(resolve, PLACE_SCHEMA)


def backfill(counties: DataFrame, states: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every county row; those whose place resolved take its coordinates."""
    places = county_locations(counties, states).select("state_fips_code", "county_code", "place")
    changes = (places.join(resolved.select("place", "latitude", "longitude"), "place")
               .select("state_fips_code", "county_code", "latitude", "longitude"))
    return update_by_key(counties.select(*COUNTY_COLUMNS), changes,
                         ["state_fips_code", "county_code"], ["latitude", "longitude"])


def quality(counties: DataFrame, states: DataFrame, replies: DataFrame) -> DataFrame:
    """Per county: replies for its place, candidates in the chosen reply, a status, and
    whether another county shares the place."""
    loc = county_locations(counties, states)
    counts = replies.groupBy("place").agg(F.count(F.lit(1)).alias("replies"))
    shared = loc.groupBy("place").agg((F.count(F.lit(1)) > 1).alias("shared_place"))
    chosen = chosen_replies(replies).select("place", F.col("candidates").alias("_chosen"))
    out = loc.join(counts, "place", "left").join(chosen, "place", "left").join(shared, "place")
    candidates = F.coalesce(F.col("_chosen"), F.lit(0)).cast("int")
    return out.select(
        "state_fips_code", "county_code", "place",
        F.coalesce(F.col("replies"), F.lit(0)).alias("replies"),
        candidates.alias("candidates"),
        F.when(F.col("_chosen").isNull(), "unresolved").when(candidates > 1, "ambiguous")
        .otherwise("resolved").alias("status"),
        "shared_place",
    )


def coverage(before: DataFrame, after: DataFrame, states: DataFrame) -> DataFrame:
    """Per state: counties, those with coordinates, those newly located, mean position."""
    old = before.select("state_fips_code", "county_code",
                        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("_was"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        after.join(old, ["state_fips_code", "county_code"])
        .join(sized_broadcast(states.select("state_fips_code", "state_alpha")), "state_fips_code")
        .groupBy("state_alpha")
        .agg(F.count(F.lit(1)).alias("counties"),
             F.count(F.when(located, 1)).alias("located"),
             F.count(F.when(located & ~F.col("_was"), 1)).alias("newly_located"),
             F.avg(F.when(located, F.col("latitude"))).alias("mean_latitude"),
             F.avg(F.when(located, F.col("longitude"))).alias("mean_longitude"))
    )


# ----------------------------------------------------------------------------------------
# Jobs


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "county_codes"), read_table(spark, folder, "state_codes"),
            read_table(spark, folder, "geocode_replies"))


def county_locations_table(spark: SparkSession, folder: str) -> DataFrame:
    """Counties of known states with the state code and the 'county, state' place text."""
    counties, states, _ = _inputs(spark, folder)
    return county_locations(counties, states)


def backfill_job(counties: DataFrame, states: DataFrame, resolved: DataFrame, store: TableStore) -> DataFrame:
    """Stores the resolved places first (a re-run task must not resolve again), then writes
    the updated county table as its next version; a store that holds a county table
    already is updated in place of ``counties``."""
    target = store.read("county_codes") if store.exists("county_codes") else counties
    store.replace(resolved, "resolved_places")
    return store.replace(backfill(target, states, store.read("resolved_places")), "county_codes")


def backfill_county_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the chosen geocoder reply per place, then writes and returns the county table with
    coordinates set."""
    counties, states, replies = _inputs(spark, folder)
    return backfill_job(counties, states, chosen_replies(replies), TableStore.fresh(spark, "geocode"))


def geocode_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per county: replies for its place, candidates of the chosen reply, status and shared place flag."""
    return quality(*_inputs(spark, folder))


def county_coordinate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: counties, counties with coordinates after the backfill, newly located ones, mean
    position."""
    counties, states, replies = _inputs(spark, folder)
    after = backfill(counties, states, chosen_replies(replies))
    return coverage(counties, after, states)


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

LOCATIONS_SQL = """
    SELECT c.county_description, s.state_alpha, c.county_code, c.state_fips_code,
           c.county_description || ', ' || s.state_alpha AS place
    FROM county_codes c JOIN state_codes s ON s.state_fips_code = c.state_fips_code"""

_CHOSEN_SQL = """
    SELECT place, arg_max(candidates[1].geometry.location.lat, requested_at) AS lat,
           arg_max(candidates[1].geometry.location.lng, requested_at) AS lng,
           arg_max(len(candidates), requested_at) AS n
    FROM geocode_replies WHERE candidates IS NOT NULL AND len(candidates) > 0 GROUP BY place"""

BACKFILL_SQL = f"""
    WITH loc AS ({LOCATIONS_SQL}), ch AS ({_CHOSEN_SQL})
    SELECT c.state_fips_code, c.county_code, c.county_description,
           CASE WHEN ch.place IS NOT NULL THEN ch.lat ELSE c.latitude END AS latitude,
           CASE WHEN ch.place IS NOT NULL THEN ch.lng ELSE c.longitude END AS longitude
    FROM county_codes c
    LEFT JOIN loc ON loc.state_fips_code = c.state_fips_code AND loc.county_code = c.county_code
    LEFT JOIN ch ON ch.place = loc.place"""

QUALITY_SQL = f"""
    WITH loc AS ({LOCATIONS_SQL}), ch AS ({_CHOSEN_SQL}),
         r AS (SELECT place, count(*) AS replies FROM geocode_replies GROUP BY 1),
         sh AS (SELECT place, count(*) > 1 AS shared_place FROM loc GROUP BY 1)
    SELECT loc.state_fips_code, loc.county_code, loc.place, coalesce(r.replies, 0) AS replies,
           CAST(coalesce(ch.n, 0) AS INTEGER) AS candidates,
           CASE WHEN ch.place IS NULL THEN 'unresolved' WHEN ch.n > 1 THEN 'ambiguous' ELSE 'resolved' END AS status,
           sh.shared_place
    FROM loc LEFT JOIN r ON r.place = loc.place LEFT JOIN ch ON ch.place = loc.place
    JOIN sh ON sh.place = loc.place"""

COVERAGE_SQL = f"""
    WITH b AS ({BACKFILL_SQL})
    SELECT s.state_alpha, count(*) AS counties,
           count(*) FILTER (WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL) AS located,
           count(*) FILTER (WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL
                            AND NOT (c.latitude IS NOT NULL AND c.longitude IS NOT NULL)) AS newly_located,
           avg(b.latitude) FILTER (WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL) AS mean_latitude,
           avg(b.longitude) FILTER (WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL) AS mean_longitude
    FROM b JOIN county_codes c ON c.state_fips_code = b.state_fips_code AND c.county_code = b.county_code
    JOIN state_codes s ON s.state_fips_code = b.state_fips_code
    GROUP BY 1"""
