"""Reports over the census facts and the raw dump.

Facts here are the dump rows that a fact load keeps (:func:`census.kept_rows`), with their
texts and parsed numbers; reading them this way gives the same rows as decoding the fact
tables, without the lookup joins.

Every report aggregates before it joins or ranks: per-county windows see one county's few
census years, per-state rankings see one state's county sums, and the fixed lookups
(states, counties, industries) are broadcast after a row count. Aggregations combine
map-side, so a state holding a large share of the rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestar.functions import first_integer, parse_decimal, parse_int, strip_ws
from harvestar.operators.keys import fits_broadcast, sized_broadcast
from harvestar.operators.reshape import profile_columns
from harvestar.plans import census
from harvestar.plans.census import (
    ALL_CATEGORIES,
    ALL_PRACTICES,
    COUNTY,
    INDUSTRY_DOMAIN,
    NATIONAL,
    RECEIPTS,
    STATE,
    kept_rows,
)
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table

WITHHELD = "(D)"
# CV bands: upper limits (exclusive) in percent, and the band name below each limit.
CV_BANDS = ((15.0, "good"), (30.0, "fair"))
CV_ABOVE = "poor"
CV_MARKERS = (("(D)", "withheld"), ("(H)", "high"), ("(L)", "low"))


def _receipts(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("short_desc") == RECEIPTS)


def _all_crops(rows: DataFrame) -> DataFrame:
    return _receipts(rows).where((F.col("domaincat_desc") == ALL_CATEGORIES)
                                 & (F.col("prodn_practice_desc") == ALL_PRACTICES))


def state_share(dump: DataFrame, states: DataFrame) -> DataFrame:
    """Each state's receipts as a share of the national value per year, category and
    practice. One pass over the national and state rows and one aggregation; the state and
    national parts of that (small, checkpointed) aggregate are then joined."""
    key = ["year", "domaincat_desc", "prodn_practice_desc"]
    sums = (_receipts(census.kept_rows_all_levels(dump, None))
            .groupBy("level", F.col("_state").alias("state_fips_code"), F.col("_year").alias("year"),
                     "domaincat_desc", "prodn_practice_desc")
            .agg(F.sum("_value").alias("total"))
            # Small (one row per level, state, year, category and practice); stored once so
            # that both sides read it instead of scanning the dump twice.
            .checkpoint(eager=True))
    st = sums.where(F.col("level") == STATE).select("state_fips_code", *key, F.col("total").alias("state_value"))
    nat = (sums.where(F.col("level") == NATIONAL)
           .groupBy(*key).agg(F.sum("total").alias("national_value")))
    return (
        st.join(nat, key, "left")
        .join(sized_broadcast(states.select("state_fips_code", "state_alpha")), "state_fips_code")
        .select("state_alpha", *key, "state_value", "national_value",
                F.when(F.col("national_value") != 0, F.col("state_value") / F.col("national_value"))
                .alias("share"))
    )


def reconciliation(dump: DataFrame, counties: DataFrame) -> DataFrame:
    """County sums against state values per state, year, statistic, category and practice.

    Both sides share the key, so one pass over the kept state and county rows and one
    aggregation with conditional sums give every key found on either side, without a
    join."""
    key = ["state_fips_code", "year", "short_desc", "domaincat_desc", "prodn_practice_desc"]
    rows = census.kept_rows_all_levels(dump, counties).where(F.col("level").isin(STATE, COUNTY))
    is_county = F.col("level") == COUNTY
    both = (rows.groupBy(F.col("_state").alias("state_fips_code"), F.col("_year").alias("year"),
                         "short_desc", "domaincat_desc", "prodn_practice_desc")
            .agg(F.sum(F.when(is_county, F.col("_value"))).alias("county_sum"),
                 F.count(F.when(is_county, 1)).alias("counties"),
                 F.sum(F.when(~is_county, F.col("_value"))).alias("state_value")))
    status = (F.when(F.col("state_value").isNull(), "no_state")
              .when(F.col("counties") == 0, "no_county")
              .when(F.col("county_sum") > F.col("state_value") + 0.5, "over")
              .otherwise("ok"))
    return both.select(*key, "county_sum", "counties", "state_value", status.alias("status"))


def county_receipts(dump: DataFrame, counties: DataFrame) -> DataFrame:
    """All-crop receipts per county and census year."""
    return (_all_crops(kept_rows(dump, COUNTY, counties))
            .groupBy(F.col("_state").alias("state_fips_code"), F.col("_county").alias("county_code"),
                     F.col("_year").alias("year"))
            .agg(F.sum("_value").alias("receipts")))


def top_counties(dump: DataFrame, counties: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("state_fips_code", "year").orderBy(F.col("receipts").desc(), "county_code")
    ranked = (county_receipts(dump, counties).withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= n))
    names = counties.select("state_fips_code", "county_code", "county_description").distinct()
    return (ranked.join(sized_broadcast(names), ["state_fips_code", "county_code"], "left")
            .select("state_fips_code", "year", F.col("rank").cast("int").alias("rank"), "county_code",
                    "county_description", "receipts"))


def county_change(dump: DataFrame, counties: DataFrame) -> DataFrame:
    w = Window.partitionBy("state_fips_code", "county_code").orderBy("year")
    return (
        county_receipts(dump, counties)
        .select("*", F.lag("year").over(w).alias("prev_year"), F.lag("receipts").over(w).alias("prev_receipts"))
        .where(F.col("prev_year").isNotNull())
        .select("state_fips_code", "county_code", "year", "prev_year", "receipts", "prev_receipts",
                (F.col("receipts") - F.col("prev_receipts")).alias("change"),
                F.when(F.col("prev_receipts") != 0,
                       (F.col("receipts") - F.col("prev_receipts")) / F.col("prev_receipts")).alias("pct_change"))
    )


def district_receipts(dump: DataFrame, counties: DataFrame) -> DataFrame:
    rows = _all_crops(kept_rows(dump, COUNTY, counties))
    return (rows.groupBy(F.col("_state").alias("state_fips_code"),
                         parse_int(strip_ws("asd_code")).alias("asd_code"), F.col("_year").alias("year"))
            .agg(F.sum("_value").alias("receipts"), F.count_distinct("_county").alias("counties")))


def industry_receipts(dump: DataFrame, industries: DataFrame) -> DataFrame:
    rows = _receipts(kept_rows(dump, NATIONAL)).where(F.col("domain_desc") == INDUSTRY_DOMAIN)
    return (rows.groupBy(first_integer("domaincat_desc").alias("naics_code"), F.col("_year").alias("year"),
                         "prodn_practice_desc")
            .agg(F.sum("_value").alias("receipts"), F.count(F.lit(1)).alias("facts"))
            .join(sized_broadcast(industries), "naics_code", "left")
            .select("naics_code", "naics_description", "year", "prodn_practice_desc", "receipts", "facts"))


def industry_groups(dump: DataFrame) -> DataFrame:
    """Four-digit industry groups: published value next to the sum of six-digit members."""
    rows = (_receipts(kept_rows(dump, NATIONAL)).where(F.col("domain_desc") == INDUSTRY_DOMAIN)
            .withColumn("_code", first_integer("domaincat_desc")))
    member = F.col("_code").between(100000, 999999)
    group = F.col("_code").between(1000, 9999)
    tagged = (rows.where(member | group)
              .withColumn("group_code", F.when(member, (F.col("_code") / 100).cast("int")).otherwise(F.col("_code"))))
    out = tagged.groupBy("group_code", F.col("_year").alias("year"), "prodn_practice_desc").agg(
        F.count(F.when(member, 1)).alias("children"),
        F.sum(F.when(member, F.col("_value"))).alias("children_sum"),
        F.sum(F.when(group, F.col("_value"))).alias("published"),
    )
    return out.withColumn("difference", F.col("published") - F.col("children_sum"))


def state_industry_receipts(dump: DataFrame, industries: DataFrame, states: DataFrame) -> DataFrame:
    rows = (_receipts(kept_rows(dump, STATE)).where(F.col("prodn_practice_desc") == ALL_PRACTICES)
            .withColumn("naics_code", first_integer("domaincat_desc"))
            .where(F.col("naics_code").isNotNull()))
    codes = sized_broadcast(states.select(F.col("state_fips_code").alias("_state"), "state_alpha"))
    return (rows.join(codes, "_state")
            .groupBy("state_alpha", "naics_code", F.col("_year").alias("year"))
            .agg(F.sum("_value").alias("receipts"), F.count(F.lit(1)).alias("facts"))
            .join(sized_broadcast(industries), "naics_code", "left")
            .select("state_alpha", "naics_code", "naics_description", "year", "receipts", "facts"))


def suppression(dump: DataFrame) -> DataFrame:
    return (dump.where(F.col("agg_level_desc").isin(STATE, COUNTY))
            .groupBy("state_fips_code", "agg_level_desc", "year")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count(F.when(strip_ws("value") == WITHHELD, 1)).alias("withheld"))
            .withColumn("rate", F.col("withheld") / F.col("cells")))


def cv_band(cv_text) -> F.Column:
    t = strip_ws(cv_text)
    number = parse_decimal(t)
    band = F.when(t.isNull() | (t == ""), "none")
    for marker, name in CV_MARKERS:
        band = band.when(t == marker, name)
    band = band.when(number.isNull(), "other")
    for limit, name in CV_BANDS:
        band = band.when(number < limit, name)
    return band.otherwise(CV_ABOVE)


def cv_bands(dump: DataFrame) -> DataFrame:
    return (dump.groupBy("year", "agg_level_desc", cv_band(F.col("cv_percent")).alias("band"))
            .agg(F.count(F.lit(1)).alias("cells")))


def year_coverage(dump: DataFrame) -> DataFrame:
    return (dump.groupBy("state_fips_code", "agg_level_desc")
            .agg(F.count_distinct("year").alias("years"), F.min("year").alias("first_year"),
                 F.max("year").alias("last_year"), F.count(F.lit(1)).alias("rows")))


def duplicate_rows(dump: DataFrame) -> DataFrame:
    """Distinct dump rows that occur more than once, with their number of copies.

    Most rows occur once, so shuffling whole rows to find the few repeats would move the
    dump across the network. Instead a 64-bit hash of each row is counted first (eight
    bytes per row shuffled); rows whose hash repeats are picked out by a map-side
    broadcast semi-join, and only they are grouped exactly on all columns, so hash
    collisions cannot produce false repeats. If the repeated hashes are too many to
    broadcast, the rows are grouped directly."""
    cols = list(census.DUMP_COLUMNS)
    # NULL and the empty text must hash differently, as must shifted NULLs.
    row_hash = F.xxhash64(*[F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in cols])
    repeated = (dump.select(row_hash.alias("_h")).groupBy("_h").count().where(F.col("count") > 1)
                .select("_h").checkpoint(eager=True))
    candidates = dump
    if fits_broadcast(repeated):
        candidates = dump.withColumn("_h", row_hash).join(F.broadcast(repeated), "_h", "left_semi")
    return candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def approx_categories(dump: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct domain categories per state (1% relative error)."""
    return dump.groupBy("state_fips_code").agg(
        F.approx_count_distinct("domaincat_desc", rsd).cast("double").alias("approx_categories"))


def approx_quantiles(dump: DataFrame, counties: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style sketches per level and year over one pass of the dump: rank
    error at most 1/accuracy of the facts; the values returned are present among them."""
    facts = (_receipts(census.kept_rows_all_levels(dump, counties))
             .select(F.col("level").alias("agg_level_desc"), F.col("_year").alias("year"),
                     F.col("_value").alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (facts.groupBy("agg_level_desc", "year")
            .agg(F.count(F.lit(1)).alias("facts"), q.alias("q"))
            .select("agg_level_desc", "year", "facts", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def top_categories(dump: DataFrame, limit: int = 50, min_share: float = 0.01) -> DataFrame:
    """Most frequent domain categories with row counts: categories holding at least
    ``min_share`` of all rows, at most ``limit``. Counts are exact: the per-category count
    is a hash aggregation that combines map-side, so its shuffle carries one row per
    category and task; the row total is summed from the same (checkpointed) counts."""
    counts = dump.groupBy("domaincat_desc").agg(F.count(F.lit(1)).alias("approx_rows")).checkpoint(eager=True)
    total = counts.agg(F.sum("approx_rows")).collect()[0][0] or 0
    return (counts.where(F.col("approx_rows") >= F.lit(total * min_share))
            .orderBy(F.col("approx_rows").desc(), F.col("domaincat_desc").asc_nulls_last())
            .limit(limit).select("domaincat_desc", "approx_rows"))


def district_name_variants(dump: DataFrame) -> DataFrame:
    """District codes of one state that carry more than one name spelling or code text.

    Codes are read as extract_districts reads them (non-blank, all digits, as integers), so
    ``03`` and ``3`` are one district; names compare as exact text."""
    pairs = (dump.where(F.col("asd_code").rlike(r"^[0-9]+\z"))
             .select(parse_int("state_fips_code").alias("state_fips_code"),
                     F.col("asd_code").try_cast("int").alias("asd_code"),
                     F.col("asd_code").alias("_code_text"), "asd_desc")
             .where(F.col("asd_code").isNotNull())
             .distinct())
    return (pairs.groupBy("state_fips_code", "asd_code")
            .agg(F.count_distinct("asd_desc").alias("spellings"),
                 F.sort_array(F.collect_set("asd_desc")).alias("names"),
                 F.sort_array(F.collect_set("_code_text")).alias("code_texts"))
            .where((F.col("spellings") > 1) | (F.size("code_texts") > 1)))


# ----------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def _dump(spark, folder):
    return read_table(spark, folder, "census_dump")


def _industries(spark, folder):
    return census.load_industry_codes(read_table(spark, folder, "industry_sheet"))


def state_share_of_national(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's crop receipts as a share of the national value per year, category and practice."""
    return state_share(_dump(spark, folder), read_table(spark, folder, "state_codes"))


def county_state_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of county facts against the state fact per state, year, statistic, category and practice."""
    return reconciliation(_dump(spark, folder), read_table(spark, folder, "county_codes"))


def top_counties_by_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten counties with the largest all-crop receipts per state and census year."""
    return top_counties(_dump(spark, folder), read_table(spark, folder, "county_codes"))


def receipts_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """National crop receipts per industry code, year and practice for industry categories."""
    return industry_receipts(_dump(spark, folder), _industries(spark, folder))


def suppression_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of withheld cells per state text, level and year text, over state and county rows."""
    return suppression(_dump(spark, folder))


def district_receipts_report(spark: SparkSession, folder: str) -> DataFrame:
    """All-crop receipts and number of counties per state, agricultural district and year."""
    return district_receipts(_dump(spark, folder), read_table(spark, folder, "county_codes"))


def county_change_between_censuses(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each county's all-crop receipts from its previous reported census year."""
    return county_change(_dump(spark, folder), read_table(spark, folder, "county_codes"))


def cv_reliability_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Census cells per year, level and reliability band of their coefficient of variation."""
    return cv_bands(_dump(spark, folder))


def industry_group_check(spark: SparkSession, folder: str) -> DataFrame:
    """Published four-digit industry group receipts against the sum of their six-digit members."""
    return industry_groups(_dump(spark, folder))


def census_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Census years reported per state and level: count, first, last, and row count."""
    return year_coverage(_dump(spark, folder))


def receipts_by_state_and_industry(spark: SparkSession, folder: str) -> DataFrame:
    """State crop receipts per state, industry code and year, all practices."""
    return state_industry_receipts(_dump(spark, folder), _industries(spark, folder),
                                   read_table(spark, folder, "state_codes"))


def profile_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles the dump's columns and writes the dump without its constant columns."""
    dump = _dump(spark, folder)
    profile = profile_columns(dump).checkpoint(eager=True)
    dropped = {r["column_name"] for r in profile.where(~F.col("kept")).select("column_name").collect()}
    store = TableStore.fresh(spark, "census-trimmed")
    store.append(dump.select(*[c for c in dump.columns if c not in dropped]), "census_dump")
    return profile


def census_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dump rows delivered more than once, with their number of copies."""
    return duplicate_rows(_dump(spark, folder))


def approx_distinct_categories_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct domain categories per state text (HyperLogLog++, 1% error)."""
    return approx_categories(_dump(spark, folder))


def approx_receipts_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of crop receipts facts per level and census year."""
    return approx_quantiles(_dump(spark, folder), read_table(spark, folder, "county_codes"))


def approx_top_domain_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent domain categories (at least 1% of rows, at most 50) with their row counts."""
    return top_categories(_dump(spark, folder))


def district_name_variants_report(spark: SparkSession, folder: str) -> DataFrame:
    """District codes per state with several name spellings or code texts."""
    return district_name_variants(_dump(spark, folder))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_K = census._kept_rows_sql
_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_WS = r"'^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$'"
_R = f"short_desc = '{RECEIPTS}'"
_ALL = f"{_R} AND domaincat_desc = 'NOT SPECIFIED' AND prodn_practice_desc = 'ALL PRACTICES'"
_CODE = "TRY_CAST(regexp_extract(domaincat_desc, '[0-9]+') AS INTEGER)"

STATE_SHARE_SQL = f"""
    WITH st AS (SELECT state_num AS state_fips_code, year_num AS year, domaincat_desc, prodn_practice_desc,
                       sum(value_num) AS state_value
                FROM ({_K(STATE)}) WHERE {_R} GROUP BY 1, 2, 3, 4),
         nat AS (SELECT year_num AS year, domaincat_desc, prodn_practice_desc, sum(value_num) AS national_value
                 FROM ({_K(NATIONAL)}) WHERE {_R} GROUP BY 1, 2, 3)
    SELECT s.state_alpha, st.year, st.domaincat_desc, st.prodn_practice_desc, st.state_value, nat.national_value,
           CASE WHEN nat.national_value <> 0 THEN st.state_value / nat.national_value END AS share
    FROM st LEFT JOIN nat USING (year, domaincat_desc, prodn_practice_desc)
    JOIN state_codes s ON s.state_fips_code = st.state_fips_code"""

RECONCILIATION_SQL = f"""
    WITH c AS (SELECT state_num AS state_fips_code, year_num AS year, short_desc, domaincat_desc,
                      prodn_practice_desc, sum(value_num) AS county_sum, count(*) AS counties
               FROM ({_K(COUNTY)}) GROUP BY 1, 2, 3, 4, 5),
         s AS (SELECT state_num AS state_fips_code, year_num AS year, short_desc, domaincat_desc,
                      prodn_practice_desc, sum(value_num) AS state_value
               FROM ({_K(STATE)}) GROUP BY 1, 2, 3, 4, 5)
    SELECT state_fips_code, year, short_desc, domaincat_desc, prodn_practice_desc, c.county_sum,
           coalesce(c.counties, 0) AS counties, s.state_value,
           CASE WHEN s.state_value IS NULL THEN 'no_state' WHEN coalesce(c.counties, 0) = 0 THEN 'no_county'
                WHEN c.county_sum > s.state_value + 0.5 THEN 'over' ELSE 'ok' END AS status
    FROM c FULL JOIN s USING (state_fips_code, year, short_desc, domaincat_desc, prodn_practice_desc)"""

_COUNTY_RECEIPTS_SQL = f"""
    SELECT state_num AS state_fips_code, county_num AS county_code, year_num AS year, sum(value_num) AS receipts
    FROM ({_K(COUNTY)}) WHERE {_ALL} GROUP BY 1, 2, 3"""

TOP_COUNTIES_SQL = f"""
    SELECT r.state_fips_code, r.year, CAST(r.rank AS INTEGER) AS rank, r.county_code, c.county_description, r.receipts
    FROM (SELECT *, row_number() OVER (PARTITION BY state_fips_code, year ORDER BY receipts DESC, county_code) AS rank
          FROM ({_COUNTY_RECEIPTS_SQL})) r
    LEFT JOIN county_codes c ON c.state_fips_code = r.state_fips_code AND c.county_code = r.county_code
    WHERE r.rank <= 10"""

COUNTY_CHANGE_SQL = f"""
    SELECT state_fips_code, county_code, year, prev_year, receipts, prev_receipts, receipts - prev_receipts AS change,
           CASE WHEN prev_receipts <> 0 THEN (receipts - prev_receipts) / prev_receipts END AS pct_change
    FROM (SELECT *, lag(year) OVER w AS prev_year, lag(receipts) OVER w AS prev_receipts
          FROM ({_COUNTY_RECEIPTS_SQL}) WINDOW w AS (PARTITION BY state_fips_code, county_code ORDER BY year))
    WHERE prev_year IS NOT NULL"""

DISTRICT_RECEIPTS_SQL = f"""
    SELECT state_num AS state_fips_code,
           CASE WHEN regexp_full_match(regexp_replace(asd_code, {_WS}, '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(asd_code, {_WS}, '', 'g') AS INTEGER) END AS asd_code,
           year_num AS year, sum(value_num) AS receipts, count(DISTINCT county_num) AS counties
    FROM ({_K(COUNTY)}) WHERE {_ALL} GROUP BY 1, 2, 3"""

INDUSTRY_RECEIPTS_SQL = f"""
    WITH r AS (SELECT {_CODE} AS naics_code, year_num AS year, prodn_practice_desc,
                      sum(value_num) AS receipts, count(*) AS facts
               FROM ({_K(NATIONAL)}) WHERE {_R} AND domain_desc = '{INDUSTRY_DOMAIN}' GROUP BY 1, 2, 3),
         ind AS ({census.INDUSTRY_CODES_SQL})
    SELECT r.naics_code, ind.naics_description, r.year, r.prodn_practice_desc, r.receipts, r.facts
    FROM r LEFT JOIN ind ON ind.naics_code = r.naics_code"""

INDUSTRY_GROUPS_SQL = f"""
    WITH r AS (SELECT {_CODE} AS code, year_num AS year, prodn_practice_desc, value_num
               FROM ({_K(NATIONAL)}) WHERE {_R} AND domain_desc = '{INDUSTRY_DOMAIN}'),
         t AS (SELECT CASE WHEN code BETWEEN 100000 AND 999999 THEN code // 100 ELSE code END AS group_code,
                      code BETWEEN 100000 AND 999999 AS member, year, prodn_practice_desc, value_num
               FROM r WHERE code BETWEEN 100000 AND 999999 OR code BETWEEN 1000 AND 9999)
    SELECT CAST(group_code AS INTEGER) AS group_code, year, prodn_practice_desc,
           count(*) FILTER (WHERE member) AS children,
           sum(value_num) FILTER (WHERE member) AS children_sum,
           sum(value_num) FILTER (WHERE NOT member) AS published,
           sum(value_num) FILTER (WHERE NOT member) - sum(value_num) FILTER (WHERE member) AS difference
    FROM t GROUP BY 1, 2, 3"""

STATE_INDUSTRY_SQL = f"""
    WITH r AS (SELECT s.state_alpha, {_CODE} AS naics_code, k.year_num AS year, sum(k.value_num) AS receipts,
                      count(*) AS facts
               FROM ({_K(STATE)}) k JOIN state_codes s ON s.state_fips_code = k.state_num
               WHERE {_R} AND prodn_practice_desc = 'ALL PRACTICES' AND {_CODE} IS NOT NULL
               GROUP BY 1, 2, 3),
         ind AS ({census.INDUSTRY_CODES_SQL})
    SELECT r.state_alpha, r.naics_code, ind.naics_description, r.year, r.receipts, r.facts
    FROM r LEFT JOIN ind ON ind.naics_code = r.naics_code"""

SUPPRESSION_SQL = f"""
    SELECT state_fips_code, agg_level_desc, year, count(*) AS cells,
           count(*) FILTER (WHERE regexp_replace(value, {_WS}, '', 'g') = '(D)') AS withheld,
           count(*) FILTER (WHERE regexp_replace(value, {_WS}, '', 'g') = '(D)') / count(*) AS rate
    FROM census_dump WHERE agg_level_desc IN ('STATE', 'COUNTY') GROUP BY 1, 2, 3"""

CV_BANDS_SQL = f"""
    WITH t AS (SELECT year, agg_level_desc, regexp_replace(cv_percent, {_WS}, '', 'g') AS cv FROM census_dump)
    SELECT year, agg_level_desc,
           CASE WHEN cv IS NULL OR cv = '' THEN 'none' WHEN cv = '(D)' THEN 'withheld'
                WHEN cv = '(H)' THEN 'high' WHEN cv = '(L)' THEN 'low'
                WHEN NOT regexp_full_match(cv, {_DECIMAL}) THEN 'other'
                WHEN CAST(cv AS DOUBLE) < 15 THEN 'good' WHEN CAST(cv AS DOUBLE) < 30 THEN 'fair'
                ELSE 'poor' END AS band,
           count(*) AS cells
    FROM t GROUP BY 1, 2, 3"""

YEAR_COVERAGE_SQL = """
    SELECT state_fips_code, agg_level_desc, count(DISTINCT year) AS years, min(year) AS first_year,
           max(year) AS last_year, count(*) AS rows
    FROM census_dump GROUP BY 1, 2"""

DUPLICATE_ROWS_SQL = f"""
    SELECT {', '.join(census.DUMP_COLUMNS)}, count(*) AS copies
    FROM census_dump GROUP BY ALL HAVING count(*) > 1"""

PROFILE_SQL = "\n    UNION ALL\n".join(
    f"    SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values,"
    f" count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) <> 1 AS kept FROM census_dump"
    for c in census.DUMP_COLUMNS)

# Exact counts that the approximate reports estimate; tests bound their distance.
EXACT_CATEGORIES_SQL = """
    SELECT state_fips_code, CAST(count(DISTINCT domaincat_desc) AS DOUBLE) AS approx_categories
    FROM census_dump GROUP BY 1"""

EXACT_TOP_CATEGORIES_SQL = """
    SELECT domaincat_desc, count(*) AS approx_rows FROM census_dump GROUP BY 1
    HAVING count(*) >= 0.01 * (SELECT count(*) FROM census_dump)
    ORDER BY 2 DESC, 1 LIMIT 50"""

RECEIPTS_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{lvl}' AS agg_level_desc, year_num AS year, value_num AS value FROM ({_K(lvl)}) WHERE {_R}"
    for lvl in census.LEVELS)

DISTRICT_VARIANTS_SQL = f"""
    WITH p AS (
        SELECT DISTINCT {census._int_sql('state_fips_code')} AS state_fips_code,
               TRY_CAST(asd_code AS INTEGER) AS asd_code, asd_code AS code_text, asd_desc
        FROM census_dump WHERE regexp_full_match(asd_code, '[0-9]+') AND TRY_CAST(asd_code AS INTEGER) IS NOT NULL)
    SELECT state_fips_code, asd_code, count(DISTINCT asd_desc) AS spellings,
           list_sort(list(DISTINCT asd_desc) FILTER (WHERE asd_desc IS NOT NULL)) AS names,
           list_sort(list(DISTINCT code_text)) AS code_texts
    FROM p GROUP BY 1, 2
    HAVING count(DISTINCT asd_desc) > 1 OR count(DISTINCT code_text) > 1"""
