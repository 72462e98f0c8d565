"""Census dump to star schema: lookups, district table, fact tables and the crop totals views.

The dump holds one text row per published cell. A load keeps the rows of one aggregation
level whose value and CV are numbers, turns the four descriptive texts into ids of lookup
tables built from the dump, and writes facts holding only ids and numbers. The views join
the facts back to the lookups and to the state, county and industry tables.

Sizes: the dump and the facts grow with the data; the lookups hold distinct labels (a few
hundred), and the state, county and industry tables are fixed. Lookups are therefore
broadcast (after a row count), and a fact load is one scan with map-side joins and no
shuffle of the facts; only building the lookups aggregates, and it combines repeated labels
map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.functions import (
    first_integer,
    parse_decimal,
    parse_int,
    starts_with_digit,
    strip_thousands,
    strip_ws,
)
from harvestar.operators.keys import broadcast_if, fits_broadcast, get_or_create_keys, last_per_key, sized_broadcast
from harvestar.operators.reshape import sort_keys
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table, register_files, with_source_row_id

NATIONAL, STATE, COUNTY = "NATIONAL", "STATE", "COUNTY"
LEVELS = (NATIONAL, STATE, COUNTY)
RECEIPTS = "CROPS, ALL - RECEIPTS, MEASURED IN $"
ALL_CATEGORIES = "NOT SPECIFIED"
ALL_PRACTICES = "ALL PRACTICES"
INDUSTRY_DOMAIN = "NAICS CLASSIFICATION"

# Lookup name, category column (or None), description column.
DIMENSIONS = (
    ("domain", None, "domain_desc"),
    ("domain_category", None, "domaincat_desc"),
    ("practice", None, "prodn_practice_desc"),
    ("statistic", "statisticcat_desc", "short_desc"),
)
DIMENSION_SCHEMA = "dimension STRING, id INT, category STRING, description STRING"
# Fact column holding each lookup's id.
FACT_KEYS = {"domain": "domain_id", "domain_category": "domaincat_id",
             "practice": "practice_id", "statistic": "statistic_id"}

DUMP_COLUMNS = ("source_desc", "sector_desc", "commodity_desc", "agg_level_desc", "year",
                "state_fips_code", "county_code", "asd_code", "asd_desc", "domain_desc",
                "domaincat_desc", "statisticcat_desc", "short_desc", "prodn_practice_desc",
                "value", "cv_percent")


# ----------------------------------------------------------------------------------------
# Lookups


def dimension_values(dump: DataFrame) -> DataFrame:
    """Distinct (dimension, category, description) texts of the dump; NULL gives no row."""
    entries = F.array(*[
        F.struct(
            F.lit(name).alias("dimension"),
            (F.col(cat) if cat else F.lit(None).cast("string")).alias("category"),
            F.col(desc).alias("description"),
        )
        for name, cat, desc in DIMENSIONS
    ])
    return (
        dump.select(F.explode(entries).alias("d")).select("d.*")
        .where(F.col("description").isNotNull()
               & (F.col("category").isNotNull() | (F.col("dimension") != "statistic")))
        .distinct()
    )


def extract_dimensions(dump: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The four lookups in one long table (dimension, id, category, description).

    Existing rows keep their ids; each new exact text gets the next id of its lookup.
    """
    spark = dump.sparkSession
    if existing is None:
        existing = spark.createDataFrame([], DIMENSION_SCHEMA)
    dims = get_or_create_keys(existing, dimension_values(dump), ["category", "description"],
                              id_col="id", by="dimension")
    return dims.select("dimension", "id", "category", "description")


# Stored lookup table of each dimension.
LOOKUP_TABLES = {"domain": "domain_descriptions", "domain_category": "domain_category_descriptions",
                 "practice": "production_practice_descriptions", "statistic": "statistic_descriptions"}


def write_lookups(store: TableStore, dims: DataFrame, done_step: str | None = None) -> DataFrame:
    """Writes the four lookup tables (id, category, description) together; returns them
    read back as one long table."""
    store.replace_many({table: dims.where(F.col("dimension") == name).select("id", "category", "description")
                        for name, table in LOOKUP_TABLES.items()}, done_step=done_step)
    return read_lookups(store)


def read_lookups(store: TableStore) -> DataFrame:
    """The stored lookup tables as one long table (dimension, id, category, description);
    empty when none are stored yet."""
    if store.version(LOOKUP_TABLES["domain"]) is None:
        return store.spark.createDataFrame([], DIMENSION_SCHEMA)
    parts = [store.read(table).select(F.lit(name).alias("dimension"), "id", "category", "description")
             for name, table in LOOKUP_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_ids(dims: DataFrame) -> None:
    """Raises when an id appears twice within one lookup."""
    clashes = dims.groupBy("dimension", "id").count().where("count > 1").limit(1).collect()
    if clashes:
        raise ValueError(f"lookup {clashes[0]['dimension']} repeats id {clashes[0]['id']}")


def lookup(dims: DataFrame, name: str) -> DataFrame:
    """One lookup as (id column of the facts, its text columns)."""
    _, cat, desc = next(d for d in DIMENSIONS if d[0] == name)
    cols = [F.col("id").alias(FACT_KEYS[name])]
    if cat:
        cols.append(F.col("category").alias(cat))
    cols.append(F.col("description").alias(desc))
    return dims.where(F.col("dimension") == name).select(*cols)


def district_texts(dump: DataFrame) -> DataFrame:
    """Distinct exact (code, name) texts of districts, with the code read as an integer, too:
    asd_code_text, asd_code, asd_description. A stored district table keeps the text, as later
    deliveries are matched by it. Codes that are not all digits are dropped."""
    return (
        dump.where(F.col("asd_code").rlike(r"^[0-9]+\z"))
        .select(F.col("asd_code").alias("asd_code_text"), F.col("asd_code").try_cast("int").alias("asd_code"),
                F.col("asd_desc").alias("asd_description"))
        .where(F.col("asd_code").isNotNull())
        .distinct()
    )


def extract_districts(dump: DataFrame) -> DataFrame:
    """District codes with their names. ``03`` and ``3`` give two rows with code 3; a code with
    two spellings of its name gives two rows."""
    return district_texts(dump).drop("asd_code_text")


# ----------------------------------------------------------------------------------------
# Facts


def kept_rows(dump: DataFrame, level: str, counties: DataFrame | None = None) -> DataFrame:
    """Dump rows of one level that a fact load keeps, with parsed numbers added.

    Kept: value and CV text start with a digit and read wholly as numbers (value after
    removing thousands separators). County rows also need a county code that starts with
    a digit and a (state, county) pair present in ``counties``.
    """
    rows = dump.where(F.col("agg_level_desc") == level)
    if level == COUNTY:
        rows = rows.where(starts_with_digit("county_code"))
    rows = (
        rows.where(starts_with_digit("value") & starts_with_digit("cv_percent"))
        .withColumns({
            "_value": parse_decimal(strip_thousands("value")),
            "_cv": parse_decimal("cv_percent"),
            "_year": parse_int("year"),
            "_state": parse_int("state_fips_code"),
        })
        .where(F.col("_value").isNotNull() & F.col("_cv").isNotNull())
    )
    if level == COUNTY:
        rows = rows.withColumn("_county", parse_int("county_code"))
        known = counties.select(F.col("state_fips_code").alias("_state"),
                                F.col("county_code").alias("_county")).distinct()
        rows = rows.join(sized_broadcast(known), ["_state", "_county"], "left_semi")
    return rows


def kept_rows_all_levels(dump: DataFrame, counties: DataFrame | None) -> DataFrame:
    """The rows that the national, state and county loads keep, from one pass over the
    dump, with ``level``. Same rules as :func:`kept_rows`; the county check is a left join
    to the broadcast county list, so rows of other levels pass through it unmatched.
    Without ``counties`` only national and state rows are kept."""
    levels = LEVELS if counties is not None else (NATIONAL, STATE)
    is_county = F.col("agg_level_desc") == COUNTY
    rows = (
        dump.where(F.col("agg_level_desc").isin(*levels))
        .where(starts_with_digit("value") & starts_with_digit("cv_percent"))
        .withColumns({
            "_value": parse_decimal(strip_thousands("value")),
            "_cv": parse_decimal("cv_percent"),
            "_year": parse_int("year"),
            "_state": parse_int("state_fips_code"),
            "_county": F.when(is_county & starts_with_digit("county_code"), parse_int("county_code")),
        })
        .where(F.col("_value").isNotNull() & F.col("_cv").isNotNull())
    )
    if counties is not None:
        known = counties.select(F.col("state_fips_code").alias("_state"), F.col("county_code").alias("_county"),
                                F.lit(True).alias("_known")).distinct()
        rows = (rows.join(sized_broadcast(known), ["_state", "_county"], "left")
                .where(~is_county | F.col("_known").isNotNull()))
    return rows.withColumn("level", F.col("agg_level_desc"))


def encode_all_levels(rows: DataFrame, dims: DataFrame) -> DataFrame:
    """Facts of all levels in one table: ``level``, state code only above national level,
    county code only at county level."""
    facts = encode_facts(rows, dims, COUNTY, keep=["level"])
    return facts.withColumn("state_fips_code", F.when(F.col("level") != NATIONAL, F.col("state_fips_code")))


def fact_columns(level: str) -> list[str]:
    place = {NATIONAL: [], STATE: ["state_fips_code"], COUNTY: ["state_fips_code", "county_code"]}[level]
    return ["id", "domain_id", "domaincat_id", "statistic_id", "practice_id", "year", *place,
            "coefficient_of_variance", "value"]


def encode_facts(rows: DataFrame, dims: DataFrame, level: str, keep=()) -> DataFrame:
    """Fact rows holding lookup ids instead of text; rows whose text has no lookup row drop.

    ``rows`` come from :func:`kept_rows` over a dump read with
    :func:`harvestar.sources.tables.with_source_row_id`; that row id is the fact id.
    Columns named in ``keep`` are carried along.
    """
    small = fits_broadcast(dims)
    out = rows
    for name, cat, desc in DIMENSIONS:
        keys = [cat, desc] if cat else [desc]
        out = out.join(broadcast_if(lookup(dims, name), small), keys, "inner")
    cols = {
        "id": F.col("row_id"),
        "year": F.col("_year"),
        "state_fips_code": F.col("_state"),
        "county_code": F.col("_county") if level == COUNTY else None,
        "coefficient_of_variance": F.col("_cv"),
        "value": F.col("_value"),
    }
    return out.select(*[
        (cols[c].alias(c) if c in cols else F.col(c)) for c in fact_columns(level)
    ], *keep)


def decode_facts(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """Facts with the lookup texts in place of ids; facts whose ids match no lookup row drop."""
    small = fits_broadcast(dims)
    out = facts
    for name, _, _ in DIMENSIONS:
        out = out.join(broadcast_if(lookup(dims, name), small), FACT_KEYS[name], "inner")
    place = [c for c in ("state_fips_code", "county_code") if c in facts.columns]
    return out.select("id", "domain_desc", "domaincat_desc", "statisticcat_desc", "short_desc",
                      "prodn_practice_desc", "year", *place, "coefficient_of_variance", "value")


QUARANTINE_COLUMNS = ("state_fips_code", "county_code", "year", "domaincat_desc", "short_desc",
                      "value", "cv_percent")


def quarantine_county_rows(dump: DataFrame, counties: DataFrame) -> DataFrame:
    """Every county-level row that the county fact load drops, with the first failing test:
    county_code, value, cv, then unknown_county."""
    known = counties.select(F.col("state_fips_code").alias("_state"),
                            F.col("county_code").alias("_county"),
                            F.lit(True).alias("_known")).distinct()
    rows = (
        dump.where(F.col("agg_level_desc") == COUNTY)
        .withColumns({"_state": parse_int("state_fips_code"), "_county": parse_int("county_code")})
        .join(sized_broadcast(known), ["_state", "_county"], "left")
    )
    value_ok = starts_with_digit("value") & parse_decimal(strip_thousands("value")).isNotNull()
    cv_ok = starts_with_digit("cv_percent") & parse_decimal("cv_percent").isNotNull()
    reason = (
        F.when(~F.coalesce(starts_with_digit("county_code"), F.lit(False)), "county_code")
        .when(~F.coalesce(value_ok, F.lit(False)), "value")
        .when(~F.coalesce(cv_ok, F.lit(False)), "cv")
        .when(F.col("_known").isNull(), "unknown_county")
    )
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS, "reason"))


# ----------------------------------------------------------------------------------------
# Industries


def load_industry_codes(sheet: DataFrame) -> DataFrame:
    """Industry lookup (naics_code INT, naics_description): codes trimmed and read as
    integers (a trailing ``.0`` accepted), titles trimmed of white space; lines whose code
    is not an integer are skipped; a code on several lines takes the highest sheet_row."""
    code = F.regexp_replace(strip_ws("naics_code"), r"\.0$", "")
    rows = (
        sheet.select(parse_int(code).alias("naics_code"),
                     strip_ws("naics_title").alias("naics_description"), "sheet_row")
        .where(F.col("naics_code").isNotNull())
    )
    return last_per_key(rows, ["naics_code"], ["sheet_row"]).select("naics_code", "naics_description")


def category_industry_map(categories: DataFrame, industries: DataFrame) -> DataFrame:
    """For each distinct domain category text, the first digit run as an industry code and
    that code's description (NULL when absent)."""
    cats = categories.select("domaincat_desc").where(F.col("domaincat_desc").isNotNull()).distinct()
    return (
        cats.withColumn("naics_code", first_integer("domaincat_desc"))
        .join(sized_broadcast(industries), "naics_code", "left")
        .select("domaincat_desc", "naics_code", "naics_description")
    )


# ----------------------------------------------------------------------------------------
# Views


def crop_totals(facts: DataFrame, dims: DataFrame, industries: DataFrame, level: str,
                states: DataFrame | None = None, counties: DataFrame | None = None,
                statistic: str | int = RECEIPTS, match_state: bool = True) -> DataFrame:
    """Crop totals view of one level: facts of one statistic with the statistic, practice
    and industry texts, plus state code (state, county) and county name and coordinates.

    ``statistic`` is a short_desc text or a statistic id. The industry is the one named by
    the first digits of the fact's domain category, NULL when none. With
    ``match_state=False`` county facts match counties on county code alone, in any state,
    as the original view was written.
    """
    small = fits_broadcast(dims) and fits_broadcast(industries)
    stat = lookup(dims, "statistic")
    stat = stat.where(F.col("short_desc") == statistic) if isinstance(statistic, str) \
        else stat.where(F.col("statistic_id") == statistic)
    categories = lookup(dims, "domain_category")
    industry_of = (category_industry_map(categories, industries)
                   .join(categories, "domaincat_desc")
                   .select("domaincat_id", "naics_description"))
    out = (
        facts.join(broadcast_if(stat, small), "statistic_id")
        .join(broadcast_if(lookup(dims, "practice"), small), "practice_id")
        .join(broadcast_if(lookup(dims, "domain"), small), "domain_id")
        .join(broadcast_if(categories.select("domaincat_id"), small), "domaincat_id")
        .join(broadcast_if(industry_of, small), "domaincat_id", "left")
        .withColumnsRenamed({"short_desc": "statistic_description",
                             "prodn_practice_desc": "production_practice_description"})
    )
    return _place_and_order(out, level, states, counties, match_state)


def crop_totals_from_rows(rows: DataFrame, industries: DataFrame, level: str,
                          states: DataFrame | None = None, counties: DataFrame | None = None,
                          statistic: str = RECEIPTS, match_state: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """The crop totals view computed straight from kept dump rows (:func:`kept_rows` over a
    scan with row ids), for runs that do not keep a star schema.

    When the lookups are built from the same dump, every fact's ids match and decoding gives
    back the row's own text, so this equals :func:`crop_totals` over the stored facts while
    skipping the lookup build and the encode and decode joins. The industry is read from
    each row's category text, as :func:`category_industry_map` does per category. ``keep`` names
    place codes that stay as further columns.
    """
    out = (
        rows.where(F.col("short_desc") == statistic)
        .withColumn("naics_code", first_integer("domaincat_desc"))
        .join(sized_broadcast(industries.select("naics_code", "naics_description")), "naics_code", "left")
        .select(F.col("row_id").alias("id"), F.col("_state").alias("state_fips_code"),
                *([F.col("_county").alias("county_code")] if level == COUNTY else []),
                F.col("short_desc").alias("statistic_description"),
                F.col("prodn_practice_desc").alias("production_practice_description"),
                "naics_description", F.col("_year").alias("year"),
                F.col("_cv").alias("coefficient_of_variance"), F.col("_value").alias("value"))
    )
    return _place_and_order(out, level, states, counties, match_state, keep)


def _place_and_order(out: DataFrame, level: str, states, counties, match_state: bool, keep: Sequence[str] = ()) -> DataFrame:
    head = ["id"]
    order = []
    if level in (STATE, COUNTY):
        out = out.join(sized_broadcast(states.select("state_fips_code", "state_alpha")), "state_fips_code")
        head.append("state_alpha")
        order.append("state_alpha")
    if level == COUNTY:
        place = counties.select("state_fips_code", "county_code", "county_description",
                                "latitude", "longitude")
        if match_state:
            out = out.join(sized_broadcast(place), ["state_fips_code", "county_code"])
        else:
            out = out.join(sized_broadcast(place.drop("state_fips_code")), "county_code")
        head += ["county_description", "latitude", "longitude"]
        order.append("county_description")
    cols = head + ["statistic_description", "production_practice_description",
                   "naics_description", "year", "coefficient_of_variance", "value"]
    order += ["statistic_description", "production_practice_description", "year", "id"]
    return out.select(*cols, *keep).orderBy(*sort_keys(*order))


# ----------------------------------------------------------------------------------------
# Jobs over a folder of input tables


class CensusInputs:
    """The census inputs of one folder, with lookups built once and checkpointed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.dump = with_source_row_id(read_table(spark, folder, "census_dump"))
        self.counties = read_table(spark, folder, "county_codes")
        self._dims = None

    @property
    def dims(self) -> DataFrame:
        if self._dims is None:
            self._dims = extract_dimensions(self.dump).checkpoint(eager=True)
        return self._dims

    def facts(self, level: str) -> DataFrame:
        return encode_facts(kept_rows(self.dump, level, self.counties), self.dims, level)

    def industries(self) -> DataFrame:
        return load_industry_codes(read_table(self.spark, self.folder, "industry_sheet"))

    def states(self) -> DataFrame:
        return read_table(self.spark, self.folder, "state_codes")


def load_level_job(dump: DataFrame, counties: DataFrame, store: TableStore, level: str) -> DataFrame:
    """Adds the dump's new texts to the stored lookups and appends its facts of one level to that
    level's table; returns the whole table as text. ``dump`` must be a file scan. Every call appends
    its rows again, with ids that no stored fact has."""
    dims = write_lookups(store, extract_dimensions(dump, read_lookups(store)).checkpoint(eager=True))
    rows = kept_rows(with_source_row_id(dump, file_numbers=register_files(store, dump)), level, counties)
    store.append(encode_facts(rows, dims, level), f"facts_{level.lower()}")
    return decode_facts(store.read(f"facts_{level.lower()}"), dims)


def _load_level(spark: SparkSession, folder: str, level: str) -> DataFrame:
    return load_level_job(read_table(spark, folder, "census_dump"), read_table(spark, folder, "county_codes"),
                          TableStore.fresh(spark, f"census-{level.lower()}"), level)


def normalize_national_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the lookups, appends national facts to the fact table and shows them as text."""
    return _load_level(spark, folder, NATIONAL)


def normalize_state_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the lookups, appends state facts to the fact table and shows them as text."""
    return _load_level(spark, folder, STATE)


def normalize_county_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the lookups, appends county facts to the fact table and shows them as text."""
    return _load_level(spark, folder, COUNTY)


def extract_census_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the four lookup tables built from the dump (ids checked unique first) and
    returns them as one long table."""
    dump = read_table(spark, folder, "census_dump")
    store = TableStore.fresh(spark, "census-lookups")
    dims = extract_dimensions(dump, read_lookups(store)).checkpoint(eager=True)
    check_unique_ids(dims)
    return write_lookups(store, dims)


def extract_districts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the district table ordered by code and returns it."""
    dump = read_table(spark, folder, "census_dump")
    store = TableStore.fresh(spark, "census-districts")
    districts = extract_districts(dump).orderBy(*sort_keys("asd_code", "asd_description"))
    store.replace(districts, "districts")
    return store.read("districts").orderBy(*sort_keys("asd_code", "asd_description"))


def census_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the county rows that the fact load drops, with reasons, and returns them."""
    inputs = CensusInputs(spark, folder)
    store = TableStore.fresh(spark, "census-quarantine")
    store.append(quarantine_county_rows(inputs.dump, inputs.counties), "quarantine")
    return store.read("quarantine")


def load_industry_codes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the industry lookup and returns it."""
    store = TableStore.fresh(spark, "industries")
    return store.replace(load_industry_codes(read_table(spark, folder, "industry_sheet")), "industries")


def category_industry_map_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct domain category with the industry code its text names and that industry's title."""
    dump = read_table(spark, folder, "census_dump")
    industries = load_industry_codes(read_table(spark, folder, "industry_sheet"))
    return category_industry_map(dump, industries)


def _view(spark: SparkSession, folder: str, level: str, match_state: bool = True) -> DataFrame:
    inputs = CensusInputs(spark, folder)
    rows = kept_rows(inputs.dump, level, inputs.counties)
    return crop_totals_from_rows(rows, inputs.industries(), level, states=inputs.states(),
                                 counties=inputs.counties, match_state=match_state)


def crop_totals_national_view(spark: SparkSession, folder: str) -> DataFrame:
    """National crop receipts with statistic, practice and industry names, in report order."""
    return _view(spark, folder, NATIONAL)


def crop_totals_state_view(spark: SparkSession, folder: str) -> DataFrame:
    """State crop receipts with state code, statistic, practice and industry names, in report order."""
    return _view(spark, folder, STATE)


def crop_totals_county_view(spark: SparkSession, folder: str) -> DataFrame:
    """County crop receipts with state code, county name and coordinates, statistic, practice and industry."""
    return _view(spark, folder, COUNTY)


def crop_totals_county_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """County crop receipts matched to counties on county code alone, in every state using the code."""
    return _view(spark, folder, COUNTY, match_state=False)


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views under their names).
# Tests compare the jobs above with these statements.

_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_WS = r"'^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$'"


def _int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def _kept_rows_sql(level: str) -> str:
    county = ""
    if level == COUNTY:
        county = f"""
          AND regexp_matches(d.county_code, '^[0-9]')
          AND EXISTS (SELECT 1 FROM county_codes c
                      WHERE c.state_fips_code = {_int_sql('d.state_fips_code')}
                        AND c.county_code = {_int_sql('d.county_code')})"""
    return f"""
        SELECT d.*,
               CAST(replace(d.value, ',', '') AS DOUBLE) AS value_num,
               CAST(d.cv_percent AS DOUBLE) AS cv_num,
               {_int_sql('d.year')} AS year_num,
               {_int_sql('d.state_fips_code')} AS state_num,
               {_int_sql('d.county_code')} AS county_num
        FROM census_dump d
        WHERE d.agg_level_desc = '{level}'
          AND regexp_matches(d.value, '^[0-9]') AND regexp_matches(d.cv_percent, '^[0-9]')
          AND regexp_full_match(replace(d.value, ',', ''), {_DECIMAL})
          AND regexp_full_match(d.cv_percent, {_DECIMAL}){county}"""


INDUSTRY_CODES_SQL = f"""
    WITH parsed AS (
        SELECT regexp_replace(regexp_replace(naics_code, {_WS}, '', 'g'), '\\.0$', '') AS code,
               regexp_replace(naics_title, {_WS}, '', 'g') AS naics_description, sheet_row
        FROM industry_sheet)
    SELECT CAST(CASE WHEN regexp_full_match(code, '[+-]?[0-9]+') THEN TRY_CAST(code AS INTEGER) END AS INTEGER) AS naics_code,
           arg_max(naics_description, sheet_row) AS naics_description
    FROM parsed
    WHERE CASE WHEN regexp_full_match(code, '[+-]?[0-9]+') THEN TRY_CAST(code AS INTEGER) END IS NOT NULL
    GROUP BY 1"""

CATEGORY_INDUSTRY_MAP_SQL = f"""
    WITH cats AS (SELECT DISTINCT domaincat_desc FROM census_dump WHERE domaincat_desc IS NOT NULL),
         ind AS ({INDUSTRY_CODES_SQL})
    SELECT c.domaincat_desc, TRY_CAST(regexp_extract(c.domaincat_desc, '[0-9]+') AS INTEGER) AS naics_code,
           ind.naics_description
    FROM cats c LEFT JOIN ind ON ind.naics_code = TRY_CAST(regexp_extract(c.domaincat_desc, '[0-9]+') AS INTEGER)"""

DISTRICTS_SQL = """
    SELECT CAST(asd_code AS INTEGER) AS asd_code, asd_desc AS asd_description
    FROM (SELECT DISTINCT asd_code, asd_desc FROM census_dump
          WHERE asd_code IS NOT NULL AND asd_code <> ' ')
    WHERE regexp_full_match(asd_code, '[0-9]+') AND TRY_CAST(asd_code AS INTEGER) IS NOT NULL"""

QUARANTINE_SQL = f"""
    WITH r AS (
        SELECT d.*,
               EXISTS (SELECT 1 FROM county_codes c
                       WHERE c.state_fips_code = {_int_sql('d.state_fips_code')}
                         AND c.county_code = {_int_sql('d.county_code')}) AS known
        FROM census_dump d WHERE d.agg_level_desc = 'COUNTY'),
    t AS (
        SELECT *, CASE
            WHEN NOT coalesce(regexp_matches(county_code, '^[0-9]'), false) THEN 'county_code'
            WHEN NOT coalesce(regexp_matches(value, '^[0-9]')
                              AND regexp_full_match(replace(value, ',', ''), {_DECIMAL}), false) THEN 'value'
            WHEN NOT coalesce(regexp_matches(cv_percent, '^[0-9]')
                              AND regexp_full_match(cv_percent, {_DECIMAL}), false) THEN 'cv'
            WHEN NOT known THEN 'unknown_county' END AS reason
        FROM r)
    SELECT state_fips_code, county_code, year, domaincat_desc, short_desc, value, cv_percent, reason
    FROM t WHERE reason IS NOT NULL"""


def _facts_text_sql(level: str) -> str:
    place = {NATIONAL: "", STATE: ", state_num AS state_fips_code",
             COUNTY: ", state_num AS state_fips_code, county_num AS county_code"}[level]
    return f"""
        SELECT domain_desc, domaincat_desc, statisticcat_desc, short_desc, prodn_practice_desc,
               year_num AS year{place}, cv_num AS coefficient_of_variance, value_num AS value
        FROM ({_kept_rows_sql(level)})"""


# Fact rows as text, without the fact id (whose values are open).
NATIONAL_FACTS_SQL = _facts_text_sql(NATIONAL)
STATE_FACTS_SQL = _facts_text_sql(STATE)
COUNTY_FACTS_SQL = _facts_text_sql(COUNTY)


def _crop_totals_sql(level: str, match_state: bool = True) -> str:
    head, joins = "", ""
    if level in (STATE, COUNTY):
        head += "s.state_alpha, "
        joins += " JOIN state_codes s ON s.state_fips_code = k.state_num"
    if level == COUNTY:
        head += "c.county_description, c.latitude, c.longitude, "
        on = "c.county_code = k.county_num" + (" AND c.state_fips_code = k.state_num" if match_state else "")
        joins += f" JOIN county_codes c ON {on}"
    return f"""
        WITH k AS ({_kept_rows_sql(level)}), m AS ({CATEGORY_INDUSTRY_MAP_SQL})
        SELECT {head}k.short_desc AS statistic_description,
               k.prodn_practice_desc AS production_practice_description,
               m.naics_description, k.year_num AS year,
               k.cv_num AS coefficient_of_variance, k.value_num AS value
        FROM k LEFT JOIN m ON m.domaincat_desc = k.domaincat_desc{joins}
        WHERE k.short_desc = '{RECEIPTS}'"""


# Crop totals views without the fact id.
CROP_TOTALS_NATIONAL_SQL = _crop_totals_sql(NATIONAL)
CROP_TOTALS_STATE_SQL = _crop_totals_sql(STATE)
CROP_TOTALS_COUNTY_SQL = _crop_totals_sql(COUNTY)
CROP_TOTALS_COUNTY_AS_WRITTEN_SQL = _crop_totals_sql(COUNTY, match_state=False)
