"""State total sheets: load, publish with state codes, export, and compare with the census.

Sheet lines are headerless ``year, state, price, cv`` text. The load trims every field,
skips withheld prices ``(D)``, reads integers, and turns a blank CV into 0 and a withheld
CV into NULL. The state table is fixed (56 rows) and is broadcast after a row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestar.functions import parse_decimal, parse_int, parse_long, plain_number, strip_ws
from harvestar.operators.keys import sized_broadcast
from harvestar.operators.reshape import first_rows
from harvestar.plans import census, prices
from harvestar.sources.csv import export_csv, read_positional
from harvestar.sources.store import TableStore
from harvestar.session import fresh_folder
from harvestar.sources.tables import read_table

TOTALS_SCHEMA = "year INT, state_fips_code INT, price BIGINT, cv DOUBLE"
WITHHELD = "(D)"
# Field positions of a state totals sheet line.
SHEET_FIELDS = {0: "year", 1: "state_fips", 2: "price", 3: "cv"}
# The same fields in a stored line table, after its file name and line number.
LINE_FIELDS = {2: "year", 3: "state_fips", 4: "price", 5: "cv"}


def fields_by_position(lines: DataFrame, fields: dict[int, str] = LINE_FIELDS) -> DataFrame:
    """Picks columns by position, whatever their names, and names them."""
    return lines.select(*[F.col(lines.columns[i]).alias(name) for i, name in sorted(fields.items())])


def load_totals(raw: DataFrame) -> DataFrame:
    """Sheet lines to (year, state_fips_code, price, cv)."""
    cv = strip_ws("cv")
    return (
        raw.where(~strip_ws("price").eqNullSafe(WITHHELD))
        .select(parse_int(strip_ws("year")).alias("year"),
                parse_int(strip_ws("state_fips")).alias("state_fips_code"),
                parse_long(strip_ws("price")).alias("price"),
                F.when(cv.isNull() | (cv == ""), F.lit(0.0))
                .when(cv == WITHHELD, F.lit(None).cast("double"))
                .otherwise(parse_decimal(cv)).alias("cv"))
        .where(F.col("year").isNotNull() & F.col("state_fips_code").isNotNull() & F.col("price").isNotNull())
    )


def report_order() -> list:
    return [F.col("year").desc_nulls_last(), F.col("state_fips_code").asc_nulls_last(),
            F.col("price").desc_nulls_last(), F.col("cv").asc_nulls_last()]


def with_state_codes(totals: DataFrame, states: DataFrame) -> DataFrame:
    """Totals of known states with their two-letter code (state_fips_code kept for ordering)."""
    return totals.join(sized_broadcast(states.select("state_fips_code", "state_alpha")), "state_fips_code")


def report(totals: DataFrame, states: DataFrame) -> DataFrame:
    """Published form: year, state_alpha, price, cv; year descending, then state code."""
    return (with_state_codes(totals, states).orderBy(*report_order())
            .select("year", "state_alpha", "price", "cv"))


def formatted(report_rows: DataFrame) -> DataFrame:
    """Report columns as export text: plain digits, no exponent, no trailing .0."""
    return report_rows.select(
        F.col("year").cast("string").alias("year"), "state_alpha",
        F.col("price").cast("string").alias("price"), plain_number("cv").alias("cv"))


def change(totals: DataFrame, states: DataFrame) -> DataFrame:
    """Per state and year, the summed price and its change from the state's previous year.

    The window runs over one state's yearly sums, a handful of rows."""
    yearly = (with_state_codes(totals, states).groupBy("state_alpha", "year")
              .agg(F.sum("price").alias("price")))
    w = Window.partitionBy("state_alpha").orderBy("year")
    return (
        yearly.select("state_alpha", "year", "price",
                      F.lag("year").over(w).alias("prev_year"), F.lag("price").over(w).alias("prev_price"))
        .where(F.col("prev_year").isNotNull())
        .select("state_alpha", "year", "prev_year", "price", "prev_price",
                F.when(F.col("prev_price") == 0, F.lit(None).cast("double"))
                .otherwise(100.0 * (F.col("price") - F.col("prev_price")) / F.col("prev_price"))
                .alias("pct_change"))
    )


def constant_dollars(totals: DataFrame, states: DataFrame, levels: DataFrame) -> DataFrame:
    """Per state and year, the summed price and what it is worth in dollars of the year whose level
    is 100. ``levels`` (year, price_level) has a row per calendar year; other years get NULL."""
    yearly = with_state_codes(totals, states).groupBy("state_alpha", "year").agg(F.sum("price").alias("total"))
    level = F.when(F.col("price_level") != 0, F.col("price_level"))
    return (yearly.join(F.broadcast(levels), "year", "left")
            .select("state_alpha", "year", "total", "price_level", (F.col("total") * 100 / level).alias("real_total")))


def versus_census(totals: DataFrame, states: DataFrame, dump: DataFrame) -> DataFrame:
    """Sheet totals next to the census state receipts for all crops, per state and year."""
    sheet = (with_state_codes(totals, states).groupBy("state_alpha", "year")
             .agg(F.sum("price").alias("sheet_total")))
    rows = census.kept_rows(dump, census.STATE).where(
        (F.col("short_desc") == census.RECEIPTS) & (F.col("domaincat_desc") == census.ALL_CATEGORIES)
        & (F.col("prodn_practice_desc") == census.ALL_PRACTICES))
    codes = sized_broadcast(states.select(F.col("state_fips_code").alias("_state"), "state_alpha"))
    values = (rows.join(codes, "_state")
              .groupBy("state_alpha", F.col("_year").alias("year"))
              .agg(F.sum("_value").alias("census_value")))
    return (
        sheet.join(values, ["state_alpha", "year"], "full")
        .withColumn("ratio", F.when(F.col("census_value") != 0,
                                    F.col("sheet_total") / F.col("census_value")))
        .select("state_alpha", "year", "sheet_total", "census_value", "ratio")
    )


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Sheet lines whose fields (trimmed text) occur more than once, withheld ones
    included, with their number of copies and of sheets holding them."""
    fields = [strip_ws(c).alias(c) for c in ("year", "state_fips", "price", "cv")]
    return (raw.select("source_file", *fields)
            .groupBy("year", "state_fips", "price", "cv")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("sheets"))
            .where(F.col("copies") > 1))


# ----------------------------------------------------------------------------------------
# Jobs


def load_sheet_files(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Reads headerless sheet CSV by field position and appends the loaded totals."""
    raw = read_positional(spark, path, SHEET_FIELDS)
    store.append(load_totals(raw), "state_totals")
    return store.read("state_totals")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return fields_by_position(read_table(spark, folder, "state_totals_raw"))


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load_totals(_lines(spark, folder)), read_table(spark, folder, "state_codes")


def load_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the loaded sheet lines (fields taken by position) to the state totals table
    and returns them."""
    store = TableStore.fresh(spark, "state-totals")
    store.append(load_totals(_lines(spark, folder)), "state_totals")
    return store.read("state_totals")


def state_totals_constant_dollars(spark: SparkSession, folder: str, base_year: int = 2012) -> DataFrame:
    """State totals deflated by the producer food price index, so that census years can be compared."""
    return constant_dollars(*_inputs(spark, folder), prices.producer_price_levels(prices.stored_facts(spark, folder), base_year))


def state_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded state totals with the state's two-letter code, year descending then state code."""
    return report(*_inputs(spark, folder))


def export_state_totals_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the state totals report as CSV with a header and returns the lines read back as text."""
    return export_csv(formatted(state_totals_report(spark, folder)), fresh_folder(spark, "state-totals-csv"))


def first_rows_state_totals(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` rows of the ordered state totals report (all rows when ``n`` is 0)."""
    totals, states = _inputs(spark, folder)
    return first_rows(with_state_codes(totals, states), report_order(), n).select(
        "year", "state_alpha", "price", "cv")


def state_totals_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's summed total and its percent change from the state's previous reported year."""
    return change(*_inputs(spark, folder))


def state_totals_vs_census(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet state totals next to census all-crop state receipts, with their ratio."""
    totals, states = _inputs(spark, folder)
    return versus_census(totals, states, read_table(spark, folder, "census_dump"))


def state_totals_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """State total sheet lines delivered more than once, with copies and sheets."""
    return repeated_lines(read_table(spark, folder, "state_totals_raw"))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_WS = r"'^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$'"


def _t(c: str) -> str:
    return f"regexp_replace({c}, {_WS}, '', 'g')"


LOAD_SQL = f"""
    SELECT * FROM (
        SELECT CASE WHEN regexp_full_match({_t('year')}, '[+-]?[0-9]+') THEN TRY_CAST({_t('year')} AS INTEGER) END AS year,
               CASE WHEN regexp_full_match({_t('state_fips')}, '[+-]?[0-9]+') THEN TRY_CAST({_t('state_fips')} AS INTEGER) END AS state_fips_code,
               CASE WHEN regexp_full_match({_t('price')}, '[+-]?[0-9]+') THEN TRY_CAST({_t('price')} AS BIGINT) END AS price,
               CASE WHEN cv IS NULL OR {_t('cv')} = '' THEN 0.0
                    WHEN {_t('cv')} = '(D)' THEN NULL
                    WHEN regexp_full_match({_t('cv')}, {_DECIMAL}) THEN CAST({_t('cv')} AS DOUBLE) END AS cv
        FROM state_totals_raw
        WHERE price IS NULL OR {_t('price')} <> '(D)')
    WHERE year IS NOT NULL AND state_fips_code IS NOT NULL AND price IS NOT NULL"""

REPORT_SQL = f"""
    SELECT t.year, s.state_alpha, t.price, t.cv
    FROM ({LOAD_SQL}) t JOIN state_codes s ON s.state_fips_code = t.state_fips_code"""

EXPORT_SQL = f"""
    SELECT CAST(year AS VARCHAR) AS year, state_alpha, CAST(price AS VARCHAR) AS price,
           CASE WHEN cv IS NULL THEN NULL
                ELSE regexp_replace(printf('%.10f', cv), '(\\.[0-9]*[1-9])0+$|\\.0+$', '\\1') END AS cv
    FROM ({REPORT_SQL})"""

FIRST_ROWS_SQL = f"""
    SELECT t.year, s.state_alpha, t.price, t.cv
    FROM ({LOAD_SQL}) t JOIN state_codes s ON s.state_fips_code = t.state_fips_code
    ORDER BY t.year DESC, t.state_fips_code, t.price DESC, t.cv NULLS LAST LIMIT 10"""

CHANGE_SQL = f"""
    WITH y AS (SELECT state_alpha, year, sum(price) AS price FROM ({REPORT_SQL}) GROUP BY 1, 2),
         l AS (SELECT *, lag(year) OVER w AS prev_year, lag(price) OVER w AS prev_price
               FROM y WINDOW w AS (PARTITION BY state_alpha ORDER BY year))
    SELECT state_alpha, year, prev_year, CAST(price AS BIGINT) AS price, CAST(prev_price AS BIGINT) AS prev_price,
           CASE WHEN prev_price = 0 THEN NULL ELSE 100.0 * (price - prev_price) / prev_price END AS pct_change
    FROM l WHERE prev_year IS NOT NULL"""

VERSUS_CENSUS_SQL = f"""
    WITH sh AS (SELECT state_alpha, year, CAST(sum(price) AS BIGINT) AS sheet_total FROM ({REPORT_SQL}) GROUP BY 1, 2),
         ce AS (SELECT s.state_alpha, k.year_num AS year, sum(k.value_num) AS census_value
                FROM ({census._kept_rows_sql(census.STATE)}) k JOIN state_codes s ON s.state_fips_code = k.state_num
                WHERE k.short_desc = '{census.RECEIPTS}' AND k.domaincat_desc = 'NOT SPECIFIED'
                  AND k.prodn_practice_desc = 'ALL PRACTICES'
                GROUP BY 1, 2)
    SELECT coalesce(sh.state_alpha, ce.state_alpha) AS state_alpha, coalesce(sh.year, ce.year) AS year,
           sh.sheet_total, ce.census_value,
           CASE WHEN ce.census_value <> 0 THEN sh.sheet_total / ce.census_value END AS ratio
    FROM sh FULL JOIN ce ON sh.state_alpha = ce.state_alpha AND sh.year = ce.year"""

REPEATED_LINES_SQL = f"""
    SELECT {_t('year')} AS year, {_t('state_fips')} AS state_fips, {_t('price')} AS price, {_t('cv')} AS cv,
           count(*) AS copies, count(DISTINCT source_file) AS sheets
    FROM state_totals_raw GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""
