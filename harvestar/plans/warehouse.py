"""The stored warehouse: every source table loaded into one store, delivery after delivery.

A delivery brings new rows of some or all source tables. Each step of :func:`load_delivery` adds
them to one stored table and is marked done with it; a delivery that was stopped is repeated from
the first unfinished step. Lookups keep the ids that they gave. Facts are written to a folder of
their delivery, which a repeated step overwrites, and take their ids from the numbers of the
delivery's files, which are stored before the first fact. The report views read only stored tables.

Work grows with the delivery, apart from the stored daily series and lookups, which are merged whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.functions import strip_ws
from harvestar.operators.keys import upsert_by_key
from harvestar.plans import census, geocode, oil, prices, publish, state_totals
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table, register_files, with_source_row_id

SOURCES = ("census_dump", "index_matrix", "food_items", "oil_batches", "oil_history", "industry_sheet",
           "state_totals_raw", "state_codes", "county_codes", "geocode_replies")
INDEX_TABLES = {"CPI": "cpi", "PPI": "ppi"}
LEVEL_TABLES = {census.NATIONAL: "national", census.STATE: "state", census.COUNTY: "county"}
# Tables written as a folder per delivery.
APPENDED = (*INDEX_TABLES.values(), "state_bare", *LEVEL_TABLES.values())
TABLES = ("food_item_descriptions", "daily_prices", *census.LOOKUP_TABLES.values(), "naics_descriptions",
          "county_descriptions", "asd_codes", *APPENDED)
AMOUNTS = ("percent_change", "price", "value")


def _merged(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """The stored rows and those of ``rows`` that are new."""
    return store.read(name).unionByName(rows).distinct() if store.exists(name) else rows


def _write(store: TableStore, rows: DataFrame, name: str, delivery: int) -> None:
    store.append(rows, name, partition=f"delivery={delivery}")


def _lookup_table(name: str):
    """Step that stores a source table as it is, unless it is stored already."""
    def step(store: TableStore, delivery: int, tables: Mapping[str, DataFrame], done: str) -> None:
        if not store.exists(name):
            store.replace(tables[name], name, done_step=done)
    return step


def _food_items(store, delivery, tables, done):
    known = store.read("food_item_descriptions") if store.exists("food_item_descriptions") else tables["food_items"]
    store.replace(prices.update_item_dimension(known, tables["index_matrix"]), "food_item_descriptions", done_step=done)


def _index_facts(store, delivery, tables, done):
    matrix = tables["index_matrix"]
    numbered = with_source_row_id(matrix, file_numbers=register_files(store, matrix, done))
    facts = prices.index_facts(prices.latest_sheet_lines(numbered), store.read("food_item_descriptions"))
    for index, table in INDEX_TABLES.items():
        _write(store, facts.where(F.col("index_name") == index), table, delivery)
    store.mark_done(done)


def _daily_prices(store, delivery, tables, done):
    history = tables.get("oil_history", store.spark.createDataFrame([], oil.SERIES_SCHEMA))
    oil.load_daily_prices_job(history, tables["oil_batches"], store, done_step=done)


def _industries(store, delivery, tables, done):
    rows = census.load_industry_codes(tables["industry_sheet"])
    if store.exists("naics_descriptions"):
        rows = upsert_by_key(store.read("naics_descriptions"), rows, ["naics_code"], ["naics_code"])
    store.replace(rows, "naics_descriptions", done_step=done)


def _coordinates(store, delivery, tables, done):
    """All replies so far count, as a later delivery may bring an older reply."""
    replies = store.replace(_merged(store, "geocode_replies", tables["geocode_replies"]), "geocode_replies")
    counties = geocode.backfill(store.read("county_codes"), store.read("state_codes"), geocode.chosen_replies(replies))
    store.replace(counties, "county_descriptions", done_step=done)


def _lookups(store, delivery, tables, done):
    dims = census.extract_dimensions(tables["census_dump"], census.read_lookups(store)).checkpoint(eager=True)
    census.check_unique_ids(dims)
    census.write_lookups(store, dims, done_step=done)


def _districts(store, delivery, tables, done):
    store.replace(_merged(store, "asd_codes", census.district_texts(tables["census_dump"])), "asd_codes", done_step=done)


def _census_facts(store, delivery, tables, done):
    dump, dims = tables["census_dump"], census.read_lookups(store)
    numbered = with_source_row_id(dump, file_numbers=register_files(store, dump, done))
    for level, table in LEVEL_TABLES.items():
        # Only the level's rows leave the scan.
        rows = census.kept_rows(numbered, level, store.read("county_descriptions"))
        _write(store, census.encode_facts(rows, dims, level), table, delivery)
    store.mark_done(done)


def _state_totals(store, delivery, tables, done):
    _write(store, state_totals.load_totals(state_totals.fields_by_position(tables["state_totals_raw"])), "state_bare", delivery)
    store.mark_done(done)


# Each step with the source table that it needs, in order.
STEPS = {
    "states": ("state_codes", _lookup_table("state_codes")),
    "counties": ("county_codes", _lookup_table("county_codes")),
    "food items": ("index_matrix", _food_items),
    "index facts": ("index_matrix", _index_facts),
    "daily prices": ("oil_batches", _daily_prices),
    "industries": ("industry_sheet", _industries),
    "coordinates": ("geocode_replies", _coordinates),
    "lookups": ("census_dump", _lookups),
    "districts": ("census_dump", _districts),
    "census facts": ("census_dump", _census_facts),
    "state totals": ("state_totals_raw", _state_totals),
}


def load_delivery(store: TableStore, delivery: int, tables: Mapping[str, DataFrame], steps: Sequence[str] = tuple(STEPS)) -> None:
    """Adds one delivery, numbered from 1, to the stored tables.

    ``tables`` maps names of ``SOURCES`` to the delivered rows; what is missing brings nothing. The
    first delivery needs all. ``census_dump`` and ``index_matrix`` must be file scans, and each
    sheet must come whole. Steps that this delivery has done before are skipped."""
    for step in steps:
        source, run = STEPS[step]
        done = f"{step}@{delivery}"
        if source in tables and not store.is_done(done):
            run(store, delivery, tables, done)


def stored_table(store: TableStore, name: str) -> DataFrame:
    """A table of the warehouse as its readers see it."""
    return store.read(name).drop("delivery", "_rank", "asd_code_text")


def report_views(store: TableStore) -> dict[str, DataFrame]:
    """The five report views over the stored tables, by name."""
    read = lambda name: stored_table(store, name)
    dims, industries = census.read_lookups(store), read("naics_descriptions")
    states, counties = read("state_codes"), read("county_descriptions")
    facts = reduce(DataFrame.unionByName, [read(t) for t in INDEX_TABLES.values()])
    views = {"pricing_indexes": prices.pricing_indexes(facts, read("food_item_descriptions")),
             "petroleum_prices": oil.petroleum_prices(read("daily_prices"))}
    for level, table in LEVEL_TABLES.items():
        views[f"crop_totals_{table}"] = census.crop_totals(read(table), dims, industries, level, states=states, counties=counties)
    return views


def summary(store: TableStore) -> DataFrame:
    """Rows of every table and view, and the sum of its amounts: name, rows, total."""
    parts = []
    for name, rows in {**{t: stored_table(store, t) for t in TABLES}, **report_views(store)}.items():
        amount = next((c for c in AMOUNTS if c in rows.columns), None)
        total = F.sum(F.col(amount).cast("double")) if amount else F.lit(None).cast("double")
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows"), total.alias("total")).select(F.lit(name).alias("name"), "rows", "total"))
    return reduce(DataFrame.unionByName, parts)


def deliveries_by_year(tables: Mapping[str, DataFrame], year: int) -> list[dict[str, DataFrame]]:
    """Two deliveries: everything up to ``year``, then what ``year`` brought. Producer price sheets come with the second."""
    late = {
        "census_dump": strip_ws("year") == str(year),
        "state_totals_raw": strip_ws("year") == str(year),
        "oil_batches": F.year("loaded_at") == year,
        "index_matrix": F.col("index_name") == "PPI",
    }
    return [{name: rows.where(~late[name]) if name in late else rows for name, rows in tables.items()},
            {name: tables[name].where(is_late) for name, is_late in late.items()}]


def refresh_warehouse(spark: SparkSession, folder: str, year: int = 2017) -> DataFrame:
    """Loads all source tables in two deliveries, registers the report views over the stored tables,
    and accounts for every table and view."""
    store = TableStore.fresh(spark, "warehouse")
    for number, delivery in enumerate(deliveries_by_year({n: read_table(spark, folder, n) for n in SOURCES}, year), 1):
        load_delivery(store, number, delivery)
    publish.register_views(spark, report_views(store))
    return summary(store)
