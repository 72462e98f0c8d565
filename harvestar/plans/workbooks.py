"""Delivered workbooks of price indexes, daily prices and industry codes, loaded into their tables.

All workbooks are decoded once into a stored table of sheet lines. ``kind`` then sends each line to
the load whose rules it follows, and every workbook is accounted for, also one that can't be opened.
Line 1 of a sheet is its header.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.functions import parse_decimal, parse_int, strip_ws
from harvestar.operators.keys import last_per_key
from harvestar.plans import census, oil, prices
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table, register_files, with_source_row_id
from harvestar.sources.workbook import decode_workbooks

INDEX, DAILY, CODES = "price_index", "daily_price", "industry_codes"
FILE_COLUMNS = ("file_id", "file_name", "kind", "target", "delivered_at")


def _cell(position: int) -> Column:
    return F.get("cells", F.lit(position))


def decode_files(files: DataFrame) -> DataFrame:
    """Sheet lines of every workbook with what the delivery says about it."""
    return decode_workbooks(files, "file_id").join(files.select(*FILE_COLUMNS), "file_id")


def index_changes(lines: DataFrame) -> DataFrame:
    """Yearly changes of price index workbooks. The header names a year per column; a column without a
    year is left out. A label's last line in a workbook counts, with blank cells."""
    sheets = lines.where(F.col("kind") == INDEX)
    years = (sheets.where("row_number = 1").select("file_id", F.posexplode("cells").alias("place", "year"))
             .withColumn("year", parse_int(F.regexp_replace(strip_ws("year"), r"\.0$", ""))).where("place > 0 and year is not null")
             .groupBy("file_id").agg(F.collect_list(F.struct("place", "year")).alias("years")))
    labelled = sheets.where((F.col("row_number") > 1) & (strip_ws(_cell(0)) != "")).withColumn("label", _cell(0))
    last = last_per_key(labelled.select("file_id", "label", "row_number", "file_name", "target", "cells", "row_id"), ["file_id", "label"], ["row_number"])
    return (last.join(years, "file_id").withColumn("y", F.explode("years"))
            .select("file_id", F.col("file_name").alias("source_file"), F.col("target").alias("index_name"), "row_id",
                    F.col("label").alias("food_item_description"), F.col("y.year").alias("year"),
                    parse_decimal(strip_ws(F.get("cells", F.col("y.place")))).alias("percent_change")))


def daily_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of daily price workbooks as delivery rows."""
    return lines.where((F.col("kind") == DAILY) & (F.col("row_number") > 1)).select(
        F.col("file_id").alias("batch_id"), F.col("row_number").alias("line_no"), F.col("target").alias("series"),
        _cell(0).alias("day"), _cell(1).alias("price"), F.col("delivered_at").cast("timestamp_ntz").alias("loaded_at"))


def industry_lines(lines: DataFrame) -> DataFrame:
    """Lines of industry code workbooks; a later workbook's lines rank above an earlier one's."""
    return lines.where((F.col("kind") == CODES) & (F.col("row_number") > 1)).select(
        "file_id", "row_number", _cell(0).alias("naics_code"), _cell(1).alias("naics_title"),
        F.struct("delivered_at", "file_id", "row_number").alias("sheet_row"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that no load takes, with the reason, by file and line number."""
    body = lines.where("row_number > 1")
    deliveries = oil.parse_deliveries(body.withColumns({"day": _cell(0), "price": _cell(1)}))
    code = parse_int(F.regexp_replace(strip_ws(_cell(0)), r"\.0$", ""))
    reason = (F.when((F.col("kind") == INDEX) & (F.coalesce(strip_ws(_cell(0)), F.lit("")) == ""), "no_label")
              .when(F.col("kind") == DAILY, F.col("reason"))
              .when((F.col("kind") == CODES) & code.isNull(), "bad_code"))
    return (deliveries.withColumn("reason", reason).where("reason is not null")
            .select("file_id", "file_name", "row_number", "cells", "reason"))


def accounts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per workbook: whether it could be read, what it holds by itself, and its rejected lines."""
    daily = oil.parse_deliveries(daily_deliveries(lines)).where("reason is null")
    days = last_per_key(daily.select(F.col("batch_id").alias("file_id"), "day_date", "line_no", F.col("price_num").alias("amount")),
                        ["file_id", "day_date"], ["line_no"])
    codes = industry_lines(lines).withColumn("code", parse_int(F.regexp_replace(strip_ws("naics_code"), r"\.0$", ""))).where("code is not null")
    held = reduce(DataFrame.unionByName, [
        index_changes(lines).select("file_id", F.col("percent_change").alias("amount")), days.select("file_id", "amount"),
        codes.select("file_id", "code").distinct().select("file_id", F.lit(None).cast("double").alias("amount"))])
    loaded = held.groupBy("file_id").agg(F.count(F.lit(1)).alias("loaded"), F.sum("amount").alias("value_total"))
    rejected = rejected_lines(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected"))
    damaged = lines.where("error is not null").select("file_id", F.lit(False).alias("readable"))
    return (files.select("file_id", "file_name", "kind", "target").join(damaged, "file_id", "left")
            .join(loaded, "file_id", "left").join(rejected, "file_id", "left").fillna(0, ["loaded", "rejected"]).fillna(True, ["readable"])
            .select("file_id", "file_name", "kind", "target", "readable", "loaded", "rejected", "value_total"))


def load_workbooks_job(files: DataFrame, items: DataFrame, history: DataFrame, store: TableStore) -> DataFrame:
    """Loads delivered workbooks (file_id, file_name, kind, target, delivered_at, content) into the tables of
    ``store`` and returns the account of every file.

    Index facts are appended, with codes from the item dimension, which gets new labels. Daily prices are
    upserted into the stored series, in which the latest delivery wins. The industry lookup takes each
    code from the latest workbook. ``items`` and ``history`` count where the store has no such table yet."""
    staged = store.replace(decode_files(files), "workbook_lines")
    lines = with_source_row_id(staged, file_numbers=register_files(store, staged))
    changes = index_changes(lines)
    if store.exists("food_items"):
        items = store.read("food_items")
    labels = changes.select(F.col("food_item_description").alias("item_label"))
    items = store.replace(prices.update_item_dimension(items, labels), "food_items")
    facts = prices.item_facts(changes, items)
    for index_name, table in prices.FACT_TABLES.items():
        store.append(facts.where(F.col("index_name") == index_name), table)
    oil.load_daily_prices_job(history, daily_deliveries(lines), store)
    store.replace(census.load_industry_codes(industry_lines(lines)), "industries")
    store.replace(rejected_lines(lines), "workbook_quarantine")
    return accounts(files, lines)


def load_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all delivered workbooks into new tables and accounts for every file."""
    return load_workbooks_job(read_table(spark, folder, "workbook_files"), read_table(spark, folder, "food_items"),
                              read_table(spark, folder, "oil_history"), TableStore.fresh(spark, "workbooks"))


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """First sheet of every delivered workbook: file_id, file_name, row_number, cells, and the error of a
    file that can't be opened."""
    return decode_files(read_table(spark, folder, "workbook_files")).select("file_id", "file_name", "row_number", "cells", "error")
