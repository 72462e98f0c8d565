"""Stored input tables, read as Parquet from a folder given by the caller."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ids from a row's place in its source: file number in the high bits, row in the file in
# the low 36 bits (68 billion rows per file).
ROW_BITS = 36
LOADED_FILES = "load STRING, file_path STRING, file_id INT"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``. Filters and projections applied later reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_files(df: DataFrame) -> list[str]:
    """Input files of a file scan, as the scan's ``_metadata.file_path`` names them. Taken from the
    list that the driver planned the scan with, so no data are read."""
    return sorted(re.sub(r"^(\w+):///", r"\1:/", path) for path in df.inputFiles())


def register_files(store, df: DataFrame, load: str | None = None) -> DataFrame:
    """Numbers of the input files of one load into ``store`` (file_path, file_id), kept in its table
    ``loaded_files``. Every load gets new numbers, so rows loaded again get new ids; a ``load``
    that was stopped and is repeated gets the numbers that it had. Without ``load`` it is a new one."""
    known = store.read_or_empty("loaded_files", LOADED_FILES).collect()  # a row per file and load
    load = load or f"load {len({r.load for r in known}) + 1}"
    mine = [(r.file_path, r.file_id) for r in known if r.load == load]
    if not mine:
        first = max((r.file_id for r in known), default=0) + 1
        mine = [(path, first + i) for i, path in enumerate(source_files(df))]
        rows = [tuple(r) for r in known] + [(load, *row) for row in mine]
        store.replace(store.spark.createDataFrame(rows, LOADED_FILES), "loaded_files")
    return store.spark.createDataFrame(mine, "file_path STRING, file_id INT")


def with_source_row_id(df: DataFrame, col: str = "row_id", file_numbers: DataFrame | None = None) -> DataFrame:
    """Adds a BIGINT id that names each row by its file and its position in that file.

    ``df`` must be a file scan (it reads the hidden ``_metadata`` column). The id does not
    depend on how the files are split into tasks or on the cluster size, so a job that is
    re-run or resumed gives every row the same id again, and two tables derived from one
    scan never share an id. Files are numbered by path, or by ``file_numbers`` (columns
    file_path, file_id) when a job keeps a registry of the files it has loaded, so that new
    files never reuse a number. The planner sees the size of the file list and broadcasts it
    while it is small.
    """
    if file_numbers is None:
        file_numbers = df.sparkSession.createDataFrame([(path, i) for i, path in enumerate(source_files(df))],
                                                       "file_path STRING, file_id INT")
    files = file_numbers.select(F.col("file_path").alias("_file"), F.col("file_id").alias("_file_no"))
    return (
        df.withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_row_index", F.col("_metadata.row_index"))
        .join(files, "_file")
        .withColumn(col, F.shiftleft(F.col("_file_no").cast("bigint"), ROW_BITS) + F.col("_row_index"))
        .drop("_file", "_file_no", "_row_index")
    )

