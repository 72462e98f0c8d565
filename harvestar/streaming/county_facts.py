"""County census rows normalized into county facts as dump files arrive.

For each micro-batch, in this order: the registry of dump files gets numbers for new
files, the lookups get ids for new texts (existing ids never change), and then the
batch's facts are written into a folder named by the batch number. Lookup and registry
versions are numbered by batch too, so a batch replayed after a restart rewrites the same
versions and the same fact folder: every fact is stored once, with the id it had. Fact ids
are (file number, row in file), as in the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.operators.keys import sized_broadcast
from harvestar.plans import census
from harvestar.sources.store import TableStore
from harvestar.sources.tables import ROW_BITS, read_table
from harvestar.streaming.source import run_until_caught_up, stream_table

FILES_SCHEMA = "file_path STRING, file_id INT"


def _grow(store: TableStore, name: str, schema: str, batch_id: int, build) -> DataFrame:
    """Writes lookup ``name`` for this batch unless a run of the same batch already did."""
    version = batch_id + 1
    if (store.version(name) or 0) < version:
        previous = store.version(name)
        current = store.spark.createDataFrame([], schema) if previous is None else store.read(name)
        store.replace(build(current), name, version=version)
    return store.spark.read.parquet(store.path(name, version))


def _number_files(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Registry with the batch's new files numbered after the known ones. One row per file:
    file metadata, merged on the driver."""
    known = {r.file_path: r.file_id for r in current.collect()}
    next_id = max(known.values(), default=0) + 1
    for row in batch.select(F.col("_file").alias("file_path")).distinct().orderBy("file_path").collect():
        if row.file_path not in known:
            known[row.file_path] = next_id
            next_id += 1
    return current.sparkSession.createDataFrame(sorted(known.items(), key=lambda kv: kv[1]), FILES_SCHEMA)


def apply_batch(store: TableStore, counties: DataFrame, batch: DataFrame, batch_id: int) -> None:
    batch = batch.checkpoint(eager=True)
    registry = _grow(store, "dump_files", FILES_SCHEMA, batch_id, lambda cur: _number_files(cur, batch))
    dims = _grow(store, "lookups", census.DIMENSION_SCHEMA, batch_id,
                 lambda cur: census.extract_dimensions(batch, cur))
    numbered = (batch.join(sized_broadcast(registry.withColumnRenamed("file_path", "_file")), "_file")
                .withColumn("row_id", F.shiftleft(F.col("file_id").cast("bigint"), ROW_BITS) + F.col("_row")))
    rows = census.kept_rows(numbered, census.COUNTY, counties)
    store.append(census.encode_facts(rows, dims, census.COUNTY), "facts_county", partition=f"batch={batch_id}")


def run(spark: SparkSession, dump: DataFrame, counties: DataFrame, store: TableStore) -> DataFrame:
    located = dump.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    writer = located.writeStream.foreachBatch(lambda df, i: apply_batch(store, counties, df, i))
    run_until_caught_up(writer, f"{store.root}/_checkpoint")
    return stored_facts(store)


def stored_facts(store: TableStore) -> DataFrame:
    facts = store.spark.read.parquet(store.path("facts_county")).drop("batch")
    return census.decode_facts(facts, store.read("lookups"))


def stream_county_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the census dump into county facts and returns the stored facts as text."""
    store = TableStore.fresh(spark, "county-facts-stream")
    return run(spark, stream_table(spark, folder, "census_dump"), read_table(spark, folder, "county_codes"), store)
