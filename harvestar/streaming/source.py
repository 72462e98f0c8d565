"""Streaming reads of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Part files of a table that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streams ``<folder>/<name>.parquet`` (a file or a folder of part files) with the
    table's own schema, ``files_per_batch`` files at a time; new part files arrive as new
    micro-batches."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    if not any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return stream_folder(spark, path, table.schema, files_per_batch)
    # A stream can only watch a folder, so a table of one file is picked from its folder.
    return spark.readStream.schema(table.schema).option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Streams a folder of Parquet files with a given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Starts a streaming write that processes everything available, then stops. Started
    again with the same checkpoint, it continues after the last committed batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def start_stream(writer, checkpoint: str, interval: str = "1 minute"):
    """Starts a streaming write that keeps running, one micro-batch per ``interval``, and
    returns its query handle (stop it with ``query.stop()``). Restarted with the same
    checkpoint, it continues after the last committed batch."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
