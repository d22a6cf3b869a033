"""Helpers for reading tables as streams and running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from joblens import files, scratch
from joblens.operators.reshape import empty_table
from joblens.schemas import TABLES
from joblens.sources.publishing import current_paths
from joblens.sources.tables import table_path, upsert_table

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream. Supports a single file, a flat or partitioned directory, and data appended by jobs."""
    path = table_path(data_dir, name)
    data_paths = current_paths(spark, path)
    if not data_paths:
        raise FileNotFoundError(f"Table {name} is missing: nothing at {path}")
    if data_paths != [path] or not files.is_directory(spark, path):
        # The file source requires a single directory unless the path is a glob pattern.
        relative_paths = [
            data_path.removeprefix(files.join(data_dir, "")) for data_path in data_paths
        ]
        path = files.join(data_dir, "{" + ",".join(relative_paths) + "}")
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def process_available_batches(
    updates: DataFrame, out_dir: str, name: str, write_fn: Callable[[DataFrame], None]
) -> None:
    """Call ``write_fn`` with the new and updated rows of each micro-batch until all available files are processed.

    An incomplete batch is replayed on the next run, so ``write_fn`` must be idempotent. Failures propagate, and
    earlier writes are not rolled back. Staged data is cleaned up after each batch.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with scratch.scope():
            write_fn(batch_df)

    _run(
        updates.writeStream.outputMode("update").foreachBatch(write_batch),
        out_dir,
        name,
    )


def append_stream_to_table(stream_df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Append all available rows of a stream to the table ``name`` exactly once, and return the table."""
    path = table_path(out_dir, name)
    _run(stream_df.writeStream.format("parquet").option("path", path), out_dir, name)
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def upsert_stream_to_table(updates: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Upsert a streaming aggregation of all available data into the table ``name``, and return the table."""
    spark = updates.sparkSession
    table = upsert_table(spark, out_dir, name)
    process_available_batches(updates, out_dir, name, table.upsert)
    return table.read() if table.exists() else empty_table(spark, updates.schema)


def _run(writer: DataStreamWriter, out_dir: str, name: str) -> None:
    checkpoint_dir = files.join(out_dir, "_checkpoints", name)
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
