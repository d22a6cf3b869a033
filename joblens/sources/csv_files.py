"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import StringType, StructType

from joblens import files, scratch
from joblens.concurrency import run_concurrently
from joblens.operators.reshape import empty_table, union_all
from joblens.schemas import SOURCES, listings_table_name
from joblens.sources import publishing
from joblens.sources.listing import TextFiles, scan_text_files

log = logging.getLogger(__name__)

# By default, Spark escapes quotes with a backslash, trims values on write and ends a record at every line break.
_WRITE_OPTIONS = dict(
    header=True,
    escape='"',
    lineSep="\n",
    emptyValue="",
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)
_READ_OPTIONS = dict(header=True, escape='"', multiLine=True)


def csv_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.csv")


def scan_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header. Without a schema, all columns are strings."""
    return spark.read.csv(path, schema=schema, enforceSchema=False, **_READ_OPTIONS)


def scan_source_files(spark: SparkSession, folder: str) -> TextFiles:
    """Scan the scraper files ``SOURCE/*.csv`` and ``SOURCE_listings.csv``, adding ``source`` to both DataFrames."""

    def scan(source: str) -> TextFiles:
        candidate_paths = (
            files.join(folder, source),
            csv_path(folder, listings_table_name(source)),
        )
        existing_paths = [path for path in candidate_paths if files.exists(spark, path)]
        if not existing_paths:
            log.warning("Skipped source %s: it has no files in %s", source, folder)
        text_files = scan_text_files(spark, existing_paths, "*.csv")
        return TextFiles(
            *(df.select(lit(source).alias("source"), "*") for df in text_files)
        )

    return TextFiles(
        *map(
            union_all,
            zip(
                *run_concurrently(spark, [partial(scan, source) for source in SOURCES])
            ),
        )
    )


def write_csv(
    rows: DataFrame,
    folder: str | None,
    name: str,
    byte_order_mark: bool = False,
    folder_per: str | None = None,
) -> DataFrame:
    """Publish a new version of ``NAME.csv`` unless ``rows`` is empty, and return the data as read back from disk.

    CSV does not distinguish empty strings from nulls, and line breaks within values are normalized to LF. Spreadsheets
    need ``byte_order_mark`` to detect UTF-8. If ``folder_per`` is set, the output is partitioned by that column and
    all partitions are published together.
    """
    spark = rows.sparkSession
    path = csv_path(folder or scratch.new_folder(spark), name)
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    output_df = rows.withColumns(
        {column: _normalize_line_endings(column) for column in string_columns}
    )
    if byte_order_mark:
        first_column = next(column for column in rows.columns if column != folder_per)
        output_df = output_df.withColumnRenamed(first_column, "\ufeff" + first_column)
    if folder_per:
        output_df = output_df.hint("rebalance", col(folder_per))

    def save(writer: DataFrameWriter, target_path: str) -> None:
        (writer.partitionBy(folder_per) if folder_per else writer).csv(
            target_path, **_WRITE_OPTIONS
        )

    published_path = publishing.replace(output_df, path, save, keep_old_if_empty=True)
    if not published_path:
        return empty_table(spark, rows.schema)
    log.info("The files of %s.csv are in %s", name, published_path)
    return scan_csv(spark, published_path, rows.schema)


def _normalize_line_endings(column: str) -> Column:
    return replace(replace(column, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
