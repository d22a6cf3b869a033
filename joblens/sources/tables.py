"""Read and write stored tables.

A data folder stores a table as ``NAME.parquet`` if it was landed there, as ``NAME.parquet.versions`` if a job overwrites
or appends to it, and as ``NAME.commits`` if it is upserted. If several layouts exist, the last listed takes precedence.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col

from joblens import files, scratch, starter_lookups
from joblens.functions.links import extract_stored_vacancy_id
from joblens.operators.keywords import KeywordRules
from joblens.operators.reshape import empty_table, conform_to_schema
from joblens.schemas import SOURCES, TABLES, UPSERT_KEYS, listings_table_name
from joblens.sources import publishing
from joblens.sources.upsert_table import PARTITION_ROWS, UpsertTable

log = logging.getLogger(__name__)

PARTITION_ROWS_SETTING = "spark.joblens.upsert.partitionRows"
UPSERT_TABLE_SUFFIX = ".commits"

# Lookup keys used by streaming micro-batches. All URL variants of a vacancy are co-located.
_LOOKUP_KEYS = {
    "board_listings": lambda: coalesce(extract_stored_vacancy_id("link"), "link"),
    "live_candidates": lambda: col("url"),
}


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def upsert_table(spark: SparkSession, folder: str, name: str) -> UpsertTable:
    lookup_key = _LOOKUP_KEYS[name]() if name in _LOOKUP_KEYS else None
    partition_rows = int(spark.conf.get(PARTITION_ROWS_SETTING, str(PARTITION_ROWS)))
    return UpsertTable(
        spark,
        files.join(folder, name + UPSERT_TABLE_SUFFIX),
        UPSERT_KEYS[name],
        lookup_key,
        partition_rows,
    )


def find_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table, applying its declared schema if it has one. Return None if the table does not exist."""
    schema = TABLES.get(name)
    if name in UPSERT_KEYS and (table := upsert_table(spark, folder, name)).exists():
        return conform_to_schema(table.read(), schema) if schema else table.read()
    paths = publishing.current_paths(spark, table_path(folder, name))
    if not paths:
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(*paths)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = find_table(spark, folder, name)
    if df is None:
        raise FileNotFoundError(
            f"Table {name} is missing: nothing at {table_path(folder, name)}"
        )
    return df


def read_table_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = find_table(spark, folder, name)
    if df is None:
        log.warning("Table %s is missing from %s and counts as empty", name, folder)
        return empty_table(spark, TABLES[name])
    return df


def read_sources(
    spark: SparkSession, folder: str, sources: Iterable[str] = SOURCES
) -> dict[str, DataFrame]:
    return {
        source: read_table_or_empty(spark, folder, listings_table_name(source))
        for source in sources
    }


def read_rules(spark: SparkSession, folder: str) -> KeywordRules:
    rules_df = _find_lookup(spark, folder, "specialty_rules")
    return KeywordRules(
        starter_lookups.specialty_rules(spark) if rules_df is None else rules_df
    )


def read_location_names(spark: SparkSession, folder: str) -> DataFrame | None:
    return _find_lookup(spark, folder, "location_names")


def _find_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    lookup_df = find_table(spark, folder, name)
    if lookup_df is None:
        log.warning("Table %s is missing from %s; using the built-in one", name, folder)
    return lookup_df


def write_table(
    rows: DataFrame, folder: str | None, name: str, keep_old_if_empty: bool = False
) -> DataFrame:
    """Overwrite a table and return its new rows. Without ``folder``, the table only lasts until the application ends."""
    spark = rows.sparkSession
    if (
        folder
        and name in UPSERT_KEYS
        and (table := upsert_table(spark, folder, name)).exists()
    ):
        # The upsert layout takes precedence on read, so it would shadow rows written to the versioned layout.
        rows = scratch.stage(rows)
        if keep_old_if_empty and rows.isEmpty():
            log.warning("No rows for %s; the old output stays", table.path)
        else:
            table.replace(rows)
        return rows
    path = table_path(folder or scratch.new_folder(spark), name)
    written_path = publishing.replace(
        rows, path, DataFrameWriter.parquet, keep_old_if_empty
    )
    return (
        spark.read.schema(rows.schema).parquet(written_path)
        if written_path
        else empty_table(spark, rows.schema)
    )
