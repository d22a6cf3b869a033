"""Jobs that append merged postings to the archive that the reports read."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from joblens import scratch
from joblens.operators.ordered import slice_evenly, with_running_total
from joblens.operators.reshape import conform_to_schema
from joblens.plans.archive import ARCHIVE
from joblens.plans.merge import merge_stored_sources
from joblens.schemas import TABLES
from joblens.sources import publishing
from joblens.sources.tables import (
    read_table,
    read_table_or_empty,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

# Two weekly collections, and a replay of the first.
COLLECTION_TIMES = tuple(
    datetime(2026, 1, day, tzinfo=timezone.utc) for day in (12, 19, 12)
)


def with_row_number(postings: DataFrame) -> DataFrame:
    """Add ``number``, a 1-based row number ordered by URL."""
    numbered = with_running_total(
        slice_evenly(postings.withColumn("one", lit(1)), [], ["url"]),
        [],
        ["url"],
        "one",
    )
    return numbered.select(*postings.columns, col("running_total").alias("number"))


def archive_collections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timestamps: Sequence[datetime] = COLLECTION_TIMES,
) -> DataFrame:
    """Merge the sources and append the postings once for each of ``timestamps`` that is not yet archived.

    Returns the archive in ``out_dir``, which is initialized from ``data_dir`` if missing. Each collection is
    appended atomically, with ids greater than all existing ones.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    path = table_path(out_dir, ARCHIVE)
    if not publishing.current_paths(spark, path):
        write_table(read_table_or_empty(spark, data_dir, ARCHIVE), out_dir, ARCHIVE)

    with scratch.scope():
        postings = with_row_number(merge_stored_sources(spark, data_dir).postings())
        postings, metrics = scratch.stage_with_metrics(postings, rows=count("*"))
        for timestamp in timestamps:
            version = publishing.get_versioned_folder(spark, path).latest()
            aggregates = (
                count("*"),
                F.max("posting_id"),
                count_if(col("collected_at") == timestamp),
            )
            total_count, max_id, archived_count = (
                read_table(spark, out_dir, ARCHIVE).agg(*aggregates).first()
            )
            added_count = 0 if archived_count else metrics["rows"]
            if added_count:
                metadata = {
                    "posting_id": col("number") + (max_id or 0),
                    "collected_at": lit(timestamp),
                }
                publishing.append(
                    conform_to_schema(postings.withColumns(metadata), TABLES[ARCHIVE]),
                    path,
                    version,
                )
            log.info(
                "Collection of %s: %d rows added, %d in all",
                timestamp,
                added_count,
                total_count + added_count,
            )
    return read_table(spark, out_dir, ARCHIVE)


def archive_postings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    collected_at: datetime | None = None,
) -> DataFrame:
    """Merge the sources and append the postings to the ``posting_archive`` in ``out_dir``, which the analyses read.

    The job is idempotent for a given ``collected_at``, which defaults to the current time.
    """
    return archive_collections(
        spark, data_dir, out_dir, [collected_at or datetime.now(timezone.utc)]
    )
