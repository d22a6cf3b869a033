"""Incrementally load the tables of the five list sources, parsing each page only once.

The batch ingest jobs parse the full history. Here each micro-batch parses its own pages and reads only the partitions
that contain their links. Known links are looked up in the tables, so there is no streaming state to grow or be lost.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from joblens import scratch
from joblens.concurrency import run_concurrently
from joblens.operators.keywords import KeywordRules
from joblens.operators.reshape import join_null_safe, empty_table, union_all
from joblens.schemas import (
    INT,
    LISTING_COLUMNS,
    LONG,
    TEXT,
    listings_table_name,
    struct,
)
from joblens.sources import list_pages
from joblens.sources.tables import read_rules, upsert_table
from joblens.sources.upsert_table import UpsertTable
from joblens.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_stream,
)

log = logging.getLogger(__name__)

_ARRIVAL_ORDER_FIELDS = dict(payload_id=LONG, item_no=INT)
_ALL_SOURCE_FIELDS = {
    name: dtype
    for source in list_pages.READERS
    for name, dtype in LISTING_COLUMNS[source].items()
}
_UNIFIED_LISTING_SCHEMA = struct(
    **dict(source=TEXT, link=TEXT) | _ALL_SOURCE_FIELDS | _ARRIVAL_ORDER_FIELDS
)


def upsert_earliest_listings(listings: DataFrame, table: UpsertTable) -> int:
    """Upsert ``listings`` (one per link) that are new or landed before the stored row, and return the insert count.

    Later duplicates of a link are not written, so the upsert is idempotent and independent of batch order.
    The table is not created until there is a listing to write, because a blocked crawl must not shadow an earlier one.
    """
    listings, metrics = scratch.stage_with_metrics(listings, new=count("*"))
    if not metrics["new"]:
        return 0
    if table.exists():
        existing = table.read_matching(listings).select(
            "link", F.struct(*_ARRIVAL_ORDER_FIELDS).alias("stored")
        )
        is_new = isnull("stored")
        updates = join_null_safe(listings, existing, ["link"], "left").filter(
            is_new | (F.struct(*_ARRIVAL_ORDER_FIELDS) < col("stored"))
        )
        listings, metrics = scratch.stage_with_metrics(updates, new=count_if(is_new))
    table.upsert(listings.drop("stored"), growth=metrics["new"])
    return metrics["new"]


def ingest_list_batch(
    payloads: DataFrame,
    rules: KeywordRules,
    tables: Mapping[str, UpsertTable],
    skipped: UpsertTable,
) -> dict[str, int]:
    """Upsert one batch of pages into the per-source ``tables`` and return the number of new links per source.

    Failed, empty and unparseable payloads are recorded in ``skipped``. Each table commits independently, and
    retrying the batch after a failure at any point is idempotent.
    """
    pages = scratch.stage(
        list_pages.parse_pages(payloads, list(tables)), partition_by="source"
    )

    def upsert_source_listings(source: str) -> int:
        with scratch.scope():
            return upsert_earliest_listings(
                list_pages.source_listings(pages, source, lambda: rules), tables[source]
            )

    bad_payloads = (
        pages.filter(isnotnull("problem"))
        .select("payload_id", "source", "problem", "url")
        .distinct()
    )
    tasks = [
        *(partial(upsert_source_listings, source) for source in tables),
        partial(skipped.upsert, bad_payloads),
    ]
    return dict(zip(tables, run_concurrently(payloads.sparkSession, tasks)))


def stream_source_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally load incoming responses into the five list source tables, parsing each response once.

    The tables match the output of the five batch ingest jobs regardless of arrival order, and the merge can read either.
    Unusable responses are recorded in ``skipped_payloads``. Returns the union of the tables with a ``source`` column.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    tables = {
        source: upsert_table(spark, out_dir, listings_table_name(source))
        for source in list_pages.READERS
    }
    rules = read_rules(spark, data_dir)
    skipped = upsert_table(spark, out_dir, "skipped_payloads")
    insert_counts = Counter()

    def process_batch(batch_df: DataFrame) -> None:
        insert_counts.update(ingest_list_batch(batch_df, rules, tables, skipped))

    payloads = read_stream(spark, data_dir, "payloads", files_per_batch).filter(
        col("source").isin(*tables)
    )
    process_available_batches(payloads, out_dir, "list_pages", process_batch)
    existing_tables = {
        source: table for source, table in tables.items() if table.exists()
    }
    for source, table in existing_tables.items():
        log.info(
            "The %s table has %d rows, %d of them new",
            source,
            table.count(),
            insert_counts[source],
        )
    source_dfs = (
        table.read().withColumn("source", lit(source))
        for source, table in existing_tables.items()
    )
    return union_all([empty_table(spark, _UNIFIED_LISTING_SCHEMA), *source_dfs])
