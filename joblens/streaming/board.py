"""Streaming jobs for the board's pages and scrapes.

No watermarks are used, because rows can arrive weeks late and must still be included. State therefore holds one row
per vacancy or link, and every aggregation is independent of arrival order.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from joblens import scratch
from joblens.functions.links import extract_vacancy_id, build_vacancy_link
from joblens.operators.dedup import keep_last
from joblens.operators.keywords import KeywordRules
from joblens.operators.reshape import union_all, conform_to_schema
from joblens.plans.board import (
    BOARD_COLUMNS,
    with_link_key,
    open_board,
    read_vacancy_rows,
    upsert_batches,
    with_actions,
)
from joblens.schemas import TABLES
from joblens.sources.board import detail_listings, extract_sightings, vacancy_pages
from joblens.sources.tables import read_rules, upsert_table
from joblens.sources.upsert_table import UpsertTable
from joblens.streaming.runner import (
    FILES_PER_BATCH,
    append_stream_to_table,
    process_available_batches,
    upsert_stream_to_table,
    read_stream,
)

log = logging.getLogger(__name__)


def lookup_stored_vacancies(board: UpsertTable, vacancy_ids: DataFrame) -> DataFrame:
    """Look up ``vacancy_ids`` in the board table. ``from_payload`` is set for those sourced only from a detail page."""
    from_payload = when(count("*") == count("payload_id"), F.min("payload_id")).alias(
        "from_payload"
    )
    return (
        read_vacancy_rows(board, vacancy_ids)
        .groupBy("vacancy_id")
        .agg(lit(True).alias("known"), from_payload)
    )


def _can_upsert(payload_id: Column) -> Column:
    """Return whether a detail page may be upserted into the board table.

    Stored links are never refreshed. A row is replaced only if it came from a page itself, and only by a page that
    landed earlier, so the result is independent of processing order.
    """
    return isnull("known") | (payload_id < col("from_payload"))


def _extract_referenced_vacancies(payloads: DataFrame) -> DataFrame:
    """Return each vacancy referenced by the payloads, with a flag for whether it appears on a list page."""
    listed = extract_sightings(payloads).select("vacancy_id", lit(True).alias("listed"))
    fetched = vacancy_pages(payloads).select("vacancy_id", lit(False).alias("listed"))
    return (
        listed.union(fetched).groupBy("vacancy_id").agg(F.max("listed").alias("listed"))
    )


def ingest_batch(
    payloads: DataFrame, rules: KeywordRules, board: UpsertTable, pending: UpsertTable
) -> int:
    """Upsert one batch of pages into ``board`` and return the number of new rows.

    A vacancy needs both a list page and a detail page, and is held in ``pending`` until it has both. The board is
    written first so that retrying the batch after a failure at any point is idempotent. Only the partitions that
    contain the batch's vacancies are read from either table.
    """
    referenced = scratch.stage(_extract_referenced_vacancies(payloads))
    existing = scratch.stage(lookup_stored_vacancies(board, referenced))
    pages = (
        vacancy_pages(payloads)
        .join(existing, "vacancy_id", "left")
        .filter(_can_upsert(col("payload_id")))
    )
    details = detail_listings(pages, rules).select(
        extract_vacancy_id("link").alias("vacancy_id"),
        struct("payload_id", *BOARD_COLUMNS).alias("detail"),
    )
    pending_rows = (
        pending.read_matching(referenced) if pending.exists() else referenced.limit(0)
    )
    vacancies = (
        union_all([referenced, details, pending_rows.withColumn("waited", lit(True))])
        .groupBy("vacancy_id")
        .agg(
            F.min("detail").alias("detail"),
            F.max("listed").alias("listed"),
            F.max("waited").alias("waited"),
        )
        .join(existing, "vacancy_id", "left")
    )
    is_new = isnull("known")
    has_detail = isnotnull("detail")
    is_ready = (
        has_detail & (col("listed") | ~is_new) & _can_upsert(col("detail.payload_id"))
    )
    vacancies, metrics = scratch.stage_with_metrics(
        vacancies, new=count_if(is_new & is_ready)
    )

    rows = (
        vacancies.filter(is_ready)
        .select("vacancy_id", "detail.*")
        .withColumn("link", build_vacancy_link("vacancy_id"))
    )
    board.upsert(
        conform_to_schema(rows, TABLES["board_listings"]), growth=metrics["new"]
    )
    is_pending = is_new & ~is_ready
    resolved_keys = vacancies.filter(col("waited") & ~is_pending).select("vacancy_id")
    pending.upsert(
        vacancies.filter(is_pending).select("vacancy_id", "listed", "detail"),
        removed_keys=resolved_keys,
    )
    return metrics["new"]


def ingest_board_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally load list and detail pages into ``board_listings``, without parsing pages of known links.

    The table in ``out_dir`` is initialized from the one in ``data_dir``, or starts empty. Each batch is one commit.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    board = open_board(spark, data_dir, out_dir)
    pending = upsert_table(spark, out_dir, "board_pending")
    rules = read_rules(spark, data_dir)
    insert_counts = []
    payloads = read_stream(spark, data_dir, "payloads", files_per_batch).filter(
        "source = 'board' AND status = 200"
    )
    process_available_batches(
        payloads,
        out_dir,
        "board_pages",
        lambda batch_df: insert_counts.append(
            ingest_batch(batch_df, rules, board, pending)
        ),
    )
    log.info(
        "The board table has %d rows, %d of them new", board.count(), sum(insert_counts)
    )
    return board.read().select(*BOARD_COLUMNS, "payload_id")


def stream_board_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert new ``board_batches`` files into the board table by link, processing each file once.

    The result matches `upsert_by_link` regardless of the order in which batches arrive.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    batches = read_stream(spark, data_dir, "board_batches", files_per_batch)
    board = open_board(spark, data_dir, out_dir)
    process_available_batches(
        batches, out_dir, "board_upserts", partial(upsert_batches, board)
    )
    return with_actions(board.read())


def deduplicate_vacancy_ids(payloads: DataFrame) -> DataFrame:
    """Return one row per vacancy id, with the payload id of a page that lists it."""
    sightings = extract_sightings(payloads).select("vacancy_id", "payload_id")
    # Stateful deduplication has no partial aggregation, so pre-aggregate to avoid skew from promoted vacancies.
    pre_aggregated = sightings.mapInArrow(_min_payload_id_per_vacancy, sightings.schema)
    return pre_aggregated.dropDuplicates(["vacancy_id"]).select(
        "vacancy_id", build_vacancy_link("vacancy_id").alias("link"), "payload_id"
    )


def _min_payload_id_per_vacancy(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        min_ids = (
            pa.table(batch)
            .group_by("vacancy_id", use_threads=False)
            .aggregate([("payload_id", "min")])
        )
        yield from min_ids.select(["vacancy_id", "payload_id_min"]).rename_columns(
            batch.schema.names
        ).to_batches()


def stream_unseen_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append board vacancy ids from incoming list pages to ``unseen_ids``, deduplicated across all searches."""
    payloads = read_stream(spark, data_dir, "payloads", files_per_batch)
    return append_stream_to_table(
        deduplicate_vacancy_ids(payloads),
        out_dir or scratch.new_folder(spark),
        "unseen_ids",
    )


def get_latest_scrapes(batches: DataFrame) -> DataFrame:
    """Return the latest scrape of each link by event time, with the scrape count in ``scrapes``."""
    scrapes = with_link_key(batches).select(
        "link_key",
        "row_id",
        "scraped_at",
        "title",
        "company",
        "salary_min",
        "salary_max",
        "salary_text",
    )
    return keep_last(
        scrapes, ["link_key"], ["scraped_at", "row_id"], scrapes=count("*")
    )


def stream_latest_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each vacancy's latest scrape into ``board_latest``. Late-arriving older scrapes never overwrite it."""
    batches = read_stream(spark, data_dir, "board_batches", files_per_batch)
    return upsert_stream_to_table(
        get_latest_scrapes(batches),
        out_dir or scratch.new_folder(spark),
        "board_latest",
    )


def compute_fetch_lags(
    payloads: DataFrame, slow_threshold_seconds: int = 3600
) -> DataFrame:
    """Compute the lag between each vacancy's first appearance on a list page and its first detail page.

    Both page types are matched in a single aggregation. A stream-stream join would have to keep every sighting
    in state, and could not report a missing page without a watermark.
    """
    listed = extract_sightings(payloads).select(
        "vacancy_id", col("fetched_at").alias("listed_at")
    )
    fetched = vacancy_pages(payloads).select(
        "vacancy_id", col("fetched_at").alias("detail_at")
    )
    lag = (unix_micros("detail_at") - unix_micros("listed_at")) / 1e6
    state = (
        when(lag.isNull(), "missing")
        .when(lag > slow_threshold_seconds, "slow")
        .otherwise("prompt")
    )
    return (
        union_all([listed, fetched])
        .groupBy("vacancy_id")
        .agg(
            F.min("listed_at").alias("listed_at"), F.min("detail_at").alias("detail_at")
        )
        .filter(isnotnull("listed_at"))
        .withColumns({"lag_seconds": lag, "state": state})
    )


def stream_detail_fetch_lag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each listed vacancy's fetch lag into ``detail_fetch_lag``, flagging detail pages still missing."""
    payloads = read_stream(spark, data_dir, "payloads", files_per_batch)
    return upsert_stream_to_table(
        compute_fetch_lags(payloads),
        out_dir or scratch.new_folder(spark),
        "detail_fetch_lag",
    )
