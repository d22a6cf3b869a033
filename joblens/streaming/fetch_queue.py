"""Incrementally maintain the crawler's fetch queue as pages arrive.

The streaming query is stateless. State is persisted in upsert tables, and each batch reads only the partitions that
contain its vacancies.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from joblens import scratch
from joblens.functions.links import build_vacancy_link
from joblens.operators.reshape import empty_table, union_all, conform_to_schema
from joblens.plans.board import open_board, read_vacancy_rows
from joblens.schemas import LONG, TEXT, TIME, struct
from joblens.sources.board import extract_sightings, vacancy_pages
from joblens.sources.tables import upsert_table
from joblens.sources.upsert_table import UpsertTable
from joblens.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_stream,
)

log = logging.getLogger(__name__)

QUEUE_SCHEMA = struct(
    vacancy_id=TEXT, link=TEXT, first_payload_id=LONG, last_listed_at=TIME
)


def update_queue(
    payloads: DataFrame, board: UpsertTable, fetched: UpsertTable, queue: UpsertTable
) -> None:
    """Enqueue the batch's listed vacancies that are neither stored nor fetched, and dequeue those that now are.

    ``fetched`` tracks every vacancy with a detail page, so one that the board table rejected, or whose list page
    arrives late, is not requeued. The update is idempotent and independent of page order.
    """
    listed = extract_sightings(payloads).select(
        "vacancy_id", "payload_id", "fetched_at"
    )
    listed = listed.toDF("vacancy_id", "first_payload_id", "last_listed_at")
    referenced = scratch.stage(
        _aggregate_by_vacancy(
            [listed, _flag_vacancies(vacancy_pages(payloads), "landed")], "landed"
        )
    )

    already_fetched = (
        fetched.read_matching(referenced) if fetched.exists() else referenced.limit(0)
    )
    queued = (
        queue.read_matching(referenced)
        if queue.exists()
        else empty_table(referenced.sparkSession, QUEUE_SCHEMA)
    )
    status_dfs = [
        referenced,
        _flag_vacancies(read_vacancy_rows(board, referenced), "stored"),
        _flag_vacancies(already_fetched, "remembered"),
        queued.withColumn("waiting", lit(True)),
    ]
    vacancies = scratch.stage(
        _aggregate_by_vacancy(status_dfs, "landed", "stored", "remembered", "waiting")
    )

    fetched.upsert(vacancies.filter("landed AND NOT remembered").select("vacancy_id"))
    is_done = col("landed") | col("stored") | col("remembered")
    to_fetch = conform_to_schema(
        vacancies.filter(~is_done).withColumn("link", build_vacancy_link("vacancy_id")),
        QUEUE_SCHEMA,
    )
    queue.upsert(
        to_fetch,
        removed_keys=vacancies.filter(is_done & col("waiting")).select("vacancy_id"),
    )


def _flag_vacancies(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select("vacancy_id", lit(True).alias(flag_col))


def _aggregate_by_vacancy(dfs: list[DataFrame], *flag_cols: str) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy("vacancy_id")
        .agg(
            F.min("first_payload_id").alias("first_payload_id"),
            F.max("last_listed_at").alias("last_listed_at"),
            *[(count_if(flag_col) > 0).alias(flag_col) for flag_col in flag_cols],
        )
    )


def stream_fetch_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``fetch_queue``, the listed board vacancies whose detail page has not been fetched yet.

    A vacancy is dequeued when its page arrives with status 200 and a body. It stays queued after a failed fetch.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    payloads = read_stream(spark, data_dir, "payloads", files_per_batch).filter(
        "source = 'board' AND status = 200"
    )
    board = open_board(spark, data_dir, out_dir)
    fetched, queue = (
        upsert_table(spark, out_dir, name)
        for name in ("fetched_vacancies", "fetch_queue")
    )
    process_available_batches(
        payloads,
        out_dir,
        "fetch_queue",
        lambda batch_df: update_queue(batch_df, board, fetched, queue),
    )
    if not queue.exists():
        return empty_table(spark, QUEUE_SCHEMA)
    log.info("%d vacancies wait for their detail page", queue.count())
    return queue.read()
