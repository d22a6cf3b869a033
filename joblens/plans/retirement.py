"""Retire closed vacancies from the board table, since scraping never removes rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_micros

from joblens import scratch
from joblens.plans.board import BOARD_COLUMNS, open_board, read_vacancy_rows
from joblens.sources.board import extract_sightings
from joblens.sources.tables import read_table, upsert_table
from joblens.sources.upsert_table import UpsertTable

log = logging.getLogger(__name__)

ABSENT_DAYS = 28

_MICROS_PER_DAY = 86_400_000_000


def closed_vacancies(
    sightings: DataFrame, absent_days: float = ABSENT_DAYS
) -> DataFrame:
    """Return vacancies whose ``last_listed_at`` is more than ``absent_days`` before the latest sighting overall.

    The cutoff is based on crawl time, so a stalled crawler does not cause vacancies to close. Sightings with a null
    timestamp are ignored.
    """
    last_seen = sightings.groupBy("vacancy_id").agg(
        F.max("fetched_at").alias("last_listed_at")
    )
    last_seen_micros = unix_micros("last_listed_at")
    last_seen, metrics = scratch.stage_with_metrics(
        last_seen, latest=F.max(last_seen_micros)
    )
    return last_seen.filter(
        last_seen_micros
        < lit(metrics["latest"]).cast("long") - round(absent_days * _MICROS_PER_DAY)
    )


def retire_vacancies(
    closed: DataFrame, board: UpsertTable, retired: UpsertTable
) -> int:
    """Move the rows of ``closed`` vacancies, including all link variants, to ``retired`` and return the row count.

    Rows are upserted into ``retired`` before being deleted from ``board``, so a failure in between loses no data and
    a rerun completes the move. Partitions without a closed vacancy are neither read nor written.
    """
    rows = (
        read_vacancy_rows(board, closed)
        .select(*BOARD_COLUMNS, "vacancy_id")
        .join(closed, "vacancy_id")
    )
    rows, metrics = scratch.stage_with_metrics(
        rows.select(*BOARD_COLUMNS, *closed.columns), rows=count("*")
    )
    retired.upsert(rows)
    board.delete(rows, growth=-metrics["rows"])
    return metrics["rows"]


def retire_board_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    absent_days: float = ABSENT_DAYS,
) -> DataFrame:
    """Move vacancies that no longer appear on list pages from the board table to ``board_retired``.

    A stored vacancy that never appeared on a list page is retained, since there is no evidence that it has closed.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    sightings = extract_sightings(read_table(spark, data_dir, "payloads"))
    board = open_board(spark, data_dir, out_dir)
    retired = upsert_table(spark, out_dir, "board_retired")
    with scratch.scope():
        retired_count = retire_vacancies(
            closed_vacancies(sightings, absent_days), board, retired
        )
    log.info(
        "Retired %d rows; the board table has %d left", retired_count, board.count()
    )
    return retired.read()
