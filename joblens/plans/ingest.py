"""Ingest raw responses and scraper files into source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from joblens import scratch
from joblens.concurrency import run_concurrently
from joblens.schemas import listings_table_name
from joblens.sources import board, csv_text, list_pages
from joblens.sources.skipped import report_skipped
from joblens.sources.tables import (
    read_rules,
    read_table,
    read_table_or_empty,
    write_table,
)

# These sites return empty pages when a crawl is blocked, so an empty result must not overwrite the stored table.
_KEPT_IF_EMPTY = ("remote", "anchor")


def ingest_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None, sources: Sequence[str]
) -> dict[str, DataFrame]:
    """Overwrite ``SOURCE_listings`` for each of ``sources``, reading and parsing the payloads once.

    Failed, empty and unreadable payloads are listed in ``SOURCE_skipped``.
    """
    payloads = read_table(spark, data_dir, "payloads").filter(
        col("source").isin(*sources)
    )
    parsed_pages = scratch.stage(
        list_pages.parse_pages(payloads, sources), partition_by="source"
    )

    def write_listings(source: str) -> DataFrame:
        listings = list_pages.source_listings(
            parsed_pages, source, partial(read_rules, spark, data_dir)
        )
        return write_table(
            listings,
            out_dir,
            listings_table_name(source),
            keep_old_if_empty=source in _KEPT_IF_EMPTY,
        )

    def write_skipped(source: str) -> None:
        skipped = parsed_pages.filter((col("source") == source) & isnotnull("problem"))
        report_skipped(
            skipped.select("payload_id", "problem", "url"), out_dir, f"{source}_skipped"
        )

    write_tasks = [
        partial(write_fn, source)
        for write_fn in (write_listings, write_skipped)
        for source in sources
    ]
    return dict(zip(sources, run_concurrently(spark, write_tasks)))


def ingest_feed_rss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw RSS feeds into ``feed_listings``, one row per link."""
    return ingest_sources(spark, data_dir, out_dir, ["feed"])["feed"]


def ingest_remote_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest flat JSON responses into ``remote_listings``, one row per link."""
    return ingest_sources(spark, data_dir, out_dir, ["remote"])["remote"]


def ingest_registry_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest IT jobs from nested JSON responses into ``registry_listings``, one row per link."""
    return ingest_sources(spark, data_dir, out_dir, ["registry"])["registry"]


def ingest_card_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest HTML pages of listing cards into ``card_listings``, one row per link."""
    return ingest_sources(spark, data_dir, out_dir, ["card"])["card"]


def ingest_anchor_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest HTML pages without stable markup into ``anchor_listings``, one row per link."""
    return ingest_sources(spark, data_dir, out_dir, ["anchor"])["anchor"]


def extract_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the IT listing from each board detail page, once per payload."""
    pages = board.board_pages(read_table(spark, data_dir, "payloads"), "detail")
    # Deduplicate after parsing, because a listing is far cheaper to shuffle than its raw page.
    return board.detail_listings(pages, read_rules(spark, data_dir)).distinct()


def read_source_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the scrapers' CSV content into ``source_records`` and list malformed files in ``skipped_files``."""
    split_files = scratch.checkpoint(
        csv_text.split_files(read_table_or_empty(spark, data_dir, "source_files"))
    )
    skipped = split_files.filter(isnotnull("problem")).select(
        "file_id", "source", "problem"
    )
    report_skipped(skipped, out_dir, "skipped_files", warn_about_each=True)
    return write_table(csv_text.parse_records(split_files), out_dir, "source_records")
