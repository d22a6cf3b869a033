"""Build postings and salary alerts from incoming listings, without waiting for the next full merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from joblens import scratch
from joblens.operators.dedup import keep_first
from joblens.operators.keywords import KeywordRules
from joblens.operators.quantiles import group_quantiles
from joblens.operators.reshape import empty_table, union_all
from joblens.plans.archive import read_postings
from joblens.plans.listings import assess, conform_source, is_eligible
from joblens.schemas import POSTING_COLUMNS, TABLES
from joblens.sources import list_pages
from joblens.sources.tables import read_rules, upsert_table
from joblens.sources.upsert_table import UpsertTable
from joblens.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    upsert_stream_to_table,
    read_stream,
)

# Excludes the feed, which has no salary data, and the board, whose listings need their detail pages.
LIVE_SOURCES = ("remote", "registry", "card", "anchor")


def update_postings(
    updates: DataFrame,
    rules: KeywordRules,
    candidates: UpsertTable,
    postings: UpsertTable,
) -> None:
    """Upsert the links whose earliest listing changed, and recompute the posting for each affected url.

    A late-arriving page can replace a published listing with a rejected one. The url then falls back to the next
    source by priority or is deleted, which is why unselected listings are retained in ``candidates``.
    """
    updates = scratch.stage(updates)
    listings = union_all(
        conform_source(
            updates.filter(col("source") == source),
            source,
            ["payload_id", "item_no"],
            keep=["link"],
        )
        for source in LIVE_SOURCES
    )
    assessed = assess(listings, rules).select(
        "link", "position", (~is_eligible()).alias("rejected"), *POSTING_COLUMNS
    )
    assessed = scratch.stage(assessed)
    candidates.upsert(assessed)

    best_per_url = scratch.stage(
        keep_first(
            candidates.read_matching(assessed), ["url"], ["rejected", "position"]
        )
    )
    postings.upsert(
        best_per_url.filter(~col("rejected")).select(*POSTING_COLUMNS),
        removed_keys=best_per_url.filter(col("rejected")).select("url"),
    )


def stream_postings_from_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse, validate and classify incoming list responses into ``live_postings``, one row per url.

    Outlier removal and deduplication by title and company need the full dataset, so they are left to the full merge.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    rules = read_rules(spark, data_dir)
    candidates, postings = (
        upsert_table(spark, out_dir, name)
        for name in ("live_candidates", "live_postings")
    )

    payloads = read_stream(spark, data_dir, "payloads", files_per_batch).filter(
        col("source").isin(*LIVE_SOURCES)
    )
    pages = list_pages.parse_pages(payloads, LIVE_SOURCES)
    earliest_listings = list_pages.deduplicate_by_link(
        list_pages.drop_non_it_listings(list_pages.explode_listings(pages), rules)
    )
    process_available_batches(
        earliest_listings,
        out_dir,
        "live_postings",
        lambda batch_df: update_postings(batch_df, rules, candidates, postings),
    )
    return (
        postings.read() if postings.exists() else empty_table(spark, TABLES["postings"])
    )


def compute_salary_benchmarks(postings: DataFrame, quantile: float = 0.9) -> DataFrame:
    return group_quantiles(
        postings, ["specialty"], "salary_mid", benchmark=quantile
    ).drop("n")


def build_salary_alerts(
    batches: DataFrame, benchmarks: DataFrame, rules: KeywordRules
) -> DataFrame:
    """Return the first valid scrape per url whose salary exceeds the benchmark for its specialty."""
    listings = assess(
        conform_source(batches, "board", ["row_id"], keep=["row_id"]), rules
    ).filter(is_eligible())
    # Safe to broadcast: at most one row per rule label, and the size of the rule set is already validated.
    benchmarks = broadcast(benchmarks.filter(col("specialty").isin(rules.labels)))
    above_benchmark = listings.join(benchmarks, "specialty").filter(
        col("salary_mid") > col("benchmark")
    )
    alerts = above_benchmark.select(
        "url", "row_id", "title", "specialty", "salary_mid", "benchmark"
    )
    return keep_first(alerts, ["url"], ["row_id"])


def stream_pay_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming board vacancies that pay above their specialty's 90th percentile into ``pay_alerts``."""
    benchmarks = scratch.stage(
        compute_salary_benchmarks(read_postings(spark, data_dir))
    )
    batches = read_stream(spark, data_dir, "board_batches", files_per_batch)
    alerts = build_salary_alerts(batches, benchmarks, read_rules(spark, data_dir))
    return upsert_stream_to_table(
        alerts, out_dir or scratch.new_folder(spark), "pay_alerts"
    )
