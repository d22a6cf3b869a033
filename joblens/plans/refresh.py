"""Jobs that chain ingestion, merge and reporting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    struct,
    when,
)

from joblens import scratch
from joblens.concurrency import run_concurrently
from joblens.operators.quantiles import group_quantiles
from joblens.plans.archive import translate_locations
from joblens.plans.board import upsert_board
from joblens.plans.ingest import ingest_sources
from joblens.plans.listings import conform
from joblens.plans.merge import Merge, eligible_listings, publish_postings
from joblens.schemas import POSTING_COLUMNS
from joblens.sources import list_pages
from joblens.sources.tables import (
    find_table,
    read_location_names,
    read_rules,
    read_sources,
    read_table,
    write_table,
)
from joblens.streaming.board import ingest_board_incremental


def specialty_market(postings: DataFrame) -> DataFrame:
    """Aggregate demand and salary statistics per specialty. Expects postings with translated locations."""
    demand_stats = postings.groupBy("specialty").agg(
        count("*").alias("postings"),
        count_distinct("source").alias("sources"),
        count_distinct("company").alias("companies"),
        count_distinct("loc_en").alias("locations"),
    )
    salary_stats = group_quantiles(
        postings,
        ["specialty"],
        "salary_mid",
        min_salary=0,
        median_salary=0.5,
        max_salary=1,
    )
    return demand_stats.join(salary_stats.drop("n"), "specialty")


def refresh_market_from_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: write the six source tables, then ``postings``, then ``specialty_market``.

    Each step reads the previous step's output and is idempotent, so an interrupted job can simply be rerun.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    ingest_list_pages = partial(
        ingest_sources, spark, data_dir, out_dir, list(list_pages.READERS)
    )
    run_concurrently(
        spark,
        [
            ingest_list_pages,
            partial(ingest_board_incremental, spark, data_dir, out_dir),
        ],
    )

    listings = conform(read_sources(spark, out_dir))
    publish_postings(
        Merge(eligible_listings(listings, read_rules(spark, data_dir))), out_dir
    )

    location_names = read_location_names(spark, data_dir)
    postings = translate_locations(
        read_table(spark, out_dir, "postings"), location_names
    )
    return write_table(specialty_market(postings), out_dir, "specialty_market")


def posting_changes(old_postings: DataFrame, new_postings: DataFrame) -> DataFrame:
    """Diff two postings snapshots, returning one row per inserted, deleted or updated URL."""
    before = old_postings.select("url", struct(*POSTING_COLUMNS).alias("old"))
    after = new_postings.select("url", struct(*POSTING_COLUMNS).alias("new"))
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        before.join(after, "url", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "url",
            change_type.alias("change"),
            *[
                coalesce("new", "old")[name].alias(name)
                for name in ("source", "title", "specialty")
            ],
            col("old.salary_mid").alias("old_salary"),
            col("new.salary_mid").alias("new_salary"),
        )
    )


def refresh_postings_after_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new board batches, refresh ``postings`` and write the diff to ``posting_changes``.

    A new board row can shift the outlier threshold or supersede a duplicate in any source, so outlier filtering and
    deduplication rerun over all sources. Changes are written before the postings, so a failure between the two
    writes loses no changes.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    rules = read_rules(spark, data_dir)
    tables = read_sources(spark, data_dir)
    old_board = tables.pop("board")
    other_listings = eligible_listings(conform(tables), rules)

    def build_postings(board: DataFrame) -> DataFrame:
        board_listings = eligible_listings(conform({"board": board}), rules)
        return scratch.checkpoint(
            Merge(other_listings.unionByName(board_listings)).postings()
        )

    def load_old_postings() -> DataFrame:
        published = find_table(spark, out_dir, "postings")
        return build_postings(old_board) if published is None else published

    old, new = run_concurrently(
        spark,
        [
            load_old_postings,
            lambda: build_postings(upsert_board(spark, data_dir, out_dir)),
        ],
    )
    changes = write_table(
        posting_changes(old, new), out_dir, "posting_changes", keep_old_if_empty=True
    )
    write_table(new, out_dir, "postings")
    return changes
