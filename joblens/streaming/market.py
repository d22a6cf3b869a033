"""Streaming job market aggregates. Late-arriving postings update earlier results and are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, explode, isnotnull, when

from joblens import scratch
from joblens.functions.dates import utc_week
from joblens.functions.skills import skill_tokens
from joblens.operators.ranking import top_per_group
from joblens.operators.reshape import empty_table, explode_variants
from joblens.plans.archive import ARCHIVE, repair_postings, translate_locations
from joblens.plans.dashboard import TOP_GROUPS, TOP_SKILLS
from joblens.sources.tables import read_location_names, upsert_table
from joblens.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    upsert_stream_to_table,
    read_stream,
)


def compute_chart_totals(postings: DataFrame) -> DataFrame:
    """Count postings per location, postings per specialty and mentions per skill in a single aggregation."""
    charts = explode_variants(
        {"section": "top_locations", "items": array("loc_en")},
        {"section": "top_specialties", "items": array("specialty")},
        {"section": "top_skills", "items": skill_tokens("skills")},
    )
    items = postings.select(charts).select("section", explode("items").alias("item"))
    return items.groupBy("section", "item").agg(count("*").alias("total"))


def get_top_chart_items(totals: DataFrame) -> DataFrame:
    """Return the top items per chart. The input may include stale totals, so each item's maximum is used."""
    latest_totals = totals.groupBy("section", "item").agg(F.max("total").alias("total"))
    ranked = top_per_group(
        latest_totals, ["section"], [desc("total"), "item"], max(TOP_GROUPS, TOP_SKILLS)
    )
    top_n = when(col("section") == "top_skills", TOP_SKILLS).otherwise(TOP_GROUPS)
    return ranked.filter(col("place") <= top_n).select(
        "section", "item", "place", "total"
    )


def stream_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish the dashboard's three count charts to ``dashboard_tops`` after each batch of postings.

    Totals never decrease, so the new top N can be derived from the previous top N and the items updated by the batch.
    This avoids rescanning the rest of the state, with its long tail of rare skills.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    table = upsert_table(spark, out_dir, "dashboard_tops")
    postings = read_stream(spark, data_dir, ARCHIVE, files_per_batch)
    location_names = read_location_names(spark, data_dir)
    totals = compute_chart_totals(
        translate_locations(repair_postings(postings), location_names)
    )

    def publish(updates: DataFrame) -> None:
        table.replace(
            get_top_chart_items(
                updates.unionByName(table.read().drop("place"))
                if table.exists()
                else updates
            )
        )

    process_available_batches(totals, out_dir, "dashboard_tops", publish)
    return (
        table.read()
        if table.exists()
        else get_top_chart_items(empty_table(spark, totals.schema))
    )


def compute_weekly_demand(postings: DataFrame) -> DataFrame:
    """Compute posting counts and salary statistics per specialty and UTC week of collection."""
    return (
        postings.filter(isnotnull("collected_at"))
        .groupBy(utc_week("collected_at").alias("week_start"), "specialty")
        .agg(
            count("*").alias("postings"),
            avg("salary_mid").alias("mean_salary"),
            F.min("salary_mid").alias("min_salary"),
            F.max("salary_mid").alias("max_salary"),
        )
    )


def stream_weekly_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert weekly counts and salary statistics per specialty into ``weekly_demand`` as postings arrive."""
    postings = repair_postings(read_stream(spark, data_dir, ARCHIVE, files_per_batch))
    return upsert_stream_to_table(
        compute_weekly_demand(postings),
        out_dir or scratch.new_folder(spark),
        "weekly_demand",
    )
