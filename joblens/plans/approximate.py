"""Approximate aggregations with bounded error, using fixed-size sketches that each task builds and Spark merges."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
)

from joblens import scratch
from joblens.functions.dates import utc_week
from joblens.functions.skills import skill_tokens
from joblens.operators.reshape import explode_variants
from joblens.plans.archive import read_translated_postings, read_postings, with_employer
from joblens.plans.listings import assess, is_eligible, read_listings
from joblens.plans.merge import ALL_SOURCES, OUTLIER_QUANTILE
from joblens.sources.tables import read_rules

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_box_plot_stats(postings: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute salary box-plot statistics for every location and specialty. Only the quartiles are approximate."""
    dimensions = explode_variants(
        {"dimension": "location", "item": col("loc_en")},
        {"dimension": "specialty", "item": col("specialty")},
    )
    quartiles = percentile_approx(
        "salary_mid", [0.25, 0.5, 0.75], math.ceil(1 / rank_error)
    )
    return (
        postings.select("salary_mid", dimensions)
        .groupBy("dimension", "item")
        .agg(
            count("*").alias("postings"),
            F.min("salary_mid").alias("min_salary"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(("q1", "median_salary", "q3"))
            ],
            F.max("salary_mid").alias("max_salary"),
        )
    )


def approx_salary_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box-plot statistics for all locations and specialties in one shuffle, within 0.2% of the true rank."""
    return approx_box_plot_stats(read_translated_postings(spark, data_dir))


def approx_outlier_cutoffs(
    eligible_listings: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the outlier cut-off per source and overall, with an exact count of the listings above it."""
    salaries = scratch.checkpoint(eligible_listings.select("source", "salary_mid"))
    salaries = salaries.withColumn("source", explode(array("source", lit(ALL_SOURCES))))
    approx_cutoff = percentile_approx(
        "salary_mid", OUTLIER_QUANTILE, math.ceil(1 / rank_error)
    )
    # Small enough to broadcast: one row for each of the six sources, plus one overall.
    cutoffs = broadcast(
        scratch.stage(salaries.groupBy("source").agg(approx_cutoff.alias("cutoff")))
    )
    return (
        salaries.join(cutoffs, "source")
        .groupBy("source")
        .agg(
            count("*").alias("listings"),
            F.max("cutoff").alias("cutoff"),
            count_if(col("salary_mid") > col("cutoff")).alias("above"),
        )
    )


def approx_outlier_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the merge's salary cut-off, overall and per source, within 0.02% of the true rank."""
    assessed = assess(read_listings(spark, data_dir), read_rules(spark, data_dir))
    return approx_outlier_cutoffs(assessed.filter(is_eligible()))


def approx_rolling_employer_counts(
    postings: DataFrame, weeks: int = 4, precision_bits: int = 14
) -> DataFrame:
    """Count postings and estimate distinct employers per specialty over a trailing window of ``weeks`` weeks.

    One HyperLogLog sketch is built per week and reused by every window that covers it. At 14 bits the standard
    error is 0.8%.
    """
    dated_postings = postings.filter(isnotnull("collected_at")).select(
        "specialty", "company", "collected_at"
    )
    weekly_sketches = (
        with_employer(dated_postings)
        .groupBy("specialty", utc_week("collected_at").alias("week_start"))
        .agg(
            count("*").alias("postings"),
            hll_sketch_agg("employer", precision_bits).alias("sketch"),
        )
    )
    window = (
        Window.partitionBy("specialty")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    return weekly_sketches.select(
        "specialty",
        "week_start",
        F.sum("postings").over(window).alias("postings"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias("employers"),
    )


def approx_active_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employers hiring for each specialty over a rolling four-week window."""
    return approx_rolling_employer_counts(read_postings(spark, data_dir))


def approx_frequent_skills(
    postings: DataFrame, min_share: float = 0.0025, max_items: int = 5000
) -> DataFrame:
    """Return the skills estimated to have at least ``min_share`` of all mentions, using a frequent-items sketch.

    With 5,000 items tracked, the error in each count is less than 0.05% of all mentions.
    """
    mentions = postings.select("skills").select(
        explode(skill_tokens("skills")).alias("skill"),
        (spark_partition_id() % _MERGE_GROUPS).alias("part"),
    )
    partial_sketches = mentions.groupBy("part").agg(
        call_function("approx_top_k_accumulate", "skill", lit(max_items)).alias(
            "sketch"
        ),
        count("*").alias("n"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregation would fail on zero sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", lit(max_items)).alias("sketch"),
        F.sum("n").alias("total_mentions"),
    )
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    estimates = merged_sketch.select(
        inline(top_items).alias("skill", "mentions"), "total_mentions"
    )
    return estimates.filter(col("mentions") >= min_share * col("total_mentions"))


def approx_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent skills without keeping a count for every skill in the long tail."""
    return approx_frequent_skills(read_postings(spark, data_dir))
