"""Demand and salary trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    sequence,
    trunc,
    try_divide,
    unix_date,
)

from joblens import scratch
from joblens.functions.dates import to_utc_date
from joblens.operators.quantiles import group_quantiles
from joblens.plans.archive import read_postings
from joblens.plans.skills import explode_skills


def monthly_trend(postings: DataFrame) -> DataFrame:
    """Compute monthly posting counts and median salary per specialty, including months with no postings.

    Postings are bucketed by publication date, falling back to collection date.
    """
    month = trunc(coalesce("published_at", to_utc_date("collected_at")), "month")
    dated = postings.withColumn("month", month).filter(isnotnull("month"))
    monthly_stats = scratch.checkpoint(
        group_quantiles(dated, ["specialty", "month"], "salary_mid", median_salary=0.5)
    )

    all_months = monthly_stats.agg(
        sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    ).scalar()
    date_spine = (
        monthly_stats.select("specialty").distinct().withColumn("months", all_months)
    )
    month_totals = monthly_stats.groupBy("month").agg(F.sum("n").alias("month_total"))
    previous_median = lag("median_salary").over(
        Window.partitionBy("specialty").orderBy("month")
    )
    return (
        date_spine.select("specialty", explode("months").alias("month"))
        .join(monthly_stats, ["specialty", "month"], "left")
        .join(month_totals, "month", "left")
        .withColumn("postings", coalesce("n", lit(0)))
        .select(
            "specialty",
            "month",
            "postings",
            (col("postings") / col("month_total")).alias("month_share"),
            "median_salary",
            try_divide("median_salary", previous_median).alias("salary_growth"),
        )
    )


def monthly_specialty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month demand and salary trends for each specialty."""
    return monthly_trend(read_postings(spark, data_dir))


def skill_growth(
    postings: DataFrame, recent_days: int = 90, min_postings: int = 10
) -> DataFrame:
    """Compute each skill's posting share in the last ``recent_days`` of data, and its ratio to the earlier share."""
    dated = postings.withColumn("day", to_utc_date("collected_at")).filter(
        isnotnull("collected_at")
    )
    daily_counts, metrics = scratch.checkpoint_with_metrics(
        dated.groupBy("day").count(), latest=unix_date(F.max("day"))
    )
    is_recent = lit(metrics["latest"]) - unix_date("day") < recent_days
    period_totals = dict(daily_counts.groupBy(is_recent).sum("count").collect())

    recent_share = try_divide("recent_postings", lit(period_totals.get(True, 0)))
    earlier_share = try_divide("earlier_postings", lit(period_totals.get(False, 0)))
    return (
        explode_skills(dated, "day")
        .groupBy("skill")
        .agg(
            count_if(is_recent).alias("recent_postings"),
            count_if(~is_recent).alias("earlier_postings"),
        )
        .filter(col("recent_postings") + col("earlier_postings") >= min_postings)
        .withColumns(
            {
                "recent_share": recent_share,
                "growth": try_divide(recent_share, earlier_share),
            }
        )
    )


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand for each skill in the last 90 days of data with all earlier postings."""
    return skill_growth(read_postings(spark, data_dir))
