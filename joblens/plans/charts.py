"""Individual dashboard tables with typed columns, for callers that need only one of them.

Each job reads only the columns it needs. To compute several tables, `dashboard.market_report` is cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, desc, explode

from joblens.functions.skills import skill_tokens
from joblens.operators.quantiles import group_quantiles
from joblens.operators.ranking import top_overall
from joblens.plans.archive import ARCHIVE, read_translated_postings, read_postings
from joblens.plans.dashboard import (
    BOX_PLOT_QUANTILES,
    DEFAULT_SELECTION,
    TOP_GROUPS,
    TOP_SKILLS,
    Selection,
)


def summarize_postings(postings: DataFrame) -> DataFrame:
    """Return the posting count, median salary and distinct specialty and location counts.

    The result always has one row, even for empty input.
    """
    median = (
        group_quantiles(postings, [], "salary_mid", median=0.5)
        .select("median")
        .scalar()
    )
    counts = postings.agg(
        count("*").alias("postings"),
        count_distinct("specialty").alias("specialties"),
        count_distinct("loc_en").alias("locations"),
    )
    return counts.select(
        "postings", median.alias("median_salary"), "specialties", "locations"
    )


def top_by_count(df: DataFrame, key: str, count_column: str, top: int) -> DataFrame:
    counts = df.groupBy(key).agg(count("*").alias(count_column))
    return top_overall(counts, [desc(count_column), key], top).select(
        key, "place", count_column
    )


def top_group_salary_quantiles(
    postings: DataFrame, key: str, top: int, **quantiles: float
) -> DataFrame:
    """Compute salary quantiles for the ``top`` groups with the most postings."""
    group_stats = group_quantiles(
        postings, [key], "salary_mid", **quantiles
    ).withColumnRenamed("n", "postings")
    return top_overall(group_stats, [desc("postings"), key], top).select(
        key, "place", "postings", *quantiles
    )


def summary_metrics(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    table: str = ARCHIVE,
) -> DataFrame:
    """Compute the dashboard's four summary metrics."""
    return summarize_postings(
        read_translated_postings(spark, data_dir, table).filter(selection.keeps())
    )


def top_locations(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    table: str = ARCHIVE,
) -> DataFrame:
    """List the locations with the most postings, grouped by English name."""
    postings = read_translated_postings(spark, data_dir, table).filter(
        selection.keeps()
    )
    return top_by_count(postings, "loc_en", "postings", TOP_GROUPS)


def top_specialties(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    table: str = ARCHIVE,
) -> DataFrame:
    """List the specialties with the most postings."""
    postings = read_postings(spark, data_dir, table).filter(selection.keeps())
    return top_by_count(postings, "specialty", "postings", TOP_GROUPS)


def top_skills(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    table: str = ARCHIVE,
) -> DataFrame:
    """List the skills with the most mentions."""
    raw_skills = (
        read_postings(spark, data_dir, table).filter(selection.keeps()).select("skills")
    )
    mentions = raw_skills.select(explode(skill_tokens("skills")).alias("skill"))
    return top_by_count(mentions, "skill", "mentions", TOP_SKILLS)


def top_location_medians(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    table: str = ARCHIVE,
) -> DataFrame:
    """Compute the median salary for the locations with the most postings."""
    postings = read_translated_postings(spark, data_dir, table).filter(
        selection.keeps()
    )
    return top_group_salary_quantiles(postings, "loc_en", TOP_GROUPS, median=0.5)


def salary_box_by_location(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    table: str = ARCHIVE,
) -> DataFrame:
    """Compute salary box-plot statistics for the locations with the most postings."""
    postings = read_translated_postings(spark, data_dir, table).filter(
        selection.keeps()
    )
    return top_group_salary_quantiles(
        postings, "loc_en", TOP_GROUPS, **BOX_PLOT_QUANTILES
    )


def salary_box_by_specialty(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    table: str = ARCHIVE,
) -> DataFrame:
    """Compute salary box-plot statistics for the specialties with the most postings."""
    postings = read_postings(spark, data_dir, table).filter(selection.keeps())
    return top_group_salary_quantiles(
        postings, "specialty", TOP_GROUPS, **BOX_PLOT_QUANTILES
    )
