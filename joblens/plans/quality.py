"""Data quality checks that detect breakage and drift in the sources and lookup tables."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from joblens.functions.evaluation import evaluate_once
from joblens.functions.salary import estimate_from_text, midpoint
from joblens.functions.text import (
    NOT_SPECIFIED,
    PLACEHOLDERS,
    strip,
    nullify_placeholders,
)
from joblens.operators.dedup import keep_first
from joblens.operators.reshape import explode_variants
from joblens.operators.spelling import join_by_edit_distance
from joblens.plans.archive import read_postings
from joblens.plans.listings import COMMON_COLUMNS, conform_sources
from joblens.schemas import SOURCES
from joblens.sources.tables import read_location_names, read_table


def profile_fields(listings: DataFrame) -> DataFrame:
    """Count null, blank, placeholder and filled values per source and text field."""
    text_fields = [
        name for name, data_type in COMMON_COLUMNS.items() if data_type == "string"
    ]
    value_counts = (
        listings.unpivot("source", text_fields, "field", "value")
        .groupBy("source", "field", strip("value").alias("value"))
        .count()
        .withColumn(
            "is_filled", nullify_placeholders("value", *PLACEHOLDERS).isNotNull()
        )
    )
    value = col("value")
    is_filled = col("is_filled")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("source", "field").agg(
        F.sum("count").alias("listings"),
        count_where(value.isNull()).alias("nulls"),
        count_where(value == "").alias("blanks"),
        count_where((value != "") & ~is_filled).alias("placeholders"),
        count_where(is_filled).alias("filled"),
        count_if(is_filled).alias("distinct_filled"),
        F.max(when(is_filled, length(value))).alias("longest"),
    )


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and placeholder values per source and field, to help detect broken scrapers."""
    return profile_fields(conform_sources(spark, data_dir))


def count_source_overlaps(listings: DataFrame) -> DataFrame:
    """Count the distinct (title, company) values shared by each ordered pair of sources.

    Each vacancy is reduced to a bitmask of its sources, which avoids pairwise joins.
    """
    vacancies = listings.select(
        "source_rank", strip("title").alias("title"), strip("company").alias("company")
    )
    for name in ("title", "company"):
        vacancies = vacancies.filter(~col(name).isin("", NOT_SPECIFIED))
    mask = bit_or(F.pow(2, "source_rank").cast("int")).alias("mask")
    mask_counts = (
        vacancies.groupBy("title", "company").agg(mask).groupBy("mask").count()
    )
    # There are at most 63 masks, and a global aggregate returns one row even for empty input.
    collected_counts = mask_counts.agg(
        collect_list(struct("mask", "count")).alias("tallies")
    )

    def count_vacancies(mask_column: str) -> Column:
        def add_if_matching(acc: Column, entry: Column) -> Column:
            has_all_sources = entry["mask"].bitwiseAND(col(mask_column)) == col(
                mask_column
            )
            return acc + when(has_all_sources, entry["count"]).otherwise(0)

        return aggregate("tallies", lit(0).cast("bigint"), add_if_matching)

    bits = {source: 2**rank for rank, source in enumerate(SOURCES)}
    source_pairs = [
        {
            "source": source,
            "other_source": other,
            "own": bits[source],
            "both": bits[source] | bits[other],
        }
        for source, other in permutations(SOURCES, 2)
    ]
    return (
        collected_counts.select("tallies", explode_variants(*source_pairs))
        .select(
            "source",
            "other_source",
            count_vacancies("own").alias("vacancies"),
            count_vacancies("both").alias("shared"),
        )
        .withColumn("shared_share", try_divide("shared", "vacancies"))
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vacancy overlap between each pair of sources, to show how much coverage a source adds."""
    return count_source_overlaps(conform_sources(spark, data_dir))


def find_unmapped_locations(
    postings: DataFrame, location_names: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return locations missing from the lookup table, each with its closest match within ``max_edits``, if any.

    The edit distance ignores case and a trailing comma.
    """

    def normalize(column: str) -> Column:
        return regexp_replace(lower(column), r",\z", "")

    counts = postings.groupBy("location").agg(count("*").alias("postings"))
    unmapped = (
        counts.join(location_names, "location", "left")
        .filter(isnull("loc_en"))
        .drop("loc_en")
    )
    lookup = location_names.select(
        col("location").alias("suggested_location"),
        col("loc_en").alias("suggested_loc_en"),
        normalize("location").alias("entry"),
    )
    matches = join_by_edit_distance(
        unmapped.withColumn("text", normalize("location")),
        "text",
        lookup,
        "entry",
        max_edits,
    )
    best_matches = keep_first(
        matches.drop("text", "entry"),
        ["location", "postings"],
        ["distance", "suggested_location"],
    )
    return unmapped.join(best_matches, ["location", "postings"], "left")


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List location spellings missing from the lookup table, with posting counts and the closest known spelling."""
    return find_unmapped_locations(
        read_postings(spark, data_dir), read_location_names(spark, data_dir)
    )


def find_salary_mismatches(
    board: DataFrame, tolerance_percent: float = 10
) -> DataFrame:
    """Return listings whose salary estimates from text and bounds differ by over ``tolerance_percent`` of the lower."""
    estimates = (
        board.withColumn("from_bounds", midpoint(col("salary_min"), col("salary_max")))
        .filter(isnotnull("from_bounds"))
        .select(
            "row_id",
            "salary_text",
            "from_bounds",
            evaluate_once(estimate_from_text("salary_text")).alias("from_text"),
        )
    )
    abs_diff = F.abs(col("from_text") - col("from_bounds"))
    mismatches = estimates.filter(
        abs_diff * 100 > least("from_text", "from_bounds") * tolerance_percent
    )
    return mismatches.withColumn("ratio", col("from_text") / col("from_bounds"))


def salary_text_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find board listings whose salary text contradicts their salary bounds, to expose errors in the text estimate."""
    return find_salary_mismatches(read_table(spark, data_dir, "board_listings"))
