"""Market salary statistics. All medians and quartiles are exact, and postings are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from joblens import scratch
from joblens.functions.names import seniority
from joblens.functions.salary import currency
from joblens.functions.text import UNKNOWN
from joblens.operators.quantiles import (
    weighted_quantiles,
    group_quantiles,
    quantiles_from_cumulative_counts,
    cumulative_value_counts,
)
from joblens.operators.reshape import explode_variants
from joblens.operators.salting import lookup_join_salted
from joblens.plans.archive import read_translated_postings, read_postings

ANY = "*"


def salary_cube(postings: DataFrame) -> DataFrame:
    """Compute posting counts and median salary by specialty and location, by each alone, and overall."""
    specialty = col("specialty")
    location = col("loc_en")
    grouping_sets = explode_variants(
        {"grouped_by": "both", "specialty": specialty, "loc_en": location},
        {"grouped_by": "specialty", "specialty": specialty, "loc_en": ANY},
        {"grouped_by": "location", "specialty": ANY, "loc_en": location},
        {"grouped_by": "none", "specialty": ANY, "loc_en": ANY},
    )
    keys = ["grouped_by", "specialty", "loc_en"]
    counts = postings.groupBy(specialty, location, "salary_mid").agg(
        count("*").alias("copies")
    )
    stats = weighted_quantiles(
        counts.select("salary_mid", "copies", grouping_sets),
        keys,
        "salary_mid",
        median_salary=0.5,
    )
    return stats.withColumnRenamed("n", "postings")


def salary_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the posting count and median salary for every location, every specialty and every pair of them."""
    return salary_cube(read_translated_postings(spark, data_dir))


def specialization(postings: DataFrame, min_postings: int = 5) -> DataFrame:
    """Compute each specialty's posting share and median salary per location, relative to the whole market."""
    cube = scratch.checkpoint(salary_cube(postings))

    def select_grouping_set(name: str, *keys: str) -> DataFrame:
        metric_columns = [
            col(metric).alias(f"{name}_{metric}")
            for metric in ("postings", "median_salary")
        ]
        return cube.filter(col("grouped_by") == name).select(*keys, *metric_columns)

    local_share = col("both_postings") / col("location_postings")
    market_share = (
        col("specialty_postings")
        / select_grouping_set("none").select("none_postings").scalar()
    )
    return (
        select_grouping_set("both", "loc_en", "specialty")
        .filter(col("both_postings") >= min_postings)
        .join(select_grouping_set("location", "loc_en"), "loc_en")
        .join(select_grouping_set("specialty", "specialty"), "specialty")
        .select(
            "loc_en",
            "specialty",
            col("both_postings").alias("postings"),
            (local_share / market_share).alias("concentration"),
            try_divide("both_median_salary", "specialty_median_salary").alias(
                "pay_index"
            ),
        )
    )


def location_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's demand and salary per specialty with the whole market."""
    return specialization(read_translated_postings(spark, data_dir))


def histogram(
    postings: DataFrame, band_width: int = 25_000, num_bands: int = 21
) -> DataFrame:
    """Count postings per specialty and salary band, including empty bands.

    The first band also includes negative salaries, and the last has no upper bound.
    """
    clamped = least(
        greatest(col("salary_mid") / band_width, lit(0)), lit(num_bands - 1)
    )
    counts = postings.groupBy("specialty", floor(clamped).alias("band")).count()
    per_specialty = counts.groupBy("specialty").agg(
        map_from_entries(collect_list(struct("band", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    return (
        per_specialty.withColumn(
            "band", explode(sequence(lit(0).cast("bigint"), lit(num_bands - 1)))
        )
        .withColumn("postings", coalesce(try_element_at("counts", "band"), lit(0)))
        .withColumn(
            "so_far",
            F.sum("postings").over(Window.partitionBy("specialty").orderBy("band")),
        )
        .select(
            "specialty",
            (col("band") * band_width).alias("band_from"),
            "postings",
            (col("so_far") / col("total")).alias("cumulative_share"),
        )
    )


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a salary histogram for each specialty."""
    return histogram(read_postings(spark, data_dir))


def rank_among_peers(postings: DataFrame) -> DataFrame:
    """Compute each posting's ``pay_rank``: the share of postings in its specialty and location paying the same or less.

    Ranks are computed once per distinct salary and joined back, which avoids sorting the postings.
    """
    peer_keys = ["specialty", "loc_en"]
    postings = postings.select("posting_id", *peer_keys, "salary_mid")
    cumulative_counts = scratch.stage(
        cumulative_value_counts(postings, peer_keys, "salary_mid")
    )
    medians = quantiles_from_cumulative_counts(
        cumulative_counts, peer_keys, "salary_mid", {"peer_median": 0.5}
    )
    salary_stats = lookup_join_salted(
        cumulative_counts, medians, peer_keys, "salary_mid"
    )
    return lookup_join_salted(
        postings, salary_stats, [*peer_keys, "salary_mid"], "posting_id"
    ).select(
        *postings.columns,
        col("n").alias("peers"),
        "peer_median",
        (col("running_total") / col("n")).alias("pay_rank"),
    )


def salary_rank_in_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each posting's salary among postings with the same specialty and location."""
    return rank_among_peers(read_translated_postings(spark, data_dir))


def salary_by_seniority(postings: DataFrame) -> DataFrame:
    """Compute salary quartiles per specialty and seniority, and each level's median relative to the specialty's."""
    with_levels = postings.withColumn(
        "level", explode(array(seniority("title"), lit(ANY)))
    )
    stats = group_quantiles(
        with_levels,
        ["specialty", "level"],
        "salary_mid",
        q1=0.25,
        median_salary=0.5,
        q3=0.75,
    )
    overall_median = F.max(when(col("level") == ANY, col("median_salary"))).over(
        Window.partitionBy("specialty")
    )
    return (
        stats.withColumn(
            "to_specialty_median", try_divide("median_salary", overall_median)
        )
        .filter(col("level") != ANY)
        .withColumnRenamed("n", "postings")
    )


def seniority_pay_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report salaries per specialty and seniority level, with the level parsed from the title."""
    return salary_by_seniority(read_postings(spark, data_dir))


def currency_mix(postings: DataFrame) -> DataFrame:
    """Compute posting counts and median salary per source and currency detected in the salary text."""
    with_currency = postings.select(
        coalesce("source", lit(UNKNOWN)).alias("source"),
        currency("salary_text").alias("currency"),
        "salary_mid",
    )
    stats = group_quantiles(
        with_currency, ["source", "currency"], "salary_mid", median_salary=0.5
    )
    share = (col("n") / F.sum("n").over(Window.partitionBy("source"))).alias(
        "source_share"
    )
    return stats.select(
        "source", "currency", col("n").alias("postings"), share, "median_salary"
    )


def salary_currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many stored salaries, all reported as roubles, have a different currency marker or none."""
    return currency_mix(read_postings(spark, data_dir))
