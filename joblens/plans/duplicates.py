"""Find duplicate and similar listings and postings that the merge's exact-match deduplication misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    min_by,
    size,
    sort_array,
)

from joblens import scratch
from joblens.functions.evaluation import evaluate_once
from joblens.functions.skills import extract_skill_set
from joblens.functions.text import NOT_SPECIFIED, UNKNOWN, strip, words
from joblens.operators.components import connected_components
from joblens.operators.nearest_sets import find_cross_owner_neighbours
from joblens.operators.salting import join_salted, salt_mask, lookup_join_salted
from joblens.operators.set_similarity import similar_pairs
from joblens.plans.archive import read_postings, with_employer
from joblens.plans.listings import NO_SALARY, OK, read_listings, with_verdict


def filter_identifiable(listings: DataFrame) -> DataFrame:
    """Clean the URL and title and keep listings where both are valid, with or without a salary."""
    return (
        with_verdict(listings)
        .filter(col("verdict").isin(OK, NO_SALARY))
        .withColumn("company", strip("company"))
    )


def with_vacancy_cluster(listings: DataFrame) -> DataFrame:
    """Add ``vacancy``, a cluster ID shared by listings linked transitively by URL or by title and company.

    Graph nodes are URLs, and each URL is linked only to the minimum URL for its title and company. This limits
    the graph to one edge per listing, however many listings share a title and company.
    """
    join_keys = ["title", "company"]
    has_keys = ~col("company").isin("", UNKNOWN, NOT_SPECIFIED) & (
        col("title") != NOT_SPECIFIED
    )
    keyed = listings.filter(has_keys).select(
        *join_keys, "row_id", col("url").alias("a")
    )
    edges = join_salted(
        keyed,
        keyed.groupBy(*join_keys).agg(F.min("a").alias("b"), salt_mask("row_id")),
        join_keys,
        "row_id",
    )
    components = connected_components(edges).withColumnRenamed("node", "url")
    labelled = lookup_join_salted(listings, components, "url", "row_id", "left")
    return labelled.withColumn("vacancy", coalesce("component", "url")).drop(
        "component"
    )


def cluster_listings(listings: DataFrame) -> DataFrame:
    """Return each identifiable listing with the first member and size of its vacancy cluster."""
    identifiable = scratch.checkpoint(
        filter_identifiable(listings).select(
            "source", "row_id", "position", "url", "title", "company"
        )
    )
    members = scratch.checkpoint(
        with_vacancy_cluster(identifiable).select(
            "source", "row_id", "position", "vacancy"
        )
    )
    cluster_stats = members.groupBy("vacancy").agg(
        min_by("source", "position").alias("cluster_source"),
        min_by("row_id", "position").alias("cluster_row_id"),
        count("*").alias("cluster_size"),
        salt_mask("row_id"),
    )
    return join_salted(members, cluster_stats, "vacancy", "row_id").drop(
        "position", "vacancy"
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same vacancy across sources by transitive matches on URL or on title and company."""
    return cluster_listings(read_listings(spark, data_dir))


def find_similar_titles(postings: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each employer's title pairs whose word sets have a Jaccard similarity of at least ``threshold``."""
    titles = (
        with_employer(postings.select("company", "title"))
        .select("employer", "title")
        .distinct()
    )
    word_set = evaluate_once(sort_array(array_distinct(words("title"))))
    tokenized = (
        titles.select("employer", "title", word_set)
        .toDF("group", "id", "items")
        .filter(size("items") > 0)
    )
    return similar_pairs(tokenized, threshold).toDF(
        "employer", "title_a", "title_b", "similarity"
    )


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each employer's near-duplicate job titles, which exact-match deduplication misses."""
    return find_similar_titles(read_postings(spark, data_dir))


def comparables(
    postings: DataFrame, top: int = 5, threshold: float = 0.5, least_skills: int = 3
) -> DataFrame:
    """Return each posting's nearest neighbours by skill set, from other employers in the same specialty."""
    projected = postings.select("specialty", "posting_id", "company", "skills")
    skill_sets = with_employer(projected).select(
        "specialty",
        "posting_id",
        "employer",
        evaluate_once(extract_skill_set("skills")),
    )
    skill_sets = skill_sets.toDF("group", "id", "owner", "items").filter(
        size("items") >= least_skills
    )
    salaries = postings.select(
        col("posting_id").alias("other_id"), col("salary_mid").alias("other_salary")
    )
    neighbours = scratch.stage(find_cross_owner_neighbours(skill_sets, threshold, top))
    # The join key is skewed: all postings with a common skill set share the same few neighbours.
    enriched = lookup_join_salted(neighbours, salaries, "other_id", "id")
    return enriched.select(
        col("id").alias("posting_id"), "other_id", "similarity", "other_salary"
    )


def comparable_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar postings from other employers to benchmark each posting's salary."""
    return comparables(read_postings(spark, data_dir))
