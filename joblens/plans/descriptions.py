"""Extract skills from the full descriptions of board vacancies, beyond the stored tags and opening excerpt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from joblens.functions.skills import skill_tokens
from joblens.functions.text import normalize_text
from joblens.operators.phrases import count_phrases
from joblens.plans.archive import read_postings
from joblens.plans.skills import explode_skills
from joblens.sources.board import board_pages, detail_listings
from joblens.sources.tables import read_rules, read_table

# These sources list skills as tags. The others may contain free text, which does not split into valid skills.
TAGGED_SOURCES = ("remote", "card")


def known_skills(postings: DataFrame, min_postings: int = 5) -> DataFrame:
    tags = explode_skills(postings.filter(col("source").isin(*TAGGED_SOURCES)))
    return (
        tags.groupBy("skill")
        .count()
        .filter(col("count") >= min_postings)
        .select("skill")
    )


def extract_description_skills(listings: DataFrame, skills: DataFrame) -> DataFrame:
    """Count ``mentions`` of each skill in a page's ``description`` and flag those already in ``skills_req``."""
    page_cols = ["payload_id", "link", "skills_req"]
    matches = count_phrases(
        listings.select(*page_cols, normalize_text("description").alias("text")),
        page_cols,
        skills.toDF("phrase"),
    )
    already_stored = array_contains(skill_tokens("skills_req"), col("phrase")).alias(
        "already_stored"
    )
    return matches.select(
        "payload_id", col("phrase").alias("skill"), "link", "mentions", already_stored
    )


def skills_from_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions of known skills anywhere in board vacancy descriptions, which tag counts miss."""
    pages = board_pages(read_table(spark, data_dir, "payloads"), "detail")
    listings = detail_listings(pages, read_rules(spark, data_dir), "description")
    return extract_description_skills(
        listings, known_skills(read_postings(spark, data_dir))
    )
