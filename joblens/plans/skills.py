"""Skill demand and its relation to specialty and salary. Postings are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    desc,
    explode,
    max_by,
    min_by,
    posexplode,
    size,
)

from joblens import scratch
from joblens.functions.skills import skill_tokens
from joblens.operators.quantiles import group_quantiles
from joblens.operators.ranking import top_per_group
from joblens.operators.reshape import explode_variants
from joblens.operators.salting import join_salted, with_full_salt_mask
from joblens.plans.archive import read_postings
from joblens.plans.dashboard import TOP_SKILLS


def explode_skills(postings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per posting and distinct ``skill``, keeping the given ``columns``."""
    projected = postings.select(*columns, "skills")
    return projected.select(
        *columns, explode(array_distinct(skill_tokens("skills"))).alias("skill")
    )


def count_skills(postings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count each skill's total ``mentions`` and the ``postings`` that contain it, grouped by ``keys``.

    Each posting's tokens are concatenated with its distinct tokens, so both metrics are plain counts and no posting
    ID needs to be shuffled.
    """
    tokenised = postings.select(*keys, "skills").select(
        *keys, skill_tokens("skills").alias("tokens")
    )
    exploded_tokens = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "index", "skill"
    )
    is_mention = col("index") < col("length")
    return (
        tokenised.withColumn("length", size("tokens"))
        .select(*keys, "length", exploded_tokens)
        .groupBy(*keys, "skill")
        .agg(
            count_if(is_mention).alias("mentions"),
            count_if(~is_mention).alias("postings"),
        )
    )


def skill_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the skills text of all postings and count each skill."""
    return count_skills(read_postings(spark, data_dir))


def top_skills(postings: DataFrame, key: str, top_n: int = TOP_SKILLS) -> DataFrame:
    """Return the most mentioned skills per group, with the share of the group's postings that contain each."""
    ranked = top_per_group(
        count_skills(postings, [key]), [key], [desc("mentions"), "skill"], top_n
    )
    share = col("postings") / col("count")
    with_group_size = ranked.join(postings.groupBy(key).count(), key)
    return with_group_size.select(
        key, "skill", "place", "mentions", share.alias("posting_share")
    )


def top_skills_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most mentioned skills for each specialty."""
    return top_skills(read_postings(spark, data_dir), "specialty")


def salary_premiums(postings: DataFrame, min_postings: int = 10) -> DataFrame:
    """Compute, per skill, the median salary and the median ratio of a posting's salary to its specialty's median."""
    valid_postings = postings.filter(col("salary_mid") > 0)
    medians = scratch.stage(
        group_quantiles(
            valid_postings, ["specialty"], "salary_mid", usual_pay=0.5
        ).drop("n")
    )
    enriched = join_salted(
        valid_postings,
        with_full_salt_mask(medians),
        "specialty",
        ["posting_id", "salary_mid"],
    )
    enriched = enriched.withColumn("relative_pay", col("salary_mid") / col("usual_pay"))
    skill_salaries = explode_skills(enriched, "salary_mid", "relative_pay").select(
        "skill",
        explode_variants(
            {"relative": False, "pay": col("salary_mid")},
            {"relative": True, "pay": col("relative_pay")},
        ),
    )
    return (
        group_quantiles(skill_salaries, ["skill", "relative"], "pay", median=0.5)
        .filter(col("n") >= min_postings)
        .groupBy("skill", col("n").alias("postings"))
        .agg(
            min_by("median", "relative").alias("median_salary"),
            max_by("median", "relative").alias("premium"),
        )
    )


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which skills are associated with salaries above or below the specialty median."""
    return salary_premiums(read_postings(spark, data_dir))
