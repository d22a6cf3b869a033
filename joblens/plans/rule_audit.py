"""Keyword rule audits: match statistics, coverage gaps and the impact of rule changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    length,
    size,
)

from joblens import scratch
from joblens.functions.text import UNKNOWN, match_text, words
from joblens.operators.keywords import OTHER, RULE_COLUMNS, KeywordRules
from joblens.operators.ranking import weighted_mode
from joblens.plans.archive import read_postings
from joblens.plans.listings import read_listings, with_combined_skills, with_specialty
from joblens.plans.skills import explode_skills
from joblens.sources.tables import read_rules, write_table


def _match_rules(listings: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return each listing's matching rules as ``matches`` and the highest-priority label as ``winner``."""
    matched = rules.with_matches(
        with_combined_skills(listings), match_text("title", "skills")
    )
    return matched.select("matches", get("matches.label", 0).alias("winner"))


def rule_hits(listings: DataFrame, rules: KeywordRules) -> DataFrame:
    """Count each rule's matches, those where its label won, and those where it was the winning label's only match."""
    is_sole_winner = (
        size(F.filter("matches.label", lambda label: label == col("winner"))) == 1
    )
    is_winner = col("label") == col("winner")
    hits = (
        _match_rules(listings, rules)
        .withColumn("alone", is_sole_winner)
        .select("winner", "alone", inline("matches"))
        .groupBy(*RULE_COLUMNS)
        .agg(
            count("*").alias("matched"),
            count_if(is_winner).alias("winning"),
            count_if(is_winner & col("alone")).alias("decisive"),
        )
    )
    return rules.distinct.join(hits, list(RULE_COLUMNS), "left").fillna(
        0, ["matched", "winning", "decisive"]
    )


def rule_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches and determines the label, exposing unused, shadowed and overly broad rules."""
    return rule_hits(read_listings(spark, data_dir), read_rules(spark, data_dir))


def label_conflicts(listings: DataFrame, rules: KeywordRules) -> DataFrame:
    """Count listings per pair of winning and losing labels, with their share of the losing label's matches."""
    return (
        _match_rules(listings, rules)
        .select("winner", explode(array_distinct("matches.label")).alias("loser"))
        .groupBy("winner", "loser")
        .agg(count("*").alias("listings"))
        .withColumn(
            "loser_share",
            col("listings") / F.sum("listings").over(Window.partitionBy("loser")),
        )
        .filter(col("winner") != col("loser"))
    )


def specialty_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between specialties that are resolved only by rule priority."""
    return label_conflicts(read_listings(spark, data_dir), read_rules(spark, data_dir))


def unmatched_title_words(
    classified: DataFrame, min_word_length: int = 3, min_listings: int = 3
) -> DataFrame:
    """Count listings labelled ``Other`` per title word, with their share of all listings containing the word."""
    return (
        classified.select(
            "specialty", explode(array_distinct(words("title"))).alias("word")
        )
        .filter(length("word") >= min_word_length)
        .groupBy("word")
        .agg(
            count_if(col("specialty") == OTHER).alias("unclassified"),
            count("*").alias("listings"),
        )
        .filter(col("unclassified") >= min_listings)
        .withColumn("unclassified_share", col("unclassified") / col("listings"))
    )


def unclassified_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent title words in listings that match no rule, to identify gaps in rule coverage."""
    return unmatched_title_words(
        with_specialty(read_listings(spark, data_dir), read_rules(spark, data_dir))
    )


def rule_suggestions(
    postings: DataFrame,
    rules: KeywordRules,
    min_postings: int = 10,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Return skills that match no rule but whose postings mostly share one stored specialty."""
    candidates = (
        explode_skills(postings.filter(col("specialty") != UNKNOWN), "specialty")
        .groupBy("skill", "specialty")
        .count()
        .groupBy("skill")
        .agg(
            weighted_mode("specialty", "count").alias("specialty"),
            F.sum("count").alias("postings"),
            F.max("count").alias("agreeing"),
        )
        .withColumn("confidence", col("agreeing") / col("postings"))
        .filter(
            (col("postings") >= min_postings) & (col("confidence") >= min_confidence)
        )
    )
    return (
        rules.with_label(candidates, match_text("skill"), "today")
        .filter(col("today") == OTHER)
        .drop("today")
    )


def suggest_specialty_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keyword rules from unmatched skills that strongly predict one specialty."""
    return rule_suggestions(read_postings(spark, data_dir), read_rules(spark, data_dir))


def relabel(postings: DataFrame, rules: KeywordRules) -> DataFrame:
    """Recompute ``specialty`` with the given rules, keeping the stored value as ``old_specialty``."""
    return rules.with_label(
        postings.withColumnRenamed("specialty", "old_specialty"),
        match_text("title", "skills"),
    )


def label_transitions(relabelled: DataFrame) -> DataFrame:
    transitions = relabelled.groupBy(
        "old_specialty", col("specialty").alias("new_specialty")
    )
    share = col("postings") / F.sum("postings").over(
        Window.partitionBy("old_specialty")
    )
    return transitions.agg(count("*").alias("postings")).withColumn(
        "share_of_old", share
    )


def reclassify_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Relabel the stored postings with the current rules and return the transitions between specialties.

    Postings that still match a rule are written to ``relabelled_postings``.
    """
    postings = read_postings(spark, data_dir)
    relabelled = scratch.checkpoint(relabel(postings, read_rules(spark, data_dir)))
    write_table(
        relabelled.filter(col("specialty") != OTHER).select(*postings.columns),
        out_dir,
        "relabelled_postings",
    )
    return label_transitions(relabelled)
