"""Evaluate the default keyword and location rules on stored postings, for users without custom lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lower, min_by, struct, when

from joblens import scratch, starter_lookups
from joblens.functions.names import normalize_foreign_location, is_russian
from joblens.operators.keywords import OTHER, KeywordRules
from joblens.operators.ranking import weighted_mode
from joblens.operators.salting import join_salted, salt_mask
from joblens.plans.archive import read_postings
from joblens.plans.rule_audit import relabel


def non_russian_location_names(postings: DataFrame) -> DataFrame:
    """Return each location not written in Russian, with its normalized ``name`` and that name's posting count.

    If normalized names differ only in case, the variant with the most postings is used for all of them.
    """
    locations = (
        postings.filter(~is_russian("location"))
        .groupBy("location")
        .agg(F.count("*").alias("postings"))
    )
    locations = locations.withColumn("form", normalize_foreign_location("location"))
    locations = scratch.stage(locations).withColumn("place", lower("form"))
    variants = locations.groupBy("place", "form").agg(
        F.sum("postings").alias("postings"), salt_mask("location")
    )
    names = variants.groupBy("place").agg(
        weighted_mode("form", "postings").alias("name"),
        F.sum("postings").alias("name_postings"),
        bit_or("lanes").alias("lanes"),
    )
    return join_salted(locations, names, "place", "location").select(
        "location", "postings", "name", "name_postings"
    )


def name_foreign_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize foreign and remote locations with generic rules so spelling variants share one English name."""
    return non_russian_location_names(read_postings(spark, data_dir))


def keyword_coverage(postings: DataFrame, rules: KeywordRules) -> DataFrame:
    """Compute classification metrics for each stored specialty that the rules cover.

    - ``labelled_share``: fraction of the specialty's postings that match any rule.
    - ``recall``: fraction of the specialty's postings that are predicted as this specialty.
    - ``precision``: fraction of predictions of this specialty that match the stored label; null if never predicted.
    - ``mistaken_for``: the most frequent incorrectly predicted specialty; ties go to the name that sorts first.
    """
    labelled = postings.filter(col("specialty").isin(rules.labels)).select(
        "specialty", "title", "skills"
    )
    confusion_matrix = scratch.stage(
        relabel(labelled, rules).groupBy("old_specialty", "specialty").count()
    )
    confusion_matrix = confusion_matrix.toDF("specialty", "found", "count")
    predicted, count = col("found"), col("count")
    is_correct = predicted == col("specialty")
    label_stats = confusion_matrix.groupBy("specialty").agg(
        F.sum(count).alias("postings"),
        F.sum(when(is_correct, count).otherwise(0)).alias("agreeing"),
        (F.sum(when(predicted != OTHER, count).otherwise(0)) / F.sum(count)).alias(
            "labelled_share"
        ),
        min_by(
            predicted,
            when(~is_correct & (predicted != OTHER), struct(-count, predicted)),
        ).alias("mistaken_for"),
    )
    prediction_counts = confusion_matrix.groupBy(predicted.alias("specialty")).agg(
        F.sum(count).alias("given")
    )
    metric_exprs = "agreeing / postings AS recall", "agreeing / given AS precision"
    joined = label_stats.join(prediction_counts, "specialty", "left")
    return joined.selectExpr(
        "specialty",
        "postings",
        "agreeing",
        "labelled_share",
        *metric_exprs,
        "mistaken_for",
    )


def default_keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the default keywords predict the stored label, per specialty.

    The keywords are static and not trained on the archive, so the whole archive serves as the test set.
    """
    return keyword_coverage(
        read_postings(spark, data_dir),
        KeywordRules(starter_lookups.specialty_rules(spark)),
    )
