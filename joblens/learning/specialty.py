"""A specialty classifier trained on stored labels, without the keyword rules.

Each feature (title unigram, title bigram or skill) votes for its most frequent label, with a weight that
increases with its precision. The model is a DataFrame applied through a salted join, so neither the
vocabulary nor the postings that share a common word have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    get,
    lit,
    log1p,
    transform,
    when,
)

from joblens import scratch
from joblens.functions.evaluation import let_bind
from joblens.functions.skills import skill_tokens
from joblens.functions.text import UNKNOWN, null_to_empty, words
from joblens.learning.holdout import (
    on_test_rows,
    log_metrics,
    assign_split,
    filter_train_rows,
)
from joblens.operators.ranking import weighted_mode
from joblens.operators.salting import lookup_join_salted
from joblens.plans.archive import read_postings

# Weights are scaled to integers so that their sum does not depend on task order.
_WEIGHT_SCALE = 1_000_000


def extract_specialty_features(title: Column | str, skills: Column | str) -> Column:
    def append_bigrams(title_words: Column) -> Column:
        bigrams = transform(
            title_words, lambda word, i: concat_ws(" ", word, get(title_words, i + 1))
        )
        return concat(title_words, bigrams)

    return array_union(
        let_bind(words(null_to_empty(title)), append_bigrams), skill_tokens(skills)
    )


def fit_feature_weights(train_df: DataFrame) -> DataFrame:
    """Fit the model table ``(cue, label, vote)`` on rows with features in ``cues`` and a ``specialty`` label."""
    # Smooth with a pseudocount of one so that a feature seen only once does not get perfect precision.
    precision = F.max("count") / (F.sum("count") + 1)
    weight = (-log1p(-precision) * _WEIGHT_SCALE).cast("bigint")
    return (
        train_df.select("specialty", explode("cues").alias("cue"))
        .groupBy("cue", "specialty")
        .count()
        .groupBy("cue")
        .agg(weighted_mode("specialty", "count").alias("label"), weight.alias("vote"))
    )


def predict(df: DataFrame, feature_weights: DataFrame) -> DataFrame:
    """Replace ``cues`` with ``predicted``, null if no feature is known. The other columns must form a unique key."""
    key_cols = [name for name in df.columns if name != "cues"]
    exploded = df.select(*key_cols, explode_outer("cues").alias("cue"))
    return (
        lookup_join_salted(exploded, feature_weights, "cue", key_cols, "left")
        .groupBy(*key_cols, "label")
        .agg(coalesce(F.sum("vote"), lit(-1)).alias("votes"))
        .groupBy(*key_cols)
        .agg(weighted_mode("label", "votes").alias("predicted"))
    )


def predict_specialties(postings: DataFrame) -> DataFrame:
    """Predict a specialty for every posting, falling back to the majority class when no feature is known."""
    examples = scratch.checkpoint(
        postings.select("posting_id", "specialty", "title", "skills").select(
            "posting_id",
            when(col("specialty") == UNKNOWN, "unlabelled")
            .otherwise(assign_split("posting_id"))
            .alias("role"),
            "specialty",
            extract_specialty_features("title", "skills").alias("cues"),
        )
    )
    train_df = filter_train_rows(examples)
    majority_class = (
        train_df.groupBy("specialty")
        .count()
        .agg(weighted_mode("specialty", "count"))
        .scalar()
    )
    predictions = predict(examples, scratch.stage(fit_feature_weights(train_df)))
    return predictions.withColumn("predicted", coalesce("predicted", majority_class))


def learn_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the stored labels, so that postings with no usable label or keyword get a specialty."""
    accuracy = avg(on_test_rows(col("predicted") == col("specialty")))
    return log_metrics(
        predict_specialties(read_postings(spark, data_dir)),
        "Specialty model",
        accuracy=accuracy,
    )
