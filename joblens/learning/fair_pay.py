"""Predict a fair salary for a listing from its non-salary attributes."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    transform,
)

from joblens import scratch
from joblens.functions.names import employer
from joblens.functions.skills import skill_tokens
from joblens.functions.text import null_to_empty, words
from joblens.learning.features import with_compact_hashed_features
from joblens.learning.holdout import (
    on_test_rows,
    log_metrics,
    assign_split,
    filter_train_rows,
)
from joblens.learning.rare_traits import (
    get_most_common_features,
    fit_effects,
    with_rare_effect,
    split_rare_features,
)
from joblens.operators.keywords import OTHER, KeywordRules
from joblens.operators.quantiles import group_quantiles
from joblens.plans import listings as steps
from joblens.plans.archive import read_translated_postings
from joblens.plans.merge import Merge
from joblens.sources.tables import read_rules

# IQR multiplier for the outlier fences on log salary. Outliers are mostly typos or amounts in other currencies.
# They are excluded from the fit but included when estimating the prediction interval.
_OUTLIER_FENCE = 2.0
# Ridge penalty, expressed as the number of pseudo-observations in which each feature has zero effect.
_PRIOR_LISTINGS = 3.0
_SOLVER_PARAMS = {"solver": "l-bfgs", "tol": 1e-2, "maxIter": 2**31 - 1}


def extract_salary_features(location_col: str) -> Column:
    """Build the salary model's features as an array of strings such as ``title=senior`` and ``skill=sql``."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return transform(
            values, lambda value: concat(lit(f"{prefix}="), null_to_empty(value))
        )

    return array_distinct(
        concat(
            add_prefix("source", array("source")),
            add_prefix("specialty", array("specialty")),
            add_prefix("location", array(location_col)),
            add_prefix("employer", array(employer("company"))),
            add_prefix("title", words(null_to_empty("title"))),
            add_prefix("skill", skill_tokens("skills")),
        )
    )


def with_salary_prediction(
    df: DataFrame,
    coverage: float = 0.8,
    max_dimensions: int = 1 << 23,
    most_common: int = 32_000,
) -> DataFrame:
    """Replace ``traits`` with a ``predicted`` salary and a ``low`` to ``high`` interval targeting ``coverage``.

    Fits a ridge regression of log salary on all training features, however rare. The ``most_common`` features are
    hashed into at most ``max_dimensions`` dimensions. Only active dimensions get a coefficient, because L-BFGS keeps
    dozens of copies of each on the driver. The remaining features are fitted to the residuals, with one coefficient
    per feature stored in a table. Predictions are clipped to the training salary range, or null without training data.
    """
    df = scratch.checkpoint(df.withColumn("log_pay", log("salary_mid")))
    salary_stats = group_quantiles(
        filter_train_rows(df), [], "salary_mid", least=0, q1=0.25, q3=0.75, greatest=1
    ).first()
    if salary_stats is None:
        null_salary = lit(None).cast("double")
        return df.withColumns(
            {"predicted": null_salary, "low": null_salary, "high": null_salary}
        ).drop("traits", "log_pay")

    counts_df = scratch.checkpoint(
        filter_train_rows(df)
        .select(explode("traits").alias("trait"))
        .groupBy("trait")
        .count()
    )
    degrees_of_freedom = F.sum(col("count") / (col("count") + _PRIOR_LISTINGS))
    vocab_size, effective_params = counts_df.agg(
        count("*"), F.round(degrees_of_freedom, 3)
    ).first()
    if has_rare_features := vocab_size > most_common:
        counts_df = get_most_common_features(counts_df, most_common)
        df = split_rare_features(df, counts_df)
    vocab_df = counts_df.select("trait")
    encoded_df = with_compact_hashed_features(
        df, "traits", vocab_df, min(vocab_size, most_common), max_dimensions
    )
    # Materialize the features so the driver does not resend the vocabulary on every training iteration.
    encoded_df = scratch.stage(encoded_df.drop("traits"))

    q1 = math.log(salary_stats["q1"])
    q3 = math.log(salary_stats["q3"])
    margin = _OUTLIER_FENCE * (q3 - q1) + 1e-9
    is_inlier = col("log_pay").between(q1 - margin, q3 + margin)
    model = LinearRegression(
        labelCol="log_pay",
        regParam=_PRIOR_LISTINGS / salary_stats["n"],
        standardization=False,
        **_SOLVER_PARAMS,
    ).fit(filter_train_rows(encoded_df).filter(is_inlier))
    scored_df = model.transform(encoded_df).drop("features")
    if has_rare_features:
        scored_df = _adjust_for_rare_features(scratch.checkpoint(scored_df), is_inlier)
    # Round off the floating-point noise that parallel summation order introduces into the coefficients.
    scored_df = scratch.checkpoint(
        scored_df.withColumn("prediction", F.round("prediction", 5))
    )

    residuals_df = filter_train_rows(scored_df).select(
        F.round(col("log_pay") - col("prediction"), 3).alias("miss")
    )
    residual_stats = group_quantiles(
        residuals_df,
        [],
        "miss",
        low=(1 - coverage) / 2,
        usual=0.5,
        high=(1 + coverage) / 2,
    ).first()
    # Out-of-sample error exceeds training error by roughly the ratio of effective parameters to training rows.
    interval_scale = 1 + min(effective_params / salary_stats["n"], 1)
    unclipped = exp(col("prediction") + residual_stats["usual"])
    predicted = least(
        greatest(unclipped, lit(salary_stats["least"])), lit(salary_stats["greatest"])
    )
    bounds = {
        bound: predicted
        * math.exp(interval_scale * (residual_stats[bound] - residual_stats["usual"]))
        for bound in ("low", "high")
    }
    return scored_df.withColumns({"predicted": predicted, **bounds}).drop(
        "log_pay", "prediction"
    )


def _adjust_for_rare_features(scored_df: DataFrame, is_inlier: Column) -> DataFrame:
    residuals_df = (
        filter_train_rows(scored_df)
        .filter(is_inlier)
        .withColumn("miss", col("log_pay") - col("prediction"))
    )
    adjusted_df = with_rare_effect(
        scored_df, fit_effects(residuals_df, _PRIOR_LISTINGS, _SOLVER_PARAMS["tol"])
    )
    return adjusted_df.withColumn(
        "prediction", col("prediction") + col("rare_effect")
    ).drop("rare_effect")


def _median_log_error(prediction_col: str) -> Column:
    return percentile_approx(
        on_test_rows(F.abs(log(col(prediction_col) / col("salary_mid")))), 0.5
    )


def predict_salary_ranges(postings_df: DataFrame) -> DataFrame:
    """Return a predicted salary and 80% prediction interval for each posting with a positive salary."""
    labeled_df = postings_df.filter(col("salary_mid") > 0)
    return with_salary_prediction(
        labeled_df.select(
            "posting_id",
            assign_split("posting_id").alias("role"),
            "salary_mid",
            extract_salary_features("loc_en").alias("traits"),
        )
    )


def predict_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair salary and an 80% interval for each posting to identify unusually low or high offers."""
    return log_metrics(
        predict_salary_ranges(read_translated_postings(spark, data_dir)),
        "Salary range model",
        median_log_error=_median_log_error("predicted"),
        coverage=avg(on_test_rows(col("salary_mid").between(col("low"), col("high")))),
    )


def impute_salaries(listings_df: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return a salary ``estimate`` for each merged posting and each IT listing rejected for a missing salary."""
    validated_df = steps.with_verdict(listings_df).filter(
        col("verdict").isin(steps.OK, steps.NO_SALARY)
    )
    it_listings_df = steps.with_specialty(validated_df, rules).filter(
        col("specialty") != OTHER
    )
    cleaned_df = steps.with_clean_fields(steps.with_salary(it_listings_df))
    features_df = scratch.checkpoint(
        cleaned_df.withColumn("traits", extract_salary_features("location"))
    )

    columns = ["source", "row_id", "specialty", "salary_mid", "traits"]
    labeled_df = (
        Merge(features_df.filter(steps.is_eligible()))
        .postings(columns)
        .withColumn("role", assign_split("row_id"))
    )
    unlabeled_df = features_df.filter(col("verdict") == steps.NO_SALARY).select(
        *columns
    )
    unlabeled_df = unlabeled_df.withColumns(
        {"salary_mid": lit(None), "role": lit("missing")}
    )
    return with_salary_prediction(labeled_df.unionByName(unlabeled_df)).select(
        "source",
        "row_id",
        "role",
        "specialty",
        "salary_mid",
        col("predicted").alias("estimate"),
    )


def impute_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute salaries for the IT listings that the merge step drops because their salary is missing."""
    estimates_df = impute_salaries(
        steps.read_listings(spark, data_dir), read_rules(spark, data_dir)
    )
    return log_metrics(
        estimates_df,
        "Missing salary model",
        median_log_error=_median_log_error("estimate"),
    )
