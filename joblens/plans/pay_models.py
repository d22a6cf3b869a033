"""Iterative salary models. Both operate on the logarithm of positive salaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from joblens import scratch
from joblens.operators.linear_system import solve_symmetric
from joblens.operators.reshape import explode_variants
from joblens.operators.salting import join_salted, salt_mask
from joblens.plans.archive import read_translated_postings, read_postings

# Prevents rounding error from dropping a salary that lies exactly on a clipping bound.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-12


def fit_additive_effects(postings: DataFrame, l2_penalty: float = 10.0) -> DataFrame:
    """Fit a ridge regression of log salary with one effect per specialty and one per location.

    The normal equations are built from a count and a sum per (specialty, location), so postings are scanned once.
    """
    specialty = struct(
        lit("specialty").alias("dimension"), col("specialty").alias("item")
    )
    location = struct(lit("location").alias("dimension"), col("loc_en").alias("item"))
    pair_stats, metrics = scratch.checkpoint_with_metrics(
        postings.filter(col("salary_mid") > 0)
        .groupBy("specialty", "loc_en")
        .agg(count("*").alias("n"), F.sum(log("salary_mid")).alias("log_pay")),
        mean=F.sum("log_pay") / F.sum("n"),
    )
    equations = (
        pair_stats.select(
            "n",
            "log_pay",
            explode_variants({"unknown": specialty}, {"unknown": location}),
        )
        .groupBy("unknown")
        .agg(
            F.sum("n").alias("postings"),
            (F.sum("n") + l2_penalty).alias("diagonal"),
            F.sum(col("log_pay") - col("n") * (metrics["mean"] or 0.0)).alias("target"),
        )
    )
    off_diagonal = pair_stats.select(
        specialty.alias("a"), location.alias("b"), col("n").alias("weight")
    )
    solution = solve_symmetric(equations, off_diagonal)
    return solution.select("unknown.*", "postings", exp("solution").alias("pay_factor"))


def pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate location and specialty effects on salary, which plain medians confound."""
    return fit_additive_effects(read_translated_postings(spark, data_dir))


def sigma_clipped_ranges(postings: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Drop salaries more than ``num_stddevs`` standard deviations from their specialty's mean, until convergence.

    Each iteration reads only the counts per distinct salary and tightens each specialty's lower and upper bounds.
    """
    valid_postings = postings.filter(col("salary_mid") > 0)
    salary_counts = scratch.checkpoint(
        valid_postings.groupBy("specialty", "salary_mid")
        .count()
        .withColumn("log_pay", log("salary_mid"))
    )
    bounds = salary_counts.groupBy("specialty").agg(
        avg("log_pay").alias("centre"), salt_mask("salary_mid")
    )
    bounds = bounds.withColumns(
        {"low": lit(-math.inf), "high": lit(math.inf), "rounds": lit(0)}
    )
    while True:
        bounds, metrics = scratch.stage_with_metrics(
            _sigma_clip_step(salary_counts, bounds, num_stddevs), more=F.max("drops")
        )
        if not metrics["more"]:
            return bounds.select(
                "specialty",
                "kept",
                "dropped_low",
                "dropped_high",
                "lowest_kept",
                "highest_kept",
                "rounds",
            )


def _sigma_clip_step(
    salary_counts: DataFrame, bounds: DataFrame, num_stddevs: float
) -> DataFrame:
    """Count the salaries within the current bounds, then tighten the bounds.

    Moments are computed about the previous mean for numerical stability.
    """
    state_columns = ["specialty", "centre", "low", "high", "rounds"]
    log_pay, weight = col("log_pay"), col("count")
    in_bounds = log_pay.between(col("low"), col("high"))
    inlier_weight = when(in_bounds, weight)
    offset = log_pay - col("centre")
    stats = (
        join_salted(
            salary_counts,
            bounds.select(*state_columns, "lanes"),
            "specialty",
            "salary_mid",
        )
        .groupBy(*state_columns)
        .agg(
            F.sum(inlier_weight).alias("kept"),
            F.sum(when(log_pay < col("low"), weight).otherwise(0)).alias("dropped_low"),
            F.sum(when(log_pay > col("high"), weight).otherwise(0)).alias(
                "dropped_high"
            ),
            F.min(when(in_bounds, col("salary_mid"))).alias("lowest_kept"),
            F.max(when(in_bounds, col("salary_mid"))).alias("highest_kept"),
            (F.sum(inlier_weight * offset) / F.sum(inlier_weight)).alias("shift"),
            (F.sum(inlier_weight * offset**2) / F.sum(inlier_weight)).alias("square"),
            salt_mask("salary_mid"),
        )
    )
    mean = col("centre") + col("shift")
    margin = (
        num_stddevs
        * _BOUND_TOLERANCE_FACTOR
        * sqrt(greatest(col("square") - col("shift") ** 2, lit(0.0)))
    )
    has_variance = (col("lowest_kept") < col("highest_kept")) & (margin > 0)
    has_outliers = has_variance & (
        (log("lowest_kept") < mean - margin) | (log("highest_kept") > mean + margin)
    )
    return stats.withColumn("drops", has_outliers).withColumns(
        {
            "centre": mean,
            "low": greatest("low", when(col("drops"), mean - margin)),
            "high": least("high", when(col("drops"), mean + margin)),
            "rounds": col("rounds") + col("drops").cast("int"),
        }
    )


def specialty_salary_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each specialty's plausible salary range, catching low and high outliers that a global threshold misses."""
    return sigma_clipped_ranges(read_postings(spark, data_dir))
