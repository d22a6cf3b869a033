"""Top-down forecast of weekly demand per specialty.

The market total is smooth, while a single specialty's count is noisy, so the recent market trend is extrapolated and
allocated by each specialty's recent share. Each specialty uses the model variant with the lowest backtest error on its
own history. All window functions run over a specialty's weekly aggregates, never over individual postings.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    rank,
    regr_slope,
    sequence,
    sqrt,
    trunc,
    unix_date,
    when,
)

from joblens import scratch
from joblens.functions.dates import to_utc_date, utc_week
from joblens.operators.reshape import explode_variants
from joblens.plans.archive import read_postings

_TREND_WINDOW_WEEKS = 4
# Grid of model variants: the lookback window for the market share, and the weekly damping of the market trend.
_SHARE_WINDOW_WEEKS = (4, 13, 52)
_DAMPING_FACTORS = (0.0, 0.9)
# 80% of a normal distribution lies within this many standard deviations of its mean.
_INTERVAL_Z_SCORE = 1.2816


def count_weekly_postings(postings: DataFrame) -> DataFrame:
    """Count ``postings`` per specialty and the ``market`` total for each complete week, filling gaps with zero."""
    collected_date = to_utc_date("collected_at")
    counts = scratch.checkpoint(
        postings.filter(isnotnull("collected_at"))
        .groupBy("specialty", utc_week("collected_at").alias("week"))
        .agg(
            count("*").alias("postings"),
            F.min(collected_date).alias("first_day"),
            F.max(collected_date).alias("last_day"),
        )
    )
    first_week = trunc(date_add(F.min("first_day"), 6), "week")
    last_week = trunc(date_sub(F.max("last_day"), 6), "week")
    weeks = counts.agg(
        when(
            first_week <= last_week,
            sequence(first_week, last_week, expr("INTERVAL 7 DAYS")),
        )
    ).scalar()
    date_spine = counts.select("specialty").distinct().withColumn("weeks", weeks)
    return (
        date_spine.select("specialty", explode("weeks").alias("week"))
        .join(
            counts.select("specialty", "week", "postings"),
            ["specialty", "week"],
            "left",
        )
        .join(
            counts.groupBy("week").agg(F.sum("postings").alias("market")),
            "week",
            "left",
        )
        .fillna(0)
    )


def forecast(weekly_counts: DataFrame, weeks_ahead: int = 4) -> DataFrame:
    """Forecast the weeks that follow the output of `count_weekly_postings`, with an 80% prediction interval.

    ``backtest_error`` is the selected variant's historical mean absolute error at that horizon. ``naive_error`` is
    the same metric for a baseline that repeats the latest week.
    """
    error = col("forecast") - col("actual")
    ranked_variants = (
        _backtest_forecasts(weekly_counts, weeks_ahead)
        .groupBy("specialty", "variant", "weeks_ahead")
        .agg(
            F.max("week").alias("last_week"),
            max_by("forecast", "week").alias("forecast"),
            sqrt(avg(error**2)).alias("deviation"),
            avg(F.abs(error)).alias("backtest_error"),
            avg(F.abs(col("postings") - col("actual"))).alias("naive_error"),
        )
        .withColumn(
            "variant_error",
            F.sum("backtest_error").over(Window.partitionBy("specialty", "variant")),
        )
        .withColumn(
            "rank",
            rank().over(
                Window.partitionBy("specialty").orderBy("variant_error", "variant")
            ),
        )
    )
    # Fall back to the Poisson standard deviation when there is no history to backtest on.
    margin = _INTERVAL_Z_SCORE * coalesce("deviation", sqrt("forecast"))
    return ranked_variants.filter(col("rank") == 1).select(
        "specialty",
        date_add("last_week", 7 * col("weeks_ahead")).alias("week_start"),
        "weeks_ahead",
        "forecast",
        greatest(col("forecast") - margin, lit(0.0)).alias("low"),
        (col("forecast") + margin).alias("high"),
        "backtest_error",
        "naive_error",
    )


def _backtest_forecasts(weekly_counts: DataFrame, weeks_ahead: int) -> DataFrame:
    """Return each variant's forecasts as of the end of each week, with the ``actual`` count where known."""
    by_week = Window.partitionBy("specialty").orderBy("week")

    def trailing_window(weeks: int) -> WindowSpec:
        return by_week.rowsBetween(1 - weeks, 0)

    def market_share(weeks: int) -> Column:
        return F.sum("postings").over(trailing_window(weeks)) / greatest(
            F.sum("market").over(trailing_window(weeks)), lit(1)
        )

    def predict_postings(share_weeks: int, damping: float, horizon: int) -> Column:
        trend_multiplier = sum(damping**step for step in range(1, horizon + 1))
        market_forecast = greatest(
            col("level") + trend_multiplier * col("slope"), lit(0.0)
        )
        return market_forecast * col(f"share_{share_weeks}")

    week_index = unix_date("week") / 7
    trend_window = trailing_window(_TREND_WINDOW_WEEKS)
    horizons = range(1, weeks_ahead + 1)
    slope = coalesce(regr_slope("market", week_index).over(trend_window), lit(0.0))
    features = weekly_counts.withColumns(
        {
            "slope": slope,
            "level": avg("market").over(trend_window)
            + slope * (week_index - avg(week_index).over(trend_window)),
            **{f"share_{weeks}": market_share(weeks) for weeks in _SHARE_WINDOW_WEEKS},
            **{
                f"actual_{horizon}": lead("postings", horizon).over(by_week)
                for horizon in horizons
            },
        }
    )
    variant_forecasts = [
        {
            "variant": variant_id,
            "weeks_ahead": horizon,
            "forecast": predict_postings(*variant, horizon),
            "actual": col(f"actual_{horizon}"),
        }
        for variant_id, variant in enumerate(
            product(_SHARE_WINDOW_WEEKS, _DAMPING_FACTORS)
        )
        for horizon in horizons
    ]
    return features.select(
        "specialty", "week", "postings", explode_variants(*variant_forecasts)
    )


def forecast_specialty_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each specialty's weekly posting count for the four weeks after the last complete week."""
    return forecast(count_weekly_postings(read_postings(spark, data_dir)))
