"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. Here the values are
counted first, the counts per slice of the value range identify the slices containing the target ranks, and only
those slices are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when, width_bucket

from joblens.operators.ordered import (
    SLICE,
    slice_by_magnitude,
    slice_totals,
    with_running_total,
)

_REFINEMENT_BUCKETS = 4096


def group_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Return one row per group with its value count ``n`` and each named quantile. Null and NaN are ignored.

    The p quantile is interpolated linearly at position p * (n - 1) of the sorted values, so 0 gives the minimum
    and 1 the maximum.
    """
    return weighted_quantiles(
        rows.withColumn("copies", lit(1)), keys, value, **quantiles
    )


def weighted_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Compute `group_quantiles` using the ``copies`` column as a frequency weight."""
    counts = _value_counts(rows, keys, value, F.sum("copies"))
    rank_conditions = [
        (col("before") <= ceil(_position(p))) & (floor(_position(p)) < col("through"))
        for p in quantiles.values()
    ]
    target_slices = slice_totals(counts, keys, "copies").filter(
        reduce(or_, rank_conditions)
    )
    cumulative_counts = with_running_total(
        counts, keys, [value], "copies", target_slices
    )
    return quantiles_from_cumulative_counts(cumulative_counts, keys, value, quantiles)


def quantile(rows: DataFrame, value: str, p: float) -> float | None:
    """Return the p quantile of a whole column, as defined by `group_quantiles`, or None if it has no values.

    With a single group the values need no shuffle: build a histogram, then recursively refine the bucket that
    contains the target rank. This scans the column several times, so ``rows`` should be materialized.
    """
    values = slice_by_magnitude(rows.select(value).dropna(), value)

    @cache
    def build_histogram(
        bounds: tuple[float, float] | None,
    ) -> list[tuple[float, float, int]]:
        if bounds is None:
            grouped = values.groupBy(SLICE)
        else:
            bucket = width_bucket(
                value, lit(bounds[0]), lit(bounds[1]), _REFINEMENT_BUCKETS
            )
            grouped = values.filter(col(value).between(*bounds)).groupBy(bucket)
        return sorted(
            row[1:]
            for row in grouped.agg(F.min(value), F.max(value), F.count("*")).collect()
        )

    def get_value_at_rank(
        rank: int, bounds: tuple[float, float] | None = None
    ) -> float:
        for bucket_min, bucket_max, count in build_histogram(bounds):
            if rank < count:
                break
            rank -= count
        if rank == 0 or bucket_min == bucket_max:
            return bucket_min
        return (
            bucket_max
            if rank == count - 1
            else get_value_at_rank(rank, (bucket_min, bucket_max))
        )

    if not build_histogram(None):
        return None
    position = p * (sum(count for *_, count in build_histogram(None)) - 1)
    lower = get_value_at_rank(math.floor(position))
    upper = get_value_at_rank(math.ceil(position))
    return lower if lower == upper else lower + (upper - lower) * (position % 1)


def cumulative_value_counts(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return one row per group and distinct value, with its cumulative count.

    ``running_total`` counts the values up to and including this one; ``group_total`` counts all values in the group.
    """
    return with_running_total(
        _value_counts(rows, keys, value, F.count("*")), keys, [value], "copies"
    )


def quantiles_from_cumulative_counts(
    cumulative_counts: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute `group_quantiles` from the output of `cumulative_value_counts`."""

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("running_total") > rank, col(value)))

    def interpolate(p: float) -> Column:
        position = _position(p)
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (position - floor(position))
        )

    quantile_exprs = [interpolate(p).alias(name) for name, p in quantiles.items()]
    return (
        cumulative_counts.groupBy(*keys, "group_total")
        .agg(*quantile_exprs)
        .withColumnRenamed("group_total", "n")
    )


def _value_counts(
    rows: DataFrame, keys: Sequence[str], value: str, count_expr: Column
) -> DataFrame:
    counts = (
        rows.dropna(subset=value).groupBy(*keys, value).agg(count_expr.alias("copies"))
    )
    return slice_by_magnitude(counts, value)


def _position(p: float) -> Column:
    return (col("group_total") - 1) * float(p)
