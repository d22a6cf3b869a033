"""Top-k selection and ranking helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, struct


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit inside every task before the shuffle, so a huge group sends only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows of the whole DataFrame, with a 1-based row number in ``place``."""
    return top_per_group(
        df.orderBy(*order_by).limit(k),
        [single_partition_key(df.columns[0])],
        order_by,
        k,
    )


def single_partition_key(any_column: str) -> Column:
    """Return a window key that puts all rows in one partition. Use only on input known to be small.

    This is equivalent to an unpartitioned window, but avoids Spark's warning about unbounded input.
    """
    return pmod(F.hash(any_column), lit(1))


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the value with the highest count, breaking ties by the smallest value."""
    return min_by(value_col, struct(-col(count_col), value_col))
