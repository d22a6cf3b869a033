"""Running totals and lagged values over groups too large for one task.

A plain window sorts a whole group in one task. Here each group is first split into *slices*, contiguous ranges
of its sort order, identified by the `SLICE` column. Windows run within each slice, and only one summary row per
slice passes through a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    shiftright,
    signum,
    struct,
    xxhash64,
)

from joblens import scratch
from joblens.operators.ranking import single_partition_key

SLICE = "_slice"
# Join key for a group's slice: a hash for fast sorting, and a struct for null-safe equality.
_PARTITION_COLUMNS = ["_part_hash", "_part"]

_SLICES_PER_LOG_UNIT = 64
# Upper bound on the absolute natural logarithm of any positive double.
_LOG_RANGE = 750


def slice_by_magnitude(df: DataFrame, value_col: str) -> DataFrame:
    """Assign log-scale slices of ``value_col``, each 1.5% wide and fewer than 200,000 in total.

    This suits distinct values and needs no extra pass over the data.
    """
    log_magnitude = least(log(F.abs(value_col)), lit(_LOG_RANGE)) + _LOG_RANGE
    return df.withColumn(
        SLICE, (signum(value_col) * log_magnitude * _SLICES_PER_LOG_UNIT).cast("int")
    )


def slice_evenly(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign slices of at most 65,536 rows, regardless of skew in the key and sort columns.

    The sort picks partition boundaries by sampling, so the result is checkpointed to keep them stable for later steps.
    """
    sorted_df = df.sort(*keys, *order_by)
    return scratch.checkpoint(
        sorted_df.withColumn(SLICE, shiftright(monotonically_increasing_id(), 16))
    )


def slice_totals(sliced: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Return per-slice sums of ``amount_col``: ``before`` the slice, ``through`` its end, and the ``group_total``."""
    sums = sliced.groupBy(*keys, SLICE).agg(F.sum(amount_col).alias("_sum"))
    window = _slice_window(keys)
    cumulative_sum = F.sum("_sum").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("_sum").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return sums.select(
        *keys,
        SLICE,
        (cumulative_sum - col("_sum")).alias("before"),
        cumulative_sum.alias("through"),
        total.alias("group_total"),
    )


def with_running_total(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount_col: str,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add ``running_total``, the sum of ``amount_col`` up to and including each row, and ``group_total``.

    Pass a filtered `slice_totals` result as ``totals`` to return only the rows in those slices.
    """
    totals = slice_totals(sliced, keys, amount_col) if totals is None else totals
    cumulative_window = _row_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _join_slice_summary(sliced, totals, keys, "inner")
        .withColumn(
            "running_total", col("before") + F.sum(amount_col).over(cumulative_window)
        )
        .drop("before", "through", *_PARTITION_COLUMNS)
    )


def with_previous(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the preceding row, or null for the first row of a group."""
    current = struct(*value_cols)
    last_per_slice = sliced.groupBy(*keys, SLICE).agg(
        max_by(current, struct(*order_by)).alias("_last")
    )
    lagged = last_per_slice.select(
        *keys, SLICE, lag("_last").over(_slice_window(keys)).alias("_carried")
    )
    return (
        _join_slice_summary(
            sliced, lagged.filter(col("_carried").isNotNull()), keys, "left"
        )
        .withColumn(
            "previous", coalesce(lag(current).over(_row_window(order_by)), "_carried")
        )
        .drop("_carried", *_PARTITION_COLUMNS)
    )


def _join_slice_summary(
    sliced: DataFrame, summaries: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join each row to its slice's summary, sharing the shuffle that the per-slice window already needs."""
    partition_exprs = dict(
        zip(_PARTITION_COLUMNS, (xxhash64(*keys, SLICE), struct(*keys, SLICE)))
    )
    return sliced.withColumns(partition_exprs).join(
        summaries.withColumns(partition_exprs).drop(*keys, SLICE).hint("merge"),
        _PARTITION_COLUMNS,
        how,
    )


def _row_window(order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*_PARTITION_COLUMNS).orderBy(*order_by)


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(keys or [single_partition_key(SLICE)])).orderBy(SLICE)
