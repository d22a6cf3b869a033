"""Deterministic deduplication.

Both operators use aggregation instead of window functions: each task reduces its own rows before the shuffle, so
a hot key shuffles only one row per task. They also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct, xxhash64


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``, with ``aggregates`` computed over all rows of the key.

    Null is treated as a regular key and sorts before every other value.
    """
    return _deduplicate(min_by, rows, keys, order_by, aggregates)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `keep_first`, but return the last row per key."""
    return _deduplicate(max_by, rows, keys, order_by, aggregates)


def _deduplicate(
    select_by: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_row = select_by(struct(*value_cols), struct(*order_by)).alias("_kept")
    # Spark uses a sort-based aggregate here. URL keys share a prefix, so grouping by a hash first sorts much faster.
    grouped = rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
    grouped = grouped.agg(
        selected_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped.select(
        *[name if name in keys else f"_kept.{name}" for name in rows.columns],
        *aggregates,
    )
