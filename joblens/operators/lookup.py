"""Many-to-one lookup joins: broadcast the lookup table if its measured size is small, otherwise use a salted join.

Either way, no task receives all rows of a hot key, regardless of Spark's size estimates or adaptive query execution.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from joblens import scratch
from joblens.operators.reshape import join_null_safe
from joblens.operators.salting import Names, join_salted, salt_mask, with_full_salt_mask

BROADCAST_BYTES_SETTING = "spark.joblens.lookup.broadcastBytes"
BROADCAST_BYTES = 32 << 20

# Per-value overhead in a row: its field slot, its padding and a share of the row header.
_BYTES_PER_VALUE = 24


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_cols: Names, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per ``key``. Null keys match each other.

    ``salt_cols`` distinguishes rows with the same key. ``lookup_df`` is read twice; if it is large, so is ``df``.
    """
    return prepare_lookup_join(df, lookup_df, key, salt_cols, how)(lookup_df)


def prepare_lookup_join(
    df: DataFrame,
    template_df: DataFrame,
    key: str,
    salt_cols: Names,
    how: str = "inner",
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `lookup_join` for tables with the keys and approximate size of ``template_df``.

    Useful for iterative algorithms that join a new lookup table in each iteration.
    """
    if fits_broadcast(template_df):
        return lambda lookup_df: join_null_safe(df, broadcast(lookup_df), [key], how)
    if df.isStreaming:
        return lambda lookup_df: join_salted(
            df, with_full_salt_mask(lookup_df), key, salt_cols, how
        )
    salt_masks = scratch.stage(df.groupBy(key).agg(salt_mask(salt_cols)))
    return lambda lookup_df: join_salted(
        df, join_null_safe(lookup_df, salt_masks, [key]), key, salt_cols, how
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed rows fit within `BROADCAST_BYTES_SETTING`. File size is not a reliable proxy."""
    lengths = [
        coalesce(octet_length(df[name].cast("string")), lit(0)).cast("long")
        for name in df.columns
    ]
    (size,) = df.agg(F.sum(sum(lengths) + len(lengths) * _BYTES_PER_VALUE)).first()
    return (size or 0) <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
