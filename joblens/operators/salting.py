"""Salted joins of per-key aggregates back to rows with skewed keys.

Every row is hashed into one of 64 salt buckets. Each key's aggregate records the buckets its rows use in a bitmask,
and is replicated to only those. A hot key is therefore spread over 64 tasks, which adaptive query execution (AQE)
can split further, while a rare key is barely replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from joblens import scratch
from joblens.operators.reshape import join_null_safe

# One or more column names.
Names = str | Sequence[str]

TILE_COLUMNS = ("left_block", "right_block")

_SALT_BUCKETS = 64


def salt_mask(salt_cols: Names) -> Column:
    """Return the ``lanes`` aggregate, a bitmask of the salt buckets that the rows' ``salt_cols`` hash to."""
    return bit_or(salt_bit(salt_cols)).alias("lanes")


def salt_bit(salt_cols: Names) -> Column:
    """Return a single row's bit in the `salt_mask`."""
    return call_function("shiftleft", lit(1).cast("long"), _salt(salt_cols))


def with_full_salt_mask(lookup_df: DataFrame) -> DataFrame:
    """Add a salt mask with every bucket set.

    Use this for tables with few keys, or for joins to a stream, whose salt buckets cannot be known in advance.
    """
    return lookup_df.withColumn("lanes", lit(-1).cast("long"))


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Names,
    salt_cols: Names,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key and its `salt_mask`. The join is null-safe."""
    replicated = _split_salt_mask(
        _split_salt_mask(lookup_df.withColumn("lane", lit(0)), bits=8), bits=1
    ).drop("lanes")
    return join_null_safe(
        df.withColumn("lane", _salt(salt_cols)),
        replicated,
        [*_as_list(key), "lane"],
        how,
    ).drop("lane")


def lookup_join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Names,
    salt_cols: Names,
    how: str = "inner",
) -> DataFrame:
    """Apply `join_salted` to a lookup table not aggregated from ``df``. Rescans ``df`` to compute the salt masks."""
    salt_masks = df.groupBy(*_as_list(key)).agg(salt_mask(salt_cols))
    return join_salted(
        df, join_null_safe(lookup_df, salt_masks, _as_list(key)), key, salt_cols, how
    )


def in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    block_size: int = 1024,
) -> tuple[DataFrame, DataFrame]:
    """Add `TILE_COLUMNS` to both sides, so each pair of rows with the same key is in exactly one tile of bounded size.

    AQE detects skew by input size, so it misses a key with few rows but many output pairs. Here each side of a key
    is hashed into blocks by id, and each block is replicated for every block of the other side. Each side is scanned
    twice.
    """

    def count_blocks(side: DataFrame, id_col: str) -> DataFrame:
        block_count = ceil(count("*") / block_size).alias(f"{id_col}_blocks")
        return side.groupBy(key).agg(
            block_count, salt_mask(id_col).alias(f"{id_col}_lanes")
        )

    block_counts = count_blocks(left, left_id).join(
        count_blocks(right, right_id).hint("merge"), key
    )
    hot_keys = scratch.stage(
        block_counts.filter(f"{left_id}_blocks > 1 OR {right_id}_blocks > 1")
    )

    def assign_tiles(
        side: DataFrame, id_col: str, other_id_col: str, tile_cols: Sequence[str]
    ) -> DataFrame:
        joined = join_salted(
            side,
            hot_keys.withColumnRenamed(f"{id_col}_lanes", "lanes"),
            key,
            id_col,
            "left",
        )
        block_count, other_block_count = (
            coalesce(f"{name}_blocks", lit(1)) for name in (id_col, other_id_col)
        )
        block_id = pmod(xxhash64(id_col), block_count)
        other_block_id = explode(sequence(lit(0), other_block_count - 1))
        return joined.select(
            *side.columns,
            block_id.alias(tile_cols[0]),
            other_block_id.alias(tile_cols[1]),
        )

    return assign_tiles(left, left_id, right_id, TILE_COLUMNS), assign_tiles(
        right, right_id, left_id, TILE_COLUMNS[::-1]
    )


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    block_size: int = 1024,
) -> DataFrame:
    """Inner join on a key that may be hot on both sides, partitioned by the key and `TILE_COLUMNS`; see `in_tiles`."""
    # An explicit partition count stops AQE from coalescing tiles that look small by input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = in_tiles(left, right, key, left_id, right_id, block_size)
    left, right = (
        side.repartition(num_partitions, key, *TILE_COLUMNS) for side in sides
    )
    return left.join(right.hint("merge"), [key, *TILE_COLUMNS])


def _split_salt_mask(lookup_df: DataFrame, bits: int) -> DataFrame:
    """Split the ``lanes`` mask into eight chunks of ``bits`` bits and emit one row per non-zero chunk.

    Each chunk's bit offset is added to ``lane``. Unlike explode, unpivot is reflected in Spark's size estimate, so
    the replicated rows are not broadcast by mistake.
    """
    id_cols = [name for name in lookup_df.columns if name != "lanes"]
    chunk_exprs = [
        f"shiftright(lanes, {offset}) & {(1 << bits) - 1} AS `{offset}`"
        for offset in range(0, 8 * bits, bits)
    ]
    chunks = (
        lookup_df.selectExpr("*", *chunk_exprs)
        .drop("lanes")
        .unpivot(id_cols, None, "_at", "lanes")
        .filter("lanes != 0")
    )
    return chunks.withColumn("lane", col("lane") + col("_at").cast("int")).drop("_at")


def _salt(salt_cols: Names) -> Column:
    return pmod(xxhash64(lit("lane"), *_as_list(salt_cols)), lit(_SALT_BUCKETS)).cast(
        "int"
    )


def _as_list(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
