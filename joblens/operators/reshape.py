"""DataFrame helpers for unions, row expansion, schema alignment and null-safe joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def explode_variants(*variants: Mapping[str, Any]) -> Column:
    """Explode each row into one row per variant, where a variant maps column names to literals or expressions.

    This lets one scan and one aggregation serve several groupings.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return inline(array(*structs))


def constant_rows(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(explode_variants(*rows))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``. Missing columns and failed casts become null."""
    existing_columns = {name: name for name in df.columns}
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        *[
            f"try_cast({existing_columns.get(name, 'NULL')} AS {column_types[name]}) AS {name}"
            for name in column_types
        ]
    )


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Null-safe keys also force a separate shuffle of ``lookup_df`` when it was just aggregated by ``keys``. Without
    that shuffle, adaptive query execution cannot split the skewed partition of a hot key.
    """
    renamed = lookup_df.withColumnsRenamed({key: f"_key_{key}" for key in keys})
    join_conditions = [col(key).eqNullSafe(col(f"_key_{key}")) for key in keys]
    return df.join(renamed, join_conditions, how).drop(*[f"_key_{key}" for key in keys])
