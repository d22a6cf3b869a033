"""Helpers for reading the corpus tables and adding columns without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, struct

from joblens.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct so that temporary columns cannot collide with them."""
    return struct(*map(column, df.columns)).alias("row")


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any of the same name. The struct is computed once."""
    new_columns = inline(array(struct_col))
    return df.select(
        *map(column, columns_except(df, *df.select(new_columns).columns)), new_columns
    )


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name.lower() not in excluded]


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign each id a fold that other tools can reproduce: the CRC-32 of the id as a string, modulo ``num_folds``."""
    return crc32(col(id_col).cast("string")) % num_folds
