"""Fuzzy string matching within a small edit distance, implemented as an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
)


def join_by_edit_distance(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, most_edits: int
) -> DataFrame:
    """Return the distinct row pairs with ``left_col`` within ``most_edits`` of ``right_col``, and their ``distance``.

    If the left string is split into ``most_edits + 1`` segments, at least one appears unchanged in the right string,
    shifted by at most ``most_edits`` positions. Levenshtein distance is therefore computed only for pairs that share a
    segment. Each left row is replicated once per segment and each right row far more often, so pass the larger table
    as ``left``.
    """
    num_segments = most_edits + 1

    def explode_range_around(centre: Column) -> Column:
        return explode(sequence(centre - most_edits, centre + most_edits))

    def extract_segment(text_col: str, shift: Column) -> Column:
        start, end = (
            floor(col("_length") * (col("_piece_no") + step) / num_segments)
            for step in (0, 1)
        )
        return substring(
            text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    segment_index = explode(sequence(lit(0), lit(most_edits)))
    left_segments = (
        left.withColumn("_length", length(left_col))
        .withColumn("_piece_no", segment_index)
        .withColumn("_piece", extract_segment(left_col, lit(0)))
    )
    right_segments = (
        right.withColumn("_length", explode_range_around(length(right_col)))
        .withColumn("_piece_no", segment_index)
        .withColumn("_shift", explode_range_around(lit(0)))
        .withColumn("_piece", extract_segment(right_col, col("_shift")))
    )
    return (
        left_segments.join(right_segments, ["_length", "_piece_no", "_piece"])
        .select(
            *left.columns,
            *right.columns,
            levenshtein(left_col, right_col, most_edits).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
