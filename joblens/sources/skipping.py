"""Page-level data skipping for Parquet files sorted by an integer column.

Parquet stores min/max statistics for each page. It treats a long ``IN`` list as one overall range, so scattered values
skip no pages, whereas each comparison predicate is checked against every page. This module therefore filters by
excluding the widest gaps between the requested values, which bounds the predicate size however many values there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

# A point lookup reads one data page and the dictionary of each column, so keep both small.
WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "512",
    "parquet.dictionary.page.size": str(16 << 10),
}

# Cap the number of gaps so that the predicate's generated code fits in a single JVM method.
_MAX_GAPS = 255
# Filtering costs more than it saves unless the gaps cover at least this fraction of the value range.
_MIN_SKIPPED_SHARE = 0.25


class Span(NamedTuple):
    """An inclusive integer range from ``first`` to ``last``."""

    first: int
    last: int

    @property
    def size(self) -> int:
        return self.last - self.first + 1


def occupied_spans(df: DataFrame, column: str, bucket_bits: int) -> list[Span]:
    """Return the sorted min/max ranges of ``column``, one per non-empty bucket of width 2 ** ``bucket_bits``."""
    bounds_df = df.groupBy(shiftright(column, bucket_bits)).agg(
        F.min(column), F.max(column)
    )
    return sorted(Span(first, last) for _, first, last in bounds_df.collect())


def build_span_predicate(
    column: str, spans: Sequence[Span], full_range: Span
) -> Column:
    """Build a predicate on ``column`` that covers the sorted ``spans``. Other values in ``full_range`` may match too."""
    padded_spans = [
        Span(full_range.first, full_range.first - 1),
        *spans,
        Span(full_range.last + 1, full_range.last),
    ]
    gaps = (
        Span(left.last + 1, right.first - 1) for left, right in pairwise(padded_spans)
    )
    widest_gaps = nlargest(
        _MAX_GAPS, (gap for gap in gaps if gap.size > 0), key=lambda gap: gap.size
    )
    if sum(gap.size for gap in widest_gaps) < _MIN_SKIPPED_SHARE * full_range.size:
        return lit(True)
    return expr(_exclude_gaps_sql(column, sorted(widest_gaps)))


def _exclude_gaps_sql(column: str, gaps: Sequence[Span]) -> str:
    """Build a SQL predicate that excludes ``gaps``, nested as a binary search to minimize comparisons per row."""
    if not gaps:
        return "true"
    middle = len(gaps) // 2
    left_sql = f"{column} < {gaps[middle].first} AND {_exclude_gaps_sql(column, gaps[:middle])}"
    right_sql = f"{column} > {gaps[middle].last} AND {_exclude_gaps_sql(column, gaps[middle + 1 :])}"
    return f"({left_sql} OR {right_sql})"
