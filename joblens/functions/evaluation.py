"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` as a top-level output column that downstream filters and joins reuse instead of recomputing.

    Predicate pushdown inlines a projected expression into the filter. The optimizer does not inline generator
    output, so this uses a generator that emits exactly one row.
    """
    return explode(array(expr))


def let_bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once regardless of how often ``func`` references it."""
    return transform(array(expr), lambda value: func(value))[0]
