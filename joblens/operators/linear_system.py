"""Conjugate gradient solver for sparse symmetric positive definite systems (Hestenes and Stiefel, 1952).

The matrix and vectors stay in DataFrames. Each iteration takes one lookup join, one aggregation and four dot
products. It converges in far fewer iterations than power iteration or alternating updates on the same problems.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from joblens import scratch
from joblens.operators.lookup import prepare_lookup_join
from joblens.operators.reshape import explode_variants

log = logging.getLogger(__name__)

_STATE_COLUMNS = ("diagonal", "solution", "residual", "direction")
# A predicted error below this fraction of the last measured error may just be floating-point noise.
_ROUNDING_TOLERANCE = 1e-12


def solve_symmetric(
    equations: DataFrame,
    off_diagonal: DataFrame,
    tolerance: float = 1e-9,
    max_iter: int = 1000,
) -> DataFrame:
    """Solve ``diagonal × x + Σ weight × coupled x = target`` and add a ``solution`` column to ``equations``.

    ``equations`` has one row ``(unknown, diagonal, target)`` per unknown, and ``off_diagonal`` has one row
    ``(a, b, weight)`` per pair of distinct unknowns. ``tolerance`` is the allowed residual, relative to the target.
    """
    equations = scratch.checkpoint(equations)
    symmetric_pairs = explode_variants(
        {"unknown": col("a"), "into": col("b")}, {"unknown": col("b"), "into": col("a")}
    )
    diagonal = equations.select(
        "unknown", col("unknown").alias("into"), col("diagonal").alias("weight")
    )
    matrix = scratch.stage(
        off_diagonal.select(symmetric_pairs, "weight").unionByName(diagonal)
    )

    initial = {
        "solution": lit(0.0),
        "residual": col("target"),
        "direction": col("target") / col("diagonal"),
    }
    solved = _iterate(
        equations.withColumns(initial).select("unknown", *_STATE_COLUMNS),
        matrix,
        tolerance,
        max_iter,
    )
    return equations.join(solved.select("unknown", "solution"), "unknown")


def _iterate(
    state: DataFrame, matrix: DataFrame, tolerance: float, max_iter: int
) -> DataFrame:
    diagonal, solution, residual, direction, matvec = map(
        col, (*_STATE_COLUMNS, "image")
    )
    # "image" holds the matrix times the search direction. Diagonal entries carry the state through the aggregation.
    on_diagonal = col("into") == col("unknown")
    aggregates = [F.sum(col("weight") * direction).alias("image")]
    aggregates += [
        F.max(when(on_diagonal, col(name))).alias(name) for name in _STATE_COLUMNS
    ]
    dot_products = {
        "error": F.sum(residual * residual / diagonal),
        "overlap": F.sum(residual * matvec / diagonal),
        "stretch": F.sum(matvec * matvec / diagonal),
        "curvature": F.sum(direction * matvec),
    }

    join_to_matrix = prepare_lookup_join(matrix, state, "unknown", "into")
    error_threshold = None
    for iteration in range(1, max_iter + 1):
        product_df = (
            join_to_matrix(state).groupBy(col("into").alias("unknown")).agg(*aggregates)
        )
        state, metrics = scratch.checkpoint_with_metrics(product_df, **dot_products)
        if not metrics["error"]:
            return state
        error_threshold = error_threshold or metrics["error"] * tolerance**2
        step_size = metrics["error"] / metrics["curvature"]
        # Expanding the squared norm gives the next error now, which saves a second pass per iteration.
        next_error = max(
            metrics["error"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["stretch"],
            0.0,
        )
        next_residual = residual - matvec * step_size
        next_direction = next_residual / diagonal + direction * (
            next_error / metrics["error"]
        )
        state = state.select(
            "unknown",
            diagonal,
            solution + direction * step_size,
            next_residual,
            next_direction,
        )
        state = state.toDF("unknown", *_STATE_COLUMNS)
        if max(next_error, metrics["error"] * _ROUNDING_TOLERANCE) <= error_threshold:
            log.info("The equations settled in %d steps", iteration)
            return state
    raise RuntimeError(f"The equations did not settle in {max_iter} steps")
