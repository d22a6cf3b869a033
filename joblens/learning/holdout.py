"""Deterministic train/test split and holdout evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from joblens import scratch

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
_TEST_SPLIT_MODULUS = 5


def assign_split(id_col: str) -> Column:
    """Assign each row to train or test by its id, so the split stays stable as the table grows."""
    return when(col(id_col) % _TEST_SPLIT_MODULUS == 0, TEST).otherwise(TRAIN)


def filter_train_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("role") == TRAIN)


def on_test_rows(value: Column) -> Column:
    return when(col("role") == TEST, value.cast("double"))


def log_metrics(
    predictions: DataFrame, model_name: str, **metrics: Column
) -> DataFrame:
    """Checkpoint ``predictions``, log the aggregate ``metrics`` and return the checkpointed DataFrame."""
    checkpointed = scratch.checkpoint(predictions)
    # Avoid observe(): for a percentile, every task would send its entire sketch to the driver.
    aggregations = {"rows": count_if(col("role") == TEST), **metrics}
    results = checkpointed.agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    ).first()
    summary = ", ".join(
        f"{name} {results[name]:.3f}" for name in metrics if results[name] is not None
    )
    log.info(
        "%s on %d test rows: %s", model_name, results["rows"], summary or "no score"
    )
    return checkpointed
