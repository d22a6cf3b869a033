"""The only session config that corpus jobs set. The operators themselves never change the session config."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from joblens.session import apply_defaults

# Each task holds several copies of an Arrow batch of texts in memory. Batch size does not affect results.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to apply `SMALL_BATCH_CONFIG` to its session, unless the caller has already set a batch size."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        apply_defaults(spark, SMALL_BATCH_CONFIG)
        return job(spark, *args, **kwargs)

    return wrapper
