"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from joblens import files
from joblens.session import discarding_shuffles

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one inside the session's warehouse."""
    sc = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
        or files.join(spark.conf.get("spark.sql.warehouse.dir"), "joblens-scratch")
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession) -> str:
    """Return a new shared temporary directory, removed when the enclosing `scope` exits or else at application exit."""
    temp_dir = files.TempDirectory(spark, shared_folder(spark))
    if cleanup := _scope.get():
        cleanup.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete everything that this thread staged inside the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to stage its result and delete any intermediate data that it staged."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = new_folder(rows.sparkSession)
        with scope():
            return _stage_in(folder, operator(rows, *args, **kwargs))

    return wrapper


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for reuse without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table.

    This costs more than a checkpoint, but enables column pruning and provides size statistics, so a join can
    broadcast the table if it is small enough without first shuffling the other side.
    """
    return _stage_in(new_folder(rows.sparkSession), rows, partition_by)


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run `checkpoint` and compute global aggregates over ``rows`` in the same pass."""
    return _save_with_metrics(checkpoint, rows, metrics)


def stage_with_metrics(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
    """Run `stage` and compute global aggregates over ``rows`` in the same pass."""
    return _save_with_metrics(stage, rows, metrics)


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, metrics: dict
) -> tuple[DataFrame, dict]:
    # Observe metrics in the job's final stage, where Spark counts each task exactly once, even if it is retried.
    observation = Observation()
    saved = save(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return saved, observation.get


def _stage_in(
    folder: str, rows: DataFrame, partition_by: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = files.join(folder, "rows")
    # Upstream shuffle files are not needed after the write and would otherwise remain until garbage collection.
    with discarding_shuffles(spark):
        rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
