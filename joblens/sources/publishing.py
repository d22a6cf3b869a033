"""Atomic overwrite and append for stored output.

The output at ``PATH`` is written once, to a new directory under ``PATH.versions``. A pointer file then lists the
directories in that version; see `joblens.sources.versions`. Until a pointer exists, readers use the data at ``PATH``
itself, which is never modified. Old versions are retained so that active readers can finish and rollback is possible.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from joblens import files
from joblens.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)


def get_versioned_folder(spark: SparkSession, path: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{path}.versions")


def current_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the current data paths for the output at ``path``, or an empty list if it does not exist."""
    versions = get_versioned_folder(spark, path)
    parts = _parts(spark, path, versions.latest())
    return [path] * parts["with_original"] + [
        files.join(versions.path, name) for name in parts["folders"]
    ]


def replace(
    df: DataFrame,
    path: str,
    write_fn: Callable[[DataFrameWriter, str], None],
    keep_old_if_empty: bool = False,
) -> str | None:
    """Replace the output at ``path`` with ``df``. Return the new data path, or None if the old output was kept.

    ``df`` may be derived from the output it replaces.
    """
    spark = df.sparkSession
    observation = Observation()
    versions = get_versioned_folder(spark, path)
    previous_version = versions.latest()
    with versions.new_data() as folder:
        write_fn(
            df.observe(observation, count("*").alias("rows")).write.mode("append"),
            folder.path,
        )
    if keep_old_if_empty and not observation.get["rows"] and current_paths(spark, path):
        log.warning("No rows for %s; the old output stays", path)
        folder.remove()
        return None
    versions.advance(
        previous_version, {"with_original": False, "folders": [folder.name]}
    )
    return folder.path


def append(df: DataFrame, path: str, after: Version | None) -> None:
    """Atomically append ``df`` to the Parquet output at ``path``. Fail if it has changed since version ``after``."""
    versions = get_versioned_folder(df.sparkSession, path)
    parts = _parts(df.sparkSession, path, after)
    with versions.new_data() as folder:
        df.write.parquet(folder.path, "append")
    versions.advance(after, {**parts, "folders": [*parts["folders"], folder.name]})


def restore(spark: SparkSession, path: str, version_number: int) -> None:
    """Restore the output at ``path`` to an earlier version."""
    get_versioned_folder(spark, path).restore(version_number)


def _parts(spark: SparkSession, path: str, version: Version | None) -> dict:
    return (
        dict(version.content)
        if version
        else {"with_original": files.exists(spark, path), "folders": []}
    )
