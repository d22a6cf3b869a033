"""Reporting for inputs that a job skipped."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from joblens.sources.tables import write_table

log = logging.getLogger(__name__)


def report_skipped(
    skipped_df: DataFrame,
    out_dir: str | None,
    table_name: str,
    warn_about_each: bool = False,
) -> None:
    """Write the distinct skipped inputs to ``table_name`` and log a warning with the count, if there are any.

    If ``warn_about_each`` is set, also log one warning per input in the executor logs.
    """
    skipped_df = skipped_df.distinct()
    observation = Observation()
    if warn_about_each:
        skipped_df = skipped_df.mapInArrow(warn_in_task, skipped_df.schema)
    write_table(
        skipped_df.observe(observation, count("*").alias("rows")), out_dir, table_name
    )
    if skipped_count := observation.get["rows"]:
        log.warning(
            "Skipped %d inputs in all; table %s lists them", skipped_count, table_name
        )


def warn_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            log.warning(
                "Skipped %s",
                ", ".join(f"{column} {value}" for column, value in row.items()),
            )
        yield batch
