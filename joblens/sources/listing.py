"""Scan folders of text files and list all files covered by the scan.

Empty files produce no rows, so the scanned lines alone cannot identify every file. The file list comes from the scan's
own file index, so the two stay consistent while new files arrive, on any file system that Spark can read.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from joblens.operators.reshape import empty_table

_PATHS_PER_TASK = 2000


class TextFiles(NamedTuple):
    """Result of a text file scan. ``listed`` contains the ``path`` of every file.

    ``lines`` contains each line's ``path``, ``file_size`` and ``text``, plus ``place``, its sort key within the file.
    """

    listed: DataFrame
    lines: DataFrame


def scan_text_files(
    spark: SparkSession, paths: Sequence[str], pattern: str
) -> TextFiles:
    """Scan the files at or under ``paths`` whose names match the glob ``pattern``. Large files are split across tasks.

    File listing runs on the executors, and the discovered paths stay in the JVM.
    """
    # Spark only lists files in parallel above a path count threshold. Clone the session to lower it for this scan only.
    scan_session = spark._jsparkSession.cloneSession()
    scan_session.conf().set(
        "spark.sql.sources.parallelPartitionDiscovery.threshold", "0"
    )
    reader = (
        scan_session.read().option("lineSep", "\n").option("pathGlobFilter", pattern)
    )
    scan = reader.text(spark._jvm.PythonUtils.toSeq(list(paths)))

    scala = spark._jvm.scala
    input_files = scala.collection.immutable.ArraySeq.unsafeWrapArray(scan.inputFiles())
    file_paths = scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    paths_rdd = spark._jsc.parallelize(
        file_paths, file_paths.size() // _PATHS_PER_TASK + 1
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )

    position = expr(
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS line)"
    )
    lines = DataFrame(scan, spark).select(
        "_metadata.file_path", "_metadata.file_size", position, "value"
    )
    lines = lines.toDF("path", "file_size", "place", "text")
    # A union uses the session of its left DataFrame, so this binds the result to the caller's session.
    return TextFiles(
        DataFrame(paths_ds.toDF(), spark).toDF("path"),
        empty_table(spark, lines.schema).union(lines),
    )
