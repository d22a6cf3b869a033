"""Collect a job's shuffle write metrics from the Spark event log."""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int
    result: list


def measure_shuffle(
    spark: SparkSession, log_dir: Path, job: Callable[[], DataFrame]
) -> ShuffleMetrics:
    """Run ``job`` and return its shuffle metrics and result. Events are logged to ``log_dir``, which must not exist."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        result = job().collect()
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = (log_dir / "events").read_text(encoding="utf-8")
    totals = (
        sum(map(int, re.findall(rf'"Shuffle {unit} Written":(\d+)', events)))
        for unit in ("Records", "Bytes")
    )
    return ShuffleMetrics(*totals, result)
