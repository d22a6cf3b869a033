"""SparkSession setup for the CLI, and all configuration that jobs apply to other sessions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the application starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Allow duplicate keys in JSON objects (the last value wins). Spark only supports this at session level.
DUPLICATE_JSON_KEY_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Applied unless the cluster or the caller has set them.
SQL_DEFAULTS = {
    **DUPLICATE_JSON_KEY_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # The JVM lowercases this data the same way as ICU, which takes seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one row per link or vacancy, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock, _cleanup_users = Lock(), Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("joblens").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default setting unless it is already set."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files on query completion while any thread is in this context, unless configured otherwise."""
    session_id = spark._jsparkSession.sessionUUID()
    with _cleanup_lock:
        owns_setting = (
            _cleanup_users[session_id] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        _cleanup_users[session_id] += owns_setting
        apply_defaults(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_users[session_id] -= owns_setting
            if owns_setting and not _cleanup_users[session_id]:
                spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
