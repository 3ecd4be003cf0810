"""SparkSession helpers and recommended settings. The library also works with any other session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Disable the Spark UI by default so that unattended jobs do not open a web port.
    "spark.ui.enabled": "false",
    # Let Spark delete its checkpoint files once no plan references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the legacy INT96 encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs run the same plans in every micro-batch; the default cache of 100 classes forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SETTING_LOCKS = {}


def build_session(
    app_name: str = "tickpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def briefly_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark setting and restore it on exit. A per-key lock serializes concurrent overrides."""
    with _SETTING_LOCKS.setdefault(key, threading.RLock()):
        original_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for a large shuffle, with a minimum of one per core."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )
