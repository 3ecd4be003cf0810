"""Stateful detection of new keys in a stream, at a cost that scales with batch size rather than history.

Keys are kept in Spark's RocksDB state store, which is disk-backed and supports point lookups. An aggregation is used
instead of ``dropDuplicates`` so that duplicates of a hot key are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpulse.session import briefly_set
from tickpulse.streaming.batches import start_foreach_batch

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _optimizer_barrier(column: Column | str) -> Column:
    """Return the column's value unchanged, hiding its sort order and non-nullability from the optimizer."""
    return F.array_min(F.array(column))


def track_min_version(stream: DataFrame, key: str, version: Column) -> DataFrame:
    """Emit, per batch, the keys that reach a new minimum version, given in ``least``. Null versions sort first.

    ``first_batch`` identifies the batch in which the key first appeared, and ``is_new`` is true in that batch.
    """
    # The batch timestamp serves as an ID: it is unique per batch and stable across replays.
    batch_timestamp = F.unix_millis(F.current_timestamp()).alias("batch")
    # The first batch fixes the state schema, so the version must be nullable even if that batch has no nulls.
    versioned_keys = stream.select(
        key, _optimizer_barrier(version).alias("version"), batch_timestamp
    )
    key_state = versioned_keys.groupBy(key).agg(
        F.min(F.struct("version", "batch")).alias("best"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
    )
    # Hide the key's sort order: Spark cannot cache a batch that it knows to be sorted by a source column.
    return key_state.filter("best.batch = last_batch").select(
        _optimizer_barrier(key).alias(key),
        F.col("best.version").alias("least"),
        "first_batch",
        (F.col("first_batch") == F.col("last_batch")).alias("is_new"),
    )


def start_stateful_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    every_seconds: int | None,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` with the RocksDB state store, for a stream built on :func:`track_min_version`."""
    spark = stream.sparkSession
    with (
        briefly_set(
            spark, f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER
        ),
        briefly_set(
            spark,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        return start_foreach_batch(
            stream, batch_fn, checkpoint_path, every_seconds, stateful=True
        )
