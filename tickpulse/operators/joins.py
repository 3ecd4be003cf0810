"""Join helpers. A side is broadcast only after its size has been measured."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tickpulse.workspace import checkpoint_to_shared_storage

BROADCAST_LIMIT_BYTES = 32 << 20
_FIELD_BYTES = 16


def fits_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Measure flat rows against a size limit. This runs a job, so they should be stored or cached."""
    if not all(isinstance(field.dataType, AtomicType) for field in rows.schema):
        return False
    texts = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in texts),
        F.lit(_FIELD_BYTES * len(rows.columns)),
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Compute a join side now, and mark it for broadcast if it turns out small.

    Adaptive execution would find that out only after shuffling the large side. Beyond the limit the join
    is an ordinary shuffle join, whose skewed partitions adaptive execution splits.
    """
    stored = checkpoint_to_shared_storage(rows)
    return F.broadcast(stored) if fits_broadcast(stored, limit_bytes) else stored


def prefilter_by_keys(
    table: DataFrame,
    rows: DataFrame,
    key: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Spare a long history most of the shuffle of a join with stored or cached ``rows``.

    If the hashes of their keys fit a broadcast, the scan drops the rows with other hashes. Otherwise the
    table stays whole. Either way it keeps every row that has a partner.
    """
    hashes = rows.select(F.xxhash64(key).alias("key_hash"))
    if not fits_broadcast(hashes, limit_bytes):
        return table
    return table.join(
        F.broadcast(hashes), F.xxhash64(key) == F.col("key_hash"), "left_semi"
    )


def exclude_known_keys(
    rows: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows whose keys ``known`` lacks. Copies of a known key are merged before they are shuffled."""
    return rows.join(known.select(*keys).distinct(), list(keys), "left_anti").select(
        *rows.columns
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner or left join in which null keys match each other, as they do in a grouping."""
    twins = {key: f"other_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(twin)) for key, twin in twins.items()),
    )
    return left.join(right.withColumnsRenamed(twins), condition, how).drop(
        *twins.values()
    )
