"""Skewed key detection and salted joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not the
case for a side just aggregated on the join key, and it never splits a window partition. Skewed keys are therefore
detected by counting rows, and each gets a number of salts proportional to its size. Other keys are not salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpulse.session import get_shuffle_parallelism

MIN_ROWS_PER_SALT = 20_000
SALTS_PER_TASK = 8


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of the keys that need more than one salt, with each key's salt count in the ``pieces`` column."""

    keys: Sequence[str]
    sizes: pa.Table

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], min_piece_rows: int = MIN_ROWS_PER_SALT
    ) -> SkewedKeys:
        """Detect skewed keys by counting rows per key, in a job that reads only the key columns.

        The row threshold per salt is a fixed fraction of the average rows per task. For any input, fewer than
        ``SALTS_PER_TASK`` keys per task can therefore exceed it, and only those are collected and broadcast.
        """
        key_counts_df = df.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
        total_salts = SALTS_PER_TASK * get_shuffle_parallelism(df.sparkSession)
        rows_per_salt = key_counts_df.agg(
            F.greatest(F.sum("count") / total_salts, F.lit(min_piece_rows))
        ).scalar()
        salt_counts_df = key_counts_df.select(
            "key_hash",
            F.ceil(F.col("count") / rows_per_salt).cast("int").alias("pieces"),
        )
        return cls(keys, salt_counts_df.filter("pieces > 1").toArrow())

    def __bool__(self) -> bool:
        return self.sizes.num_rows > 0

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``pieces``: the salt count for each row's key, which is 1 unless the key is skewed."""
        if not self:
            return df.withColumn("pieces", F.lit(1))
        salt_counts_df = F.broadcast(df.sparkSession.createDataFrame(self.sizes))
        hashed_df = df.withColumn("key_hash", F.xxhash64(*self.keys))
        return (
            hashed_df.join(salt_counts_df, "key_hash", "left")
            .drop("key_hash")
            .fillna(1, ["pieces"])
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key, with the salt value in ``piece``."""
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        return self.with_pieces(df).withColumn("piece", exploded_salts).drop("pieces")


def deterministic_salt() -> Column:
    """Return a salt derived from the partition ID. Unlike a random salt, it is stable across task retries."""
    return F.spark_partition_id() % F.col("pieces")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    min_piece_rows: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Inner, left, semi or anti join ``df`` to a lookup table with unique keys, salting any skewed keys of ``df``."""
    skewed_keys = SkewedKeys.find(df, keys, min_piece_rows)
    if not skewed_keys:
        return df.join(lookup_df, list(keys), how)
    salted_df = (
        skewed_keys.with_pieces(df)
        .withColumn("piece", deterministic_salt())
        .drop("pieces")
    )
    return salted_df.join(skewed_keys.replicate(lookup_df), [*keys, "piece"], how).drop(
        "piece"
    )
