"""Helpers for reading corpus tables, building row keys and joining on them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.operators.joins import fits_broadcast
from tickpulse.session import briefly_set
from tickpulse.sources.tables import table_path
from tickpulse.workspace import materialize_to_parquet

# Composite key that distinguishes rows even when IDs are duplicated or null.
ROW_KEY = ["doc_id", "text_hash"]

BROADCAST_BYTES = 16 << 20

# Limit the batch size because executors retain off-heap buffers for their largest Arrow batches.
SMALL_BATCH_CONFIG = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20))

_SMALL_INPUT_BYTES_PER_CORE = 8 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents")


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition input read from a few small files, which would leave most cores idle. Other input is unchanged."""
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        size_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        and 0 < len(documents.inputFiles()) < num_cores
    ):
        return documents.repartition(num_cores, "doc_id")
    return documents


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file, resolving relative paths against the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(text, F.lit(""))


def text_hash(text: Column | str = "text") -> Column:
    return F.xxhash64(text_or_empty(text)).alias("text_hash")


def content_hash(text: Column | str = "text") -> Column:
    """Return the text's SHA-256 hash truncated to 128 bits, enough to make collisions negligible at any corpus size."""
    # A non-nullable join key stops Spark from adding null filters, so join branches can reuse one shuffle.
    return F.coalesce(
        F.substring(F.unhex(F.sha2(text_or_empty(text), 256)), 1, 16), F.lit(b"")
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and a non-null ``text`` column."""
    return repartition_if_small(documents).select(
        F.col("doc_id").cast("long"), text_hash(), text_or_empty().alias("text")
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. Null IDs are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def materialize_with_small_batches(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet, sending small Arrow batches to the Python workers."""
    with briefly_set(rows.sparkSession, *SMALL_BATCH_CONFIG):
        return materialize_to_parquet(rows)


def set_default_small_batches(spark: SparkSession) -> None:
    """Default the session to small Arrow batches for plans the caller executes later. An existing setting is kept."""
    key, batch_bytes = SMALL_BATCH_CONFIG
    spark.conf.set(key, spark.conf.get(key, batch_bytes))


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized join side if it is small enough.

    Otherwise both sides are shuffled, and adaptive query execution splits skewed partitions.
    """
    return F.broadcast(side) if fits_broadcast(side, BROADCAST_BYTES) else side


def filter_by_row_keys(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents with materialized ``ROW_KEY`` columns.

    Texts are shuffled only if the keys are too large to broadcast.
    """
    lookup_df = keys_df.select(
        F.col("doc_id").alias("listed_id"), F.col("text_hash").alias("listed_hash")
    )
    join_condition = documents["doc_id"].eqNullSafe(lookup_df["listed_id"]) & (
        text_hash(documents["text"]) == lookup_df["listed_hash"]
    )
    return documents.join(broadcast_if_small(lookup_df), join_condition, how)
