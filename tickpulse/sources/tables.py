"""Batch and streaming readers for the input tables in a data directory.

Any path may be given as ``table:<name>`` to refer to a catalog table. Likewise, a data directory may be given as
``table:<schema>`` to refer to a catalog schema that contains the input tables.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickpulse.functions.clock import EPOCH
from tickpulse.schemas import INPUT_TABLES
from tickpulse.sources.folders import Folder

CATALOG_PREFIX = "table:"
LOAD_DATE = "load_date"

# Process a large backlog in micro-batches of this size, so that a failure does not lose all catch-up progress.
MAX_BATCH_BYTES = 1 << 40

# Pass as ``files_per_batch`` to include all available files in each micro-batch.
ALL_FILES = (1 << 31) - 1

_NON_PARQUET_OPTIONS = {
    "json": {},
    "orc": {},
    "csv": {"header": True, "multiLine": True, "escape": '"'},
}


def parse_catalog_name(path: str) -> str | None:
    return (
        path.removeprefix(CATALOG_PREFIX) if path.startswith(CATALOG_PREFIX) else None
    )


def table_path(data_dir: str, name: str) -> str:
    """Return a table's location. In a data directory this is ``<name>.parquet``, either a file or a directory."""
    return (
        f"{data_dir}.{name}"
        if parse_catalog_name(str(data_dir))
        else f"{data_dir}/{name}.parquet"
    )


def _reader_settings(path: str, schema: StructType) -> dict:
    """Build reader options, taking the format from the extension (e.g. ``headlines.json``) or defaulting to Parquet."""
    suffix = PurePosixPath(path).suffix.removeprefix(".")
    file_format = suffix if suffix in _NON_PARQUET_OPTIONS else "parquet"
    return {
        "format": file_format,
        "schema": schema,
        "recursiveFileLookup": True,
        **_NON_PARQUET_OPTIONS.get(suffix, {}),
    }


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all files under ``path`` recursively, or the catalog table it refers to."""
    if name := parse_catalog_name(path):
        return cast_to_schema(spark.table(name).select(*schema.names), schema)
    return spark.read.load(path, **_reader_settings(path, schema))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream all files under ``path`` recursively, oldest first, or the catalog table it refers to."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.options(**rate_limit, **options)
    if name := parse_catalog_name(path):
        return cast_to_schema(reader.table(name).select(*schema.names), schema)
    return reader.load(path, **_reader_settings(path, schema))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_by_load_date(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table for :func:`filter_loaded_since`, including ``load_date`` if all files are partitioned by it."""
    path = table_path(data_dir, name)
    entries = [] if parse_catalog_name(path) else Folder(spark, path).names()
    if entries and all(entry.startswith(f"{LOAD_DATE}=") for entry in entries):
        schema = INPUT_TABLES[name]
        return (
            spark.read.schema(f"{schema.toDDL()}, {LOAD_DATE} date")
            .parquet(path)
            .select(*schema.names, LOAD_DATE)
        )
    return read_table(spark, data_dir, name)


def filter_loaded_since(raw_df: DataFrame, start_time: datetime) -> DataFrame:
    """Return rows loaded at or after ``start_time``, with partition pruning on ``load_date`` when available."""
    filtered_df = raw_df.filter(F.col("ingested_at") >= start_time)
    return (
        filtered_df.filter(F.col(LOAD_DATE) >= start_time.astimezone(UTC).date())
        if LOAD_DATE in raw_df.columns
        else filtered_df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    return stream_files(
        spark, table_path(data_dir, name), INPUT_TABLES[name], files_per_batch
    )


def overwrite_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` in a job's directory with ``rows`` and read it back."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return read_files(rows.sparkSession, path, rows.schema)


def rebalance_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance a sparse result before writing, to avoid one small file per task."""
    return rows.hint("rebalance")


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their declared types, for raw data landed as strings. Unparseable values become null."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    mismatched_fields = [
        field
        for field in schema
        if actual_types.get(field.name, field.dataType) != field.dataType
    ]
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in mismatched_fields
    }
    return rows.withColumns(casts) if casts else rows


def with_ingested_at(rows: DataFrame) -> DataFrame:
    """Add the write timestamp as ``ingested_at``. All rows in a batch get the same value."""
    return rows.withColumn("ingested_at", F.current_timestamp())


def get_last_load_time(raw_df: DataFrame) -> datetime:
    """Return the latest ``ingested_at`` in a raw table, or the Unix epoch if the table is empty."""
    micros = raw_df.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    return EPOCH + timedelta(microseconds=micros or 0)
