"""Append-only tables with idempotent writes. Each table supports one writer at a time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickpulse.operators.joins import exclude_known_keys
from tickpulse.sources.folders import Folder
from tickpulse.sources.tables import LOAD_DATE, parse_catalog_name, read_files
from tickpulse.workspace import (
    checkpoint_to_shared_storage,
    resolve_job_folder,
    new_load_name,
)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table with one directory per load, partitioned by the UTC date the load started::

    <path>/load_date=<date>/load=<name>/   the load's data files
    <path>/_loads/<name>                   marker file with the load date, so lookups need no directory listing
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return (
            read_files(self.spark, self.path, self.schema)
            if self._folder.exists()
            else self.read_loads([])
        )

    def read_loads(self, load_names: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{self._place(load_name)}" for load_name in load_names)
        )
        return df if load_names else df.limit(0)

    def loads(self) -> list[str]:
        return [
            load_name for load_name in self._notes.names() if self.has_load(load_name)
        ]

    def has_load(self, load_name: str) -> bool:
        return self._notes.has(load_name) and self._folder.has(
            f"{self._place(load_name)}/_SUCCESS"
        )

    def create(self) -> None:
        """Create the table directory so that a stream can start reading it before the first load."""
        self._folder.create()

    def append(self, load_name: str, df: DataFrame) -> None:
        """Write a named load idempotently: skip it if complete, or overwrite it if it was interrupted."""
        if not self._notes.has(load_name):
            self._notes.write_text(load_name, str(datetime.now(UTC).date()))
        if not self.has_load(load_name):
            df.select(*self.schema.names).write.mode("overwrite").parquet(
                f"{self.path}/{self._place(load_name)}"
            )

    def append_once(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new load and return the stored rows."""
        load_name = new_load_name()
        self.append(load_name, df)
        return self.read_loads([load_name])

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append the rows whose keys are not yet in the table and return them as stored."""
        return self.append_once(exclude_known_keys(df, self.read(), keys))

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _notes(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_loads")

    def _place(self, load_name: str) -> str:
        return f"{LOAD_DATE}={self._notes.read_text(load_name)}/load={load_name}"


@dataclass(frozen=True)
class CatalogTable:
    """An existing catalog table of any format, referenced by name, as in ``table:lake.raw_trades``.

    Loads are tracked by marker files in ``folder``. All rows of a load share one ``ingested_at``, even on
    replay, which identifies the rows that an interrupted load already wrote.
    """

    spark: SparkSession
    path: str
    schema: StructType
    folder: str

    def read(self) -> DataFrame:
        return read_files(self.spark, self.path, self.schema)

    def create(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {parse_catalog_name(self.path)} ({self.schema.toDDL()}) USING parquet"
        )

    def append(self, load_name: str, df: DataFrame) -> None:
        """Insert a named load idempotently: skip it if complete, or insert the missing rows if it was interrupted."""
        markers = Folder(self.spark, f"{self.folder}/inserted_loads")
        if markers.has(load_name):
            return
        existing_df = self.spark.table(parse_catalog_name(self.path))
        if markers.has(f"{load_name}.begun"):
            load_time = df.agg(F.min("ingested_at")).scalar()
            df = df.to(existing_df.schema).exceptAll(
                existing_df.filter(F.col("ingested_at") == load_time)
            )
        else:
            markers.write_text(f"{load_name}.begun", "")
        self._insert(df)
        markers.write_text(load_name, "")

    def append_once(self, df: DataFrame) -> DataFrame:
        """Checkpoint and insert ``df``, and return the inserted rows."""
        checkpointed_df = checkpoint_to_shared_storage(df)
        self._insert(checkpointed_df)
        return checkpointed_df

    def _insert(self, df: DataFrame) -> None:
        table_name = parse_catalog_name(self.path)
        df.select(*self.spark.table(table_name).columns).write.insertInto(table_name)
        # A streaming query writes through its own session, so this session needs a refresh to see the new files.
        self.spark.catalog.refreshTable(table_name)


AppendTarget = AppendOnlyTable | CatalogTable


def open_target(
    spark: SparkSession, path: str, schema: StructType, folder: str | None = None
) -> AppendTarget:
    """Open the append target at a directory path or ``table:<name>``, creating it if it does not exist."""
    table_name = parse_catalog_name(path)
    target = (
        CatalogTable(spark, path, schema, resolve_job_folder(spark, folder))
        if table_name
        else AppendOnlyTable(spark, path, schema)
    )
    target.create()
    return target
