"""Idempotent, restartable updates to a plain partitioned Parquet table.

Parquet has no MERGE, and overwriting a partition with rows computed from that same partition loses
data if the job fails mid-write. Updates are therefore written to a staging directory and then published by
dynamic partition overwrite, which is safe to retry. Only affected partitions are read or written::

    <path>/<column>=<value>/   the table data, usable by any Parquet reader
    <path>.staged/             the new contents of the partitions affected by the latest load
    <path>.loads/<name>        a commit marker per completed load, so that no load is applied twice
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickpulse.session import briefly_set
from tickpulse.sources.folders import Folder
from tickpulse.workspace import cached

# Partition values as strings, with None for the null partition. None instead of a collection means all partitions.
Partitions = Collection[str | None] | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGED_LOAD_MARKER = "_LOAD"


def with_adjacent_partitions(partitions: Partitions, steps: int) -> Partitions:
    """Extend date or integer-hour partitions with the next ``steps`` partitions, or the previous ones if negative."""

    def shift_partition(value: str, offset: int) -> str:
        return str(
            int(value) + offset
            if value.lstrip("-").isdigit()
            else date.fromisoformat(value) + timedelta(offset)
        )

    if partitions is None:
        return None
    return {
        shift_partition(value, offset)
        for value in partitions
        for offset in range(min(0, steps), max(0, steps) + 1)
    }


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by date, hour or batch. Supports one writer at a time.

    If ``gathers`` is set, updates first rebalance by the partition column so not every task writes to every partition.
    """

    spark: SparkSession
    path: str
    columns: str
    partition_by: str
    gathers: bool = False

    def partitions(self) -> list[str | None]:
        prefix = f"{self.partition_by}="
        names = self._folder.names()
        values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return [None if value == _NULL_PARTITION else value for value in values]

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``df``."""
        values_df = (
            df.select(self.partition_by)
            .distinct()
            .select(F.col(self.partition_by).cast("string"))
        )
        return [row[0] for row in values_df.collect()]

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in any other partition."""
        if partitions is None:
            paths = [self.path] * self._folder.exists()
        else:
            paths = [
                f"{self.path}/{self._partition_name(value)}"
                for value in set(partitions)
                if self._has(value)
            ]
        reader = self.spark.read.schema(self.columns)
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(*paths).select(*self._names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which must not be derived from this table."""
        self._write(df, "dynamic")

    def has_load(self, load_name: str) -> bool:
        """Return whether a load is committed, first publishing any update that was interrupted after staging."""
        self.publish_staged()
        return self._loads.has(load_name)

    def loads(self) -> list[str]:
        """Return the names of all committed loads, as defined by :meth:`has_load`."""
        self.publish_staged()
        return self._loads.names()

    def has_any_load(self) -> bool:
        # Only loads after the first create the staging directory, so checking it avoids listing all commit markers.
        return self._staged._folder.exists() or bool(self._loads.names())

    def create(self, df: DataFrame, load_name: str = "initial") -> None:
        """Write the initial load of a new table. A table that already has a load is left unchanged."""
        self.publish_staged()
        if not self.has_any_load():
            self.replace(load_name, None, df)

    def update(
        self,
        load_name: str,
        touched: Callable[[], Partitions],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> Partitions:
        """Rewrite the ``touched`` partitions by applying ``transform_fn`` to their rows, exactly once per load name.

        Returns the partitions that the load replaced, even if it was committed earlier. The first load has
        no existing data to protect, so it skips staging and writes the whole table directly.
        """
        if not self.has_load(load_name):
            if self.has_any_load():
                partitions = touched()
                self._fill(self._staged, transform_fn(self.read(partitions)))
                manifest = {
                    "load": load_name,
                    "partitions": None if partitions is None else list(partitions),
                }
                self._staged._folder.write_text(
                    _STAGED_LOAD_MARKER, json.dumps(manifest)
                )
                self.publish_staged()
            else:
                self._fill(self, transform_fn(self.read([])))
                self._loads.write_text(load_name, json.dumps(None))
        return json.loads(self._loads.read_text(load_name))

    def replace(self, load_name: str, partitions: Partitions, df: DataFrame) -> None:
        """Overwrite the given partitions with the matching rows of ``df``, emptying any that have no match."""
        if partitions is not None:
            partition_value = F.coalesce(
                F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
            )
            df = df.filter(
                partition_value.isin(
                    [partition or _NULL_PARTITION for partition in partitions]
                )
            )
        self.update(load_name, lambda: partitions, lambda _: df)

    def fold(
        self,
        load_name: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        touched: Callable[[DataFrame], Partitions] | None = None,
    ) -> Partitions:
        """Merge ``df`` into the table by applying ``merge_fn`` to its union with the affected partitions.

        The affected partitions are those present in ``df``, unless ``touched`` overrides them. The rows of
        ``df`` must already be merged with each other.
        """
        get_affected_partitions = touched or self.partitions_of
        if not self.has_any_load():
            return self.update(load_name, lambda: None, lambda _: df)
        with cached(df.select(*self._names)) as new_df:
            return self.update(
                load_name,
                lambda: get_affected_partitions(new_df),
                lambda existing_df: merge_fn(existing_df.unionByName(new_df)),
            )

    @cached_property
    def _names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    @cached_property
    def _staged(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.path}.staged", self.columns, self.partition_by
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _loads(self) -> Folder:
        return Folder(self.spark, f"{self.path}.loads")

    def _partition_name(self, value: str | None) -> str:
        return f"{self.partition_by}={_NULL_PARTITION if value is None else value}"

    def _has(self, value: str | None) -> bool:
        return self._folder.has(self._partition_name(value))

    def _fill(self, target: PartitionedTable, df: DataFrame) -> None:
        if not self.gathers:
            return target.overwrite(df)
        # Opening a file costs more than writing a few rows, so keep even small writes spread across all cores.
        with briefly_set(
            df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "1k",
        ):
            return target.overwrite(
                df.select(*self._names).hint("rebalance", self.partition_by)
            )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = (
            df.select(*self._names)
            .write.mode("overwrite")
            .partitionBy(self.partition_by)
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(self.path)

    def publish_staged(self) -> None:
        """Publish an update that is staged but not yet committed, then write its commit marker."""
        staging_dir = self._staged._folder
        manifest = (
            json.loads(staging_dir.read_text(_STAGED_LOAD_MARKER))
            if staging_dir.has(_STAGED_LOAD_MARKER)
            else None
        )
        if manifest is None or self._loads.has(manifest["load"]):
            return
        self.overwrite_partitions(self._staged.read())
        # Dynamic overwrite skips partitions that have no rows left, so truncate those explicitly.
        for value in (
            self.partitions()
            if manifest["partitions"] is None
            else manifest["partitions"]
        ):
            if self._has(value) and not self._staged._has(value):
                empty_df = self.read([]).drop(self.partition_by)
                empty_df.write.mode("overwrite").parquet(
                    f"{self.path}/{self._partition_name(value)}"
                )
        self._loads.write_text(manifest["load"], json.dumps(manifest["partitions"]))
