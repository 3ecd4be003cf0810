"""Tables that are incrementally maintained from a stream and accept arbitrarily late data.

Trades can arrive days late and must still be counted, so no watermark could ever evict state. These jobs are
therefore stateless: each batch is reduced to partial aggregates, which are merged into the affected partitions
of the stored table. Memory use stays flat, and the table always matches a full recompute.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickpulse.sources.partitioned_table import PartitionedTable
from tickpulse.streaming.batches import BATCH_SECONDS, StreamingJob, start_foreach_batch


class LiveTable(StreamingJob):
    """A streaming job that merges each micro-batch into stored tables."""

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the input streams. Only operations applied here are pushed down to the file scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Merge a micro-batch into the stored tables. Must be idempotent for a given ``load_id``."""

    def start(
        self, *streams: DataFrame, every_seconds: int | None = BATCH_SECONDS
    ) -> list[StreamingQuery]:
        return [
            start_foreach_batch(
                self.prepare(*streams),
                self.apply,
                f"{self.folder}/checkpoint",
                every_seconds,
            )
        ]

    def table(self, name: str, schema_ddl: str, partition_by: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema_ddl, partition_by
        )

    def hourly_table(self, name: str, schema_ddl: str) -> PartitionedTable:
        """Return a table partitioned by an added epoch ``hour`` column, for data too large to rewrite by date."""
        return PartitionedTable(
            self.spark,
            f"{self.folder}/{name}",
            f"{schema_ddl}, hour bigint",
            "hour",
            gathers=True,
        )
