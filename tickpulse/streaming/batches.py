"""Helpers for starting, awaiting and stopping streaming queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickpulse.sources.tables import rebalance_for_write, stream_table
from tickpulse.workspace import cached, resolve_job_folder

BATCH_SECONDS = 10


def build_stream_writer(
    stream: DataFrame, checkpoint_path: str, every_seconds: int | None
) -> DataStreamWriter:
    """Return a writer that triggers every ``every_seconds`` or, if None, processes the available data and stops."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    if every_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{every_seconds} seconds")


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    every_seconds: int | None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and its load ID.

    A batch replayed after a crash has the same rows and the same load ID, which lets tables write it
    idempotently. The ID includes the checkpoint's query ID, so different streams never collide.
    A ``stateful`` stream runs in update mode, so each batch contains only the groups that changed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_id = f"batch-{batch_id:09d}-{query_id}"
        if not stateful:
            return batch_fn(batch_df, load_id)
        with cached(rebalance_for_write(batch_df)) as updates:
            # State is only committed when the batch is computed, so materialize it even if ``batch_fn`` is a no-op.
            updates.count()
            return batch_fn(updates, load_id)

    writer = build_stream_writer(stream, checkpoint_path, every_seconds).outputMode(
        "update" if stateful else "append"
    )
    return writer.foreachBatch(process_batch).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. Stop all of them if one fails or the wait is interrupted."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


class StreamingJob(ABC):
    """Base class for a job that streams the tables in ``reads``, with its own folder for output and checkpoints.

    When restarted with the same folder, the job resumes from its checkpoint.
    """

    reads: tuple[str, ...] = ("raw_trades",)

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_job_folder(spark, folder)

    @abstractmethod
    def start(
        self, *streams: DataFrame, every_seconds: int | None = BATCH_SECONDS
    ) -> list[StreamingQuery]:
        """Start the job, given one stream per table in ``reads``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output table as of the last batch."""

    def run(
        self,
        data_dir: str,
        every_seconds: int | None = BATCH_SECONDS,
        files_per_batch: int | None = None,
    ) -> None:
        """Stream the input tables from ``data_dir`` until the job is stopped."""
        streams = [
            stream_table(self.spark, data_dir, name, files_per_batch)
            for name in self.reads
        ]
        await_queries(*self.start(*streams, every_seconds=every_seconds))

    def catch_up(self, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.run(data_dir, None, files_per_batch)
        return self.read()
