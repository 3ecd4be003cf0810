"""The trade topic, backed by Kafka or, when no broker is available, by a directory of Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.schemas import TRADE_MESSAGES
from tickpulse.sources.folders import Folder
from tickpulse.sources.tables import read_files, stream_files

KAFKA_SCHEME = "kafka://"

# Without a limit, a single task would read and parse an entire hot topic partition.
KAFKA_MESSAGES_PER_TASK = 100_000

# monotonically_increasing_id stores the row number within each partition in the lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


class Topic(Protocol):
    """A message log with the ``TRADE_MESSAGES`` schema."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream from the earliest offset, or resume from the query's checkpoint."""

    def publish(self, payloads_df: DataFrame) -> None:
        """Append one message for each value of the ``payload`` column."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires the ``spark-sql-kafka-0-10`` package. ``batch_size`` counts messages."""

    servers: str
    name: str
    client_options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, batch_size: int | None = None) -> dict[str, str]:
        rate_limit = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(KAFKA_MESSAGES_PER_TASK),
            **rate_limit,
            **self._connection,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.source_options(batch_size)
        )
        return from_kafka_records(reader.load())

    def publish(self, payloads_df: DataFrame) -> None:
        # Messages have no key, so a hot ticker is spread across all topic partitions.
        records_df = payloads_df.select(F.col("payload").alias("value"))
        records_df.write.format("kafka").options(
            topic=self.name, **self._connection
        ).save()

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.client_options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports one publisher at a time. ``batch_size`` counts files."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_files(spark, self.path, TRADE_MESSAGES)

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        return stream_files(spark, self.path, TRADE_MESSAGES, batch_size)

    def publish(self, payloads_df: DataFrame) -> None:
        """Append messages with one topic partition per task, starting after the highest existing offset."""
        row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
        messages_df = payloads_df.select(
            F.spark_partition_id().cast("long").alias("log_partition"),
            (row_number + self.next_offset(payloads_df.sparkSession)).alias(
                "log_offset"
            ),
            F.current_timestamp().alias("appended_at"),
            "payload",
        )
        messages_df.write.mode("append").parquet(self.path)

    def next_offset(self, spark: SparkSession) -> int:
        """Return the starting offset for the next publish."""
        if not Folder(spark, self.path).exists():
            return 0
        return self.read(spark).agg(F.max("log_offset") + 1).first()[0] or 0


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        F.col("partition").cast("long").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
    )


def open_topic(address: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name`` or at a directory path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {address!r}.")
    return KafkaTopic(servers, name)
