"""Ingestion from the trade topic into the raw trades table, and replay of stored trades to a topic."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpulse.operators.joins import broadcast_if_small, prefilter_by_keys
from tickpulse.schemas import (
    INGESTED_TRADES,
    MESSAGE_POSITION,
    REJECTED_MESSAGES,
    TRADE_MESSAGES,
)
from tickpulse.sources.append_table import AppendOnlyTable, AppendTarget, open_target
from tickpulse.sources.messages import (
    select_accepted,
    decode_trades,
    encode_trade,
    select_rejected,
    clear_accepted_payloads,
)
from tickpulse.sources.tables import (
    rebalance_for_write,
    read_table,
    overwrite_table,
    stream_table,
    with_ingested_at,
)
from tickpulse.sources.topic import FolderTopic, Topic
from tickpulse.streaming.batches import (
    BATCH_SECONDS,
    await_queries,
    start_foreach_batch,
)
from tickpulse.workspace import cached, resolve_job_folder

# Default ``appended_at`` cutoff at which the restart simulation stops the first ingest run.
DEFAULT_STOP_TIME = datetime(2025, 3, 12, tzinfo=UTC)


def open_quarantine_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{folder}/rejected_messages", REJECTED_MESSAGES)


def deduplicate_retries(decoded: DataFrame, watermark_minutes: int) -> DataFrame:
    """Deduplicate a stream by trade ID, keeping each ID in state for only ``watermark_minutes``.

    The watermark uses ``ingested_at``. With broker time, a lagging partition's messages would be dropped as late.
    """
    # Key invalid messages and those without a trade ID by partition and offset, so that none are dropped.
    position = F.when(
        F.isnotnull("reason") | F.isnull("trade_id"), F.struct(*MESSAGE_POSITION.names)
    )
    keyed = decoded.withColumn("position", position).withWatermark(
        "ingested_at", f"{watermark_minutes} minutes"
    )
    return keyed.dropDuplicatesWithinWatermark(["trade_id", "position"]).drop(
        "position"
    )


@dataclass(frozen=True)
class TradeIngest:
    """Appends each valid message to ``trades`` and each invalid one to ``quarantine``, exactly once.

    Trades whose ID is in ``already_stored`` are skipped, which supports a topic that overlaps an existing table.
    """

    trades: AppendTarget
    quarantine: AppendOnlyTable
    checkpoint: str
    already_stored: DataFrame | None = None

    @classmethod
    def into(
        cls, spark: SparkSession, folder: str, target: str | None = None
    ) -> TradeIngest:
        """Create an ingest with its quarantine table, checkpoint and, by default, target table under ``folder``."""
        trades = open_target(
            spark, target or f"{folder}/raw_trades", INGESTED_TRADES, folder
        )
        return cls(trades, open_quarantine_table(spark, folder), f"{folder}/checkpoint")

    def start(
        self,
        messages: DataFrame,
        every_seconds: int | None = BATCH_SECONDS,
        retry_minutes: int | None = None,
    ) -> StreamingQuery:
        """Start ingesting a message stream. If ``retry_minutes`` is set, deduplicate trade IDs within that window."""
        decoded = with_ingested_at(clear_accepted_payloads(decode_trades(messages)))
        if retry_minutes:
            decoded = deduplicate_retries(decoded, retry_minutes)
        return start_foreach_batch(decoded, self.write, self.checkpoint, every_seconds)

    def write(self, decoded: DataFrame, load_id: str) -> None:
        with cached(decoded):
            trades = select_accepted(decoded)
            if self.already_stored is not None:
                existing_ids = prefilter_by_keys(
                    self.already_stored.select("trade_id"), trades, "trade_id"
                )
                trades = trades.join(
                    broadcast_if_small(existing_ids.distinct()), "trade_id", "left_anti"
                )
            self.trades.append(load_id, trades)
            self.quarantine.append(
                load_id, rebalance_for_write(select_rejected(decoded))
            )


def publish_trades(raw_trades: DataFrame, topic: Topic) -> None:
    """Publish each row to the topic as one JSON message."""
    topic.publish(raw_trades.select(encode_trade().alias("payload")))


def ingest_trade_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Consume the trade topic into a typed raw trades table with ingestion timestamps, and return that table."""
    ingest = TradeIngest.into(spark, resolve_job_folder(spark, folder))
    await_queries(
        ingest.start(
            stream_table(spark, data_dir, "trade_messages"), every_seconds=None
        )
    )
    return ingest.trades.read()


def ingest_rejected_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine every invalid message with its rejection reason, for repair and replay."""
    rejected = select_rejected(
        decode_trades(read_table(spark, data_dir, "trade_messages"))
    )
    return overwrite_table(
        rebalance_for_write(rejected),
        resolve_job_folder(spark, folder),
        "rejected_messages_snapshot",
    )


def ingest_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    stop_at: datetime = DEFAULT_STOP_TIME,
) -> DataFrame:
    """Simulate an ingest restart and summarize the messages processed per run and topic partition.

    The first run sees only the messages before ``stop_at``; the next two see the whole topic. Every
    message must be counted exactly once, and the third run must be a no-op.
    """
    folder = resolve_job_folder(spark, folder)
    messages = read_table(spark, data_dir, "trade_messages")
    is_before_stop = F.col("appended_at") < stop_at
    messages_by_run = {
        1: messages.filter(is_before_stop),
        2: messages.filter(~is_before_stop),
    }
    topic = AppendOnlyTable(spark, f"{folder}/topic", TRADE_MESSAGES)

    outputs = []
    for run_number in (1, 2, 3):
        if run_number in messages_by_run:
            topic.append(f"run-{run_number}", messages_by_run[run_number])
        ingest = TradeIngest.into(spark, folder)
        previous_load_ids = ingest.trades.loads()
        await_queries(
            ingest.start(FolderTopic(topic.path).stream(spark), every_seconds=None)
        )
        new_load_ids = [
            load_id
            for load_id in ingest.trades.loads()
            if load_id not in previous_load_ids
        ]
        processed = ingest.trades.read_loads(new_load_ids).unionByName(
            ingest.quarantine.read_loads(new_load_ids), allowMissingColumns=True
        )
        outputs.append(processed.withColumn("run_number", F.lit(run_number)))

    return (
        reduce(DataFrame.unionByName, outputs)
        .groupBy("run_number", "log_partition")
        .agg(
            F.count_if(F.isnull("reason")).alias("rows_written"),
            F.count("reason").alias("rows_rejected"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.zeroifnull(F.sum("volume")).alias("total_volume"),
        )
    )


def publish_trade_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored trades to a folder topic, and return the new messages with their main fields parsed."""
    topic = FolderTopic(f"{resolve_job_folder(spark, folder)}/trade_messages")
    first_offset = topic.next_offset(spark)
    publish_trades(read_table(spark, data_dir, "raw_trades"), topic)
    parsed_payload = F.from_json(
        "payload",
        "trade_id string, ticker string, price double, volume int, event_timestamp string",
    )
    return (
        topic.read(spark)
        .filter(F.col("log_offset") >= first_offset)
        .select(F.inline(F.array(parsed_payload)), "payload")
        .withColumnRenamed("event_timestamp", "event_time_text")
    )
