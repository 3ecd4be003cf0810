"""Deduplicate the at-least-once trade feed into a table with one row per trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpulse.schemas import RAW_TRADES, TRADE_EVENT
from tickpulse.sources.append_table import AppendOnlyTable
from tickpulse.sources.partitioned_table import PartitionedTable
from tickpulse.sources.tables import rebalance_for_write
from tickpulse.streaming.batches import BATCH_SECONDS, StreamingJob, start_foreach_batch
from tickpulse.streaming.seen_keys import track_min_version, start_stateful_batches


class UniqueTrades(StreamingJob):
    """Keep the earliest version of each trade, however late duplicates arrive. The state store tracks seen trades.

    Each micro-batch writes its new trades to a new partition. An existing partition is read and rewritten only in the
    rare case that a later batch contains a version that sorts before the stored one, e.g. on an ``ingested_at`` tie.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        schema_ddl = f"{RAW_TRADES.toDDL()}, first_batch bigint"
        self.trades = PartitionedTable(
            spark, f"{self.folder}/unique_trades", schema_ddl, "first_batch"
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{self.folder}/trades_without_id", RAW_TRADES
        )

    def start(
        self, raw_trades: DataFrame, every_seconds: int | None = BATCH_SECONDS
    ) -> list[StreamingQuery]:
        sort_key = F.struct(
            "ingested_at", *(name for name in TRADE_EVENT.names if name != "trade_id")
        )
        earliest_df = track_min_version(
            raw_trades.filter(F.isnotnull("trade_id")), "trade_id", sort_key
        )
        null_id_df = raw_trades.filter(F.isnull("trade_id"))
        return [
            start_stateful_batches(
                earliest_df,
                self.apply,
                f"{self.folder}/checkpoint/firsts",
                every_seconds,
            ),
            start_foreach_batch(
                null_id_df,
                self._set_aside,
                f"{self.folder}/checkpoint/without_id",
                every_seconds,
            ),
        ]

    def apply(self, earliest_df: DataFrame, load_name: str) -> None:
        upserts_df = earliest_df.select("trade_id", "least.*", "first_batch")
        updated_ids_df = earliest_df.filter("NOT is_new").select("trade_id")
        self.trades.update(
            load_name,
            lambda: self.trades.partitions_of(upserts_df),
            lambda existing_df: existing_df.join(
                updated_ids_df, "trade_id", "left_anti"
            ).unionByName(upserts_df),
        )

    def read(self) -> DataFrame:
        return self.trades.read().drop("first_batch")

    def _set_aside(self, null_id_df: DataFrame, load_name: str) -> None:
        self.quarantine.append(load_name, rebalance_for_write(null_id_df))


def stream_unique_trades(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once trade feed by ``trade_id``, keeping the earliest ingested version."""
    return UniqueTrades(spark, folder).catch_up(data_dir)
