"""Streaming aggregations of trading activity: hourly order flow and trader sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import div0, percent
from tickpulse.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    shift_time,
)
from tickpulse.functions.signals import action_volume, net_volume
from tickpulse.plans.staging import clean_trades, filter_with_ticker_and_time
from tickpulse.sources.partitioned_table import Partitions
from tickpulse.streaming.live_table import LiveTable


class HourlyFlow(LiveTable):
    """Volume, buy pressure, algorithmic share and latency per ticker and hour."""

    _KEY = ("ticker", "hour_start", "trade_date")
    _SUMS = (
        "total_trades",
        "total_volume",
        "buy_volume",
        "sell_volume",
        "algo_trades",
        "latency_sum",
        "latencies",
    )

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        sum_columns_ddl = ", ".join(f"{name} bigint" for name in self._SUMS)
        self.flow = self.table(
            "hourly_flow",
            f"ticker string, hour_start timestamp, {sum_columns_ddl}, trade_date date",
            "trade_date",
        )

    def prepare(self, raw_trades: DataFrame) -> DataFrame:
        trades = filter_with_ticker_and_time(clean_trades(raw_trades)).withColumn(
            "hour_start", floor_time("event_timestamp", HOUR)
        )
        return trades.select(
            *self._KEY, "action", "volume", "trader_type", "execution_latency_ms"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        hourly_totals = batch_df.groupBy(*self._KEY).agg(
            F.count("*").alias("total_trades"),
            F.sum("volume").alias("total_volume"),
            action_volume("buy").alias("buy_volume"),
            action_volume("sell").alias("sell_volume"),
            F.count_if(F.col("trader_type") == "algo").alias("algo_trades"),
            F.sum("execution_latency_ms").alias("latency_sum"),
            F.count("execution_latency_ms").alias("latencies"),
        )
        self.flow.fold(load_id, hourly_totals, self._add_up)

    def read(self) -> DataFrame:
        return self.flow.read().select(
            "ticker",
            "hour_start",
            "total_trades",
            "total_volume",
            "buy_volume",
            "sell_volume",
            div0("buy_volume", "sell_volume").alias("buy_sell_ratio"),
            percent("algo_trades", "total_trades").alias("algo_pct"),
            F.try_divide("latency_sum", "latencies").alias("avg_latency_ms"),
        )

    def _add_up(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in self._SUMS)
        )


class TraderSessions(LiveTable):
    """Sessionizes trades per trader: an inactivity gap longer than ``gap_minutes`` starts a new session.

    Trades in the same gap-sized time bucket always share a session, so they are pre-aggregated per bucket before
    any shuffle. This limits skew: the merge window sorts only a few hundred rows a day for the busiest trader.
    Sessions are partitioned by their end hour, and a batch rewrites only the affected partitions.
    """

    _SUMS = ("trades", "total_volume", "net_volume")

    def __init__(
        self, spark: SparkSession, folder: str | None = None, gap_minutes: int = 5
    ) -> None:
        super().__init__(spark, folder)
        self.gap_seconds = gap_minutes * MINUTE
        self.sessions = self.hourly_table(
            "trader_sessions",
            "trader_id string, session_start timestamp, session_end timestamp, trades bigint, "
            "total_volume bigint, net_volume bigint",
        )

    def prepare(self, raw_trades: DataFrame) -> DataFrame:
        trades = filter_with_ticker_and_time(clean_trades(raw_trades)).filter(
            F.isnotnull("trader_id")
        )
        return trades.select("trader_id", "event_timestamp", "action", "volume")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        buckets = batch_df.groupBy(
            "trader_id", floor_time("event_timestamp", self.gap_seconds).alias("slot")
        ).agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count("*").alias("trades"),
            F.sum("volume").alias("total_volume"),
            net_volume().alias("net_volume"),
        )
        self.sessions.fold(
            load_id, self._merge(buckets), self._merge, self._hours_in_reach
        )

    def read(self) -> DataFrame:
        return self.sessions.read().drop("hour")

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge each trader's intervals that overlap or are separated by no more than the session gap."""
        trader_window = Window.partitionBy("trader_id").orderBy("session_start")
        max_prev_end = F.max("session_end").over(
            trader_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("session_start") > shift_time(
            "reached", self.gap_seconds
        )
        return (
            intervals.withColumn("reached", max_prev_end)
            .withColumn("pauses", F.count_if(is_new_session).over(trader_window))
            .groupBy("trader_id", "pauses")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *(F.sum(name).alias(name) for name in self._SUMS),
            )
            .withColumn("hour", period_number("session_end", HOUR))
        )

    def _hours_in_reach(self, new_sessions: DataFrame) -> Partitions:
        """Return the partitions of the new sessions and of any stored sessions they may extend or merge with."""
        bounds = new_sessions.groupBy("trader_id").agg(
            shift_time(F.min("session_start"), -self.gap_seconds).alias("reach_from"),
            shift_time(F.max("session_end"), self.gap_seconds).alias("reach_to"),
        )
        min_hour = bounds.agg(period_number(F.min("reach_from"), HOUR)).first()[0]
        if min_hour is None:
            return []
        candidates = self.sessions.read(
            [hour for hour in self.sessions.partitions() if int(hour) >= min_hour]
        )
        overlapping = candidates.join(bounds, "trader_id").filter(
            "session_end >= reach_from AND session_start <= reach_to"
        )
        return self.sessions.partitions_of(
            overlapping.select("hour").union(new_sessions.select("hour"))
        )


def stream_hourly_flow(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update hourly volume, buy pressure, algorithmic share and latency as trades arrive."""
    return HourlyFlow(spark, folder).catch_up(data_dir)


def stream_trader_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each trader's trades as they arrive. A late trade may merge two sessions."""
    return TraderSessions(spark, folder).catch_up(data_dir)
