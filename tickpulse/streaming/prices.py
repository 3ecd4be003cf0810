"""Streaming price tables that are corrected when late trades arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.functions.clock import MINUTE, floor_time, utc_date
from tickpulse.functions.signals import traded_value
from tickpulse.operators.bars import (
    BAR_KEY,
    MERGEABLE_BAR_COLUMNS,
    bar_output_columns,
    merge_bars,
    build_mergeable_bars,
)
from tickpulse.plans.staging import (
    clean_trades,
    filter_with_ticker_and_time,
    filter_priced_trades,
)
from tickpulse.streaming.live_table import LiveTable


class MinuteBars(LiveTable):
    """One-minute price bars."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.bars = self.table("minute_bars", MERGEABLE_BAR_COLUMNS, "price_date")

    def prepare(self, raw_trades: DataFrame) -> DataFrame:
        trades = filter_priced_trades(raw_trades).filter(F.isnotnull("event_timestamp"))
        return trades.select("ticker", "event_timestamp", "trade_id", "price", "volume")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self.bars.fold(load_id, build_mergeable_bars(batch_df), merge_bars)

    def read(self) -> DataFrame:
        return self.bars.read().select(*BAR_KEY, *bar_output_columns())


class SlidingVwap(LiveTable):
    """Volume-weighted average price (VWAP), price range and volume over sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        window_minutes: int = 15,
        step_minutes: int = 5,
    ) -> None:
        if window_minutes % step_minutes:
            raise ValueError("A window must last a whole number of steps.")
        super().__init__(spark, folder)
        self.window_minutes = window_minutes
        self.step_minutes = step_minutes
        self.windows = self.table(
            "sliding_vwap",
            "ticker string, window_start timestamp, window_end timestamp, high double, low double, "
            "total_volume bigint, traded_value double, trade_count bigint, window_date date",
            "window_date",
        )

    def prepare(self, raw_trades: DataFrame) -> DataFrame:
        return filter_with_ticker_and_time(filter_priced_trades(raw_trades)).select(
            "ticker", "event_timestamp", "price", "volume"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        # Pre-aggregate trades per slide step, so that only the aggregates are expanded into overlapping windows.
        step_start = floor_time("event_timestamp", self.step_minutes * MINUTE).alias(
            "step_start"
        )
        step_aggs = batch_df.groupBy("ticker", step_start).agg(
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("volume").alias("total_volume"),
            traded_value().alias("traded_value"),
            F.count("*").alias("trade_count"),
        )
        window = F.window(
            "step_start",
            f"{self.window_minutes} minutes",
            f"{self.step_minutes} minutes",
        )
        window_bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        partial_aggs = step_aggs.withColumn("window", window).withColumns(window_bounds)
        self.windows.fold(
            load_id,
            self._merge(
                partial_aggs.withColumn("window_date", utc_date("window_start"))
            ),
            self._merge,
        )

    def read(self) -> DataFrame:
        vwap = F.try_divide("traded_value", "total_volume").alias("vwap")
        return self.windows.read().select(
            "ticker",
            "window_start",
            "window_end",
            vwap,
            "high",
            "low",
            "total_volume",
            "trade_count",
        )

    @staticmethod
    def _merge(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy(
            "ticker", "window_start", "window_end", "window_date"
        ).agg(
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            *(
                F.sum(name).alias(name)
                for name in ("total_volume", "traded_value", "trade_count")
            ),
        )


class QuoteBoard(LiveTable):
    """One row per ticker: its latest trade and quote, and its price range and volume on that trade's date."""

    _QUOTE = ("last_trade_at", "trade_id", "price", "bid", "ask")

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.board = self.table(
            "latest_quotes",
            "ticker string, last_trade_at timestamp, trade_id string, price double, bid double, ask double, "
            "day_high double, day_low double, day_volume bigint, trade_date date",
            "trade_date",
        )

    def prepare(self, raw_trades: DataFrame) -> DataFrame:
        return filter_with_ticker_and_time(clean_trades(raw_trades)).selectExpr(
            "ticker",
            "trade_date",
            "event_timestamp AS last_trade_at",
            "trade_id",
            "price",
            "bid",
            "ask",
            "price AS day_high",
            "price AS day_low",
            "volume AS day_volume",
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self.board.fold(
            load_id,
            self._latest_day(batch_df),
            self._latest_day,
            touched=lambda _: None,
        )

    def read(self) -> DataFrame:
        return self.board.read().drop("trade_date")

    def _latest_day(self, quotes: DataFrame) -> DataFrame:
        """Return each ticker's latest daily aggregate. That date never decreases, so earlier days can be dropped."""
        daily_aggs = quotes.groupBy("ticker", "trade_date").agg(
            F.max(F.struct(*self._QUOTE)).alias("quote"),
            F.max("day_high").alias("day_high"),
            F.min("day_low").alias("day_low"),
            F.sum("day_volume").alias("day_volume"),
        )
        recency_rank = F.row_number().over(
            Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
        )
        latest = daily_aggs.withColumn("age", recency_rank).filter(F.col("age") == 1)
        return latest.select(
            "ticker", "quote.*", "day_high", "day_low", "day_volume", "trade_date"
        )


def stream_minute_bars(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update one-minute bars as trades arrive, correcting earlier bars for late trades."""
    return MinuteBars(spark, folder).catch_up(data_dir)


def stream_sliding_vwap(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each ticker's VWAP over 15-minute windows that slide every five minutes."""
    return SlidingVwap(spark, folder).catch_up(data_dir)


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of each ticker's latest price and quote, with its price range and volume for that day."""
    return QuoteBoard(spark, folder).catch_up(data_dir)
