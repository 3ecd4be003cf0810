"""Per-ticker price time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import pct_change, percent
from tickpulse.functions.clock import MINUTE, seconds_between, shift_time, utc_date
from tickpulse.functions.signals import net_volume
from tickpulse.functions.statistics import correlation, slope
from tickpulse.operators.bars import compute_closing_prices, with_offset_values, roll_up
from tickpulse.operators.running import (
    RUNNING_SUM,
    with_preceding_aggregates,
    accumulate_over_time,
    by_day,
    decayed_sums,
)
from tickpulse.plans.inputs import load_closes, load_ticks, load_trades
from tickpulse.plans.staging import filter_with_ticker_and_time, price_bars
from tickpulse.workspace import checkpoint_to_shared_storage

ROLLUP_MINUTES = (5, 60, 1440)


def _trading_day_window() -> WindowSpec:
    """Return a window over minute bars by ticker and date. Each partition has at most 1,440 rows."""
    return Window.partitionBy("ticker", "price_date").orderBy("bar_timestamp")


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Add a row for each missing minute between a ticker's first and last bar of a date, forward-filling the close."""
    minutes_to_next_bar = (
        seconds_between(
            "bar_timestamp", F.lead("bar_timestamp").over(_trading_day_window())
        )
        / MINUTE
    )
    is_filled = F.col("minutes_stale") > 0
    return (
        bars.withColumn("price_date", utc_date("bar_timestamp"))
        .withColumn("silent_minutes", F.zeroifnull(minutes_to_next_bar.cast("int") - 1))
        .withColumn("minutes_stale", F.explode(F.sequence(F.lit(0), "silent_minutes")))
        .select(
            "ticker",
            shift_time("bar_timestamp", F.col("minutes_stale") * MINUTE).alias(
                "bar_timestamp"
            ),
            "close",
            F.when(is_filled, 0).otherwise(F.col("total_volume")).alias("total_volume"),
            is_filled.alias("is_filled"),
            "minutes_stale",
        )
    )


def with_running_vwap(trades: DataFrame) -> DataFrame:
    """Add the running volume and VWAP per ticker and date, including all trades with the same timestamp."""
    measures = {
        "running_volume": F.col("volume"),
        "running_value": F.col("trade_value"),
    }
    vwap = F.try_divide("running_value", "running_volume")
    partition_keys = ["ticker", "trade_date"]
    return (
        accumulate_over_time(
            trades.withColumns(measures),
            partition_keys,
            "event_timestamp",
            dict.fromkeys(measures, RUNNING_SUM),
        )
        .withColumns(
            {"running_vwap": vwap, "price_to_vwap": F.try_divide("price", vwap)}
        )
        .drop("running_value")
    )


def compute_daily_risk(closes: DataFrame) -> DataFrame:
    """Compute realized volatility (not annualised), return and max drawdown per ticker and date from minute closes."""
    log_return = F.log(F.col("close") / F.lag("close").over(_trading_day_window()))
    return (
        closes.withColumn("price_date", utc_date("bar_timestamp"))
        .withColumns(
            {
                "log_return": log_return,
                "peak": F.max("close").over(_trading_day_window()),
            }
        )
        .groupBy("ticker", "price_date")
        .agg(
            F.count("*").alias("bars"),
            F.sqrt(F.sum(F.col("log_return") ** 2)).alias("realized_volatility"),
            pct_change(
                F.min_by("close", "bar_timestamp"), F.max_by("close", "bar_timestamp")
            ).alias("return_pct"),
            F.max(percent(F.col("peak") - F.col("close"), "peak")).alias(
                "max_drawdown_pct"
            ),
        )
    )


def compute_ema_signals(
    closes: DataFrame, fast_span: int = 12, slow_span: int = 26, margin: float = 1.0001
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) per ticker and flag trend changes.

    The trend is up while the fast EMA exceeds ``margin`` times the slow EMA. Each EMA is expressed as a decayed
    sum over bar numbers, so a ticker's history is processed in parallel blocks rather than sequentially.
    """
    alphas = {"ema_fast": 2 / (fast_span + 1), "ema_slow": 2 / (slow_span + 1)}
    bars = checkpoint_to_shared_storage(
        closes.select("ticker", "bar_timestamp", "close", F.lit(1).alias("bars"))
    )
    numbered_bars = with_preceding_aggregates(
        bars, ["ticker"], "bar_timestamp", {"bars": RUNNING_SUM}, [by_day]
    ).fillna(0, "bars_before")
    is_first_bar = F.col("bars_before") == 0
    weighted_closes = {
        name: F.col("close") * F.when(is_first_bar, 1.0).otherwise(alpha)
        for name, alpha in alphas.items()
    }
    decay_factors = {name: 1 - alpha for name, alpha in alphas.items()}

    def is_uptrend(fast_ema: Column, slow_ema: Column) -> Column:
        return fast_ema > margin * slow_ema

    # Invert the last step of the recurrence to get the previous bar's EMAs without another window.
    previous_emas = [
        (F.col(name) - alpha * F.col("close")) / (1 - alpha)
        for name, alpha in alphas.items()
    ]
    uptrend = is_uptrend(*map(F.col, alphas))
    return decayed_sums(
        numbered_bars.withColumns(weighted_closes),
        ["ticker"],
        "bars_before",
        decay_factors,
    ).select(
        "ticker",
        "bar_timestamp",
        "close",
        *alphas,
        uptrend.alias("uptrend"),
        (~is_first_bar & (uptrend != is_uptrend(*previous_emas))).alias(
            "trend_changed"
        ),
    )


def compute_order_flow_impact(ticks: DataFrame) -> DataFrame:
    """Regress the next minute's price change on order flow imbalance (net buy volume / total volume) per ticker."""
    bars = compute_closing_prices(
        ticks, MINUTE, F.try_divide(net_volume(), F.sum("volume")).alias("imbalance")
    )
    return (
        with_offset_values(
            bars,
            imbalance=("imbalance", 0),
            close=("close", 0),
            next_close=("close", MINUTE),
        )
        .dropna()
        .withColumn("change", pct_change("close", "next_close"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("minutes"),
            correlation("imbalance", "change").alias("correlation"),
            slope("imbalance", "change").alias("slope"),
        )
    )


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll one-minute bars up to five-minute, hourly and daily bars."""
    return roll_up(price_bars(load_ticks(spark, data_dir)), ROLLUP_MINUTES)


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill sparse one-minute bars into a continuous series per ticker and day."""
    return fill_gaps(
        compute_closing_prices(
            load_ticks(spark, data_dir), MINUTE, F.sum("volume").alias("total_volume")
        )
    )


def running_vwap_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with its ticker's running intraday VWAP."""
    return with_running_vwap(
        filter_with_ticker_and_time(load_trades(spark, data_dir))
    ).select(
        "trade_id",
        "ticker",
        "event_timestamp",
        "action",
        "price",
        "running_volume",
        "running_vwap",
        "price_to_vwap",
    )


def daily_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ticker's daily return, realized volatility and maximum drawdown."""
    return compute_daily_risk(load_closes(spark, data_dir))


def bar_ema_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12- and 26-bar EMAs of each ticker's minute closes and flag trend changes."""
    return compute_ema_signals(load_closes(spark, data_dir))


def order_flow_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per ticker how a minute's buy pressure relates to the next minute's price change."""
    return compute_order_flow_impact(load_ticks(spark, data_dir))
