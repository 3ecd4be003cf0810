"""Trading activity analytics: sessions, volume profiles, trader breakdowns and execution costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import div0, percent
from tickpulse.functions.clock import local_date, local_minute_of_day, market_session
from tickpulse.functions.signals import net_volume
from tickpulse.market import EXCHANGE_ZONE
from tickpulse.operators.percentiles import ranked_percentile, with_histogram_ranks
from tickpulse.plans.inputs import load_trades
from tickpulse.plans.staging import filter_with_ticker_and_time
from tickpulse.plans.warehouse import Warehouse

BASIS_POINTS = 10_000


def compute_session_activity(trades: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Aggregate trades, volume and session label mismatches per ticker, local date and market session."""
    session_cols = {
        "local_date": local_date("event_timestamp", zone),
        "market_session": market_session("event_timestamp", zone),
    }
    return (
        filter_with_ticker_and_time(trades)
        .withColumns(session_cols)
        .groupBy("ticker", *session_cols)
        .agg(
            F.count("*").alias("total_trades"),
            F.sum("volume").alias("total_volume"),
            F.count_if(~F.col("session").eqNullSafe(F.col("market_session"))).alias(
                "mislabelled_trades"
            ),
        )
    )


def compute_volume_profile(
    trades: DataFrame, bucket_minutes: int = 30, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Compute each ticker's volume share and cumulative share per local time-of-day bucket."""
    minute_of_day = local_minute_of_day("event_timestamp", zone)
    slot_start = F.format_string(
        "%02d:%02d", F.floor(F.col("slot") / 60), F.col("slot") % 60
    )
    ticker_window = Window.partitionBy("ticker")
    ticker_volume = F.sum("total_volume").over(ticker_window)
    return (
        filter_with_ticker_and_time(trades)
        .groupBy(
            "ticker", (minute_of_day - minute_of_day % bucket_minutes).alias("slot")
        )
        .agg(F.count("*").alias("trades"), F.sum("volume").alias("total_volume"))
        .select(
            "ticker",
            slot_start.alias("slot_start"),
            "trades",
            "total_volume",
            percent("total_volume", ticker_volume).alias("volume_pct"),
            percent(
                F.sum("total_volume").over(ticker_window.orderBy("slot")), ticker_volume
            ).alias("cumulative_pct"),
        )
    )


def compute_trader_type_mix(trades: DataFrame) -> DataFrame:
    """Break down each ticker's trades by trader type, as counts and as percentages of trade count (not volume)."""
    trader_types = ("algo", "retail", "institutional")
    counts = {
        trader_type: F.count_if(F.col("trader_type") == trader_type)
        for trader_type in trader_types
    }
    return trades.groupBy("ticker").agg(
        F.count("*").alias("total_trades"),
        *(
            count.alias(f"{trader_type}_trades")
            for trader_type, count in counts.items()
        ),
        (F.count("*") - sum(counts.values())).alias("other_trades"),
        *(
            percent(count, F.count("*")).alias(f"{trader_type}_pct")
            for trader_type, count in counts.items()
        ),
        div0(counts["algo"], counts["retail"]).alias("algo_retail_ratio"),
    )


def compute_execution_costs(trades: DataFrame) -> DataFrame:
    """Compute quoted and effective spreads and exact latency percentiles per ticker, trader type and order type.

    Spreads are in basis points of the mid price and only include trades where ``0 < bid <= ask``.
    """
    group_keys = ["ticker", "trader_type", "order_type"]
    latency_col = "execution_latency_ms"
    bid, ask = F.col("bid"), F.col("ask")
    mid = F.when((bid > 0) & (ask >= bid), (bid + ask) / 2)
    latency_histogram = trades.groupBy(*group_keys, latency_col).agg(
        F.count("*").alias("frequency"),
        F.count_if(bid > ask).alias("crossed"),
        F.count(mid).alias("quoted"),
        F.sum(F.try_divide(BASIS_POINTS * (ask - bid), mid)).alias("spread_sum"),
        F.sum(F.try_divide(2 * BASIS_POINTS * F.abs(F.col("price") - mid), mid)).alias(
            "effective_sum"
        ),
    )
    return (
        with_histogram_ranks(latency_histogram, group_keys, latency_col)
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("trades"),
            F.sum("crossed").alias("crossed_quotes"),
            F.sum("quoted").alias("quoted_trades"),
            F.try_divide(F.sum("spread_sum"), F.sum("quoted")).alias("avg_spread_bps"),
            F.try_divide(F.sum("effective_sum"), F.sum("quoted")).alias(
                "avg_effective_spread_bps"
            ),
            ranked_percentile(latency_col, 0.5).alias("p50_latency_ms"),
            ranked_percentile(latency_col, 0.99).alias("p99_latency_ms"),
        )
    )


def rank_top_traders(trades: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top traders by volume per ticker and date, with their volume share and net position.

    Spark applies the rank limit within each task before the shuffle, so no task receives all of a ticker's
    traders. For the same reason, the daily total is a separate aggregate rather than a window function.
    """
    group_keys = ["ticker", "trade_date"]
    valid_trades = filter_with_ticker_and_time(trades).filter(F.isnotnull("trader_id"))
    trader_totals = valid_trades.groupBy(*group_keys, "trader_id").agg(
        F.count("*").alias("trades"),
        F.sum("volume").alias("total_volume"),
        net_volume().alias("net_volume"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("total_volume"), "trader_id")
    )
    return (
        trader_totals.withColumn("trader_rank", rank)
        .filter(F.col("trader_rank") <= top_n)
        .join(
            valid_trades.groupBy(*group_keys).agg(F.sum("volume").alias("day_volume")),
            group_keys,
        )
        .select(
            *group_keys,
            "trader_rank",
            "trader_id",
            "trades",
            "total_volume",
            "net_volume",
            percent("total_volume", "day_volume").alias("volume_pct"),
        )
    )


def build_activity_cube(trades: DataFrame) -> DataFrame:
    """Aggregate totals for every combination of ticker, date and trader type.

    ``grouping_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which distinguishes
    subtotals from real nulls. ``cube`` would shuffle every trader once per level for the distinct count.
    Instead, trades are pre-aggregated to one row per trader and cell, then repartitioned by trader, so
    traders are deduplicated within each partition for all eight levels.
    """
    dimension_bits = {"ticker": 4, "trade_date": 2, "trader_type": 1}
    metrics = {
        "total_trades": F.count("*"),
        "total_volume": F.sum("volume"),
        "total_trade_value": F.sum("trade_value"),
    }
    metric_sums = [F.sum(name).alias(name) for name in metrics]
    level = F.col("grouping_level")
    return (
        trades.groupBy(*dimension_bits, "trader_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .repartition("trader_id")
        .withColumn(
            "grouping_level",
            F.explode(F.sequence(F.lit(0), F.lit(sum(dimension_bits.values())))),
        )
        .withColumns(
            {
                name: F.when(level.bitwiseAND(bit) == 0, F.col(name))
                for name, bit in dimension_bits.items()
            }
        )
        .groupBy(level, *dimension_bits, "trader_id")
        .agg(*metric_sums)
        .groupBy(level, *dimension_bits)
        .agg(*metric_sums, F.count("trader_id").alias("distinct_traders"))
    )


def label_market_sessions(
    spark: SparkSession, data_dir: str, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Aggregate activity per market session in exchange local time, and count mislabelled trades."""
    return compute_session_activity(load_trades(spark, data_dir), zone)


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's intraday volume distribution in exchange local time."""
    return compute_volume_profile(load_trades(spark, data_dir))


def trader_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mix of algorithmic, retail and institutional trading per ticker."""
    return compute_trader_type_mix(load_trades(spark, data_dir))


def execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spreads paid and execution latency across tickers, trader types and order types."""
    return compute_execution_costs(load_trades(spark, data_dir))


def top_traders_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five traders by volume per ticker and day, with their volume share and net position."""
    return rank_top_traders(load_trades(spark, data_dir))


def dashboard_activity_rollup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the dashboard mart of trading totals by ticker, date and trader type."""
    cube = build_activity_cube(load_trades(spark, data_dir))
    description = "Trade totals for every combination of ticker, date and trader type."
    return Warehouse.over(spark, data_dir, folder).add_mart(
        "dashboard_activity_rollup", cube, description
    )
