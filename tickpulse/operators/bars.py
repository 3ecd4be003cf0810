"""OHLCV price bars as grouped aggregates.

Bars are first built in a mergeable form that stores the first and last tick as structs. This lets Spark
partially aggregate a hot ticker's trades to one row per bar in each task before the shuffle, and allows
late trades to be merged into a stored bar without rereading earlier trades.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickpulse.functions.clock import MINUTE, floor_time, shift_time, utc_date
from tickpulse.functions.signals import traded_value

# Order trades by time, breaking ties by id and price so that open and close are deterministic.
TICK_ORDER = "struct(event_timestamp, trade_id, price)"

_TICK_TYPE = "struct<event_timestamp: timestamp, trade_id: string, price: double>"
MERGEABLE_BAR_COLUMNS = (
    f"ticker string, bar_timestamp timestamp, first_tick {_TICK_TYPE}, last_tick {_TICK_TYPE}, high double, "
    "low double, total_volume bigint, traded_value double, trade_count bigint, price_date date"
)
BAR_KEY = ("ticker", "bar_timestamp")

# Spark uses sort-based aggregation for tick structs. The timestamp goes first because it has higher cardinality.
BAR_GROUPING = ("bar_timestamp", "ticker")


def last_tick() -> Column:
    """Return an aggregate expression for the time, id and price of the last trade."""
    return F.max(F.expr(TICK_ORDER))


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions that build a mergeable bar from trades."""
    return [
        F.min(F.expr(TICK_ORDER)).alias("first_tick"),
        last_tick().alias("last_tick"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("total_volume"),
        traded_value().alias("traded_value"),
        F.count("price").alias("trade_count"),
    ]


def bar_output_columns() -> list[Column]:
    """Return the output columns of a mergeable bar: open, high, low, close, volume, VWAP and trade count."""
    return [
        F.col("first_tick.price").alias("open"),
        F.col("high"),
        F.col("low"),
        F.col("last_tick.price").alias("close"),
        F.col("total_volume"),
        F.try_divide("traded_value", "total_volume").alias("vwap"),
        F.col("trade_count"),
    ]


def _group_by_period(trades: DataFrame, seconds: int, *other_keys: str) -> GroupedData:
    bucketed = trades.withColumn(
        "bar_timestamp", floor_time("event_timestamp", seconds)
    )
    return bucketed.groupBy(*BAR_GROUPING, *other_keys)


def build_mergeable_bars(trades: DataFrame, *other_keys: str) -> DataFrame:
    """Aggregate trades into one mergeable bar per ticker and minute."""
    bars = _group_by_period(trades, MINUTE, *other_keys).agg(*bar_aggregates())
    return bars.withColumn("price_date", utc_date("bar_timestamp"))


def merge_bars(parts: DataFrame, *other_measures: Column) -> DataFrame:
    """Merge partial bars built from disjoint sets of trades for the same ticker and period."""
    return parts.groupBy(*BAR_GROUPING, "price_date").agg(
        *(F.min(name).alias(name) for name in ("first_tick", "low")),
        *(F.max(name).alias(name) for name in ("last_tick", "high")),
        *(
            F.sum(name).alias(name)
            for name in ("total_volume", "traded_value", "trade_count")
        ),
        *other_measures,
    )


def compute_closing_prices(
    trades: DataFrame, seconds: int = MINUTE, *other_measures: Column
) -> DataFrame:
    """Return ``ticker``, ``bar_timestamp`` and ``close`` for each period with trades."""
    return _group_by_period(trades, seconds).agg(
        last_tick()["price"].alias("close"), *other_measures
    )


def roll_up(minute_bars: DataFrame, widths_minutes: Sequence[int]) -> DataFrame:
    """Resample one-minute bars to all given widths in one shuffle. The ``minute_bars`` column counts source bars."""
    # min_by and max_by skip null sort keys, but the bar of trades with null timestamps still needs an open and close.
    sort_key = F.zeroifnull(F.unix_seconds("bar_timestamp"))
    bar_start = floor_time("bar_timestamp", F.col("width_minutes") * MINUTE)
    return (
        minute_bars.withColumn("width_minutes", F.explode(F.lit(list(widths_minutes))))
        .groupBy("width_minutes", "ticker", bar_start.alias("bar_start"))
        .agg(
            F.min_by("open", sort_key).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", sort_key).alias("close"),
            F.sum("total_volume").alias("total_volume"),
            F.try_divide(
                F.sum(F.col("vwap") * F.col("total_volume")), F.sum("total_volume")
            ).alias("vwap"),
            F.sum("trade_count").alias("trade_count"),
            F.count("*").alias("minute_bars"),
        )
    )


def with_offset_values(bars: DataFrame, **lookups: tuple[str, int]) -> DataFrame:
    """Pivot values from later (or earlier) bars into columns, with one row per ticker and ``bar_timestamp``.

    Each keyword argument maps an output column to a source column and a forward offset in seconds.
    A row is returned wherever at least one lookup matches a bar; unmatched lookups are null. Events can then
    get all their horizons from a single join, and only bars are exploded, whose count does not grow with
    trade or news volume.
    """
    offsets = sorted({seconds for _, seconds in lookups.values()})
    offset = F.col("seconds_ahead")
    aggs = [
        F.max(F.when(offset == seconds, F.col(name))).alias(alias)
        for alias, (name, seconds) in lookups.items()
    ]
    return (
        bars.withColumn("seconds_ahead", F.explode(F.lit(offsets)))
        .groupBy("ticker", shift_time("bar_timestamp", -offset).alias("bar_timestamp"))
        .agg(*aggs)
    )
