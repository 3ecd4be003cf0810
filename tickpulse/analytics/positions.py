"""Trader positions and realised profit using FIFO lot matching.

Under FIFO, the n-th share of a ticker that a trader buys is always matched with the n-th share they sell, whichever
came first. This avoids iterating over a queue of lots: running totals per side determine which shares are closed, and
the cost basis of the open shares is derived from the oldest open lot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.maintenance.trades import get_latest_trades
from tickpulse.operators.running import with_preceding_sums
from tickpulse.operators.skew import SkewedKeys
from tickpulse.plans.staging import filter_with_ticker_and_time, filter_priced_trades
from tickpulse.sources.tables import read_table
from tickpulse.workspace import materialize_to_parquet

_ACCOUNT_KEYS = ["trader_id", "ticker"]

# Costs are differences of cumulative sums over the full history, so doubles would lose precision.
_MONEY_TYPE = "decimal(26, 10)"


def _build_lots(trades: DataFrame) -> DataFrame:
    """Convert trades to lots with a volume, a value and a ``side`` of 1 for buys or -1 for sells."""
    side = F.when(F.col("action") == "buy", 1).when(F.col("action") == "sell", -1)
    price = F.col("price").cast(_MONEY_TYPE)
    trades_with_value = trades.withColumns(
        {"side": side, "price": price, "value": price * F.col("volume")}
    )
    lots = trades_with_value.select(
        *_ACCOUNT_KEYS,
        "side",
        "event_timestamp",
        "trade_id",
        "trade_date",
        "volume",
        "value",
    )
    return materialize_to_parquet(lots.dropna())


def _with_intraday_running_totals(lots: DataFrame) -> DataFrame:
    """Add the total volume and value of the preceding lots with the same account, side and date."""
    partition_keys = [*_ACCOUNT_KEYS, "side", "trade_date"]
    return with_preceding_sums(
        lots,
        partition_keys,
        ["event_timestamp", "trade_id"],
        ["volume", "value"],
        SkewedKeys.find(lots, partition_keys),
    )


def _compute_end_of_day_totals(lots: DataFrame) -> DataFrame:
    """Compute cumulative ``closed`` shares, cumulative ``cash`` flow and the open ``position`` per account and date.

    ``side`` is the side of the open position and ``side_value`` is its cumulative value. ``lot_date`` is the date of
    the oldest open lot, and ``earlier_volume`` and ``earlier_value`` are that side's totals before that date.
    """

    def sum_for_side(side: int, measure: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col(measure)).otherwise(0))

    cumulative_window = Window.partitionBy(*_ACCOUNT_KEYS).orderBy("trade_date")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    sum_specs = {
        "bought": (1, "volume"),
        "sold": (-1, "volume"),
        "paid": (1, "value"),
        "received": (-1, "value"),
    }
    daily_totals = lots.groupBy(*_ACCOUNT_KEYS, "trade_date").agg(
        *(sum_for_side(*spec).alias(name) for name, spec in sum_specs.items())
    )
    daily_totals = daily_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in sum_specs}
        | {
            f"{name}_earlier": F.zeroifnull(F.sum(name).over(preceding_window))
            for name in sum_specs
        }
    )

    # The oldest open lot is from the first date on which its side's cumulative volume exceeds the closed volume.
    # Unpivot each date into three rows: cumulative buys, cumulative sells, and a lookup row to find that first date.
    stack_expr = """stack(3,
        1, bought, trade_date, bought_earlier, paid_earlier, null, null, null,
        -1, sold, trade_date, sold_earlier, received_earlier, null, null, null,
        if(bought >= sold, 1, -1), least(bought, sold) + 1, null, null, null,
        bought - sold, received - paid, if(bought >= sold, paid, received)
    ) AS (side, shares, lot_date, earlier_volume, earlier_value, position, cash, side_value)"""
    is_lookup_row = F.isnotnull("position")
    stacked = daily_totals.selectExpr(*_ACCOUNT_KEYS, "trade_date", stack_expr).filter(
        is_lookup_row | (F.col("shares") > F.col("earlier_volume"))
    )
    shares_desc_window = Window.partitionBy(*_ACCOUNT_KEYS, "side").orderBy(
        F.desc("shares")
    )
    oldest_lot_cols = {
        name: F.min(name).over(shares_desc_window)
        for name in ("lot_date", "earlier_volume", "earlier_value")
    }
    return (
        stacked.withColumns(oldest_lot_cols)
        .filter(is_lookup_row)
        .withColumn("closed", F.col("shares") - 1)
        .drop("shares")
    )


def compute_daily_positions(trades: DataFrame) -> DataFrame:
    """Compute daily closed volume, realised profit and open position per account. Expects priced trades with unique ids."""
    lots = _build_lots(trades)
    eod_totals = _compute_end_of_day_totals(lots).alias("day")
    candidate_lots = (
        _with_intraday_running_totals(lots)
        .withColumnRenamed("trade_date", "lot_date")
        .alias("lot")
    )
    key_conditions = [
        F.col(f"day.{name}") == F.col(f"lot.{name}")
        for name in (*_ACCOUNT_KEYS, "side", "lot_date")
    ]
    lot_closed_volume = (
        F.col("closed") - F.col("earlier_volume") - F.col("volume_before")
    )
    eod_with_oldest_lot = eod_totals.join(
        candidate_lots,
        [*key_conditions, lot_closed_volume.between(0, F.col("volume") - 1)],
        "left",
    )

    value_before = F.col("earlier_value") + F.col("value_before")
    price = (F.col("value") / F.col("volume")).cast(_MONEY_TYPE)
    open_cost = F.zeroifnull(
        F.col("side_value") - value_before - lot_closed_volume.cast("int") * price
    )
    eod_with_cost = eod_with_oldest_lot.select("day.*", open_cost.alias("open_cost"))
    signed_open_cost = F.when(F.col("side") == 1, F.col("open_cost")).otherwise(
        -F.col("open_cost")
    )
    totals = eod_with_cost.withColumns(
        {
            "realized": F.col("cash") + signed_open_cost,
            "open_cost": F.col("open_cost").cast("double"),
        }
    )

    def daily_delta(cumulative_col: str) -> Column:
        return F.col(cumulative_col) - F.zeroifnull(
            F.lag(cumulative_col).over(
                Window.partitionBy(*_ACCOUNT_KEYS).orderBy("trade_date")
            )
        )

    return totals.select(
        *_ACCOUNT_KEYS,
        "trade_date",
        daily_delta("closed").alias("closed_volume"),
        F.round(daily_delta("realized"), 4).cast("double").alias("realized_profit"),
        "position",
        "open_cost",
    )


def trader_profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's end-of-day position, cost basis and daily realised profit per ticker."""
    return compute_daily_positions(
        filter_with_ticker_and_time(
            filter_priced_trades(
                get_latest_trades(read_table(spark, data_dir, "raw_trades"))
            )
        )
    )
