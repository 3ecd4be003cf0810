"""Test positions, realised profit and the underlying running totals. All trades are synthetic."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    get_query_plan,
    trade,
    values,
)
from tickpulse.analytics.positions import trader_profit_and_loss
from tickpulse.operators.running import with_preceding_sums
from tickpulse.operators.skew import MIN_ROWS_PER_SALT, SkewedKeys

METRIC_COLUMNS = "closed_volume", "realized_profit", "position", "open_cost"


def test_lots_are_shuffled_once_for_totals_and_join(spark, data, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df, "formatted"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(
        get_query_plan(
            trader_profit_and_loss(spark, data.add(raw_trades=[trade()])), "formatted"
        )
    )
    exchanges = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    assert (
        len([exchange for exchange in exchanges if re.search(r"\bvolume#", exchange)])
        == 1
    )


def test_positions_exclude_incomplete_and_superseded_trades(spark, data):
    assert trader_profit_and_loss(spark, data.path).isEmpty()
    required_columns = (
        "trade_id",
        "trader_id",
        "ticker",
        "action",
        "price",
        "volume",
        "event_timestamp",
    )
    trades = [
        *(trade(**{"trade_id": name, name: None}) for name in required_columns),
        trade(trade_id="not a number", price=float("nan")),
        trade(trade_id="held", action="hold"),
        trade(trade_id="withdrawn"),
        trade(trade_id="withdrawn", volume=0, ingested_at=at("11:00:00")),
        *[trade(trade_id="a", volume=3)] * 2,
        trade(trade_id="b", volume=3, price=12.0, ticker="nvda"),
        trade("07 10:00:00", action="SELL", volume=4, price=15.0),
        trade("08 10:00:00", action="sell", volume=5, price=11.0),
        trade("09 10:00:00", volume=3, price=9.0),
    ]
    positions_df = trader_profit_and_loss(spark, data.add(raw_trades=trades))
    assert [row[1:] for row in values(positions_df, "trade_date", *METRIC_COLUMNS)] == [
        (0, 0.0, 6, 66.0),
        (4, 18.0, 2, 24.0),
        (2, -2.0, -3, 33.0),
        (3, 6.0, 0, 0.0),
    ]


def test_skewed_day_is_sliced_and_preserves_fifo_order(spark, data):
    buys = [
        trade(trade_id=f"buy-{n}", price=10 + n % 97 / 100, volume=3)
        for n in range(MIN_ROWS_PER_SALT + 1)
    ]
    sells = [
        trade(f"0{day} 10:00:00", action="sell", price=11.0, volume=MIN_ROWS_PER_SALT)
        for day in (7, 8, 9)
    ]
    positions_df = trader_profit_and_loss(
        spark, data.add(raw_trades=[trade("05 10:00:00"), *buys, *sells])
    )
    assert "slice" in get_query_plan(positions_df)
    assert assert_matches_sql(positions_df, "trader_profit_and_loss", data.path) == 5


@pytest.mark.parametrize(
    ("min_piece_rows", "crowded_keys"), [(None, 0), (5, 2), (1000, 0)]
)
def test_preceding_sums_preserve_decimal_precision_with_and_without_skew(
    spark, min_piece_rows, crowded_keys
):
    amount = Decimal("1.0000000001")
    key_steps = [
        (key, step)
        for key, size in ((None, 30), ("busy", 40), ("quiet", 3))
        for step in range(size)
    ]
    df = create_df(
        spark,
        "key string, step int, amount decimal(37, 10)",
        [(*key_step, amount) for key_step in key_steps],
    )
    skewed_keys = (
        SkewedKeys.find(df, ["key"], min_piece_rows) if min_piece_rows else None
    )
    assert (skewed_keys.sizes.num_rows if skewed_keys else 0) == crowded_keys
    totals_df = with_preceding_sums(df, ["key"], ["step"], ["amount"], skewed_keys)
    assert values(totals_df, "key", "step", "amount_before") == [
        (key, step, step * amount) for key, step in key_steps
    ]
