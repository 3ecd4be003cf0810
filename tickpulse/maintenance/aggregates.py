"""Incrementally refresh stored bars and hourly trade activity without a full rebuild."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.clock import EPOCH, utc_midnight
from tickpulse.maintenance.increments import Increment
from tickpulse.operators.bars import (
    BAR_KEY,
    MERGEABLE_BAR_COLUMNS,
    bar_output_columns,
    merge_bars,
    build_mergeable_bars,
)
from tickpulse.plans.marts import trade_activity
from tickpulse.plans.staging import (
    clean_trades,
    filter_with_ticker_and_time,
    filter_priced_trades,
)
from tickpulse.sources.partitioned_table import PartitionedTable
from tickpulse.sources.tables import (
    get_last_load_time,
    filter_loaded_since,
    read_by_load_date,
    read_table,
)
from tickpulse.workspace import resolve_job_folder


class BarTable:
    """A table of one-minute bars, updated incrementally with each load of trades.

    Bars are stored as mergeable partial aggregates, so a late-arriving trade updates its bar without rereading old
    trades. Each bar records the last load date that modified it and the number of trades added on that date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema_ddl = f"load_date date, new_trades bigint, {MERGEABLE_BAR_COLUMNS}"
        self.table = PartitionedTable(spark, path, schema_ddl, "price_date")

    def upsert(self, raw_trades: DataFrame, through: datetime) -> None:
        """Idempotently merge the trades loaded up to ``through`` (UTC) into the stored bars."""
        increment = Increment.missing_from(self.table, through)
        new_bars = build_mergeable_bars(
            filter_priced_trades(increment.of(raw_trades))
        ).withColumns(
            {"load_date": F.lit(through.date()), "new_trades": F.col("trade_count")}
        )
        load_date_trade_count = F.sum(
            F.when(F.col("load_date") == through.date(), F.col("new_trades"))
        )
        new_trades = F.coalesce(load_date_trade_count, F.max("new_trades")).alias(
            "new_trades"
        )
        load_date = F.max("load_date").alias("load_date")
        self.table.fold(
            increment.name,
            new_bars,
            lambda partial_bars: merge_bars(partial_bars, load_date, new_trades),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*BAR_KEY, *bar_output_columns())

    def changes(self, load_date: date) -> DataFrame:
        """Return the bars last modified on ``load_date``, with a ``change_type`` of inserted or updated."""
        change_type = F.when(
            F.col("new_trades") < F.col("trade_count"), "updated"
        ).otherwise("inserted")
        changed_bars = self.table.read().filter(F.col("load_date") == load_date)
        return changed_bars.select(
            *BAR_KEY,
            change_type.alias("change_type"),
            "new_trades",
            *bar_output_columns(),
        )


def refresh_activity(
    table: PartitionedTable, trades: DataFrame, through: datetime
) -> None:
    """Refresh a stored activity table with the trades loaded up to ``through``. Trades must have a trade date.

    Exact percentiles cannot be updated incrementally, so each date partition with new trades is recomputed from a
    scan that skips all other dates.
    """
    increment = Increment.missing_from(table, through)
    affected_dates, affected_trades = increment.touched_dates(trades)
    table.update(
        increment.name,
        lambda: affected_dates,
        lambda _: trade_activity(affected_trades),
    )


def upsert_late_bars(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the latest day's load into the bars from earlier loads and return the inserted or updated bars."""
    raw_trades = read_by_load_date(spark, data_dir, "raw_trades")
    bars = BarTable(spark, f"{resolve_job_folder(spark, folder)}/minute_bars")
    high_watermark = Increment.missing_from(bars.table, EPOCH).after
    last_load_time = get_last_load_time(
        filter_loaded_since(raw_trades, high_watermark)
        if high_watermark
        else raw_trades
    )
    bars.upsert(
        raw_trades, through=utc_midnight(last_load_time.date()) - timedelta.resolution
    )
    bars.upsert(raw_trades, through=last_load_time)
    return bars.changes(last_load_time.date())


def refresh_changed_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh the stored hourly trade activity for only the dates affected by the latest hour's load.

    Returns the rows for those dates, with a ``new_trades`` count for each hour.
    """
    raw_trades = read_table(spark, data_dir, "raw_trades")
    last_load_time = get_last_load_time(raw_trades)
    last_hour = Increment(last_load_time - timedelta(hours=1), last_load_time)
    trades = filter_with_ticker_and_time(clean_trades(raw_trades))
    path = f"{resolve_job_folder(spark, folder)}/trade_activity"
    table = PartitionedTable(
        spark, path, trade_activity(trades).schema.toDDL(), "trade_date"
    )
    refresh_activity(table, trades, last_hour.after)
    refresh_activity(table, trades, last_hour.through)

    key_columns = ["ticker", "trade_date", "trade_hour"]
    new_trades = last_hour.of(trades)
    return (
        table.read(table.partitions_of(new_trades))
        .join(
            new_trades.groupBy(*key_columns).agg(F.count("*").alias("new_trades")),
            key_columns,
            "left",
        )
        .fillna(0, ["new_trades"])
        .select(
            *key_columns,
            "total_trades",
            "total_volume",
            "vwap",
            "p95_latency_ms",
            "new_trades",
        )
    )
