"""Backtest of news sentiment as a trading signal.

The marts compare sentiment with prices from the time of publication, but a score is not available until
it has been written. To avoid look-ahead bias, positions here open at ingestion time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import pct_change, percent
from tickpulse.functions.clock import MINUTE, shift_time
from tickpulse.functions.signals import is_directional
from tickpulse.operators.asof import with_last_price
from tickpulse.operators.versions import select_first_version
from tickpulse.plans.inputs import load_news, load_ticks
from tickpulse.workspace import checkpoint_to_shared_storage

HOLDING_MINUTES = (15, 60, 240)


def build_trading_signals(news: DataFrame) -> DataFrame:
    """Return each article's first scored version, if it has a ticker, timestamps and a directional sentiment."""
    columns = ["article_id", "ingested_at", "ticker", "published_at", "sentiment"]
    return (
        select_first_version(news, "article_id", ["ingested_at"], columns)
        .filter(is_directional())
        .dropna()
    )


def run_backtest(
    signals: DataFrame,
    ticks: DataFrame,
    holding_minutes: Sequence[int] = HOLDING_MINUTES,
    max_age_minutes: int = 30,
) -> DataFrame:
    """Compute gross returns per sentiment and holding period, going long on positive news and short on negative.

    Positions open and close at the last traded price, and are excluded if either price is missing or stale.
    ``avg_missed_pct`` is the return between publication and ingestion, which is lost to scoring latency.
    """
    lookup_times = {
        "published": F.col("published_at"),
        "opened": F.col("ingested_at"),
        **{
            f"closed_{minutes}": shift_time("ingested_at", minutes * MINUTE)
            for minutes in holding_minutes
        },
    }
    lookups = signals.withColumns(lookup_times).unpivot(
        ["article_id", "ticker", "sentiment"], [*lookup_times], "at", "instant"
    )

    def position_return(entry_col: str, exit_col: str) -> Column:
        return F.when(F.col("sentiment") == "positive", 1).otherwise(-1) * pct_change(
            entry_col, exit_col
        )

    holding_returns = [
        F.struct(
            F.lit(minutes).alias("holding_minutes"),
            position_return("opened", f"closed_{minutes}").alias("gain"),
        )
        for minutes in holding_minutes
    ]
    return (
        with_last_price(lookups, ticks, max_age_minutes * MINUTE)
        .groupBy("article_id", "sentiment")
        .agg(
            *(
                F.max(F.when(F.col("at") == name, F.col("price"))).alias(name)
                for name in lookup_times
            )
        )
        .select(
            "sentiment",
            position_return("published", "opened").alias("missed"),
            F.inline(F.array(*holding_returns)),
        )
        .filter(F.isnotnull("gain"))
        .groupBy("sentiment", "holding_minutes")
        .agg(
            F.count("*").alias("positions"),
            percent(F.count_if(F.col("gain") > 0), F.count("*")).alias("win_pct"),
            F.avg("gain").alias("avg_gain_pct"),
            F.avg("missed").alias("avg_missed_pct"),
        )
    )


def sentiment_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading on each sentiment signal from the time it was ingested."""
    return run_backtest(
        checkpoint_to_shared_storage(build_trading_signals(load_news(spark, data_dir))),
        load_ticks(spark, data_dir),
    )
