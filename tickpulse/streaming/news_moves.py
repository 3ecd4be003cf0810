"""Joins the news and trade streams to compare article sentiment with subsequent price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import pct_change
from tickpulse.functions.clock import HOUR, period_number
from tickpulse.functions.signals import is_sentiment_correct
from tickpulse.operators.bars import (
    BAR_KEY,
    MERGEABLE_BAR_COLUMNS,
    bar_output_columns,
    merge_bars,
    build_mergeable_bars,
)
from tickpulse.plans.marts import compute_horizon_prices, join_at_publication
from tickpulse.plans.staging import (
    clean_news,
    filter_with_ticker_and_time,
    filter_priced_trades,
)
from tickpulse.sources.partitioned_table import with_adjacent_partitions
from tickpulse.streaming.live_table import LiveTable
from tickpulse.workspace import cached, run_in_parallel

_ARTICLE_COLUMNS = ("article_id", "published_at", "sentiment")


def _with_hour(bars: DataFrame) -> DataFrame:
    return bars.withColumn("hour", period_number("bar_timestamp", HOUR))


class NewsPriceMoves(LiveTable):
    """Records whether each article's sentiment matched the next hour's price move, once both prices are known.

    Either stream may lag the other by any amount, which rules out a watermarked stream-stream join. Articles
    and bars are stored in separate tables, and the join is recomputed for the hours that a batch affects.
    """

    reads = ("scored_news", "raw_trades")

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        article_ddl = (
            "article_id string, ticker string, published_at timestamp, sentiment string"
        )
        move_ddl = "price_at_news double, price_1hr_later double, pct_change_1hr double, sentiment_correct_1hr boolean"
        self.bars = self.hourly_table("minute_bars", MERGEABLE_BAR_COLUMNS)
        self.articles = self.hourly_table("articles", article_ddl)
        self.moves = self.hourly_table("news_price_moves", f"{article_ddl}, {move_ddl}")

    def prepare(self, scored_news: DataFrame, raw_trades: DataFrame) -> DataFrame:
        articles = clean_news(scored_news).select("ticker", *_ARTICLE_COLUMNS).dropna()
        trades = filter_with_ticker_and_time(filter_priced_trades(raw_trades))
        ticks = trades.select(
            "ticker", "event_timestamp", "trade_id", "price", "volume"
        )
        return articles.unionByName(ticks, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        # A single aggregation builds bars from trades and deduplicates articles, so the batch is scanned only once.
        with cached(build_mergeable_bars(batch_df, *_ARTICLE_COLUMNS)) as aggregated:
            articles = aggregated.filter(F.isnotnull("article_id")).withColumn(
                "hour", period_number("published_at", HOUR)
            )
            partial_bars = _with_hour(aggregated.filter(F.isnull("article_id")))
            news_hours, bar_hours = run_in_parallel(
                self.spark,
                lambda: self.articles.fold(load_id, articles, DataFrame.distinct),
                lambda: self.bars.fold(
                    load_id, partial_bars, lambda df: _with_hour(merge_bars(df))
                ),
            )

        # A bar also supplies ``price_1hr_later`` for articles from the previous hour, so recompute that hour too.
        affected_hours = (
            None
            if None in (news_hours, bar_hours)
            else {*news_hours, *with_adjacent_partitions(bar_hours, -1)}
        )
        bars = self.bars.read(with_adjacent_partitions(affected_hours, 1)).select(
            *BAR_KEY, *bar_output_columns()
        )
        price_columns = ["price_at_news", "price_1hr_later"]
        priced_articles = join_at_publication(
            self.articles.read(affected_hours),
            compute_horizon_prices(bars, [1]).dropna(),
            "inner",
        )
        move_columns = {
            "pct_change_1hr": pct_change(*price_columns),
            "sentiment_correct_1hr": is_sentiment_correct(*price_columns),
        }
        self.moves.replace(
            load_id, affected_hours, priced_articles.withColumns(move_columns)
        )

    def read(self) -> DataFrame:
        return self.moves.read().drop("hour")


def stream_news_price_moves(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check whether each article's sentiment matched the next hour's price move, as news and trades arrive."""
    return NewsPriceMoves(spark, folder).catch_up(data_dir)
