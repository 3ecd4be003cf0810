"""Streaming alerts. Each job maintains an intermediate table and recomputes alerts for the periods a batch affects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.functions.clock import HOUR, floor_time, period_number, utc_date
from tickpulse.functions.signals import is_ai_news
from tickpulse.market import AI_EVENT_THRESHOLD
from tickpulse.plans.marts import SPIKE_FACTOR
from tickpulse.plans.staging import (
    clean_news,
    filter_with_ticker_and_time,
    filter_priced_trades,
)
from tickpulse.sources.partitioned_table import with_adjacent_partitions
from tickpulse.streaming.live_table import LiveTable

BASELINE_HOURS = 24
MIN_BASELINE_HOURS = 3


def detect_volume_spikes(
    volumes: DataFrame, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return the ticker-hours whose volume exceeds ``spike_factor`` times the trailing 24-hour mean.

    Only hours with trades count toward the mean.
    """
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy(period_number("hour_start", HOUR))
        .rangeBetween(-BASELINE_HOURS, -1)
    )
    baseline_columns = {
        "baseline_hours": F.count("*").over(trailing_window).cast("int"),
        "baseline_volume": F.avg("hour_volume").over(trailing_window),
    }
    return (
        volumes.withColumns(baseline_columns)
        .filter(F.col("baseline_hours") >= MIN_BASELINE_HOURS)
        .filter(F.col("hour_volume") > spike_factor * F.col("baseline_volume"))
        .withColumn("spike_ratio", F.col("hour_volume") / F.col("baseline_volume"))
    )


class VolumeSpikes(LiveTable):
    """Hours whose volume spikes above the ticker's trailing baseline. A late trade may raise or retract an alert."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        spike_factor: float = SPIKE_FACTOR,
    ) -> None:
        super().__init__(spark, folder)
        self.spike_factor = spike_factor
        volume_ddl = "ticker string, hour_start timestamp, hour_volume bigint"
        spike_ddl = "baseline_hours int, baseline_volume double, spike_ratio double"
        self.volumes = self.table(
            "hourly_volumes", f"{volume_ddl}, trade_date date", "trade_date"
        )
        self.alerts = self.table(
            "volume_spikes", f"{volume_ddl}, {spike_ddl}, trade_date date", "trade_date"
        )

    def prepare(self, raw_trades: DataFrame) -> DataFrame:
        return filter_with_ticker_and_time(filter_priced_trades(raw_trades)).select(
            "ticker",
            floor_time("event_timestamp", HOUR).alias("hour_start"),
            F.col("volume").alias("hour_volume"),
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        # An hour's volume also contributes to baselines on the next date, so recompute that partition too.
        affected_dates = with_adjacent_partitions(
            self.volumes.fold(load_id, self._add_up(batch_df), self._add_up), 1
        )
        spikes = detect_volume_spikes(
            self.volumes.read(with_adjacent_partitions(affected_dates, -1)),
            self.spike_factor,
        )
        self.alerts.replace(load_id, affected_dates, spikes)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("trade_date")

    @staticmethod
    def _add_up(volumes: DataFrame) -> DataFrame:
        hourly_volumes = volumes.groupBy("ticker", "hour_start").agg(
            F.sum("hour_volume").alias("hour_volume")
        )
        return hourly_volumes.withColumn("trade_date", utc_date("hour_start"))


class AiEventAlerts(LiveTable):
    """Hours with more than ``threshold`` distinct AI-sector articles, with the triggering article's ingestion time."""

    reads = ("scored_news",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        threshold: int = AI_EVENT_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        article_ddl = "hour_start timestamp, article_id string, ingested_at timestamp, news_date date"
        self.arrivals = self.hourly_table("ai_articles", article_ddl)
        self.alerts = self.table(
            "ai_events",
            "hour_start timestamp, ai_articles bigint, triggered_at timestamp, news_date date",
            "news_date",
        )

    def prepare(self, scored_news: DataFrame) -> DataFrame:
        ai_news = clean_news(scored_news).filter(
            is_ai_news() & F.isnotnull("published_at")
        )
        hour_start = floor_time("published_at", HOUR).alias("hour_start")
        return ai_news.select(hour_start, "article_id", "ingested_at", "news_date")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        affected_hours = self.arrivals.fold(
            load_id, self._first_arrivals(batch_df), self._first_arrivals
        )
        self.alerts.fold(
            load_id,
            self._events(self.arrivals.read(affected_hours)),
            self._latest_verdicts,
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("news_date")

    @staticmethod
    def _first_arrivals(articles: DataFrame) -> DataFrame:
        by_article = articles.groupBy("news_date", "hour_start", "article_id")
        deduplicated = by_article.agg(F.min("ingested_at").alias("ingested_at"))
        return deduplicated.withColumn("hour", period_number("hour_start", HOUR))

    @staticmethod
    def _latest_verdicts(events: DataFrame) -> DataFrame:
        """Merge alerts per hour. New articles can only increase the count and make the trigger time earlier."""
        by_hour = events.groupBy("news_date", "hour_start")
        return by_hour.agg(
            F.max("ai_articles").alias("ai_articles"),
            F.min("triggered_at").alias("triggered_at"),
        )

    def _events(self, articles: DataFrame) -> DataFrame:
        # Spark pushes this rank limit down into each task, so a busy hour shuffles only a few rows.
        arrival_rank = F.row_number().over(
            Window.partitionBy("hour_start").orderBy("ingested_at")
        )
        triggers = articles.withColumn("order", arrival_rank).filter(
            F.col("order") == self.threshold + 1
        )
        counts = articles.groupBy("news_date", "hour_start").agg(
            F.count("*").alias("ai_articles")
        )
        return counts.join(
            triggers.select("hour_start", F.col("ingested_at").alias("triggered_at")),
            "hour_start",
        )


def stream_volume_spikes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Raise live volume spike alerts, comparing each hour only with the ticker's preceding 24 hours."""
    return VolumeSpikes(spark, folder).catch_up(data_dir)


def stream_ai_event_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert as soon as an hour has more than three distinct AI-sector articles, counting rescored articles once."""
    return AiEventAlerts(spark, folder).catch_up(data_dir)
