"""Incremental backfill of stored article prices as horizons elapse and late trades arrive."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.clock import DAY, HOUR, on_utc_dates, utc_date
from tickpulse.maintenance.increments import Increment
from tickpulse.operators.bars import compute_closing_prices, with_offset_values
from tickpulse.operators.joins import exclude_known_keys
from tickpulse.plans.inputs import load_news, load_ticks
from tickpulse.plans.marts import HORIZON_HOURS, join_at_publication
from tickpulse.plans.staging import ARTICLE_KEY, distinct_articles
from tickpulse.sources.append_table import AppendOnlyTable
from tickpulse.sources.partitioned_table import (
    PartitionedTable,
    with_adjacent_partitions,
)
from tickpulse.sources.tables import get_last_load_time, read_table
from tickpulse.workspace import (
    checkpoint_to_shared_storage,
    resolve_job_folder,
    new_load_name,
)


class ArticlePriceTable:
    """Closing prices per article at publication and at later horizons, partitioned by publication date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        horizon_hours: Sequence[int] = (0, *HORIZON_HOURS),
    ) -> None:
        self.folder = folder
        self.horizons = {f"price_{hours}hr": hours for hours in horizon_hours}
        self.days_ahead = math.ceil(max(horizon_hours) * HOUR / DAY)
        prices_ddl = ", ".join(f"{name} double" for name in self.horizons)
        schema_ddl = f"article_id string, ticker string, published_at timestamp, {prices_ddl}, news_date date"
        self.table = PartitionedTable(
            spark, f"{folder}/article_prices", schema_ddl, "news_date"
        )

    def add_articles(
        self, news: DataFrame, ticks: DataFrame, through: datetime
    ) -> None:
        """Insert the articles ingested up to ``through`` that are not yet in the table.

        New articles are priced from trades up to the table's high-water mark, for consistency with existing rows.
        A new table uses the trades ingested up to ``through``.
        """
        ingested_news = Increment(None, through).of(news)
        articles = distinct_articles(ingested_news).withColumn(
            "news_date", utc_date("published_at")
        )
        priced_through = Increment.missing_from(self.table, through).after
        snapshot = Increment(None, priced_through or through)
        if priced_through is None:
            self.table.create(
                join_at_publication(articles, self._prices(snapshot.of(ticks))),
                snapshot.name,
            )
            return
        new_articles = checkpoint_to_shared_storage(
            exclude_known_keys(articles, self.table.read(), ARTICLE_KEY)
        )
        dates = map(
            date.fromisoformat,
            with_adjacent_partitions(
                self.table.partitions_of(new_articles), self.days_ahead
            ),
        )
        prices = self._prices(
            snapshot.of(ticks).filter(on_utc_dates("event_timestamp", dates))
        )
        self.table.fold(
            new_load_name(), join_at_publication(new_articles, prices), lambda df: df
        )

    def backfill(self, ticks: DataFrame, through: datetime) -> DataFrame:
        """Fill or correct article prices from newly ingested trades, and return one row per changed price.

        Reads only the affected trade dates and the article partitions whose horizons overlap them.
        """
        increment = Increment.missing_from(self.table, through)
        affected_dates, affected_ticks = increment.touched_dates(ticks)
        candidates = self.table.read(
            with_adjacent_partitions(affected_dates, -self.days_ahead)
        )
        latest_prices = {
            f"new_{name}": F.coalesce(f"new_{name}", name) for name in self.horizons
        }
        stale = (
            join_at_publication(
                candidates, self._prices(affected_ticks, prefix="new_"), "inner"
            )
            .withColumns(latest_prices)
            .filter(F.array(*latest_prices) != F.array(*self.horizons))
        )
        changed = AppendOnlyTable(
            self.table.spark, f"{self.folder}/price_changes", stale.schema
        ).append_once(stale)
        updates = changed.withColumns(
            {name: F.col(f"new_{name}") for name in self.horizons}
        )

        def upsert(existing: DataFrame) -> DataFrame:
            return existing.join(changed, list(ARTICLE_KEY), "left_anti").unionByName(
                updates.select(*existing.columns)
            )

        self.table.update(
            increment.name, lambda: self.table.partitions_of(changed), upsert
        )
        return self._changed_prices(changed)

    def _prices(self, ticks: DataFrame, prefix: str = "") -> DataFrame:
        lookups = {
            prefix + name: ("close", hours * HOUR)
            for name, hours in self.horizons.items()
        }
        return with_offset_values(compute_closing_prices(ticks), **lookups)

    def _changed_prices(self, changed_articles: DataFrame) -> DataFrame:
        price_pairs = [
            F.struct(
                F.lit(hours).alias("horizon_hours"),
                F.col(name).alias("old_price"),
                F.col(f"new_{name}").alias("new_price"),
            )
            for name, hours in self.horizons.items()
        ]
        return (
            changed_articles.select(*ARTICLE_KEY, F.inline(F.array(*price_pairs)))
            .filter(~F.col("old_price").eqNullSafe(F.col("new_price")))
            .withColumn(
                "change_type",
                F.when(F.isnull("old_price"), "filled").otherwise("corrected"),
            )
        )


def backfill_matured_horizons(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill article prices that became available or changed since the last run, and return the changes.

    The table holds articles ingested more than four hours before the latest trade load. The first run
    initializes it as of that cutoff.
    """
    last_load_time = get_last_load_time(read_table(spark, data_dir, "raw_trades"))
    cutoff = last_load_time - timedelta(hours=max(HORIZON_HOURS))
    ticks = load_ticks(spark, data_dir)
    price_table = ArticlePriceTable(spark, resolve_job_folder(spark, folder))
    price_table.add_articles(
        load_news(spark, data_dir), ticks, through=cutoff - timedelta.resolution
    )
    return price_table.backfill(ticks, through=last_load_time)
