"""Maintenance jobs for the stored news tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.functions.clock import utc_date
from tickpulse.news.tickers import with_first_matching_rule
from tickpulse.operators.keywords import KeywordMatcher
from tickpulse.operators.versions import select_last_version
from tickpulse.schemas import SCORED_NEWS
from tickpulse.sources.append_table import AppendOnlyTable
from tickpulse.sources.partitioned_table import PartitionedTable, Partitions
from tickpulse.sources.tables import rebalance_for_write, read_table, stream_table
from tickpulse.streaming.batches import await_queries, start_foreach_batch
from tickpulse.workspace import (
    cached,
    run_in_parallel,
    resolve_job_folder,
    new_load_name,
)


class LatestNewsTable:
    """A table with the latest scored record for each article. Loads may arrive out of order.

    An article stays in the date partition (``filed_under``) of the first record the table received for it, so a
    load rewrites only the partitions of the articles it rescores.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        history_ddl = "first_ingested_at timestamp, times_scored bigint, least_label string, greatest_label string"
        schema_ddl = f"{SCORED_NEWS.toDDL()}, {history_ddl}, filed_under date"
        self.table = PartitionedTable(spark, path, schema_ddl, "filed_under")
        self._backlog = PartitionedTable(
            spark, f"{path}.backlog", f"{schema_ddl}, load_date date", "load_date"
        )

    def upsert(self, load_name: str, scored_news: DataFrame) -> None:
        """Upsert scored news in one batch per load date. Idempotent for a given ``load_name``.

        Target partitions are looked up once in advance, so each batch reads only its own rows and partitions.
        """
        self.table.publish_staged()
        self._backlog.overwrite(self._filed(self._daily_versions(scored_news)))
        target_partitions = F.collect_set(F.col("filed_under").cast("string"))
        for load_date, partitions in sorted(
            self._backlog.read().groupBy("load_date").agg(target_partitions).collect()
        ):
            self._apply(
                f"{load_name}-{load_date}",
                self._backlog.read([str(load_date)]).drop("load_date"),
                partitions,
            )

    def read(self) -> DataFrame:
        label_changed = ~F.col("least_label").eqNullSafe(F.col("greatest_label"))
        return self.table.read().select(
            *SCORED_NEWS.names,
            "first_ingested_at",
            "times_scored",
            label_changed.alias("label_changed"),
        )

    def _apply(self, load_name: str, batch: DataFrame, partitions: Partitions) -> None:
        def merge_batch(existing: DataFrame) -> DataFrame:
            return self._latest(
                existing.unionByName(batch),
                "article_id",
                filed_under=F.min("filed_under"),
            )

        self.table.update(load_name, lambda: partitions, merge_batch)

    def _daily_versions(self, scored_news: DataFrame) -> DataFrame:
        label = F.lower("sentiment")
        load_date = utc_date("ingested_at")
        versions = scored_news.filter(F.isnotnull("article_id")).withColumns(
            {
                "article_day": F.struct("article_id", load_date),
                "first_ingested_at": F.col("ingested_at"),
                "times_scored": F.lit(1),
                "least_label": label,
                "greatest_label": label,
            }
        )
        return self._latest(versions, "article_day").withColumn("load_date", load_date)

    def _filed(self, versions: DataFrame) -> DataFrame:
        partition_lookup = self.table.read().select("article_id", "filed_under")
        first_load_date = F.min("load_date").over(Window.partitionBy("article_id"))
        joined = versions.join(partition_lookup, "article_id", "left")
        return joined.withColumn(
            "filed_under", F.coalesce("filed_under", first_load_date)
        )

    @staticmethod
    def _latest(
        versions: DataFrame, key: str, **extra_aggregations: Column
    ) -> DataFrame:
        return select_last_version(
            versions,
            key,
            ["ingested_at"],
            SCORED_NEWS.names,
            first_ingested_at=F.min("first_ingested_at"),
            times_scored=F.sum("times_scored"),
            least_label=F.min("least_label"),
            greatest_label=F.max("greatest_label"),
            **extra_aggregations,
        )


def upsert_latest_news(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of each article's latest scored record, upserting one batch per load date.

    Progress is checkpointed by file rather than by timestamp, so records for any date may arrive in any run.
    """
    folder = resolve_job_folder(spark, folder)
    latest_news = LatestNewsTable(spark, f"{folder}/latest_news")
    quarantine = AppendOnlyTable(spark, f"{folder}/news_without_id", SCORED_NEWS)

    def process_batch(batch: DataFrame, load_name: str) -> None:
        null_id_rows = rebalance_for_write(batch.filter(F.isnull("article_id")))
        run_in_parallel(
            spark,
            lambda: quarantine.append(load_name, null_id_rows),
            lambda: latest_news.upsert(load_name, batch),
        )

    await_queries(
        start_foreach_batch(
            stream_table(spark, data_dir, "scored_news"),
            process_batch,
            f"{folder}/checkpoint",
            None,
        )
    )
    return latest_news.read()


def reassign_tickers(news: DataFrame, matcher: KeywordMatcher) -> DataFrame:
    """Reassign tickers using the current keyword rules, adding the matched rule, ``old_ticker`` and a ``changed`` flag.

    A row keeps its stored ticker if its headline is null or the new ticker differs only in case.
    """
    matched = with_first_matching_rule(
        news.withColumnRenamed("ticker", "stored_ticker"), matcher
    )
    old_ticker = F.upper("stored_ticker")
    changed = F.isnotnull("headline") & ~old_ticker.eqNullSafe(F.col("ticker"))
    flagged = matched.withColumns({"old_ticker": old_ticker, "changed": changed})
    return flagged.withColumn(
        "ticker", F.expr("if(changed, ticker, stored_ticker)")
    ).drop("stored_ticker")


def remap_news_tickers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Remap tickers in a stored copy of the news using the current keyword table and return the changes."""
    folder = resolve_job_folder(spark, folder)
    news = PartitionedTable(
        spark,
        f"{folder}/remapped_news",
        f"{SCORED_NEWS.toDDL()}, load_date date",
        "load_date",
    )

    def ingest_batch(batch: DataFrame, load_name: str) -> None:
        news.fold(
            load_name,
            batch.withColumn("load_date", utc_date("ingested_at")),
            lambda df: df,
        )

    await_queries(
        start_foreach_batch(
            stream_table(spark, data_dir, "scored_news"),
            ingest_batch,
            f"{folder}/checkpoint",
            None,
        )
    )
    matcher = KeywordMatcher(read_table(spark, data_dir, "ticker_keywords"))
    with cached(reassign_tickers(news.read(), matcher)) as remapped:
        changed_rows = remapped.filter("changed").select(
            "article_id",
            "ingested_at",
            "old_ticker",
            F.col("ticker").alias("new_ticker"),
            "rule_id",
            "load_date",
        )
        changes = AppendOnlyTable(
            spark, f"{folder}/ticker_changes", changed_rows.schema
        ).append_once(changed_rows)
        news.replace(new_load_name(), news.partitions_of(changes), remapped)
    return changes.drop("load_date")
