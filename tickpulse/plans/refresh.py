"""Run the end-to-end pipeline as a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickpulse.news.classifiers import Classifier
from tickpulse.news.scoring import HeadlineScorer, load_default_classifier
from tickpulse.plans.warehouse import Warehouse
from tickpulse.quality.column_tests import run_tests
from tickpulse.sources.tables import read_table, overwrite_table, stream_table
from tickpulse.streaming.batches import await_queries
from tickpulse.streaming.ingest import TradeIngest, open_quarantine_table
from tickpulse.streaming.working_copy import sync_working_copy
from tickpulse.workspace import run_in_parallel, resolve_job_folder


def refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Ingest the trade topic, score new headlines, rebuild and test all models, and return ticker health.

    Each run syncs working copies of the two raw tables in ``folder``, which also holds the quarantine table and
    ``data_test_report``. The result is returned even if data tests fail. Every stage is idempotent and skips
    completed work, so an interrupted job can be rerun with the same folder.
    """
    folder = resolve_job_folder(spark, folder)

    def ingest_trades() -> str:
        trades_table = sync_working_copy(spark, data_dir, "raw_trades", folder)
        ingest = TradeIngest(
            trades_table,
            open_quarantine_table(spark, folder),
            f"{folder}/checkpoint",
            trades_table.source_keys(),
        )
        await_queries(
            ingest.start(
                stream_table(spark, data_dir, "trade_messages"), every_seconds=None
            )
        )
        return trades_table.path

    def score_headlines() -> str:
        news_table = sync_working_copy(spark, data_dir, "scored_news", folder)
        scorer = HeadlineScorer(
            news_table, classifier or load_default_classifier(spark, data_dir)
        )
        scorer.score(read_table(spark, data_dir, "landed_headlines"))
        return news_table.path

    trades_path, news_path = run_in_parallel(spark, ingest_trades, score_headlines)
    warehouse = Warehouse(
        spark, {"raw_trades": trades_path, "scored_news": news_path}, folder
    )
    models = warehouse.build(
        meanwhile=lambda views: overwrite_table(
            run_tests(views), folder, "data_test_report"
        )
    )
    return models["mart_ticker_health"]
