"""Drills that verify failure recovery and catalog table support against a deployment's own data and catalog."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickpulse.news.classifiers import Classifier
from tickpulse.news.scoring import HeadlineScorer, load_default_classifier
from tickpulse.plans.warehouse import (
    BUILD_LOCK,
    MODELS,
    BuildError,
    Warehouse,
    qualified_name,
)
from tickpulse.quality.column_tests import run_tests
from tickpulse.quality.freshness import SOURCES, check_source_freshness
from tickpulse.schemas import SCORED_NEWS
from tickpulse.session import briefly_set
from tickpulse.sources.append_table import open_target
from tickpulse.sources.folders import Folder
from tickpulse.sources.tables import (
    CATALOG_PREFIX,
    read_table,
    overwrite_table,
    stream_table,
    table_path,
)
from tickpulse.streaming.batches import await_queries
from tickpulse.streaming.ingest import TradeIngest
from tickpulse.workspace import run_in_parallel, resolve_job_folder, new_load_name

# By default, the failure drill's first build only reads rows ingested before this timestamp.
DEFAULT_FIRST_CUTOFF = datetime(2025, 3, 11, tzinfo=UTC)

# Column summed as each mart's control total, which shows which input rows the mart was built from.
CONTROL_COLUMNS = {
    "mart_trade_activity": "total_volume",
    "mart_stock_sentiment": "volume_at_news",
    "mart_ticker_health": "hour_volume",
    "mart_ai_sector_pulse": "total_ai_articles",
}

# This AQE rule would skip reading one side of a join when the other side is empty.
_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)


def _read_now(
    spark: SparkSession, tables: Mapping[str, str], summed: Mapping[str, str]
) -> list[Row]:
    """Collect the label, row count and control total for each of a small set of catalog tables."""
    stats_dfs = [
        spark.table(table).agg(
            F.lit(label), F.count("*"), F.zeroifnull(F.sum(summed.get(label, F.lit(0))))
        )
        for label, table in tables.items()
    ]
    return reduce(DataFrame.union, stats_dfs).collect()


def _build_report_df(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(literals.cast(f"array<struct<{columns}>>"))
    )


def rebuild_after_failure(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_cutoff: datetime = DEFAULT_FIRST_CUTOFF,
) -> DataFrame:
    """Simulate a failed rebuild and report each mart's replacement status, row count and control total per build.

    The first build reads rows ingested before ``first_cutoff``. The second reads all trades and a corrupt news
    file, and must leave the marts that depend on news unchanged. The third reads the full dataset.
    """
    full_warehouse = Warehouse.over(spark, data_dir, folder)
    scratch_dir = f"{full_warehouse.folder}/{new_load_name()}"
    cutoff_warehouse = Warehouse.over(spark, scratch_dir, full_warehouse.folder)

    def copy_rows_before_cutoff(name: str) -> None:
        read_table(spark, data_dir, name).filter(
            F.col("ingested_at") < first_cutoff
        ).write.parquet(cutoff_warehouse.sources[name])

    run_in_parallel(
        spark,
        *(partial(copy_rows_before_cutoff, name) for name in cutoff_warehouse.sources),
    )
    Folder(spark, f"{scratch_dir}/unreadable_news").write_text(
        "part-0.parquet", "This file is corrupt on purpose."
    )
    corrupt_warehouse = replace(
        full_warehouse,
        sources={
            **full_warehouse.sources,
            "scored_news": f"{scratch_dir}/unreadable_news",
        },
    )

    report = []
    marts = {name: qualified_name(name) for name in CONTROL_COLUMNS}
    with BUILD_LOCK, briefly_set(
        spark, "spark.sql.adaptive.optimizer.excludedRules", _EMPTY_RELATION_RULE
    ):
        for run_number, warehouse in enumerate(
            [cutoff_warehouse, corrupt_warehouse, full_warehouse], 1
        ):
            try:
                built = warehouse.build()
            except BuildError as error:
                if warehouse is not corrupt_warehouse:
                    raise
                built = error.built
            report += [
                (run_number, name, name in built, *stats)
                for name, *stats in _read_now(spark, marts, CONTROL_COLUMNS)
            ]
    return _build_report_df(
        spark,
        report,
        "run_number int, model string, replaced boolean, row_count long, control_total long",
    )


def _create_catalog_tables(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Copy the raw tables and landed headlines into a new catalog schema and return the schema name."""
    schema = f"lake_{uuid.uuid4().hex}"
    Warehouse.over(spark, data_dir, folder).create_schema(schema)
    table_names = "raw_trades", "scored_news", "landed_headlines"
    writers = {
        name: read_table(spark, data_dir, name).write.format("parquet")
        for name in table_names
    }
    run_in_parallel(
        spark,
        *(
            partial(writer.saveAsTable, f"{schema}.{name}")
            for name, writer in writers.items()
        ),
    )
    return schema


def run_on_named_tables(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Run ingestion, scoring and model builds on catalog copies of the tables, and report row counts per stage.

    Stage 1 builds the models. Stage 2 appends the topic's trades and the new headlines, which appear immediately in
    the views but not in the marts. Stage 3 repeats the append as a no-op, rebuilds the models, and writes the data
    test and freshness reports.
    """
    folder = resolve_job_folder(spark, folder)
    schema = _create_catalog_tables(spark, data_dir, folder)
    catalog_source = CATALOG_PREFIX + schema
    warehouse = Warehouse.over(spark, catalog_source, folder)
    ingest = TradeIngest.into(
        spark, f"{folder}/ingest/{schema}", table_path(catalog_source, "raw_trades")
    )
    news_table = open_target(
        spark, table_path(catalog_source, "scored_news"), SCORED_NEWS, folder
    )
    scorer = HeadlineScorer(
        news_table, classifier or load_default_classifier(spark, data_dir)
    )

    def append_new_records() -> None:
        run_in_parallel(
            spark,
            lambda: await_queries(
                ingest.start(
                    stream_table(spark, data_dir, "trade_messages"), every_seconds=None
                )
            ),
            lambda: scorer.score(read_table(spark, catalog_source, "landed_headlines")),
        )

    def write_quality_reports(views: Mapping[str, DataFrame]) -> None:
        overwrite_table(run_tests(views), folder, "data_test_report")
        overwrite_table(
            check_source_freshness(spark, catalog_source, now=None),
            folder,
            "freshness_report",
        )

    relations = {source.name: f"{schema}.{source.table}" for source in SOURCES}
    relations |= {model: qualified_name(model) for model in MODELS}
    report = []

    def record_row_counts(stage: int) -> None:
        report.extend(
            (stage, relation, count)
            for relation, count, _ in _read_now(spark, relations, {})
        )

    with BUILD_LOCK:
        warehouse.build(afterwards=partial(record_row_counts, 1))
        append_new_records()
        record_row_counts(2)
        append_new_records()
        warehouse.build(
            meanwhile=write_quality_reports, afterwards=partial(record_row_counts, 3)
        )
    return _build_report_df(spark, report, "stage int, relation string, row_count long")
