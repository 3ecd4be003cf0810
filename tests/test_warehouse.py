"""Test warehouse model publishing and the end-to-end pipeline."""

from __future__ import annotations

from pathlib import Path

import pytest
from tests.support import (
    article,
    assert_matches_sql,
    at,
    raw_news_row,
    message,
    payload,
    get_query_plan,
    trade,
    values,
)
from tickpulse.jobs import JOBS
from tickpulse.plans import drills
from tickpulse.plans.dictionary import publish_data_dictionary
from tickpulse.plans.drills import rebuild_after_failure, run_on_named_tables
from tickpulse.plans.refresh import refresh_end_to_end
from tickpulse.plans.warehouse import BuildError, Warehouse


def test_views_reflect_source_changes_and_tables_require_rebuild(spark, data, folder):
    warehouse = Warehouse.over(spark, data.add(raw_trades=[trade()]), folder)
    assert list(warehouse.build(["mart_trade_activity"])) == [
        "stg_trades",
        "mart_trade_activity",
    ]
    table_types = [
        spark.catalog.getTable(name).tableType
        for name in ("staging.stg_trades", "marts.mart_trade_activity")
    ]
    assert table_types == ["VIEW", "EXTERNAL"]

    data.add(raw_trades=[trade()])
    spark.catalog.refreshTable("sources.raw_trades")
    assert warehouse.model("stg_trades").count() == 2
    assert values(warehouse.model("mart_trade_activity"), "total_trades") == [1]
    assert values(
        warehouse.build(["mart_trade_activity"])["mart_trade_activity"], "total_trades"
    ) == [2]


def test_sentiment_mart_supports_partition_pruning_by_date(spark, data, folder):
    news = [article("06 10:00:00"), article("07 10:00:00"), article(None)]
    Warehouse.over(
        spark, data.add(raw_trades=[trade()], scored_news=news), folder
    ).build(["mart_stock_sentiment"])
    single_day_df = spark.table("marts.mart_stock_sentiment").filter(
        "news_date = DATE '2025-03-06'"
    )
    assert values(single_day_df, "price_at_news") == [10.0]
    assert "PartitionFilters: [isnotnull(news_date" in get_query_plan(single_day_df)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("dashboard_activity_rollup", "marts.dashboard_activity_rollup"),
        ("data_test_failures", "parquet.`{}/data_test_failures`"),
        ("ingest_rejected_messages", "parquet.`{}/rejected_messages_snapshot`"),
    ],
)
def test_rerun_overwrites_stored_table(spark, odd_dir, folder, job, table):
    for _ in range(2):
        JOBS[job](spark, odd_dir, folder)
    assert_matches_sql(spark.sql(f"SELECT * FROM {table.format(folder)}"), job, odd_dir)


def test_build_rejects_unknown_model(spark, data):
    with pytest.raises(ValueError, match="mart_typo"):
        Warehouse.over(spark, data.path).build(["stg_news", "mart_typo"])


def test_end_to_end_refresh_deduplicates_new_input_with_overlapping_ids(
    spark, data, folder
):
    data.add(
        raw_trades=[trade("10:00:00")], trade_messages=[message(0, payload("11:00:00"))]
    )
    refresh_end_to_end(
        spark, data.add(landed_headlines=[raw_news_row("first", "Apple")]), folder
    )
    # The new source rows overlap both the rows already appended by the job and the new messages and landed headlines.
    data.add(
        raw_trades=[trade("11:00:00"), trade("12:00:00"), trade("13:00:00")],
        trade_messages=[
            message(n, payload(f"{hour}:00:00"))
            for n, hour in enumerate((11, 12, 14), 1)
        ],
        scored_news=[article(article_id="first"), article(article_id="second")],
        landed_headlines=[
            raw_news_row("second", "Apple"),
            raw_news_row("third", "Apple"),
        ],
    )
    health_df = refresh_end_to_end(spark, data.path, folder)
    assert values(health_df, "price_hour", "hour_volume") == [
        (hour, 1) for hour in range(10, 15)
    ]
    assert values(spark.table("sources.scored_news"), "article_id") == [
        "first",
        "second",
        "third",
    ]


def test_failed_build_reports_per_model_results_and_preserves_existing_marts(
    spark, data, folder
):
    warehouse = Warehouse.over(
        spark, data.add(raw_trades=[trade()], scored_news=[article()]), folder
    )
    warehouse.build(["mart_trade_activity"])
    Path(data.path, "raw_trades.parquet", "broken.parquet").write_text(
        "This file is corrupt on purpose."
    )
    for _ in range(2):
        with pytest.raises(BuildError) as exc_info:
            warehouse.build(["mart_trade_activity", "stg_news"])
    assert list(exc_info.value.built) == ["stg_trades", "stg_news"]
    assert list(exc_info.value.errors) == ["mart_trade_activity"]
    assert values(spark.table("marts.mart_trade_activity"), "total_trades") == [1]


def test_catalog_tables_are_counted_while_build_has_bars_cached(
    spark, data, folder, monkeypatch
):
    original_read_now = drills._read_now
    cache_hits = []

    def record_cache_hit_and_read(session, tables, summed):
        cache_hits.append(
            "InMemoryTableScan"
            in get_query_plan(session.table(tables["stg_prices"]).groupBy().count())
        )
        return original_read_now(session, tables, summed)

    monkeypatch.setattr(drills, "_read_now", record_cache_hit_and_read)
    trades = [trade(), trade(), trade(ticker=None), trade(None), trade(price=None)]
    data.add(raw_trades=trades, trade_messages=[message(0, payload("11:00:00"))])
    bar_counts_df = run_on_named_tables(spark, data.path, folder).filter(
        "relation = 'stg_prices'"
    )
    assert values(bar_counts_df, "stage", "row_count") == [(1, 3), (2, 4), (3, 4)]
    assert cache_hits == [True, False, True]
    assert not spark.catalog.isCached("staging.stg_prices")
