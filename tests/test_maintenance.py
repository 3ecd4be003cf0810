"""Tests for the output and idempotency of the table maintenance jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    article,
    assert_matches_sql,
    assert_same_rows,
    at,
    crash_in,
    list_data_files,
    create_df,
    message,
    payload,
    query_records,
    trade,
    values,
)
from tickpulse.maintenance.aggregates import (
    BarTable,
    refresh_changed_activity,
    upsert_late_bars,
)
from tickpulse.maintenance.articles import (
    LatestNewsTable,
    remap_news_tickers,
    upsert_latest_news,
)
from tickpulse.maintenance.horizons import ArticlePriceTable, backfill_matured_horizons
from tickpulse.maintenance.trades import compact_raw_trades, merge_topic_into_trades
from tickpulse.plans.inputs import load_bars, load_ticks, load_trades
from tickpulse.plans.marts import trade_activity
from tickpulse.plans.staging import ARTICLE_KEY, filter_with_ticker_and_time
from tickpulse.sources.append_table import AppendOnlyTable
from tickpulse.sources.partitioned_table import PartitionedTable
from tickpulse.sources.tables import read_table
from tickpulse.streaming.ingest import open_quarantine_table
from tickpulse.streaming.working_copy import sync_working_copy


def test_merge_rerun_after_crash_inserts_no_duplicate_trades(spark, odd_dir, folder):
    with crash_in(AppendOnlyTable, "append_missing", call=2):
        merge_topic_into_trades(spark, odd_dir, folder)
    inserted = merge_topic_into_trades(spark, odd_dir, folder)
    assert_matches_sql(inserted, "merge_topic_into_trades", odd_dir)
    assert merge_topic_into_trades(spark, odd_dir, folder).isEmpty()

    stored = sync_working_copy(spark, odd_dir, "raw_trades", folder).read()
    assert_same_rows(stored, read_table(spark, odd_dir, "raw_trades").union(inserted))
    expected_rejects = query_records(
        "SELECT reason FROM judged_messages WHERE reason IS NOT NULL "
        "UNION ALL SELECT 'no_trade_id' FROM sent_trades WHERE trade_id IS NULL",
        odd_dir,
    )
    assert values(open_quarantine_table(spark, folder).read(), "reason") == [
        row["reason"] for row in expected_rejects
    ]


def test_compaction_accounts_for_every_row_and_overwrites_output(
    spark, odd_dir, folder
):
    compact_raw_trades(spark, odd_dir, folder)
    compacted = compact_raw_trades(spark, odd_dir, folder)
    quarantined_count = spark.read.parquet(f"{folder}/trades_without_id").count()
    assert sum(values(compacted, "copies")) + quarantined_count == len(
        generate_edge_case_tables()["raw_trades"]
    )
    assert len(list_data_files(f"{folder}/compacted_trades/trade_date=2025-03-08")) == 1


def test_latest_news_upsert_is_idempotent_and_order_independent(spark, odd_dir, folder):
    news_rows = sorted(
        generate_edge_case_tables()["scored_news"], key=lambda row: row["ingested_at"]
    )
    latest_table = LatestNewsTable(spark, folder)
    for start in (220, 0, 220, 110):
        latest_table.upsert(
            f"from-{start}",
            create_df(spark, "scored_news", news_rows[start : start + 110]),
        )
    assert_matches_sql(latest_table.read(), "upsert_latest_news", odd_dir)


def test_latest_news_includes_rows_ingested_later_on_same_day(spark, data, folder):
    news_rows = [
        row
        for row in generate_edge_case_tables()["scored_news"]
        if row["ingested_at"].day == 9
    ]
    cutoff = at("09 04:00:00")
    upsert_latest_news(
        spark,
        data.add(scored_news=[row for row in news_rows if row["ingested_at"] < cutoff]),
        folder,
    )
    data.add(scored_news=[row for row in news_rows if row["ingested_at"] >= cutoff])
    assert_matches_sql(
        upsert_latest_news(spark, data.path, folder), "upsert_latest_news", data.path
    )
    rows_without_id = [row for row in news_rows if row["article_id"] is None]
    quarantined = spark.read.parquet(
        f"{folder}/news_without_id", recursiveFileLookup=True
    )
    assert_same_rows(quarantined, create_df(spark, "scored_news", rows_without_id))


def test_latest_news_matches_full_rebuild_after_reverse_order_loads_and_crash(
    spark, data, folder
):
    news_rows = sorted(
        generate_edge_case_tables()["scored_news"],
        key=lambda row: row["ingested_at"],
        reverse=True,
    )
    upsert_latest_news(spark, data.add(scored_news=news_rows[:100]), folder)
    with crash_in(PartitionedTable, "overwrite_partitions", after=True):
        upsert_latest_news(spark, data.add(scored_news=news_rows[100:250]), folder)
    latest = upsert_latest_news(spark, data.add(scored_news=news_rows[250:]), folder)
    assert_matches_sql(latest, "upsert_latest_news", data.path)


def test_bar_upsert_is_idempotent_and_matches_full_rebuild(spark, odd_dir, folder):
    with crash_in(PartitionedTable, "overwrite_partitions", after=True):
        upsert_late_bars(spark, odd_dir, folder)
    for _ in range(2):
        assert_matches_sql(
            upsert_late_bars(spark, odd_dir, folder), "upsert_late_bars", odd_dir
        )
    stored = BarTable(spark, f"{folder}/minute_bars").read()
    assert_same_rows(stored, load_bars(spark, odd_dir).select(*stored.columns))


def test_bar_upsert_includes_skipped_days_and_later_same_day_loads(spark, data, folder):
    for ingestion_times in (
        ["06 10:00:00"],
        ["06 18:00:00"],
        ["07 10:00:00", "09 10:00:00"],
    ):
        upsert_late_bars(
            spark,
            data.add(
                raw_trades=[trade(ingested_at=at(time)) for time in ingestion_times]
            ),
            folder,
        )
    assert values(BarTable(spark, f"{folder}/minute_bars").read(), "trade_count") == [4]


def test_activity_refresh_skips_unchanged_partitions_and_matches_full_rebuild(
    spark, data, folder
):
    refresh_changed_activity(
        spark,
        data.add(raw_trades=[trade(f"0{day} 10:00:00") for day in (5, 6, 7, 8)]),
        folder,
    )
    files_before = list_data_files(f"{folder}/trade_activity/trade_date=2025-03-07")
    # The first load was ingested more than an hour before the last one, but must still be processed.
    data.add(
        raw_trades=[
            trade("05 11:00:00", ingested_at=at("09 08:00:00")),
            trade(ingested_at=at("09 10:00:00")),
        ]
    )
    refreshed = refresh_changed_activity(spark, data.path, folder)
    assert (date(2025, 3, 6), 2, 1) in values(
        refreshed, "trade_date", "total_trades", "new_trades"
    )
    assert (
        list_data_files(f"{folder}/trade_activity/trade_date=2025-03-07")
        == files_before
    )
    rebuilt = trade_activity(filter_with_ticker_and_time(load_trades(spark, data.path)))
    assert_same_rows(
        spark.read.parquet(f"{folder}/trade_activity").select(*rebuilt.columns), rebuilt
    )


def test_price_backfill_is_idempotent_and_matches_full_rebuild(
    spark, odd_dir, folder, tmp_path
):
    backfill_matured_horizons(spark, odd_dir, folder)
    stored = ArticlePriceTable(spark, folder).table
    files_before = list_data_files(stored.path)
    assert backfill_matured_horizons(spark, odd_dir, folder).isEmpty()
    assert list_data_files(stored.path) == files_before

    rebuilt = ArticlePriceTable(spark, str(tmp_path / "fresh"))
    now = at("31 00:00:00")
    articles = stored.read().select(*ARTICLE_KEY, F.lit(now).alias("ingested_at"))
    rebuilt.add_articles(articles, load_ticks(spark, odd_dir), now)
    assert_same_rows(stored.read(), rebuilt.table.read())


def test_incremental_backfill_adds_new_articles_and_fills_horizons_past_midnight(
    spark, data, folder
):
    data.add(
        raw_trades=[trade("06 23:30:00")],
        scored_news=[article("06 10:00:00"), article("06 23:30:00")],
    )
    assert backfill_matured_horizons(spark, data.path, folder).isEmpty()
    data.add(raw_trades=[trade("07 00:30:00", price=11.0), trade("07 09:00:00")])
    changes = backfill_matured_horizons(spark, data.path, folder)
    assert values(changes, "horizon_hours", "new_price", "change_type") == [
        (1, 11.0, "filled")
    ]
    stored = ArticlePriceTable(spark, folder).table.read()
    assert values(stored, "price_0hr", "price_1hr") == [(None, None), (10.0, 11.0)]


def test_ticker_remap_is_idempotent_and_preserves_other_columns(spark, odd_dir, folder):
    remap_news_tickers(spark, odd_dir, folder)
    assert remap_news_tickers(spark, odd_dir, folder).isEmpty()
    source = read_table(spark, odd_dir, "scored_news")
    stored = spark.read.parquet(f"{folder}/remapped_news").select(*source.columns)
    assert_same_rows(stored.drop("ticker"), source.drop("ticker"))
    assert_same_rows(
        stored.filter(F.isnull("headline")), source.filter(F.isnull("headline"))
    )


def test_ticker_remap_includes_news_scored_since_last_run(spark, data, folder):
    remap_news_tickers(
        spark,
        data.add(scored_news=[article()], ticker_keywords=[(1, "CHIP", "chip")]),
        folder,
    )
    changes = remap_news_tickers(
        spark, data.add(scored_news=[article(article_id="later")]), folder
    )
    assert values(changes, "article_id", "new_ticker") == [("later", "CHIP")]
    assert values(spark.read.parquet(f"{folder}/remapped_news"), "ticker") == [
        "CHIP",
        "CHIP",
    ]


def test_incremental_merge_skips_trades_added_to_raw_table_since_last_run(
    spark, data, folder
):
    merge_topic_into_trades(
        spark, data.add(trade_messages=[message(0, payload(trade_id="first"))]), folder
    )
    messages = [
        message(1, payload(trade_id="in both")),
        message(2, payload(trade_id="only sent")),
    ]
    data.add(
        raw_trades=[trade(trade_id="first"), trade(trade_id="in both")],
        trade_messages=messages,
    )
    assert values(merge_topic_into_trades(spark, data.path, folder), "trade_id") == [
        "only sent"
    ]
    stored = sync_working_copy(spark, data.path, "raw_trades", folder).read()
    assert values(stored, "trade_id") == ["first", "in both", "only sent"]
