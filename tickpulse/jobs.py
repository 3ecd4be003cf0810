"""Registry of jobs that need only a data directory, keyed by name. Each takes a SparkSession and that path."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickpulse.analytics import (
    backtest,
    comovement,
    event_windows,
    news_impact,
    positions,
    price_series,
    reversals,
    sentiment,
    sketches,
    trading,
)
from tickpulse.learning import (
    anomalies,
    direction,
    headline_classifier,
    topics,
    traders,
)
from tickpulse.maintenance import aggregates, articles, horizons, repairs, trades
from tickpulse.news import headlines, scoring, tickers
from tickpulse.plans import build, dictionary, drills, refresh
from tickpulse.quality import column_tests, freshness, outliers, reconcile
from tickpulse.streaming import (
    activity,
    alerts,
    final_bars,
    ingest,
    news_moves,
    prices,
    unique_trades,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        build.stg_trades,
        build.stg_news,
        build.stg_prices,
        build.mart_trade_activity,
        build.mart_stock_sentiment,
        build.mart_ticker_health,
        build.mart_ai_sector_pulse,
        build.build_all_models,
        refresh.refresh_end_to_end,
        dictionary.publish_data_dictionary,
        drills.rebuild_after_failure,
        drills.run_on_named_tables,
        activity.stream_hourly_flow,
        activity.stream_trader_sessions,
        alerts.stream_volume_spikes,
        alerts.stream_ai_event_alerts,
        final_bars.stream_final_bars,
        final_bars.stream_topic_bars,
        ingest.ingest_trade_stream,
        ingest.ingest_resume_after_stop,
        ingest.ingest_rejected_messages,
        ingest.publish_trade_messages,
        news_moves.stream_news_price_moves,
        prices.stream_minute_bars,
        prices.stream_sliding_vwap,
        prices.stream_latest_quotes,
        unique_trades.stream_unique_trades,
        headlines.collapse_relanded_stories,
        headlines.landed_articles,
        headlines.outlet_lead_times,
        headlines.unscored_articles,
        scoring.score_new_headlines,
        scoring.poll_headline_scoring,
        scoring.rescore_news_history,
        tickers.keyword_hit_audit,
        tickers.ticker_co_mentions,
        tickers.map_headline_tickers,
        aggregates.upsert_late_bars,
        aggregates.refresh_changed_activity,
        articles.upsert_latest_news,
        articles.remap_news_tickers,
        horizons.backfill_matured_horizons,
        repairs.repair_rejected_messages,
        trades.merge_topic_into_trades,
        trades.compact_raw_trades,
        column_tests.run_data_tests,
        column_tests.data_test_failures,
        freshness.check_source_freshness,
        freshness.freshness_breach_periods,
        freshness.ingest_lag_by_hour,
        outliers.outlier_price_trades,
        reconcile.reconcile_topic_and_table,
        reconcile.topic_backlog,
        reconcile.reconcile_bars_and_activity,
        backtest.sentiment_signal_backtest,
        comovement.ticker_return_correlations,
        comovement.comovement_groups,
        event_windows.price_at_horizons,
        event_windows.news_volume_reaction,
        event_windows.spike_news_attribution,
        news_impact.negative_news_price_drops,
        news_impact.ticker_sentiment_sensitivity,
        news_impact.ai_news_price_impact,
        news_impact.news_abnormal_returns,
        news_impact.news_source_hit_rates,
        news_impact.confidence_threshold_sweep,
        news_impact.sentiment_lead_lag,
        price_series.rollup_bars,
        price_series.gap_filled_bars,
        price_series.running_vwap_slippage,
        price_series.daily_realized_volatility,
        price_series.order_flow_price_impact,
        price_series.bar_ema_signals,
        reversals.quick_reversals,
        positions.trader_profit_and_loss,
        sentiment.hourly_ticker_sentiment,
        sentiment.decayed_sentiment_index,
        sentiment.hourly_ai_news,
        sentiment.hourly_ai_stock_prices,
        sketches.approx_latency_percentiles,
        sketches.approx_distinct_traders,
        sketches.approx_heavy_traders,
        trading.label_market_sessions,
        trading.intraday_volume_profile,
        trading.trader_type_mix,
        trading.execution_quality,
        trading.top_traders_per_ticker,
        trading.dashboard_activity_rollup,
        anomalies.anomalous_ticker_hours,
        direction.predict_next_hour_direction,
        headline_classifier.train_headline_classifier,
        topics.headline_topics,
        traders.infer_trader_type,
        traders.cluster_traders,
    )
}
