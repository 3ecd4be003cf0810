"""Detection of ticker-hours that deviate from the ticker's baseline."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.clock import HOUR, market_session, period_start
from tickpulse.operators.running import with_rank
from tickpulse.plans.inputs import load_news, load_trades
from tickpulse.plans.marts import aggregate_ticker_sentiment, trade_activity
from tickpulse.plans.staging import filter_with_ticker_and_time
from tickpulse.workspace import checkpoint_to_shared_storage

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on a feature's scale, so that tiny changes in a near-constant feature do not score as anomalies.
_MIN_SCALE = 0.25

# Approximate variance of the logarithm of a single trade's size or latency.
_TRADE_VARIANCE = 2.0


class AnomalyFeature(NamedTuple):
    """A log-scale hourly feature (``value``) and its sampling variance given the hour's event count (``noise``)."""

    value: Column
    noise: Column


def _feature_definitions() -> dict[str, AnomalyFeature]:
    trade_count = F.col("total_trades")
    article_count = F.zeroifnull("total_articles")

    def log_odds(positives: Column, negatives: Column) -> AnomalyFeature:
        return AnomalyFeature(
            F.log((positives + 1) / (negatives + 1)),
            1 / (positives + 1) + 1 / (negatives + 1),
        )

    def trade_share_log_odds(pct_col: str) -> AnomalyFeature:
        matching_count = F.col(pct_col) / 100 * trade_count
        return log_odds(matching_count, trade_count - matching_count)

    return {
        "volume": AnomalyFeature(F.log("total_volume"), _TRADE_VARIANCE / trade_count),
        "price_range": AnomalyFeature(
            F.log1p(1000 * F.col("price_range") / F.col("vwap")), 1 / trade_count
        ),
        "order_mix": trade_share_log_odds("market_order_pct"),
        "algo_share": trade_share_log_odds("algo_pct"),
        "latency": AnomalyFeature(
            F.asinh("avg_latency_ms"), _TRADE_VARIANCE / trade_count
        ),
        "news_count": AnomalyFeature(F.log1p(article_count), 1 / (article_count + 1)),
        "news_tone": log_odds(
            F.zeroifnull("positive_count"), F.zeroifnull("negative_count")
        ),
    }


def build_hourly_features(trades: DataFrame, news: DataFrame) -> DataFrame:
    """Return one row per ticker and hour with trades, with its market session, totals and anomaly features."""
    sentiment = aggregate_ticker_sentiment(news).withColumnsRenamed(
        {"news_date": "trade_date", "news_hour": "trade_hour"}
    )
    hour_start = period_start(
        F.unix_date("trade_date").cast("long") * 24 + F.col("trade_hour"), HOUR
    )
    return (
        trade_activity(filter_with_ticker_and_time(trades))
        .join(sentiment, ["ticker", "trade_date", "trade_hour"], "left")
        .select(
            "ticker",
            hour_start.alias("hour_start"),
            market_session(hour_start).alias("market_session"),
            "total_trades",
            "total_volume",
            F.zeroifnull("total_articles").alias("total_articles"),
            *(
                F.struct(
                    feature.value.alias("value"), feature.noise.alias("noise")
                ).alias(name)
                for name, feature in _feature_definitions().items()
            ),
        )
    )


def rank_anomalies(
    hourly_features: DataFrame, min_baseline_hours: int = 6, threshold: float = 5.0
) -> DataFrame:
    """Score and rank the rows of :func:`build_hourly_features` against a baseline per ticker and market session.

    Each feature becomes a robust z-score: its deviation from the median, divided by an IQR-based scale that
    outliers cannot inflate, combined with the hour's sampling variance. ``anomaly_score`` is the L2 norm of the
    z-scores, and ``main_cause`` is the feature with the largest absolute z-score. Rows with fewer than
    ``min_baseline_hours`` in their baseline get a null score and rank.
    """
    hourly_features = checkpoint_to_shared_storage(hourly_features)
    feature_names = list(_feature_definitions())
    baseline_keys = ["ticker", "market_session"]
    baselines = hourly_features.groupBy(*baseline_keys).agg(
        F.count("*").alias("baseline_hours"),
        *(
            F.percentile(f"{name}.value", [0.25, 0.5, 0.75]).alias(f"usual_{name}")
            for name in feature_names
        ),
    )

    def robust_z_score(name: str) -> Column:
        quartiles = F.col(f"usual_{name}")
        scale = F.greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SCALE)
        )
        z_score = (F.col(f"{name}.value") - quartiles[1]) / F.sqrt(
            scale**2 + F.col(f"{name}.noise")
        )
        return F.when(
            F.col("baseline_hours") >= min_baseline_hours, F.zeroifnull(z_score)
        )

    score = F.round(F.sqrt(sum(F.col(name) ** 2 for name in feature_names)), 4)
    main_cause = F.greatest(
        *(
            F.struct(
                F.abs(name).alias("size"),
                F.lit(name).alias("name"),
                F.col(name).alias("z"),
            )
            for name in feature_names
        )
    )
    scored = (
        hourly_features.join(baselines, baseline_keys)
        .withColumns({name: robust_z_score(name) for name in feature_names})
        .withColumns({"anomaly_score": score, "cause": F.when(score > 0, main_cause)})
        .select(
            *(name for name in hourly_features.columns if name not in feature_names),
            "baseline_hours",
            "anomaly_score",
            F.col("cause.name").alias("main_cause"),
            F.round("cause.z", 4).alias("main_cause_deviation"),
            F.coalesce(F.col("anomaly_score") >= threshold, F.lit(False)).alias(
                "is_anomaly"
            ),
        )
    )
    return with_rank(scored, "anomaly_rank", F.col("anomaly_score"), block_width=1)


def anomalous_ticker_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ticker-hours by their deviation from the ticker's baseline volume, range, order mix, latency and news."""
    return rank_anomalies(
        build_hourly_features(load_trades(spark, data_dir), load_news(spark, data_dir))
    )
