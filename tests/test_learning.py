"""Tests for the ML models, using holdout accuracy, reference fits and synthetic data with known patterns."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    article,
    assert_same_rows,
    at,
    create_df,
    fixture_data_dir,
    raw_news_row,
    query_records,
    to_records,
    trade,
    values,
)
from tickpulse.learning.anomalies import anomalous_ticker_hours
from tickpulse.learning.direction import FEATURES, predict_next_hour_direction
from tickpulse.learning.headline_classifier import (
    LearnedClassifier,
    train_headline_classifier,
)
from tickpulse.learning.topics import compute_daily_topics, headline_topics, with_topics
from tickpulse.learning.traders import (
    cluster_traders,
    infer_trader_type,
    predict_trader_types,
    build_trader_profiles,
    with_segments,
)
from tickpulse.market import SENTIMENTS, TRADER_TYPES
from tickpulse.news.scoring import score_new_headlines
from tickpulse.plans.inputs import load_news, load_trades


@pytest.fixture(params=["given", "odd"])
def data_dir(request, odd_dir) -> str:
    return fixture_data_dir() if request.param == "given" else odd_dir


def table(query: str, data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(query_records(query, data_dir))


def test_headline_classifier_is_evaluated_on_exactly_the_unseen_headlines(
    spark, data_dir
):
    news = table("FROM stored_news", data_dir).assign(
        label=lambda df: df.sentiment.str.lower()
    )
    eligible = news[
        news.headline.notna()
        & (news.sentiment_score >= 0.5)
        & news.label.isin(SENTIMENTS)
    ]
    unseen = eligible[
        eligible.groupby("headline").ingested_at.transform("min").dt.date
        == news.ingested_at.max().date()
    ]

    actual = pd.DataFrame(
        to_records(train_headline_classifier(spark, data_dir)),
        columns=["headline", "label"],
    )
    assert sorted(zip(actual.headline, actual.label)) == sorted(
        set(zip(unseen.headline, unseen.label))
    )


def test_headline_classifier_is_accurate_and_deterministic(spark):
    first_run, second_run = (
        train_headline_classifier(spark, fixture_data_dir()) for _ in range(2)
    )
    predictions = pd.DataFrame(to_records(first_run))
    assert len(predictions) >= 100
    assert (predictions.predicted == predictions.label).mean() >= 0.75
    assert predictions.confidence.between(1 / 3, 1).all()
    assert_same_rows(first_run, second_run)


def test_holdout_labels_do_not_leak_into_saved_model(spark, data, folder):
    train_rows = [
        article(headline="profit soars"),
        article(headline="profit sinks", sentiment="negative"),
    ]
    holdout_rows = [
        article("07 10:00:00", headline=f"soars {i}", sentiment="negative")
        for i in range(20)
    ]
    data.add(
        scored_news=train_rows + holdout_rows,
        landed_headlines=[raw_news_row("new", "It sinks")],
    )
    assert set(
        values(train_headline_classifier(spark, data.path, folder), "predicted")
    ) == {"positive"}
    scored = score_new_headlines(
        spark, data.path, classifier=LearnedClassifier.load(folder)
    )
    assert values(scored, "sentiment") == ["negative"]


def test_direction_model_matches_reference_logistic_regression(spark, data_dir):
    hours = table(
        "FROM hours WHERE ticker IS NOT NULL AND hour_start IS NOT NULL", data_dir
    )
    join_keys = ["ticker", "hour_start"]
    next_hours = hours.assign(
        hour_start=hours.hour_start - timedelta(hours=1), next_close=hours.close
    )
    hourly_sentiment = (
        table("FROM news", data_dir)
        .groupby(join_keys)
        .polarity.mean()
        .rename("avg_sentiment")
    )
    examples = (
        hours.merge(next_hours[[*join_keys, "next_close"]])
        .join(hourly_sentiment, join_keys)
        .fillna({"avg_sentiment": 0})
    )
    examples = examples.sort_values(join_keys).eval(
        "net_buy_share = net_volume / hour_volume\nwent_up = next_close > close"
    )
    is_holdout = (
        examples.hour_start.dt.date == examples.hour_start.max().date()
    ).to_numpy()

    design_matrix = np.column_stack([np.ones(len(examples)), examples[FEATURES]])
    x = design_matrix[~is_holdout]
    y = examples.went_up[~is_holdout].to_numpy(float)
    weights = np.zeros(3)
    penalty = np.diag([0, 0.01, 0.01])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x / len(y) + penalty, gradient)

    actual = pd.DataFrame(
        to_records(predict_next_hour_direction(spark, data_dir))
    ).sort_values(join_keys)
    assert (
        actual[[*join_keys, "went_up"]].values.tolist()
        == examples[is_holdout][[*join_keys, "went_up"]].values.tolist()
    )
    assert actual[FEATURES].to_numpy() == pytest.approx(design_matrix[is_holdout, 1:])
    assert actual.p_up.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-design_matrix[is_holdout] @ weights)), abs=1e-7
    )


def test_trader_types_are_predicted_for_last_date_and_unlabelled_trades(
    spark, data_dir
):
    trades = query_records(
        "SELECT trade_id, event_timestamp, trade_date, trader_type FROM timed_trades",
        data_dir,
    )
    last_date = max(row["trade_date"] for row in trades)
    expected = [
        row
        for row in trades
        if row["trade_date"] == last_date or row["trader_type"] not in TRADER_TYPES
    ]
    actual = values(
        infer_trader_type(spark, data_dir),
        "trade_id",
        "event_timestamp",
        "predicted_type",
    )
    assert [row[:2] for row in actual] == sorted(
        (row["trade_id"], row["event_timestamp"]) for row in expected
    )
    assert {row[2] for row in actual} <= set(TRADER_TYPES)


def test_trader_type_predictions_are_accurate_and_independent_of_holdout_labels_and_row_order(
    spark,
):
    trades = load_trades(spark, fixture_data_dir())
    predicted = predict_trader_types(trades)
    labelled = pd.DataFrame(to_records(predicted)).dropna()
    assert len(labelled) >= 100
    assert (labelled.predicted_type == labelled.known_type).mean() >= 0.9

    is_holdout = F.col("trade_date") == labelled.event_timestamp.max().date()
    relabelled = trades.withColumn(
        "trader_type", F.when(is_holdout, "algo").otherwise(F.col("trader_type"))
    )
    assert_same_rows(
        predict_trader_types(relabelled.repartition(5)).drop("known_type"),
        predicted.drop("known_type"),
    )


def test_segments_converge_and_cost_no_more_than_latency_tertiles(spark, data_dir):
    trades = table(
        "FROM trades WHERE trader_id IS NOT NULL AND execution_latency_ms > 0", data_dir
    )
    log_features = np.log(trades[["volume", "execution_latency_ms"]]).groupby(
        trades.trader_id
    )
    actual = (
        pd.DataFrame(to_records(cluster_traders(spark, data_dir)))
        .set_index("trader_id")
        .sort_index()
    )
    assert (
        actual.trades.to_dict()
        == log_features.size()[log_features.size() >= 5].to_dict()
    )
    features = actual[["log_size", "log_latency"]]
    assert features.to_numpy() == pytest.approx(
        log_features.mean().loc[actual.index].to_numpy()
    )

    points = (features / features.std()).to_numpy()
    centroids = np.array(
        [points[actual.segment == segment].mean(axis=0) for segment in range(3)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.99
    tertiles = np.array_split(points[points[:, 1].argsort()], 3)
    baseline_cost = sum(
        ((tertile - tertile.mean(axis=0)) ** 2).sum() for tertile in tertiles
    )
    assert distances[range(len(actual)), actual.segment].sum() <= baseline_cost


def test_segments_are_independent_of_input_partitioning(spark):
    profiles = build_trader_profiles(load_trades(spark, fixture_data_dir()))
    assert_same_rows(with_segments(profiles.repartition(5)), with_segments(profiles))


def test_predictions_are_null_without_training_rows(spark, data):
    data.add(raw_trades=[trade("10:00:00"), trade("11:00:00")], scored_news=[article()])
    assert values(
        train_headline_classifier(spark, data.path), "predicted", "confidence"
    ) == [(None, None)]
    assert values(predict_next_hour_direction(spark, data.path), "went_up", "p_up") == [
        (False, None)
    ]
    assert values(infer_trader_type(spark, data.path), "predicted_type") == [None, None]


def test_models_train_on_single_class_data(spark, data):
    days = ("06 10:00:00", "07 10:00:00")
    data.add(
        raw_trades=[*map(trade, days)] * 3,
        scored_news=[article(day, headline=day) for day in days],
    )
    assert values(train_headline_classifier(spark, data.path), "predicted") == [
        "positive"
    ]
    assert (
        values(infer_trader_type(spark, data.path), "predicted_type") == ["retail"] * 3
    )
    assert values(cluster_traders(spark, data.path), "trades", "segment") == [(6, 0)]


def test_synthetic_topics_are_recovered_and_aggregated_by_day(spark, data):
    # Synthetic headlines: each theme is paired with many different firms.
    themes = [
        ("06", "recalls faulty brakes", "negative"),
        ("07", "wins harbour tender", "positive"),
    ]
    themes += [("07", "names finance chief", "neutral")]
    firms = [prefix + suffix for prefix in "bcdfg" for suffix in "xyz"]
    news = [
        article(
            f"{day} 10:00:00",
            article_id=firm + theme,
            headline=f"{firm}{label} {theme}",
            sentiment=label,
        )
        for day, theme, label in themes
        for firm in firms
    ]
    actual = compute_daily_topics(
        load_news(spark, data.add(scored_news=news + news)), topics=3
    )
    assert values(
        actual, "topic_terms", "articles", "avg_sentiment", "day_share_pct"
    ) == [
        ("brakes faulty recalls", 15, -1.0, 100.0),
        ("chief finance names", 15, 0.0, 50.0),
        ("harbour tender wins", 15, 1.0, 50.0),
    ]


def test_rare_term_topic_is_found_in_large_vocabulary_regardless_of_partitioning(spark):
    # Synthetic documents: two themes of 10,500 terms that each occur six times, and one whose terms occur four times.
    documents = [
        (theme, [f"{theme}{n}" for n in range(10_500) if (n + k) % 12 < 6])
        for theme in "ab"
        for k in range(12)
    ]
    documents += [
        ("rare", [f"rare{n}" for n in range(50) if (n + k) % 5]) for k in range(5)
    ]
    articles = create_df(spark, "theme string, terms array<string>", documents)
    actual = values(with_topics(articles, topics=5), "theme", "topic", "topic_terms")
    [(topic, topic_terms)] = {row[1:] for row in actual if row[0] == "rare"}
    assert topic_terms.count("rare") == 5 and all(
        row[1] != topic for row in actual if row[0] != "rare"
    )
    assert (
        values(
            with_topics(articles.repartition(5), topics=5),
            "theme",
            "topic",
            "topic_terms",
        )
        == actual
    )


def test_rare_theme_in_large_corpus_gets_separate_topic(spark):
    # Synthetic documents: three themes with 2,000 each, plus four from a rare theme that sort last by hash.
    schema = "theme string, terms array<string>"
    common_rows = [
        (theme, [theme, theme * 2, f"{theme}{n % 2}", f"only{theme}{n}"])
        for theme in "abc"
        for n in range(2000)
    ]
    rare_df = create_df(
        spark, schema, [("rare", ["rare", "theme", f"only{n}"]) for n in range(200)]
    )
    articles = create_df(spark, schema, common_rows).union(
        rare_df.orderBy(F.xxhash64("terms").desc()).limit(4)
    )
    actual = (
        with_topics(articles, topics=4).select("theme", "topic").distinct().collect()
    )
    assert len(actual) == len({row.topic for row in actual}) == 4


def test_topic_assignments_converge_to_nearest_centroid(spark):
    # Random documents with no topic structure, so clustering converges slowly.
    rng = random.Random(0)
    documents = sorted({tuple(sorted(rng.sample(range(40), 5))) for _ in range(9000)})
    articles = create_df(
        spark,
        "terms array<string>",
        [([str(term) for term in document],) for document in documents],
    )
    actual = with_topics(articles, topics=4).collect()
    has_term = np.array(
        [[str(term) in row.terms for term in range(40)] for row in actual]
    )
    vectors, topics = has_term * -np.log(has_term.mean(axis=0)), np.array(
        [row.topic for row in actual]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = np.array([vectors[topics == topic].sum(axis=0) for topic in range(4)])
    assert (
        np.mean(
            (vectors @ centroids.T / np.linalg.norm(centroids, axis=1)).argmax(axis=1)
            != topics
        )
        <= 0.001
    )


def test_topics_count_every_article_once(spark, data_dir):
    article_count = len(query_records("SELECT DISTINCT article_id FROM news", data_dir))
    assert sum(values(headline_topics(spark, data_dir), "articles")) == article_count


def test_injected_anomalies_rank_highest_with_correct_cause(spark, data):
    rng = random.Random(2)
    anomalies = {"10 15": {"volume": 50_000}, "11 16": {"execution_latency_ms": 90_000}}
    hours = [f"{day} {hour}" for day in (10, 11, 12, 13) for hour in range(14, 20)]
    trades = [
        trade(
            f"{hour}:00:00", volume=rng.randrange(50, 150), price=rng.uniform(10, 10.1)
        )
        | anomalies.get(hour, {})
        for hour in hours
        for _ in range(20)
    ]
    data.add(
        raw_trades=[*trades, trade(ticker="RARE")],
        scored_news=[article("12 17:00:00", sentiment="neutral")] * 40,
    )
    actual = anomalous_ticker_hours(spark, data.path)
    flagged = values(
        actual.where("is_anomaly"), "hour_start", "main_cause", "anomaly_rank"
    )
    expected_causes = [
        (at("10 15:00:00"), "volume"),
        (at("11 16:00:00"), "latency"),
        (at("12 17:00:00"), "news_count"),
    ]
    assert [row[:2] for row in flagged] == expected_causes
    assert sorted(row[2] for row in flagged) == [1, 2, 3]
    assert values(actual.where("ticker = 'RARE'"), "anomaly_score", "anomaly_rank") == [
        (None, None)
    ]


def test_every_traded_hour_is_ranked_by_anomaly_score(spark, data_dir):
    actual = pd.DataFrame(to_records(anomalous_ticker_hours(spark, data_dir)))
    assert len(actual) == len(
        query_records("SELECT DISTINCT ticker, hour_start FROM timed_trades", data_dir)
    )
    expected = actual.anomaly_score.rank(method="min", ascending=False)
    assert actual.anomaly_rank.astype(float).equals(expected)
