"""Keyword-based mapping of headlines to tickers, and audits of keyword match quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.text import map_ticker
from tickpulse.market import GENERAL_TICKER
from tickpulse.news.headlines import landed_articles
from tickpulse.operators.keywords import KeywordMatcher
from tickpulse.sources.tables import read_table
from tickpulse.workspace import checkpoint_to_shared_storage


def with_first_matching_rule(articles: DataFrame, matcher: KeywordMatcher) -> DataFrame:
    """Set ``ticker`` from the matching rule with the lowest ``rule_id``, or to GENERAL if no rule matches."""
    match_columns = {
        "ticker": F.coalesce("hit.ticker", F.lit(GENERAL_TICKER)),
        "rule_id": F.col("hit.rule_id"),
    }
    return (
        matcher.with_first_hit(articles, "headline")
        .withColumns(match_columns)
        .drop("hit")
    )


def with_ticker(
    articles: DataFrame, matcher: KeywordMatcher | None = None
) -> DataFrame:
    """Set ``ticker`` using ``matcher``, or the default keywords if no matcher is given."""
    if matcher is None:
        return articles.withColumn("ticker", map_ticker("headline"))
    return with_first_matching_rule(articles, matcher).drop("rule_id")


def audit_keywords(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's matches, whole-word matches, wins (top-priority matches) and mid-word wins."""
    is_first_match = F.col("position") == 0
    counts = {
        "hits": F.count("*"),
        "whole_word_hits": F.count_if("hit.whole_word"),
        "wins": F.count_if(is_first_match),
        "mid_word_wins": F.count_if(is_first_match & ~F.col("hit.whole_word")),
    }
    rule_counts = (
        KeywordMatcher(rules)
        .with_hits(articles.select("headline"), "headline")
        .select(F.posexplode_outer("hits").alias("position", "hit"))
        .groupBy(F.col("hit.rule_id"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return rules.join(rule_counts, "rule_id", "left").fillna(0, list(counts))


def compute_co_mentions(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and Jaccard similarity for ticker pairs across distinct headlines.

    Headlines are pre-aggregated by ticker set, so pairs are generated once per distinct set and no
    headline self-join is needed. The size of each set is bounded by the keyword table.
    """
    titles = articles.select(F.lower("headline").alias("title")).distinct()
    ticker_sets = checkpoint_to_shared_storage(
        KeywordMatcher(rules)
        .with_hits(titles, "title")
        .groupBy(F.array_sort(F.array_distinct("hits.ticker")).alias("tickers"))
        .agg(F.count("*").alias("titles"))
    )
    exploded = ticker_sets.select(
        "*", F.posexplode("tickers").alias("position", "ticker")
    )
    ticker_counts = exploded.groupBy("ticker").agg(F.sum("titles"))
    remaining_tickers = F.slice("tickers", F.col("position") + 2, F.size("tickers"))
    pairs = (
        exploded.select(
            F.col("ticker").alias("ticker_a"),
            F.explode(remaining_tickers).alias("ticker_b"),
            "titles",
        )
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("titles").alias("titles_both"))
    )
    union_size = F.col("titles_a") + F.col("titles_b") - F.col("titles_both")
    return (
        pairs.join(ticker_counts.toDF("ticker_a", "titles_a"), "ticker_a")
        .join(ticker_counts.toDF("ticker_b", "titles_b"), "ticker_b")
        .select("ticker_a", "ticker_b", "titles_both", "titles_a", "titles_b")
        .withColumn("jaccard", F.col("titles_both") / union_size)
    )


def map_headline_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landed headline to a ticker using the default keywords, without scoring it."""
    return with_ticker(landed_articles(spark, data_dir)).select(
        "article_id", "headline", "ticker"
    )


def keyword_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each keyword matches, determines the ticker, and does so through a mid-word match."""
    return audit_keywords(
        landed_articles(spark, data_dir), read_table(spark, data_dir, "ticker_keywords")
    )


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that co-occur in headlines, which the one-ticker-per-headline mapping does not capture."""
    return compute_co_mentions(
        landed_articles(spark, data_dir), read_table(spark, data_dir, "ticker_keywords")
    )
