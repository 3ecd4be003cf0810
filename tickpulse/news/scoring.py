"""Jobs that score headlines and write them to the news table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpulse.news.classifiers import (
    BatchModelClassifier,
    Classifier,
    LexiconClassifier,
    ModelFiles,
    classify,
    onnx_model,
)
from tickpulse.news.headlines import (
    extract_headlines,
    landed_articles,
    filter_new_articles,
)
from tickpulse.news.tickers import with_ticker
from tickpulse.operators.keywords import KeywordMatcher
from tickpulse.plans.staging import MIN_CONFIDENCE
from tickpulse.schemas import SCORED_NEWS
from tickpulse.sources.append_table import AppendTarget
from tickpulse.sources.tables import (
    ALL_FILES,
    read_table,
    overwrite_table,
    stream_files,
    stream_table,
    with_ingested_at,
)
from tickpulse.streaming.batches import await_queries
from tickpulse.streaming.seen_keys import track_min_version, start_stateful_batches
from tickpulse.streaming.working_copy import sync_working_copy
from tickpulse.workspace import resolve_job_folder

POLL_SECONDS = 60


def build_news(
    articles: DataFrame, classifier: Classifier, matcher: KeywordMatcher | None = None
) -> DataFrame:
    """Build news table rows by adding sentiment, ticker and ingestion time to each article."""
    return with_ingested_at(
        with_ticker(classify(articles, classifier), matcher)
    ).select(*SCORED_NEWS.names)


@dataclass(frozen=True)
class HeadlineScorer:
    """Scores landed headlines and appends them to a news table, skipping articles already in it."""

    news: AppendTarget
    classifier: Classifier
    matcher: KeywordMatcher | None = None

    def score(self, raw_headlines: DataFrame) -> DataFrame:
        """Score and append the new headlines, and return the appended rows."""
        articles = filter_new_articles(
            extract_headlines(raw_headlines), self.news.read()
        )
        return self.news.append_once(
            build_news(articles, self.classifier, self.matcher)
        )

    def start(
        self,
        raw_headlines: DataFrame,
        checkpoint: str,
        every_seconds: int | None = POLL_SECONDS,
    ) -> StreamingQuery:
        """Start a streaming query that scores incoming headlines.

        Existing article ids are read as a second stream, which avoids rescanning the table in every micro-batch.
        """
        existing = stream_files(
            raw_headlines.sparkSession,
            self.news.path,
            SCORED_NEWS,
            ALL_FILES,
            ignoreMissingFiles=True,
        )
        article = F.struct("extracted_at", "headline", "source", "published_at").alias(
            "article"
        )
        incoming = extract_headlines(raw_headlines).select("article_id", article)
        combined = incoming.unionByName(
            existing.select("article_id"), allowMissingColumns=True
        )
        new_articles = track_min_version(
            combined, "article_id", F.col("article")
        ).filter("is_new AND least IS NOT NULL")

        def append_batch(articles: DataFrame, load_name: str) -> None:
            self.news.append(
                load_name, build_news(articles, self.classifier, self.matcher)
            )

        return start_stateful_batches(
            new_articles.select("article_id", "least.*"),
            append_batch,
            checkpoint,
            every_seconds,
        )


def load_default_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """Load the lexicon classifier from ``data_dir``. Jobs use it when no classifier is provided."""
    return LexiconClassifier(read_table(spark, data_dir, "sentiment_terms"))


def rescore(news: DataFrame, classifier: Classifier) -> DataFrame:
    """Reclassify news, keeping the previous label as ``old_sentiment``. Rows with a null headline are not rescored."""
    df = news.withColumn("old_sentiment", F.lower("sentiment"))
    with_headline = df.filter(F.isnotnull("headline")).drop(
        "sentiment", "sentiment_score"
    )
    return df.filter(F.isnull("headline")).unionByName(
        classify(with_headline, classifier)
    )


def score_new_headlines(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Score the landed headlines not yet in the news table, and append them to a copy of it."""
    news = sync_working_copy(
        spark, data_dir, "scored_news", resolve_job_folder(spark, folder)
    )
    scorer = HeadlineScorer(
        news, classifier or load_default_classifier(spark, data_dir)
    )
    return scorer.score(read_table(spark, data_dir, "landed_headlines"))


def poll_headline_scoring(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Score landed headlines as a stream, mapping tickers with the keyword table, and return all appended rows."""
    folder = resolve_job_folder(spark, folder)
    news = sync_working_copy(spark, data_dir, "scored_news", folder)
    matcher = KeywordMatcher(read_table(spark, data_dir, "ticker_keywords"))
    scorer = HeadlineScorer(
        news, classifier or load_default_classifier(spark, data_dir), matcher
    )
    raw_headlines = stream_table(spark, data_dir, "landed_headlines")
    await_queries(
        scorer.start(raw_headlines, f"{folder}/checkpoint", every_seconds=None)
    )
    return news.read_appended()


def rescore_news_history(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Write a copy of the news table rescored by a new classifier, and summarize the label changes."""
    rescored = rescore(
        read_table(spark, data_dir, "scored_news"),
        classifier or load_default_classifier(spark, data_dir),
    )
    return (
        overwrite_table(rescored, resolve_job_folder(spark, folder), "rescored_news")
        .filter(F.isnotnull("headline"))
        .groupBy("old_sentiment", F.col("sentiment").alias("new_sentiment"))
        .agg(
            F.count("*").alias("news_rows"),
            F.avg("sentiment_score").alias("avg_new_score"),
            F.count_if(F.col("sentiment_score") >= MIN_CONFIDENCE).alias(
                "confident_rows"
            ),
        )
    )


def pretrained_headline_sentiment(
    spark: SparkSession, data_dir: str, model: ModelFiles
) -> DataFrame:
    """Classify every landed headline with the given pretrained language model."""
    labelled = classify(
        landed_articles(spark, data_dir), BatchModelClassifier(onnx_model(model))
    )
    return labelled.select("article_id", "headline", "sentiment", "sentiment_score")
