"""Parsing, deduplication and analysis of the raw headlines landed by the connector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickpulse.functions.arithmetic import percent
from tickpulse.functions.clock import MINUTE, seconds_between, utc_date
from tickpulse.functions.columns import ColumnOrName, let
from tickpulse.functions.strict_json import matches_json_type, parse_object_fields
from tickpulse.operators.joins import exclude_known_keys
from tickpulse.sources.tables import read_table


def extract_outlet_name(source: ColumnOrName) -> Column:
    """Extract ``name`` from the source JSON; null if the JSON is malformed or the field is missing or not a string."""
    name_variant = parse_object_fields(source, ["name"])["name"]
    return let(
        name_variant,
        lambda name: F.when(matches_json_type(name, StringType()), name.cast("string")),
    )


def extract_headlines(raw_headlines: DataFrame) -> DataFrame:
    """Select the raw headlines with a non-null title and rename their columns to match the news table.

    ``source`` may be JSON text, a struct or a variant.
    """
    source = (
        "source"
        if isinstance(raw_headlines.schema["source"].dataType, StringType)
        else F.to_json("source")
    )
    return raw_headlines.filter(F.isnotnull("title")).select(
        F.col("raw_id").alias("article_id"),
        F.col("title").alias("headline"),
        extract_outlet_name(source).alias("source"),
        F.col("publishedat").alias("published_at"),
        "extracted_at",
    )


def filter_new_articles(articles: DataFrame, news: DataFrame) -> DataFrame:
    """Return the articles not yet in the news table, deduplicated by ``article_id``."""
    return exclude_known_keys(
        articles.dropDuplicates(["article_id"]), news, ["article_id"]
    )


def deduplicate_stories(articles: DataFrame) -> DataFrame:
    """Deduplicate by trimmed headline, outlet and publication time, keeping the id of the earliest extracted row."""
    story_key = [
        F.trim("headline").alias("headline"),
        F.col("source").alias("news_source"),
        "published_at",
    ]
    return (
        articles.groupBy(*story_key)
        .agg(
            F.min(F.struct("extracted_at", "article_id"))["article_id"].alias(
                "article_id"
            ),
            F.count("*").alias("landings"),
            F.min("extracted_at").alias("first_seen_at"),
            F.max("extracted_at").alias("last_seen_at"),
        )
        .select(
            "article_id",
            "headline",
            "news_source",
            "published_at",
            "landings",
            "first_seen_at",
            "last_seen_at",
        )
    )


def compute_lead_times(articles: DataFrame) -> DataFrame:
    """Compute each outlet's number of shared stories, how often it published first, and its mean delay.

    A story is identified by case-insensitive headline and date. Each window partition has one row per outlet.
    """
    story_window = Window.partitionBy("story", "news_date")
    delay = seconds_between(F.min("ran_at").over(story_window), "ran_at") / MINUTE
    first_count = F.count_if(F.col("delay") == 0)
    return (
        articles.withColumn("story", F.nullif(F.lower(F.trim("headline")), F.lit("")))
        .groupBy(
            "story",
            utc_date("published_at").alias("news_date"),
            F.col("source").alias("news_source"),
        )
        .agg(F.min("published_at").alias("ran_at"))
        .dropna()
        .withColumn("delay", F.when(F.count("*").over(story_window) > 1, delay))
        .groupBy("news_source")
        .agg(
            F.count("*").alias("stories"),
            F.count("delay").alias("shared_stories"),
            first_count.alias("first_to_publish"),
            percent(first_count, F.count("delay")).alias("first_pct"),
            F.avg("delay").alias("avg_delay_minutes"),
        )
    )


def landed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed headlines with their outlet name, ready for scoring."""
    return extract_headlines(read_table(spark, data_dir, "landed_headlines"))


def unscored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring backlog: landed headlines that are not yet in the news table."""
    return filter_new_articles(
        landed_articles(spark, data_dir), read_table(spark, data_dir, "scored_news")
    )


def collapse_relanded_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate headlines re-ingested under new ids, so that article counts are not inflated."""
    return deduplicate_stories(landed_articles(spark, data_dir))


def outlet_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which outlets publish shared stories first, and how far the others lag."""
    return compute_lead_times(landed_articles(spark, data_dir))
