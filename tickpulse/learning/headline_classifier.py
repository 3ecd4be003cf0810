"""A lightweight sentiment classifier, trained on the labels that a more expensive model wrote to the news table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.functions.clock import utc_date
from tickpulse.market import SENTIMENTS
from tickpulse.plans.staging import MIN_CONFIDENCE
from tickpulse.sources.tables import read_table
from tickpulse.workspace import checkpoint_to_shared_storage, resolve_job_folder

NUM_HASH_FEATURES = 1 << 17


@dataclass(frozen=True)
class LearnedClassifier:
    """Naive Bayes over hashed headline tokens, usable as the classifier of any scoring job.

    Training is a single aggregation of token counts, so the model does not depend on row order.
    """

    model: PipelineModel

    @classmethod
    def fit(cls, examples: DataFrame) -> LearnedClassifier | None:
        """Train on the ``headline`` and ``label`` columns. Return None if ``examples`` is empty."""
        labels = sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
        if not labels:
            return None
        tokenizer = RegexTokenizer(
            inputCol="headline", outputCol="words", pattern=r"\p{L}+", gaps=False
        )
        hashing_tf = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        )
        indexed = examples.select(
            "headline",
            (F.array_position(F.lit(labels), F.col("label")) - 1).alias("label"),
        )
        nb_model = NaiveBayes().fit(hashing_tf.transform(tokenizer.transform(indexed)))
        label_converter = IndexToString(
            inputCol="prediction", outputCol="sentiment", labels=labels
        )
        return cls(PipelineModel([tokenizer, hashing_tf, nb_model, label_converter]))

    @classmethod
    def load(cls, folder: str) -> LearnedClassifier:
        return cls(PipelineModel.load(f"{folder}/headline_model"))

    def save(self, folder: str) -> None:
        self.model.write().overwrite().save(f"{folder}/headline_model")

    def __call__(self, articles: DataFrame) -> DataFrame:
        score = F.array_max(vector_to_array("probability")).alias("sentiment_score")
        return self.model.transform(articles).select(
            *articles.columns, "sentiment", score
        )


def get_labelled_headlines(scored_news: DataFrame) -> DataFrame:
    """Return the distinct high-confidence ``headline`` and ``label`` pairs.

    ``held_out`` flags headlines first seen on the latest ingestion date.
    """
    last_date = scored_news.agg(utc_date(F.max("ingested_at"))).scalar()
    first_seen = F.min("first_seen").over(Window.partitionBy("headline"))
    return (
        scored_news.withColumn("label", F.lower("sentiment"))
        .filter(F.isnotnull("headline") & (F.col("sentiment_score") >= MIN_CONFIDENCE))
        .filter(F.col("label").isin(*SENTIMENTS))
        .groupBy("headline", "label")
        .agg(F.min("ingested_at").alias("first_seen"))
        .withColumn("first_seen", first_seen)
        .select(
            "headline", "label", (utc_date("first_seen") == last_date).alias("held_out")
        )
    )


def train_headline_classifier(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a headline classifier, save it to ``folder`` and score the latest day's held-out headlines."""
    examples = checkpoint_to_shared_storage(
        get_labelled_headlines(read_table(spark, data_dir, "scored_news"))
    )
    test_df = examples.filter("held_out").drop("held_out")
    classifier = LearnedClassifier.fit(examples.filter("NOT held_out"))
    if classifier is None:
        return test_df.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    classifier.save(resolve_job_folder(spark, folder))
    return classifier(test_df).withColumnsRenamed(
        {"sentiment": "predicted", "sentiment_score": "confidence"}
    )
