"""Next-hour price direction prediction for each ticker."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.clock import HOUR, floor_time, utc_date
from tickpulse.functions.signals import net_volume
from tickpulse.operators.bars import BAR_KEY, compute_closing_prices, with_offset_values
from tickpulse.plans.inputs import load_news, load_ticks
from tickpulse.workspace import checkpoint_to_shared_storage

FEATURES = ["net_buy_share", "avg_sentiment"]


def build_hourly_examples(ticks: DataFrame, news: DataFrame) -> DataFrame:
    """Return buy pressure, mean sentiment and the ``went_up`` label for each ticker-hour with a next-hour close."""
    hourly_bars = compute_closing_prices(
        ticks, HOUR, F.try_divide(net_volume(), F.sum("volume")).alias("share")
    )
    bars_with_next = with_offset_values(
        hourly_bars,
        net_buy_share=("share", 0),
        close=("close", 0),
        next_close=("close", HOUR),
    ).dropna()
    hourly_sentiment = news.groupBy(
        "ticker", floor_time("published_at", HOUR).alias("bar_timestamp")
    ).agg(F.avg("sentiment_numeric").alias("avg_sentiment"))
    return bars_with_next.join(hourly_sentiment, list(BAR_KEY), "left").select(
        "ticker",
        F.col("bar_timestamp").alias("hour_start"),
        "net_buy_share",
        F.zeroifnull("avg_sentiment").alias("avg_sentiment"),
        (F.col("next_close") > F.col("close")).alias("went_up"),
    )


def score_latest_day(examples: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Return the latest date's examples with ``p_up`` from a logistic regression trained on earlier dates.

    The fit minimises mean log loss plus ``l2_penalty`` times the sum of squared weights of the unscaled
    features. ``p_up`` is null unless the training set contains both classes.
    """
    examples = checkpoint_to_shared_storage(examples)
    day = utc_date("hour_start")
    class_date_ranges = (
        examples.groupBy("went_up")
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .collect()
    )
    last_day = max((row.last_day for row in class_date_ranges), default=None)
    test_df = examples.filter(day == last_day)
    if sum(row.first_day < last_day for row in class_date_ranges) < 2:
        return test_df.withColumn("p_up", F.lit(None).cast("double"))

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train_df = examples.filter(day < last_day).withColumn(
        "label", F.col("went_up").cast("double")
    )
    # Spark's L2 penalty is regParam / 2 times the sum of squared weights.
    regression = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-13, maxIter=200
    )
    predictions = regression.fit(assembler.transform(train_df)).transform(
        assembler.transform(test_df)
    )
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias("p_up")
    )


def predict_next_hour_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-hour price direction model on sentiment and buy pressure, and score the latest day."""
    return score_latest_day(
        build_hourly_examples(load_ticks(spark, data_dir), load_news(spark, data_dir))
    )
