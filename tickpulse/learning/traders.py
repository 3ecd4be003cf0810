"""Classification and segmentation of traders by trading behaviour."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.market import ORDER_TYPES, TRADER_TYPES
from tickpulse.operators.kmeans import fit_centres, nearest_centre
from tickpulse.plans.inputs import load_trades
from tickpulse.plans.staging import filter_with_ticker_and_time
from tickpulse.workspace import checkpoint_to_shared_storage

_BINS_PER_DOUBLING = 4
_TREE_PARTITIONS = 4


def _binned_features() -> dict[str, Column]:
    """Return log-scale bins for size and latency (-1 if null or negative), and one-hot order type flags."""

    def log_bin(name: str) -> Column:
        return F.when(
            F.col(name) >= 0, F.floor(F.log2(1.0 + F.col(name)) * _BINS_PER_DOUBLING)
        ).otherwise(-1)

    flags = {
        f"is_{order_type}_order": F.col("order_type").eqNullSafe(order_type)
        for order_type in ORDER_TYPES
    }
    return {
        "size_bin": log_bin("volume"),
        "latency_bin": log_bin("execution_latency_ms"),
        **flags,
    }


def predict_trader_types(trades: DataFrame, max_depth: int = 6) -> DataFrame:
    """Predict the trader type for the latest date's trades, and for earlier trades with a null or unknown type.

    A decision tree is trained on the earlier labelled trades. They are pre-aggregated into weighted counts per
    combination of feature bins, so every trade contributes while training scans only a few thousand rows.
    """
    features = _binned_features()
    known_type = F.when(F.col("trader_type").isin(*TRADER_TYPES), F.col("trader_type"))
    features_df = filter_with_ticker_and_time(trades).withColumns(
        {"known_type": known_type, **features}
    )
    bin_counts = checkpoint_to_shared_storage(
        features_df.groupBy("trade_date", "known_type", *features).count()
    )
    labelled_day = F.when(F.isnotnull("known_type"), F.col("trade_date"))
    first_labelled_day, last_day = bin_counts.agg(
        F.min(labelled_day), F.max("trade_date")
    ).first()

    is_training = labelled_day < last_day
    inference_df = features_df.filter(~is_training.eqNullSafe(True))
    output_cols = ["trade_id", "event_timestamp", "known_type"]
    if first_labelled_day in (None, last_day):
        return inference_df.select(
            *output_cols, F.lit(None).cast("string").alias("predicted_type")
        )

    labels = F.lit(list(TRADER_TYPES))
    train_df = (
        bin_counts.filter(is_training)
        .groupBy(
            (F.array_position(labels, F.col("known_type")) - 1).alias("label"),
            *features,
        )
        .agg(F.sum("count").alias("weight"))
        # Fixed partitioning and sort order make the tree's sampling of split points deterministic.
        .repartition(_TREE_PARTITIONS, *features)
        .sortWithinPartitions(*features, "label")
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    tree = DecisionTreeClassifier(
        weightCol="weight", maxDepth=max_depth, maxBins=128, seed=0
    )
    predictions = tree.fit(
        assembler.transform(checkpoint_to_shared_storage(train_df))
    ).transform(assembler.transform(inference_df))
    return predictions.select(
        *output_cols,
        F.get(labels, F.col("prediction").cast("int")).alias("predicted_type"),
    )


def build_trader_profiles(trades: DataFrame, min_trades: int = 5) -> DataFrame:
    """Return mean log size and log latency for each trader with at least ``min_trades`` positive-latency trades."""
    return (
        trades.filter(F.isnotnull("trader_id") & (F.col("execution_latency_ms") > 0))
        .groupBy("trader_id")
        .agg(
            F.count("*").alias("trades"),
            F.avg(F.log("volume")).alias("log_size"),
            F.avg(F.log("execution_latency_ms")).alias("log_latency"),
        )
        .filter(F.col("trades") >= min_trades)
    )


def with_segments(profiles: DataFrame, num_segments: int = 3) -> DataFrame:
    """Add each profile's k-means ``segment`` over standardised latency and size, numbered by ascending latency."""
    profiles = checkpoint_to_shared_storage(profiles)
    feature_names = ["log_latency", "log_size"]
    stats = profiles.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_names)
    ).first()
    if stats[0][0] is None:
        return profiles.withColumn("segment", F.lit(0))
    # A standard deviation this small is only floating-point error, so treat the feature as constant.
    scaled_cols = {
        f"scaled_{name}": (
            (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(feature_names, stats, strict=True)
    }
    scaled_df = profiles.withColumns(scaled_cols)
    segment = nearest_centre(
        list(scaled_cols), fit_centres(scaled_df, list(scaled_cols), num_segments)
    )["cluster"]
    return scaled_df.select(*profiles.columns, segment.alias("segment"))


def infer_trader_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier of retail, institutional and algorithmic trades, and impute missing trader types."""
    return predict_trader_types(load_trades(spark, data_dir))


def cluster_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment active traders into three groups by typical size and latency, to compare with declared types."""
    return with_segments(build_trader_profiles(load_trades(spark, data_dir)))
