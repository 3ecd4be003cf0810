"""Train a document quality classifier from labels and score a corpus with it.

Training uses a bounded sample of the labelled documents, partitioned into a fixed number of shards. Each task runs
stochastic gradient descent on its shard, and the parameters are averaged after each of a few rounds. Scoring
broadcasts the fixed-size model and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.arrays import (
    ddl_to_arrow_schema,
    split_batches,
    map_batches,
    lengths_to_offsets,
    make_text_udf,
)
from tickpulse.llm.corpus import (
    in_fold,
    repartition_if_small,
    read_corpus,
    read_documents,
    text_hash,
    text_or_empty,
)
from tickpulse.llm.subwords import SubwordFeatures, SubwordModel, predict_probabilities
from tickpulse.workspace import cached, shared

MIN_SCORE = 0.7

_EXAMPLE_SCHEMA = "buckets array<int>, weights array<float>, label int"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the quality classifier.

    ``max_examples`` caps the number of labelled documents, which are sampled by a hash of the id. In each of
    ``averagings`` rounds, each of ``shards`` tasks runs full shuffled epochs over its shard for at least ``steps``
    steps before the parameters are averaged. The learning rate decays linearly from ``rate`` to 0.
    """

    max_examples: int = 12_000
    dimensions: int = 8
    shards: int = 6
    averagings: int = 3
    steps: int = 2000
    rate: float = 1.0
    seed: int = 0


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample labelled documents as bags of features, with one partition per shard and a deterministic row order."""
    schema = ddl_to_arrow_schema(_EXAMPLE_SCHEMA)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            buckets, weights = zip(
                *SubwordFeatures.of(chunk["text"]).bags(), strict=True
            )
            offsets = lengths_to_offsets([len(bag) for bag in buckets])
            feature_columns = [
                pa.ListArray.from_arrays(offsets, np.concatenate(values))
                for values in (buckets, weights)
            ]
            yield pa.record_batch([*feature_columns, chunk["label"]], schema=schema)

    id_hash = F.xxhash64("doc_id", F.lit(settings.seed))
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sampled_labels = (
        valid_labels.dropna()
        .distinct()
        .orderBy(id_hash, "doc_id", "label")
        .limit(settings.max_examples)
    )
    labelled_texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_texts.groupBy("doc_id", "label").agg(
        F.min_by("text", text_hash()).alias("text")
    )
    sharded = deduplicated.repartitionById(
        settings.shards, F.pmod(id_hash, F.lit(settings.shards)).cast("int")
    )
    return map_batches(
        sharded.sortWithinPartitions("doc_id", "label"), featurize, _EXAMPLE_SCHEMA
    )


def _train_shards(
    examples: DataFrame,
    model: SubwordModel,
    round_index: int,
    settings: TrainingSettings,
) -> SubwordModel:
    """Run one round of SGD per shard starting from ``model``, and average the parameters weighted by example count."""
    broadcast_model = shared(examples.sparkSession, model)
    start_rate, end_rate = (
        settings.rate * (1 - rounds_done / settings.averagings)
        for rounds_done in (round_index, round_index + 1)
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        shard_examples = [
            (buckets.values.to_numpy(), weights.values.to_numpy(), label.as_py())
            for buckets, weights, label in rows
        ]
        if shard_examples:
            rng = np.random.default_rng([settings.seed, round_index])
            order = np.concatenate(
                [
                    rng.permutation(len(shard_examples))
                    for _ in range(0, settings.steps, len(shard_examples))
                ]
            )
            local_model = broadcast_model.value.with_parameters(
                broadcast_model.value.parameters()
            )
            local_model.descend(
                (shard_examples[i] for i in order),
                np.linspace(start_rate, end_rate, len(order)).tolist(),
            )
            yield pa.record_batch(
                {
                    "examples": [len(shard_examples)],
                    "parameters": [local_model.parameters().tobytes()],
                }
            )

    results = map_batches(
        examples, train_shard, "examples long, parameters binary"
    ).collect()
    broadcast_model.destroy()
    total_examples = sum(count for count, _ in results)
    weighted_parameters = (
        np.frombuffer(parameters, np.float32) * (count / total_examples)
        for count, parameters in results
    )
    return model.with_parameters(sum(weighted_parameters)) if results else model


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> SubwordModel:
    """Train a classifier that predicts the ``quality`` label (0 or 1), joined on ``doc_id``, from the full ``text`` only.

    Null or invalid labels, null ids and ids without a document are ignored. Duplicate rows count once, an id with both
    labels yields one example per label, and multiple texts for one id are deduplicated by lowest hash. A null text is
    treated as empty. With no examples, every score is 0.5. The model is independent of row order and cluster size.
    """
    model = SubwordModel.untrained(settings.dimensions, 2, settings.seed)
    with cached(_build_training_examples(documents, labels, settings)) as examples:
        for round_index in range(settings.averagings):
            model = _train_shards(examples, model, round_index, settings)
    return model


def _score_column(spark: SparkSession, model: SubwordModel) -> Column:
    broadcast_projection = shared(spark, model.projected())
    return make_text_udf(
        lambda texts: predict_probabilities(texts, *broadcast_projection.value)[1],
        pa.float64(),
    )(text_or_empty())


def score_quality(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the full ``text`` has quality 1.

    Identical texts get identical scores, and texts that are null or have no words are scored by the model's bias alone.
    All rows, including duplicates, and all columns are preserved; an existing ``score`` column is overwritten. Empty
    input yields empty output.
    """
    return repartition_if_small(documents).withColumn(
        "score", _score_column(documents.sparkSession, model)
    )


def keep_good_documents(
    documents: DataFrame, model: SubwordModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows that ``score_quality`` scores at least ``min_score``, leaving them unchanged."""
    return repartition_if_small(documents).filter(
        _score_column(documents.sparkSession, model) >= min_score
    )


def held_out() -> Column:
    """Return a predicate for the quarter of ids whose labels are held out for evaluation."""
    return in_fold(2, folds=4)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~held_out())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out from training."""
    documents = read_documents(spark, data_dir)
    scored = score_quality(
        documents, train_quality_model(documents, load_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
