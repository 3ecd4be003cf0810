"""Headline sentiment classifiers.

A classifier is any callable that takes a DataFrame with a non-null ``headline`` and returns it with
``sentiment`` (positive, negative or neutral) and ``sentiment_score`` (that label's probability) added.
Every scoring job accepts one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickpulse.functions.text import words
from tickpulse.operators.skew import salted_lookup_join
from tickpulse.schemas import SCORED_NEWS
from tickpulse.session import get_shuffle_parallelism
from tickpulse.workspace import checkpoint_to_shared_storage

Classifier = Callable[[DataFrame], DataFrame]

# Returns the labels and probabilities for a batch of headlines.
BatchModel = Callable[[list[str]], tuple[Sequence[str], Sequence[float]]]

# A pretrained model, as a directory path or a mapping of file names to contents.
ModelFiles = str | Mapping[str, bytes]

# Maximum input length of the language models. The lexicon classifier applies the same limit.
MODEL_INPUT_TOKENS = 512

MAX_INLINE_TERMS = 500


class LexiconClassifier:
    """A lexicon-based substitute for a language model, using a table of ``term`` and ``weight`` (in hundredths).

    With ``s`` the summed weight of a headline's words, the logits of positive, negative and neutral are
    ``s``, ``-s`` and 1. Lexicons of up to ``max_inline_terms`` are inlined as a map literal to avoid a
    shuffle; larger ones are joined with the tokens of the distinct headlines.
    """

    def __init__(
        self, terms: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS
    ) -> None:
        self._terms = terms.select("term", "weight")
        term_rows = self._terms.limit(max_inline_terms + 1).collect()
        self._inline_weights = (
            dict(term_rows) if len(term_rows) <= max_inline_terms else None
        )

    def __call__(self, articles: DataFrame) -> DataFrame:
        polarity = F.zeroifnull("total_weight") / 100
        logits = [polarity, -polarity, F.lit(1.0)]
        max_logit = F.greatest(*logits)
        return self._with_total_weight(articles).select(
            *articles.columns,
            F.when(polarity > 1, "positive")
            .when(polarity < -1, "negative")
            .otherwise("neutral")
            .alias("sentiment"),
            (1 / sum(F.exp(logit - max_logit) for logit in logits)).alias(
                "sentiment_score"
            ),
        )

    def _with_total_weight(self, articles: DataFrame) -> DataFrame:
        tokens = F.slice(words("headline"), 1, MODEL_INPUT_TOKENS)
        if self._inline_weights is not None:
            weights = F.from_json(
                F.lit(json.dumps(self._inline_weights)), "map<string, bigint>"
            )

            def add_weight(acc: Column, token: Column) -> Column:
                return acc + F.coalesce(F.try_element_at(weights, token), F.lit(0))

            return articles.withColumn(
                "total_weight", F.aggregate(tokens, F.lit(0).cast("long"), add_weight)
            )
        totals = (
            articles.select("headline")
            .distinct()
            .select(
                F.sha2("headline", 256).alias("digest"), F.explode(tokens).alias("term")
            )
            .join(self._terms, "term")
            .groupBy("digest")
            .agg(F.sum("weight").alias("total_weight"))
        )
        return salted_lookup_join(
            articles.withColumn("digest", F.sha2("headline", 256)), totals, ["digest"]
        )


class BatchModelClassifier:
    """Runs any Python model over Arrow batches. ``load_model`` is called once per Python worker.

    Inference costs far more than a shuffle and duplicates are common, so headlines are deduplicated before
    scoring. They are also batched by similar length to minimize padding.
    """

    def __init__(
        self, load_model: Callable[[], BatchModel], batch_size: int = 64
    ) -> None:
        def make_predict_fn():
            model = load_model()

            def predict(headlines: np.ndarray) -> dict[str, np.ndarray]:
                labels, scores = model(headlines.tolist())
                return {
                    "sentiment": np.asarray(labels, object),
                    "sentiment_score": np.asarray(scores, float),
                }

            return predict

        schema = StructType([SCORED_NEWS["sentiment"], SCORED_NEWS["sentiment_score"]])
        # Mark the UDF nondeterministic so the optimizer neither duplicates it nor separates it from the preceding sort.
        self._predict = predict_batch_udf(
            make_predict_fn, return_type=schema, batch_size=batch_size
        ).asNondeterministic()

    def __call__(self, articles: DataFrame) -> DataFrame:
        articles = checkpoint_to_shared_storage(articles)
        # Set the partition count explicitly: headlines are small, so size-based coalescing would leave a single task.
        num_partitions = get_shuffle_parallelism(articles.sparkSession)
        headlines = (
            articles.select("headline")
            .distinct()
            .repartition(num_partitions, F.xxhash64("headline"))
        )
        scored = headlines.sortWithinPartitions(F.length("headline")).withColumn(
            "verdict", self._predict("headline")
        )
        return salted_lookup_join(articles, scored, ["headline"]).select(
            *articles.columns, "verdict.*"
        )


def onnx_model(
    model: ModelFiles, max_tokens: int = MODEL_INPUT_TOKENS
) -> Callable[[], BatchModel]:
    """Return a loader for a pretrained sequence classifier exported to ONNX.

    Requires ``model.onnx``, ``tokenizer.json`` and a ``config.json`` whose ``id2label`` maps outputs to
    labels. A model directory must be readable on the executors, via a shared mount or ``--archives``.
    """

    def read_model_file(name: str) -> bytes:
        return Path(model, name).read_bytes() if isinstance(model, str) else model[name]

    def load_model() -> BatchModel:
        import onnxruntime
        from tokenizers import Tokenizer

        config = json.loads(read_model_file("config.json"))
        tokenizer = Tokenizer.from_buffer(read_model_file("tokenizer.json"))
        tokenizer.enable_truncation(max_tokens)
        tokenizer.enable_padding(pad_id=config.get("pad_token_id") or 0)
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(read_model_file("model.onnx"), options)
        encoding_fields = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }

        def predict(headlines: list[str]) -> tuple[Sequence[str], Sequence[float]]:
            encodings = tokenizer.encode_batch(headlines)
            inputs = {
                spec.name: np.array(
                    [
                        getattr(encoding, encoding_fields[spec.name])
                        for encoding in encodings
                    ],
                    np.int64,
                )
                for spec in session.get_inputs()
            }
            logits = session.run(None, inputs)[0].astype(float)
            labels = [
                config["id2label"][str(label_id)].lower()
                for label_id in logits.argmax(axis=1)
            ]
            return labels, 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )

        return predict

    return load_model


def classify(articles: DataFrame, classifier: Classifier) -> DataFrame:
    """Apply a classifier and round its score to four decimals, the precision of the news table."""
    return classifier(articles).withColumn(
        "sentiment_score", F.round("sentiment_score", 4)
    )
