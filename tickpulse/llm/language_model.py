"""Score documents by their marginal probability under a subword unigram model.

The pieces and their initial scores come from an existing vocabulary, which is never modified. The scores are fitted to
the training documents by expectation maximization (EM). Pieces never span whitespace, so a document's lattice is the
product of its word lattices, and each distinct word in the corpus is scored only once.

The word table grows with the corpus and is never collected to the driver. Its most frequent rows, which would be hot
join keys, are broadcast, and only a document's remaining words go through a shuffle join with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.arrays import (
    TokenizedTexts,
    ddl_to_arrow_schema,
    split_batches,
    map_batches,
    count_values,
)
from tickpulse.llm.corpus import (
    ROW_KEY,
    in_fold,
    select_keyed_texts,
    repartition_if_small,
    read_documents,
    resolve_tokenizer_path,
    text_or_empty,
)
from tickpulse.llm.lattice import Lattice, Vocabulary, load_piece_weights
from tickpulse.workspace import shared, materialize_to_parquet

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
MAX_BROADCAST_WORDS = 250_000

_TOKENIZE_CHUNK_BYTES = 7 << 20
_LATTICE_CHUNK_BYTES = 1 << 16
_MAX_BROADCAST_WORD_BYTES = 64
_TOKEN_COUNT_SCHEMA = "text string, in_training long, in_corpus long"
_SUMS = ["n_tokens", "n_known", "base_score", "score"]


@dataclass(frozen=True)
class SubwordLanguageModel:
    """Natural log probabilities of the vocabulary pieces and the end-of-text token. The probabilities sum to 1."""

    vocabulary: Vocabulary
    piece_scores: np.ndarray
    end_score: float


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts))


def count_tokens(documents: DataFrame, is_training: Column) -> DataFrame:
    """Count each token in the training set (``in_training``) and overall (``in_corpus``). Empty ``text`` is end-of-text."""
    schema = ddl_to_arrow_schema(_TOKEN_COUNT_SCHEMA)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _TOKENIZE_CHUNK_BYTES):
            words = _words(chunk["text"])
            training_mask = chunk["trains"].to_numpy(zero_copy_only=False)
            training_counts = np.bincount(
                words.codes[np.repeat(training_mask, words.counts)],
                minlength=len(words.distinct),
            )
            yield pa.record_batch(
                [words.distinct, training_counts, np.bincount(words.codes)],
                schema=schema,
            )
            yield pa.record_batch(
                [[""], [training_mask.sum()], [chunk.num_rows]], schema=schema
            )

    texts = repartition_if_small(documents).select(
        text_or_empty().alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("trains"),
    )
    sums = [F.sum(name).alias(name) for name in ("in_training", "in_corpus")]
    return (
        map_batches(texts, count_batches, _TOKEN_COUNT_SCHEMA)
        .groupBy("text")
        .agg(*sums)
    )


def _expected_piece_counts(words: DataFrame, model: SubwordLanguageModel) -> np.ndarray:
    broadcast_model = shared(words.sparkSession, model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_model.value.piece_scores))
        for chunk in split_batches(batches, _LATTICE_CHUNK_BYTES):
            lattice = Lattice(chunk["text"], broadcast_model.value.vocabulary)
            counts += lattice.expected_counts(
                broadcast_model.value.piece_scores, chunk["in_training"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    piece_totals = (
        map_batches(words, run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    broadcast_model.destroy()
    return np.bincount(
        piece_totals[0].to_numpy(), piece_totals[1].to_numpy(), len(model.piece_scores)
    )


def fit_language_model(
    counts: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 2,
    prior_pieces: float = 10_000,
) -> SubwordLanguageModel:
    """Fit piece scores to materialized ``count_tokens`` output. The vocabulary prior adds ``prior_pieces`` pseudocounts."""
    n_end_tokens = (
        counts.filter("text = ''").agg(F.zeroifnull(F.sum("in_training"))).first()[0]
    )
    words = counts.filter("text != '' AND in_training > 0").select(
        "text", "in_training"
    )

    def estimate_model(
        piece_counts: np.ndarray | float, end_count: int
    ) -> SubwordLanguageModel:
        weights = piece_counts + prior_pieces * vocabulary.prior
        total = weights.sum() + end_count + 1
        return SubwordLanguageModel(
            vocabulary, np.log(weights / total), math.log((end_count + 1) / total)
        )

    model = estimate_model(0.0, 0)
    for _ in range(iterations):
        model = estimate_model(_expected_piece_counts(words, model), n_end_tokens)
    return model


def _compute_token_scores(
    counts: DataFrame, model: SubwordLanguageModel, smoothed_total: float
) -> DataFrame:
    """Compute how much one occurrence of each token contributes to each per-document sum."""
    broadcast_model = shared(counts.sparkSession, model)
    output_ddl = f"{_TOKEN_COUNT_SCHEMA}, score double"

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _LATTICE_CHUNK_BYTES):
            scores = Lattice(
                chunk["text"], broadcast_model.value.vocabulary
            ).log_likelihoods(broadcast_model.value.piece_scores)
            scores[pc.equal(chunk["text"], "").to_numpy(zero_copy_only=False)] = (
                broadcast_model.value.end_score
            )
            yield chunk.append_column("score", pa.array(scores / math.log(10)))

    training_count = F.col("in_training")
    baseline_columns = {
        "n_tokens": F.lit(1.0),
        "n_known": F.signum(training_count),
        "base_score": F.log10((training_count + 0.5) / smoothed_total),
    }
    return (
        map_batches(counts, score_batches, output_ddl)
        .withColumns(baseline_columns)
        .drop("in_training")
    )


def _collect_frequent_tokens(tokens: DataFrame, limit: int) -> pa.Table:
    """Collect the end-of-text token and up to ``limit`` short words, using the lowest power-of-two count cutoff that fits."""
    short_tokens = tokens.filter(F.octet_length("text") <= _MAX_BROADCAST_WORD_BYTES)
    frequency_bucket = F.floor(F.log2("in_corpus"))
    bucket_sizes = dict(short_tokens.groupBy(frequency_bucket).count().collect())
    selected_buckets = [
        cutoff
        for cutoff in bucket_sizes
        if sum(size for bucket, size in bucket_sizes.items() if bucket >= cutoff)
        <= limit
    ]
    return (
        short_tokens.filter(
            frequency_bucket.isin(selected_buckets) | (F.col("text") == "")
        )
        .select("text", *_SUMS)
        .toArrow()
    )


def _sum_scores_by_document(
    documents: DataFrame, tokens: DataFrame, broadcast_words: int
) -> DataFrame:
    broadcast_tokens = shared(
        documents.sparkSession, _collect_frequent_tokens(tokens, broadcast_words)
    )
    output_ddl = (
        "doc_id long, text_hash long, text string, times long, sums array<double>"
    )
    schema = ddl_to_arrow_schema(output_ddl)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_words = broadcast_tokens.value["text"].combine_chunks()
        metrics = [
            np.append(broadcast_tokens.value[name].to_numpy(), 0.0) for name in _SUMS
        ]
        end_index = pc.index(frequent_words, "").as_py()
        for chunk in split_batches(batches, _TOKENIZE_CHUNK_BYTES):
            words, keys = _words(chunk["text"]), chunk.select(ROW_KEY)
            lookup_indices = (
                pc.index_in(words.distinct, frequent_words)
                .fill_null(len(frequent_words))
                .to_numpy()[words.codes]
            )
            sums = np.stack(
                [
                    words.totals(metric[lookup_indices]) + metric[end_index]
                    for metric in metrics
                ],
                axis=1,
            )
            yield pa.record_batch(
                [*keys.columns, [None] * len(sums), [1] * len(sums), list(sums)],
                schema=schema,
            )

            rare_positions = np.flatnonzero(lookup_indices == len(frequent_words))
            doc_word_pairs, counts = count_values(
                np.searchsorted(words.offsets, rare_positions, "right") - 1 << 32
                | words.codes[rare_positions]
            )
            doc_keys = keys.take(doc_word_pairs >> 32)
            rare_words = words.distinct.take(doc_word_pairs & 0xFFFFFFFF)
            yield pa.record_batch(
                [*doc_keys.columns, rare_words, counts, pa.nulls(len(counts))],
                schema=schema,
            )

    # Partial-sum rows pass through the join with a synthetic key that matches no word and is unique per document.
    synthetic_key = F.concat_ws(" ", F.lit(""), *ROW_KEY)
    partials = map_batches(
        select_keyed_texts(documents), compute_partial_sums, output_ddl
    ).withColumn("text", F.coalesce("text", synthetic_key))
    contributions = [
        F.coalesce(F.col("sums")[i], F.col("times") * F.col(name))
        for i, name in enumerate(_SUMS)
    ]
    per_copy_sums = [
        (F.sum(contribution) / F.count("sums")).alias(name)
        for contribution, name in zip(contributions, _SUMS, strict=True)
    ]
    return partials.join(tokens, "text", "left").groupBy(*ROW_KEY).agg(*per_copy_sums)


def score_likelihood(
    documents: DataFrame,
    is_training: Column,
    vocabulary: Vocabulary | None = None,
    iterations: int = 2,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score each document's full ``text`` with a model fitted to the documents where ``is_training`` is true.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. ``score`` is the log10
    of the text's probability summed over all segmentations. As a baseline, ``base_score`` is its log10 probability
    under a whole-token unigram model with add-0.5 smoothing. ``n_known`` of its ``n_tokens`` appear in the training
    set, which has ``train_tokens`` tokens in total.

    A null or empty text has only the end-of-text token, and a null ``is_training`` is treated as false. Without training
    documents, the vocabulary's prior scores are used. Ids may be null or duplicated; rows with the same id and text all
    count toward training but produce one output row. Other columns are only used by ``is_training``, and empty input
    gives empty output.
    """
    vocabulary = vocabulary or Vocabulary(
        load_piece_weights(resolve_tokenizer_path(DEFAULT_VOCABULARY))
    )
    counts = materialize_to_parquet(count_tokens(documents, is_training))
    n_train_tokens, n_distinct = counts.agg(
        F.zeroifnull(F.sum("in_training")), F.count_if(F.col("in_training") > 0)
    ).first()
    model = fit_language_model(counts, vocabulary, iterations)
    token_scores = materialize_to_parquet(
        _compute_token_scores(counts, model, n_train_tokens + 0.5 * (n_distinct + 1))
    )
    return _sum_scores_by_document(documents, token_scores, broadcast_words).select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a model trained with one fifth of the corpus held out."""
    held_out = in_fold(1, folds=5)
    scored = score_likelihood(read_documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
