"""Exact substring deduplication: remove every long string that occurs more than once, using sharded suffix arrays.

A suffix array over the whole corpus does not fit on one machine, and merging shards pairwise takes quadratic time, so
the data is sharded by content. A window's anchor (its minimizer) is the minimum hash of its n-grams. Identical windows
have the same anchor, and adjacent windows usually share one and form a passage. Passages whose anchor occurs only once
are dropped; the rest are sorted by anchor and split into shards. Duplicates within a shard are found from its suffix
array and longest common prefixes, and shards that share an anchor are merged by binary search. Hashes only select
candidates; matches are always confirmed by comparing bytes.

Skewed anchors with too many passages for one task are salted. Each salted group then emits one copy of every distinct
window, and a second pass of suffix arrays, sharded by full window, finds the duplicates across groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.arrays import (
    ddl_to_arrow_schema,
    byte_lengths,
    split_batches,
    hash_ngrams,
    concat_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sliding_reduce,
    count_values,
)
from tickpulse.llm.corpus import (
    content_hash,
    repartition_if_small,
    read_documents,
    text_or_empty,
)
from tickpulse.llm.spans import extract_gaps, merge_spans, evaluate_once
from tickpulse.llm.suffix_arrays import find_duplicate_windows
from tickpulse.workspace import materialize_to_parquet

MIN_BYTES = 200
SHARD_BYTES = 1 << 16
GROUP_BYTES = 16 << 20

_ANCHOR_BYTES = 64
_MAX_WINDOWS_PER_PASSAGE = 1024
_HASH_CHUNK_BYTES = 1 << 16
_WINDOW_BATCH_SIZE = 1 << 15

_ANCHORED_PASSAGE_SCHEMA = (
    "key binary, start int, length int, anchor long, recurs boolean"
)
# A row with a non-null text is a candidate passage still to be compared. A null text marks a confirmed duplicate span.
_PASSAGE_SCHEMA = (
    "key binary, start int, length int, group long, salted boolean, text binary"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _split_into_anchored_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Group each text's windows into passages that share an anchor, and flag whether it ``recurs`` in that text."""
    schema = ddl_to_arrow_schema(_ANCHORED_PASSAGE_SCHEMA)
    ngram_size = min(window_size, _ANCHOR_BYTES)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [
                    extract_chunk_passages(chunk)
                    for chunk in split_batches([batch], _HASH_CHUNK_BYTES)
                ]
            )

    def extract_chunk_passages(chunk: pa.RecordBatch) -> pa.RecordBatch:
        lengths = byte_lengths(chunk["text"])
        offsets = lengths_to_offsets(lengths)
        byte_values = np.frombuffer(concat_bytes(chunk["text"]), np.uint8).astype(
            np.uint64
        )
        ngram_hashes = hash_ngrams(byte_values, ngram_size).view(np.int64)
        ngrams_per_window = window_size - ngram_size + 1
        anchors = sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum)
        boundaries = np.append(run_start_mask(anchors), True)
        window_ends = offsets[1:] - window_size + 1
        split_counts = (lengths - window_size) // _MAX_WINDOWS_PER_PASSAGE + 1
        boundaries[window_ends] = boundaries[
            np.repeat(offsets[:-1], split_counts)
            + concat_ranges(0, split_counts) * _MAX_WINDOWS_PER_PASSAGE
        ] = True
        boundaries = np.flatnonzero(boundaries)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_ends[rows]
        starts = boundaries[:-1][in_bounds]
        window_counts = np.diff(boundaries)[in_bounds]
        rows = rows[in_bounds]

        anchor_positions = np.flatnonzero(
            ngram_hashes
            == sliding_reduce(
                np.pad(anchors, ngrams_per_window - 1, "edge"),
                ngrams_per_window,
                np.maximum,
            )
        )
        text_anchor_keys, anchor_counts = count_values(
            ngram_hashes[anchor_positions]
            ^ (np.searchsorted(offsets, anchor_positions, "right") - 1)
        )
        recurs = (
            anchor_counts[np.searchsorted(text_anchor_keys, anchors[starts] ^ rows)] > 1
        )
        columns = [
            chunk["key"].take(rows),
            starts - offsets[rows],
            window_counts + window_size - 1,
            anchors[starts],
            recurs,
        ]
        return pa.record_batch(columns, schema=schema)

    return map_batches(texts, extract_passages, _ANCHORED_PASSAGE_SCHEMA)


def _select_candidate_passages(
    texts: DataFrame, window_size: int, group_bytes: int
) -> DataFrame:
    """Return passages whose anchor occurs more than once, with their bytes and a group key salted to bound group size."""
    passages = _split_into_anchored_passages(texts, window_size)
    recurs = (F.bool_or("recurs") | (F.count("*") > 1)).alias("recurs")
    anchor_sizes = (
        passages.groupBy("anchor")
        .agg(F.sum("length").alias("volume"), recurs)
        .filter("recurs")
    )
    # Give this side its own shuffle so that adaptive query execution can split the skewed partition of a hot anchor.
    salt_counts = anchor_sizes.select(
        "anchor", F.ceil(F.col("volume") / group_bytes).alias("parts")
    ).hint("rebalance")
    group_key = F.col("anchor").bitwiseXOR(F.pmod(F.xxhash64("key", "start"), "parts"))
    passage_struct = F.struct(
        "start",
        "length",
        group_key.alias("group"),
        (F.col("parts") > 1).alias("salted"),
    )
    candidates = (
        passages.join(salt_counts, "anchor")
        .groupBy("key")
        .agg(F.collect_list(passage_struct).alias("places"))
    )

    def attach_passage_text(text: Column) -> Column:
        return F.transform(
            "places",
            lambda p: p.withField(
                "text", F.substring(text, p["start"] + 1, p["length"])
            ),
        )

    return texts.join(candidates, "key").select(
        "key", F.inline(evaluate_once(F.col("text"), attach_passage_text))
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by group so that no group spans two batches."""
    pending = []
    for batch in batches:
        groups = batch["group"].to_numpy()
        last_group_start = np.searchsorted(groups, groups[-1])
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _compare_passages(
    passages: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Replace passages with their duplicate spans. Salted groups also emit their distinct windows for a second pass."""
    schema = ddl_to_arrow_schema(_PASSAGE_SCHEMA)

    def compare_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text = np.frombuffer(concat_bytes(batch["text"]), np.uint8)
        lengths = byte_lengths(batch["text"])
        offsets = lengths_to_offsets(lengths)

        def build_span_batch(
            positions: np.ndarray, span_lengths: np.ndarray, texts: pa.Array
        ) -> pa.RecordBatch:
            source_rows = np.searchsorted(offsets, positions, "right") - 1
            starts = (
                batch["start"].to_numpy()[source_rows]
                + positions
                - offsets[source_rows]
            )
            zeros = np.zeros_like(positions)
            return pa.record_batch(
                [
                    batch["key"].take(source_rows),
                    starts,
                    span_lengths,
                    zeros,
                    zeros > 0,
                    texts,
                ],
                schema=schema,
            )

        is_duplicate, is_distinct = find_duplicate_windows(
            text, lengths, batch["group"].to_numpy(), window_size, shard_bytes
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        yield build_span_batch(
            run_starts,
            run_ends - run_starts + window_size - 1,
            pa.nulls(len(run_starts), pa.binary()),
        )

        second_pass_positions = np.flatnonzero(
            is_distinct
            & np.repeat(batch["salted"].to_numpy(zero_copy_only=False), lengths)
        )
        for batch_start in range(0, len(second_pass_positions), _WINDOW_BATCH_SIZE):
            positions = second_pass_positions[
                batch_start : batch_start + _WINDOW_BATCH_SIZE
            ]
            windows = np.lib.stride_tricks.sliding_window_view(text, window_size)[
                positions
            ]
            texts = pa.Array.from_buffers(
                pa.binary(window_size), len(positions), [None, pa.py_buffer(windows)]
            )
            yield build_span_batch(
                positions, np.full(len(positions), window_size), texts.cast(pa.binary())
            )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            if batch["text"].null_count:
                yield pa.record_batch(
                    batch.filter(batch["text"].is_null()).columns, schema=schema
                )
                batch = batch.filter(batch["text"].is_valid())
            if batch.num_rows:
                yield from compare_groups(batch)

    sorted_passages = passages.repartition("group").sortWithinPartitions(
        "group", "key", "start"
    )
    return map_batches(sorted_passages, compare_partition, _PASSAGE_SCHEMA)


def _find_duplicate_spans(
    texts: DataFrame, window_size: int, shard_bytes: int, group_bytes: int
) -> DataFrame:
    """Return the merged spans covered by duplicate windows for each ``key``. The input texts must be distinct."""
    first_pass = _compare_passages(
        _select_candidate_passages(texts, window_size, group_bytes),
        window_size,
        shard_bytes,
    )
    second_pass_group = F.when(F.col("text").isNull(), F.xxhash64("key")).otherwise(
        F.xxhash64("text")
    )
    spans = _compare_passages(
        first_pass.withColumn("group", second_pass_group), window_size, shard_bytes
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    return spans.groupBy("key").agg(merge_spans(F.collect_list(span)).alias("removed"))


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Remove every byte of UTF-8 ``text`` covered by a substring of ``min_bytes`` bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within one text, so no tie-breaking is needed.
    Substrings never span two texts. Each input row yields one row with ``doc_id``, ``n_bytes``, the maximal ``removed``
    spans and the ``kept`` bytes, which may contain partial UTF-8 characters. A null text is treated as empty, and a
    text shorter than ``min_bytes`` is always kept. Rows are keyed by text, so ids may be null or duplicated, and a
    duplicate row counts as another occurrence. Long texts are not truncated, other columns are ignored, and empty
    input yields empty output.
    """
    if min_bytes < 2:
        raise ValueError("A repeated string must have two bytes at least.")
    text_bytes = text_or_empty().cast("binary")
    keyed_docs = repartition_if_small(documents).select(
        "doc_id", content_hash().alias("key"), text_bytes.alias("text")
    )
    is_long = F.length("text") >= min_bytes
    doc_index = materialize_to_parquet(
        keyed_docs.withColumns(
            {"n_bytes": F.length("text"), "text": F.when(~is_long, F.col("text"))}
        )
    )
    key_counts = (
        doc_index.filter(F.isnull("text"))
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    )
    unique_keys = materialize_to_parquet(key_counts.filter("n = 1").drop("n"))

    # Search only one copy of each text. Exact duplicates are removed entirely, so no spans are joined back to them.
    distinct_texts = (
        keyed_docs.filter(is_long).select("key", "text").dropDuplicates(["key"])
    )
    no_spans = F.array().cast(_SPANS_TYPE)
    full_span = F.array(F.struct(F.lit(0), "n_bytes")).cast(_SPANS_TYPE)
    short_or_duplicate_docs = doc_index.join(unique_keys, "key", "left_anti").select(
        "doc_id",
        "n_bytes",
        F.when(F.col("text").isNull(), full_span).otherwise(no_spans).alias("removed"),
        F.coalesce("text", F.lit(b"")).alias("kept"),
    )

    removed_spans = F.coalesce("removed", no_spans)
    kept_bytes = F.array_join(
        extract_gaps(removed_spans, F.col("text")).cast("array<string>"), ""
    ).cast("binary")
    duplicate_spans = _find_duplicate_spans(
        distinct_texts, min_bytes, shard_bytes, group_bytes
    )
    unique_docs = distinct_texts.join(unique_keys, "key").join(
        duplicate_spans, "key", "left"
    )
    return short_or_duplicate_docs.union(
        unique_docs.select("doc_id", F.length("text"), removed_spans, kept_bytes)
    )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document how much was removed as duplicate 200-byte substrings, and the SHA-256 of the remainder."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_bytes").cast("long"),
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
