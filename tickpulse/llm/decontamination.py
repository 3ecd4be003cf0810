"""Detect documents that contain full or partial benchmark items, using exact and fuzzy matching.

Blocks of whole benchmark items are indexed by character q-grams and word n-grams, then broadcast to the executors.
Each document is searched in the task that reads it, so only matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.arrays import ddl_to_arrow_schema, split_batches, map_batches
from tickpulse.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    filter_by_row_keys,
    read_corpus,
    read_documents,
    materialize_with_small_batches,
    text_hash,
    text_or_empty,
)
from tickpulse.llm.phrases import PhraseIndex
from tickpulse.llm.qgrams import (
    NormalizedTexts,
    PassageIndex,
    build_normalization_table,
)
from tickpulse.operators.joins import null_safe_join
from tickpulse.workspace import cached, shared

_ITEM_SCHEMA = "item_id long, text string"
_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, passage int, n_passages int, start long, end long, edits int"
_SEARCH_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class DecontaminationSettings:
    """Benchmark match criteria. Lengths are in characters after normalizing case, punctuation and whitespace.

    A passage is any ``passage_chars`` consecutive characters of an item, at any offset, or the whole item if shorter.
    A match allows ``error_rate`` edits per character, but always fewer edits than the passage has disjoint q-grams.
    A phrase is any ``phrase_words`` consecutive words spanning fewer than ``passage_chars``, and must match exactly.
    Items shorter than ``min_chars`` would produce false positives with fuzzy matching, so they are matched as phrases,
    even if they are a single word.
    Each broadcast block of items is about the size of ``block_passages`` non-overlapping passages. Every additional
    block costs another scan of the documents.
    """

    passage_chars: int = 80
    min_chars: int = 24
    error_rate: float = 0.1
    q: int = 8
    block_passages: int = 50_000
    phrase_words: int = 13

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("It must hold that 0 < q <= min_chars <= passage_chars.")
        if self.phrase_words < 1:
            raise ValueError("A phrase needs at least one word.")


class BenchmarkIndex:
    """Passage and phrase indexes over normalized benchmark items."""

    def __init__(self, items: pa.Array, settings: DecontaminationSettings) -> None:
        self.count = len(items)
        self.long_items = np.flatnonzero(
            pc.utf8_length(items).to_numpy() >= settings.min_chars
        )
        passage_params = settings.q, settings.error_rate, settings.passage_chars
        self.passages = (
            PassageIndex(items.take(self.long_items), *passage_params)
            if len(self.long_items)
            else None
        )
        self.phrases = PhraseIndex(
            items, settings.phrase_words, settings.min_chars, settings.passage_chars
        )

    def quotations(self, texts: NormalizedTexts) -> np.ndarray:
        """Return ``PassageIndex.quotations`` matches, plus phrase matches for (text, item) pairs with no passage match."""
        phrase_matches = self.phrases.quotations(texts)
        if self.passages is None:
            return phrase_matches
        passage_matches = self.passages.quotations(texts)
        passage_matches[1] = self.long_items[passage_matches[1]]
        has_passage_match = np.isin(
            phrase_matches[0] * self.count + phrase_matches[1],
            passage_matches[0] * self.count + passage_matches[1],
        )
        return np.concatenate(
            [passage_matches, phrase_matches[:, ~has_passage_match]], axis=1
        )


def _normalize_items(
    benchmark: DataFrame, normalization_table: np.ndarray
) -> DataFrame:
    schema = ddl_to_arrow_schema(_ITEM_SCHEMA)

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            normalized = [
                item.strip()
                for item in NormalizedTexts.of(
                    chunk["text"], normalization_table
                ).strings()
            ]
            yield pa.record_batch([chunk["item_id"], normalized], schema=schema)

    items_df = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    return map_batches(items_df, normalize_batches, _ITEM_SCHEMA).filter("text != ''")


def _search_block(
    texts_df: DataFrame,
    block: pa.Table,
    normalization_table: np.ndarray,
    settings: DecontaminationSettings,
) -> DataFrame:
    index = BenchmarkIndex(block["text"].combine_chunks(), settings)
    item_ids = block["item_id"].combine_chunks()
    index_broadcast = shared(
        texts_df.sparkSession, (index, item_ids, normalization_table)
    )
    schema = ddl_to_arrow_schema(_MATCH_SCHEMA)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids, normalization_table = index_broadcast.value
        for chunk in split_batches(batches, _SEARCH_CHUNK_BYTES):
            row_indices, item_indices, *match_columns = index.quotations(
                NormalizedTexts.of(chunk["text"], normalization_table)
            )
            if len(row_indices):
                keys = chunk.select(ROW_KEY).take(row_indices)
                yield pa.record_batch(
                    [*keys.columns, item_ids.take(item_indices), *match_columns],
                    schema=schema,
                )

    matches_df = materialize_with_small_batches(
        map_batches(texts_df, search_batches, _MATCH_SCHEMA)
    )
    index_broadcast.destroy()
    return matches_df


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return one row per match of a benchmark item (``item_id``, ``text``) in a document.

    A match covers ``n_passages`` consecutive passages, starting at character offset ``passage`` of the normalized item.
    If a document matches no passage of an item, each matching phrase of that item counts as one passage. ``start`` and
    ``end`` (exclusive) are code point offsets into the document, and ``edits`` is the edit distance of the closest
    passage after normalization. If a passage occurs more than once, the closest occurrence is used, with ties going to
    the first.

    Documents and items without words never match, and long texts are searched in full. Null IDs are treated like any
    other ID. Duplicate items count once, while duplicate documents produce duplicate matches. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    texts_df = select_keyed_texts(documents)
    normalization_table = build_normalization_table()
    match_dfs = []
    with cached(_normalize_items(benchmark, normalization_table)) as items_df:
        [total_passages] = items_df.agg(
            F.sum(F.greatest(F.length("text") / settings.passage_chars, F.lit(1)))
        ).first()
        num_blocks = math.ceil((total_passages or 0) / settings.block_passages)
        for block_id in range(num_blocks):
            block = items_df.filter(
                F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block_id
            ).toArrow()
            if block.num_rows:
                match_dfs.append(
                    _search_block(texts_df, block, normalization_table, settings)
                )
    return (
        reduce(DataFrame.unionByName, match_dfs)
        if match_dfs
        else texts_df.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return a ``contaminated`` flag and a summary of the ``find_benchmark_matches`` results for each document row."""
    grouped_matches = (
        find_benchmark_matches(documents, benchmark, settings)
        .distinct()
        .groupBy(*ROW_KEY)
    )
    summary_df = grouped_matches.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sum("n_passages").alias("n_passages"),
        F.min("edits").alias("min_edits"),
        F.min("start").alias("first_start"),
        F.max("end").alias("last_end"),
    )
    return null_safe_join(
        documents.select("doc_id", text_hash()), summary_df, ROW_KEY, "left"
    ).select(
        "doc_id",
        F.col("n_passages").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("n_passages").alias("n_passages"),
        "min_edits",
        "first_start",
        "last_end",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop documents matched by ``find_benchmark_matches``, preserving all columns."""
    return filter_by_row_keys(
        documents, find_benchmark_matches(documents, benchmark, settings), "left_anti"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items, match offsets and minimum edit distance."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
