"""Exact Jaccard self-join on word shingles, implemented as a T-occurrence search over an inverted index.

Two sets are similar if they share enough shingles, so a set's matches appear in at least T of its posting lists.

1. Deduplicate documents with identical shingle sets into a single node.
2. Prune nodes that share too few posting lists with other nodes, first with a cheap prefix filter on their longest
   shingles and then using all shingles.
3. Skip each node's long posting lists, such that every match still appears in one of its short lists. Partition nodes
   into blocks of bounded size by one of their longer short lists, which co-locates similar nodes.
4. Index the nodes of each block, then probe the index using DivideSkip with both those nodes (``residents``) and the
   nodes of other blocks that share a short list (``visitors``).

Each block emits a spanning forest of its similarity graph, never all matching pairs. Nodes already known to be in the
same large connected component are not compared again, unless link counts are requested.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.arrays import (
    TokenizedTexts,
    ddl_to_arrow_schema,
    byte_lengths,
    split_batches,
    map_batches,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)
from tickpulse.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    filter_by_row_keys,
    broadcast_if_small,
    read_documents,
    materialize_with_small_batches,
)
from tickpulse.llm.divide_skip import SetIndex
from tickpulse.operators.components import find_connected_components
from tickpulse.workspace import materialize_to_parquet

_SHINGLE_SET_SCHEMA = (
    "doc_id long, text_hash long, set_key binary, n int, shingles array<long>"
)
_EDGE_SCHEMA = "node long, other long, links long"
_SHINGLE_CHUNK_BYTES = 2 << 20
_HASH_BITS = 58

# Prefix length is the number of shingles a match may be missing, plus slack: a fraction of the set size and a constant.
_PREFIX_SLACK_DIVISOR = 20
_PREFIX_SLACK_SHINGLES = 8


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings: ``words`` is the shingle length and ``percent`` the minimum Jaccard similarity.

    ``block_sets`` and ``block_shingles`` are approximate limits on the number of sets and shingles per block; neither
    affects the result.
    """

    words: int = 5
    percent: int = 80
    block_sets: int = 192
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the similarity must be from 1 to 100 percent."
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any match, which is also a match's minimum size."""
        return F.floor((size.cast("long") * self.percent + 99) / 100)


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text. Long shingles, which are likely rare, sort first."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()[words.codes]
    word_bytes = byte_lengths(words.distinct)[words.codes]
    remaining_words = np.repeat(words.offsets[1:], words.counts) - np.arange(
        len(words.codes)
    )
    hashes = word_hashes.copy()
    lengths = word_bytes.astype(np.int64)
    for step in range(1, n_words):
        in_bounds = remaining_words[:-step] > step
        np.copyto(
            hashes[:-step], mix64(hashes[:-step]) + word_hashes[step:], where=in_bounds
        )
        lengths[:-step] += word_bytes[step:] * in_bounds
    codes = (31 - np.minimum(lengths // 2, 31)) << _HASH_BITS | (
        hashes >> 64 - _HASH_BITS
    ).view(np.int64)
    counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(codes[start : start + count])
        for start, count in zip(words.offsets, counts, strict=False)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def _build_shingle_sets_df(
    documents: DataFrame, settings: JoinSettings, heads_only: bool
) -> DataFrame:
    schema = ddl_to_arrow_schema(_SHINGLE_SET_SCHEMA)

    def take_prefix(shingles: np.ndarray) -> np.ndarray:
        max_missing = len(shingles) * (100 - settings.percent) // 100
        return shingles[
            : max_missing
            + len(shingles) // _PREFIX_SLACK_DIVISOR
            + _PREFIX_SLACK_SHINGLES
        ]

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _SHINGLE_CHUNK_BYTES):
            sets = compute_shingle_sets(chunk["text"], settings.words)
            output_sets = (
                [take_prefix(shingles) for shingles in sets] if heads_only else sets
            )
            shingle_lists = pa.ListArray.from_arrays(
                lengths_to_offsets([len(shingles) for shingles in output_sets]),
                np.concatenate(output_sets),
            )
            keys_and_sizes = [xxhash.xxh3_128_digest(shingles) for shingles in sets], [
                len(shingles) for shingles in sets
            ]
            yield pa.record_batch(
                [*chunk.select(ROW_KEY).columns, *keys_and_sizes, shingle_lists],
                schema=schema,
            )

    return map_batches(
        select_keyed_texts(documents), shingle_batches, _SHINGLE_SET_SCHEMA
    )


def _apply_prefix_filter(prefixes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the keys of rows whose prefix shares enough shingles with other prefixes to possibly have a match.

    All prefixes use the same global shingle order. For two matching sets, every common shingle in the prefix that ends
    first is also in the other prefix, and the number of such shingles is at least the first prefix's slack.
    """
    postings = prefixes.select("node", F.explode("shingles").alias("token"))
    shared_tokens = materialize_to_parquet(
        postings.groupBy("token").count().filter("count > 1").drop("count")
    )
    shared_counts = (
        postings.join(broadcast_if_small(shared_tokens), "token", "left_semi")
        .groupBy("node")
        .count()
    )
    min_match_size = settings.least_overlap(F.col("n"))
    min_shared = F.least(
        settings.least_overlap(min_match_size),
        F.floor(min_match_size / _PREFIX_SLACK_DIVISOR) + _PREFIX_SLACK_SHINGLES,
    )
    return materialize_to_parquet(
        prefixes.join(shared_counts, "node")
        .filter(F.col("count") >= min_shared)
        .select(*ROW_KEY)
    )


def _select_short_posting_lists(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the ``tokens`` of the posting lists that each node shares with others, excluding its T - 1 longest.

    ``home`` is the node's blocking key: the token of the shortest remaining list that is at least half as long as the
    longest remaining one. Near-duplicates usually get the same key.
    """
    postings = sets.select("node", "n", F.explode("shingles").alias("token"))
    list_sizes = materialize_to_parquet(
        postings.groupBy("token").agg(F.count("*").alias("size")).filter("size > 1")
    )
    lists_by_size = F.sort_array(F.collect_list(F.struct("size", "token"))).alias(
        "lists"
    )
    # After the join each task has only a few postings per node, so partial aggregation before the shuffle wouldn't help.
    shared_lists = (
        postings.join(broadcast_if_small(list_sizes), "token")
        .repartition("node")
        .groupBy("node", "n")
        .agg(lists_by_size)
    )
    n_short = (F.size("lists") - settings.least_overlap(F.col("n")) + 1).cast("int")
    short_lists = shared_lists.filter(n_short > 0).withColumn(
        "lists", F.slice("lists", 1, n_short)
    )
    blocking_key = F.filter(
        "lists", lambda entry: 2 * entry["size"] >= F.element_at("lists", -1)["size"]
    )[0]["token"]
    return materialize_to_parquet(
        short_lists.select(
            "node",
            "n",
            F.col("lists.token").alias("tokens"),
            blocking_key.alias("home"),
        )
    )


def _block(draw: int = 0) -> Column:
    """Return a block id by salting the blocking key into ``blocks`` buckets, using the node's hash seeded by ``draw``."""
    return F.xxhash64("home", F.pmod(F.xxhash64("node", F.lit(draw)), "blocks"))


def _search_block(
    rows: Iterable[tuple], percent: int, visitors_only: bool
) -> Iterator[tuple[int, int, int]]:
    """Index a block's resident rows and probe the index with its visitor rows. Residents must come first in ``rows``.

    Residents also probe the index unless ``visitors_only`` is set. Yields ``(node, other, links)`` tuples, where
    ``other`` is connected to ``node`` and ``links`` is a partial link count to be summed per node.
    """
    rows, indexed_rows = iter(rows), []
    for row in rows:
        if row[1]:
            rows = chain([row], rows)
            break
        indexed_rows.append(row)
    if not indexed_rows:
        return
    _, _, nodes, weights, sets = zip(*indexed_rows, strict=True)
    index, weights = SetIndex(sets), np.array(weights)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    queries = (
        enumerate(rows, len(nodes))
        if visitors_only
        else enumerate(chain(indexed_rows, rows))
    )
    for position, (_, is_visitor, node, n_copies, shingles) in queries:
        matches = index.similar(shingles, percent, min(position, len(nodes)))
        if len(matches):
            matched_roots = sorted(set(roots[matches].tolist()))
            yield from ((node, nodes[root], 0) for root in matched_roots if is_visitor)
            yield node, node, weights[matches].sum()
            link_counts[matches] += n_copies
            for root in matched_roots[1:] + [position] * (not is_visitor):
                roots[roots == root] = matched_roots[0]
    linked_positions = np.flatnonzero(
        (link_counts > 0) | (roots != np.arange(len(nodes)))
    )
    yield from (
        (nodes[position], nodes[roots[position]], link_counts[position])
        for position in linked_positions
    )


def _search(
    sets: DataFrame,
    residents: DataFrame,
    visitors: DataFrame,
    percent: int,
    again: bool = False,
) -> DataFrame:
    """Shuffle each node's set to the blocks it is indexed in or probes, and search each block. Visitors are streamed."""
    schema = ddl_to_arrow_schema(_EDGE_SCHEMA)
    columns = ["block", "visiting", "node", "copies"]

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        values = batch["shingles"].values.to_numpy()
        offsets = batch["shingles"].offsets.to_numpy()
        shingle_sets = (
            values[start:end]
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        )
        return zip(
            *(batch[name].to_pylist() for name in columns), shingle_sets, strict=True
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = groupby(
            chain.from_iterable(map(iter_rows, batches)), key=lambda row: row[0]
        )
        edges = chain.from_iterable(
            _search_block(rows, percent, visitors_only=again) for _, rows in blocks
        )
        while edge_batch := [
            edge for _, edge in zip(range(1 << 14), edges, strict=False)
        ]:
            yield pa.record_batch(list(np.array(edge_batch, np.int64).T), schema=schema)

    assignments = residents.select("node", "block", F.lit(False).alias("visiting"))
    assignments = assignments.union(visitors.select("node", "block", F.lit(True)))
    partitioned_sets = (
        assignments.join(sets, "node").select(*columns, "shingles").repartition("block")
    )
    sorted_sets = partitioned_sets.sortWithinPartitions("block", "visiting", "node")
    return materialize_with_small_batches(
        map_batches(sorted_sets, search_partition, _EDGE_SCHEMA)
    )


def _find_core_components(
    residents: DataFrame, edges: DataFrame, min_size: int
) -> DataFrame:
    """Map nodes of multi-block blocking keys to their known connected component (``core``), if it is large enough."""
    multi_block_nodes = residents.filter("blocks > 1").select(
        F.col("node").alias("other")
    )
    roots = find_connected_components(
        edges.join(multi_block_nodes, "other", "left_semi").select("node", "other")
    )
    large_components = (
        roots.groupBy("root")
        .count()
        .filter(F.col("count") >= min_size)
        .drop("count")
        .hint("rebalance")
    )
    members = roots.join(large_components, "root", "left_semi").select("node", "root")
    return members.union(large_components.select("root", "root")).toDF("node", "core")


def _plan_remaining_probes(
    residents: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return residents and visitors so that nodes sharing a short list, but no block or core, are compared exactly once.

    A cell groups the nodes with the same blocking key and the same core component, or no core. Each node probes the
    higher-ranked cells, which are the larger ones. Nodes without a core also probe the later blocks of their own cell.
    """
    cell = F.struct(F.col("core").isNotNull(), "members", "home", "core")
    assigned_nodes = residents.withColumns(
        {"cell": cell, "block": F.xxhash64("block", "core")}
    )
    postings = assigned_nodes.select(
        "node",
        "n",
        "cell",
        F.col("block").alias("own_block"),
        F.explode("tokens").alias("token"),
    )
    token_cells = (
        postings.select("token", F.col("cell").alias("host"))
        .distinct()
        .hint("rebalance")
    )
    candidate_cells = postings.join(token_cells, "token").filter(
        "host >= cell AND coalesce(host.core != cell.core, true)"
    )

    size = F.col("n").cast("long")
    block_size_ranges = assigned_nodes.groupBy(
        F.col("cell").alias("host"), "block"
    ).agg(F.min(size).alias("smallest"), F.max(size).alias("largest"))
    passes_size_filter = (size * percent <= F.col("largest") * 100) & (
        F.col("smallest") * percent <= size * 100
    )
    probes = (
        candidate_cells.drop("token")
        .distinct()
        .join(block_size_ranges, "host")
        .filter("host != cell OR block > own_block")
    )
    visitors = materialize_to_parquet(
        probes.filter(passes_size_filter).select("node", "block")
    )
    return assigned_nodes.join(visitors, "block", "left_semi"), visitors


def _find_edges(
    sets: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    nodes = _select_short_posting_lists(sets, settings)
    n_blocks = F.ceil(
        F.greatest(
            F.count("*") / settings.block_sets, F.sum("n") / settings.block_shingles
        )
    )
    key_stats = (
        nodes.groupBy("home")
        .agg(F.count("*").alias("members"), n_blocks.alias("blocks"))
        .hint("rebalance")
    )
    residents = materialize_to_parquet(
        nodes.join(key_stats, "home").withColumn("block", _block())
    )
    if count_links or residents.filter("blocks > 1").isEmpty():
        edges = _search(sets, residents, residents.limit(0), settings.percent)
        residents = residents.withColumn("core", F.lit(None).cast("long"))
    else:
        # One probe per multi-block key among a node's short lists connects most of a large component at linear cost.
        initial_probes = nodes.select("node", F.explode("tokens").alias("home")).join(
            key_stats.filter("blocks > 1"), "home"
        )
        edges = _search(
            sets,
            residents,
            initial_probes.withColumn("block", _block(draw=1)),
            settings.percent,
        )
        residents = materialize_to_parquet(
            residents.join(
                _find_core_components(residents, edges, settings.block_sets),
                "node",
                "left",
            )
        )
    residents, visitors = _plan_remaining_probes(residents, settings.percent)
    if visitors.isEmpty():
        return edges
    return edges.union(_search(sets, residents, visitors, settings.percent, again=True))


def cluster_similar_documents(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents into the connected components of their Jaccard similarity graph.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length has one shingle
    containing all its words. A null text or one without words has no shingles and matches nothing.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id``, the smallest id
    in the row's cluster. ``chosen`` marks each cluster's representative: the row with the smallest id, with ties broken
    by the smallest text hash. With ``count_links``, ``n_links`` is the number of other rows it matches, at a cost
    quadratic in the number of distinct near-duplicates. The similarity threshold is inclusive. Repeated rows count as
    duplicates, null ids sort last, long texts are not truncated, other columns are ignored, and empty input gives
    empty output.
    """
    numbered_prefixes = _build_shingle_sets_df(
        documents, settings, heads_only=True
    ).withColumn("row", F.monotonically_increasing_id())
    rows = materialize_with_small_batches(numbered_prefixes)
    sort_key = F.struct(F.col("doc_id").isNull(), *ROW_KEY, "row")
    distinct_sets = (
        rows.filter("n > 0")
        .groupBy("set_key")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    )
    nodes = materialize_to_parquet(distinct_sets.withColumn("node", F.col("first.row")))

    prefixes = rows.withColumnRenamed("row", "node").join(
        broadcast_if_small(nodes.select("node")), "node", "left_semi"
    )
    candidate_texts = filter_by_row_keys(
        documents.select("doc_id", "text"),
        _apply_prefix_filter(prefixes, settings),
        "left_semi",
    )
    sets = (
        _build_shingle_sets_df(candidate_texts, settings, heads_only=False)
        .select("set_key", "n", "shingles")
        .dropDuplicates(["set_key"])
    )
    sets = materialize_with_small_batches(
        sets.join(nodes, "set_key").select("node", "copies", "n", "shingles")
    )
    edges = _find_edges(sets, settings, count_links)

    clusters = nodes.join(
        find_connected_components(edges.select("node", "other")), "node", "left"
    )
    clusters = clusters.withColumn("root", F.coalesce("root", "node"))
    clusters = clusters.join(
        clusters.groupBy("root").agg(F.min("first").alias("leader")).hint("rebalance"),
        "root",
    )
    clusters = clusters.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)
    return rows.join(clusters, "set_key", "left").select(
        *ROW_KEY,
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("leader.row") == F.col("row"), F.lit(True)).alias("chosen"),
        *[n_links.alias("n_links")] * count_links,
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the representative row of each cluster from ``cluster_similar_documents``, with all its columns.

    Rows with the same id and text are indistinguishable, so an arbitrary one is kept.
    """
    chosen_flags = F.max("chosen").alias("one_stays"), F.min("chosen").alias("all_stay")
    duplicate_keys = materialize_to_parquet(
        cluster_similar_documents(documents, settings)
        .groupBy(*ROW_KEY)
        .agg(*chosen_flags)
        .filter("NOT all_stay")
    )
    deduplicated = filter_by_row_keys(documents, duplicate_keys, "left_anti")
    repeated_chosen_keys = duplicate_keys.filter("one_stays")
    if repeated_chosen_keys.isEmpty():
        return deduplicated
    return deduplicated.unionByName(
        filter_by_row_keys(documents, repeated_chosen_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    clusters = cluster_similar_documents(
        read_documents(spark, data_dir), JoinSettings(words=3, percent=90)
    )
    return clusters.select("doc_id", "n_shingles", "component_id")
